"""Command-line interface: ``python -m shelftally <job> ...`` or ``python -m shelftally query <name> ...``.

Each command's options are generated from its function's signature. No range or filter is applied by default.
"""

import inspect
import os
from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelftally.jobs import (
    archive,
    changed_rows,
    crawl_index,
    cycles,
    dashboards,
    database_copy,
    derived_histories,
    document_load,
    document_migration,
    maintenance,
    monitoring,
    range_reports,
    response_import,
    sales_rollup,
    segment_model,
    snapshot_load,
    warehouse_export,
)
from shelftally.operators.filters import ALL_TIME, DateRange, PageRange
from shelftally.plans.index import discover_queries
from shelftally.session import build_session
from shelftally.sources.database import Database
from shelftally.sources.files import clear_materialized
from shelftally.streaming import loads, reports
from shelftally.streaming.batches import TriggerConfig

JOBS = {
    "load-snapshots": snapshot_load.load_listed_categories,
    "load-counted": snapshot_load.load_counted_categories,
    "backfill": snapshot_load.backfill,
    "index-crawls": crawl_index.index_crawls,
    "merge-products": snapshot_load.merge_products,
    "merge-prices": snapshot_load.merge_price_snapshots,
    "merge-stock": snapshot_load.merge_stock_snapshots,
    "derive-histories": derived_histories.refresh_histories,
    "archive": archive.archive_responses,
    "import-responses": response_import.import_responses,
    "import-documents": document_load.import_documents,
    "load-documents": document_load.load_documents,
    "upsert-documents": document_load.upsert_documents,
    "rebuild-documents": document_load.rebuild_documents,
    "export-warehouse": warehouse_export.export_documents,
    "crawl-to-warehouse": warehouse_export.crawl_to_warehouse,
    "update-changed": changed_rows.update_changed_rows,
    "change-log": changed_rows.read_change_log,
    "migrate": document_migration.migrate_documents,
    "migrate-store": document_migration.migrate_store,
    "migrate-and-refresh": cycles.migrate_and_refresh,
    "crawl-to-sales-page": cycles.crawl_to_sales_page,
    "load-to-pages": cycles.load_to_pages,
    "range-report": range_reports.report_range,
    "roll-up-sales": sales_rollup.roll_up_sales,
    "sales-page": dashboards.refresh_sales_page,
    "inventory-page": dashboards.refresh_inventory_page,
    "repair": maintenance.repair_audit_times,
    "maintain": maintenance.maintain_snapshots,
    "partition-tables": maintenance.partition_tables,
    "check-health": monitoring.check_health,
    "check-change": monitoring.check_for_change,
    "summarize-prices": monitoring.summarize_prices,
    "learn-segments": segment_model.learn_segments,
    "score-segments": segment_model.score_observations,
    "copy-to-database": database_copy.copy_to_database,
    "import-database": database_copy.import_from_database,
    "stream-snapshots": loads.stream_snapshots,
    "stream-documents": loads.stream_documents,
    "stream-migration": loads.stream_migration,
    "stream-daily-history": reports.stream_daily_history,
    "daily-history": reports.read_daily_history,
    "stream-inventory": reports.stream_inventory,
    "stream-revenue": reports.stream_revenue,
}

# Read credentials from environment variables to keep them out of process listings.
CREDENTIAL_ENV_VARS = {
    "user": "SHELFTALLY_DB_USER",
    "password": "SHELFTALLY_DB_PASSWORD",
}


def _parse_date_range(text: str) -> DateRange:
    start, end = (date.fromisoformat(day) if day else None for day in text.split(".."))
    return DateRange(start, end)


def _parse_page_range(text: str) -> PageRange:
    first, last = text.split("..")
    return PageRange(int(first), int(last) if last else None)


def _parse_pace(text: str) -> TriggerConfig:
    interval, _, max_files = text.partition(",")
    return TriggerConfig(interval or None, int(max_files) if max_files else None)


def _parse_name_mapping(text: str) -> dict[str, str]:
    return dict(pair.split("=") for pair in text.split(","))


def _parse_database(url: str) -> Database:
    credentials = {
        option: os.environ[env_var]
        for option, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(url, credentials)


# argparse settings for parameters that aren't plain strings.
_OPTIONS = {
    "dates": {"type": _parse_date_range, "metavar": "[START]..[END]"},
    "load_dates": {"type": _parse_date_range, "metavar": "[START]..[END]"},
    "pages": {"type": _parse_page_range, "metavar": "FIRST..[LAST]"},
    "pace": {"type": _parse_pace, "metavar": "[INTERVAL][,MAX_FILES]"},
    "database": {"type": _parse_database, "metavar": "JDBC_URL"},
    "as_of": {"type": date.fromisoformat, "metavar": "DAY"},
    "target_date": {"type": date.fromisoformat, "metavar": "DAY"},
    "run_time": {"type": datetime.fromisoformat, "metavar": "TIME"},
    "names": {"type": _parse_name_mapping, "metavar": "TABLE=NAME_IN_DATABASE,..."},
    "connections": {"type": int},
    "json_lines": {"action": "store_true"},
    "days": {"type": int},
    "limit": {"type": int},
    "grains": {"nargs": "+"},
    "only": {"nargs": "+", "metavar": "TABLE"},
    "product_ids": {"nargs": "+"},
    "include_partial": {"action": "store_true"},
}


def _default_query_filters() -> dict[str, object]:
    """Return defaults for omitted query options, overriding the example values in the query signatures."""
    filters = dict.fromkeys(("category", "keyword", "band", "target_date"))
    return filters | {
        "dates": ALL_TIME,
        "as_of": date.today(),
        "run_time": datetime.now(),
    }


def _add_commands(
    subparsers, functions: Mapping[str, Callable], defaults: Mapping[str, object]
) -> None:
    for name, function in functions.items():
        description = inspect.getdoc(function)
        command_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command_parser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            command_parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=defaults.get(parameter.name, SUPPRESS),
                **_OPTIONS.get(parameter.name, {}),
            )
        if inspect.signature(function).return_annotation is not StreamingQuery:
            command_parser.add_argument(
                "--save", help="write the whole result to this new Parquet folder"
            )


def build_parser() -> ArgumentParser:
    """Build the argument parser for all jobs and queries."""
    parser = ArgumentParser(
        prog="shelftally",
        description="Catalogue, sales and inventory analytics on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_commands(subparsers, JOBS, {})
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of tables, without changing it."
    )
    _add_commands(
        query_parser.add_subparsers(required=True, metavar="NAME"),
        discover_queries(),
        _default_query_filters(),
    )
    return parser


def run(
    spark: SparkSession, function: Callable, save: str | None = None, **options: object
) -> None:
    """Run one command, then save or preview its batch result, or wait for its streaming query to terminate."""
    result = function(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif save:
        result.write.parquet(save)
    else:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command and clean up its intermediate tables."""
    options = vars(build_parser().parse_args(argv))
    spark = build_session()
    try:
        run(spark, **options)
    finally:
        clear_materialized(spark)
