"""Incrementally derive the stock and price histories used by the reports from the daily snapshots.

A price record depends only on its own snapshot, so only changed partitions are read and written. A stock movement also
depends on the product's previous level, which can be arbitrarily old. The ``opening_levels`` table therefore checkpoints
each product's last level before the most recent days, and a nightly run reads only that table and those days. A backfill
that predates the checkpoint reads all levels, and the next run reads those after the backfill. Movements before the
first changed day are never rewritten.

Changes to unpartitioned snapshots can't be detected, so they need a full refresh until ``partition_tables`` is run.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelftally.operators import snapshots
from shelftally.operators.filters import DateRange
from shelftally.operators.frames import union_by_name
from shelftally.sources.derived import DerivedTable
from shelftally.sources.layouts import range_partition_by_day
from shelftally.sources.tables import (
    Change,
    ReplacePartitions,
    ReplaceTable,
    TableFolder,
)

OPENING_LEVELS_TABLE = "opening_levels"

# Number of daily partitions before the last loaded one that late-arriving polls may still change.
OPEN_DAYS = 3

_SOURCE_TABLES = {
    "stock_history": "stock_snapshots",
    "price_history": "price_snapshots",
}


def refresh_histories(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh both histories from the snapshots. Returns the total and written daily partition counts for each."""
    folder = TableFolder(spark, tables)
    previous_partitions = {
        name: folder.partitions(name) if folder.has(name) else {}
        for name in _SOURCE_TABLES
    }
    derive_histories(folder)

    def count_partitions(name: str) -> tuple[str, int, int]:
        partitions = folder.partitions(name)
        return (
            name,
            len(partitions),
            sum(
                paths != previous_partitions[name].get(day)
                for day, paths in partitions.items()
            ),
        )

    return spark.createDataFrame(
        map(count_partitions, _SOURCE_TABLES),
        "table_name string, days int, days_written int",
    )


def derive_histories(folder: TableFolder) -> None:
    """Derive and publish date-partitioned stock and price histories from the snapshots, replacing any existing ones."""
    stock_table, price_table = (
        DerivedTable(folder, source_name, folder, target_name, f"derived_{target_name}")
        for target_name, source_name in _SOURCE_TABLES.items()
    )
    folder.write(
        _build_stock_changes(folder, stock_table.stale_partitions())
        | _build_price_changes(folder, price_table.stale_partitions())
    )
    stock_table.note()
    price_table.note()
    folder.publish()


def _build_price_changes(
    folder: TableFolder, stale_days: Sequence[str] | None
) -> dict[str, Change]:
    if stale_days == []:
        return {}
    prices = folder.read("price_snapshots", stale_days)
    return {
        "price_history": partial(
            _overwrite_day_partitions,
            snapshots.to_price_history(prices),
            prices,
            stale_days,
        )
    }


def _build_stock_changes(
    folder: TableFolder, stale_days: Sequence[str] | None
) -> dict[str, Change]:
    """Recompute movements from the first stale day onward, and the opening levels if stale or their date advances."""
    if stale_days == []:
        return {}
    checkpoint_day = folder.progress.get(OPENING_LEVELS_TABLE, "")
    if stale_days and checkpoint_day and checkpoint_day <= stale_days[0]:
        levels = union_by_name(
            folder.read(OPENING_LEVELS_TABLE),
            folder.read_since("stock_snapshots", date.fromisoformat(checkpoint_day)),
        )
    else:
        levels = folder.read("stock_snapshots")
        checkpoint_day = ""

    movements = snapshots.to_stock_history(levels)
    days = None
    if stale_days:
        affected_range = DateRange(date.fromisoformat(stale_days[0]))
        movements = affected_range.within(movements)
        days = list(filter(affected_range.includes, folder.partitions("stock_history")))
    changes: dict[str, Change] = {
        "stock_history": partial(_overwrite_day_partitions, movements, levels, days)
    }

    # Stored opening levels carry no earlier history, so the checkpoint can only move forward.
    if (first_open_day := _first_open_day(folder, stale_days)) > checkpoint_day:
        changes[OPENING_LEVELS_TABLE] = snapshots.get_latest_levels_before(
            levels, date.fromisoformat(first_open_day)
        )
    folder.progress[OPENING_LEVELS_TABLE] = max(first_open_day, checkpoint_day)
    return changes


def _first_open_day(folder: TableFolder, stale_days: Sequence[str] | None) -> str:
    """Estimate from the last load the earliest day the next one will change. Empty for unpartitioned snapshots."""
    partition_days = (
        sorted(folder.partitions("stock_snapshots"))
        if folder.is_partitioned("stock_snapshots")
        else []
    )
    loaded_days = [
        day for day in partition_days if not stale_days or day <= stale_days[-1]
    ]
    return min(loaded_days[-1 - OPEN_DAYS :], default="")


def _overwrite_day_partitions(
    history: DataFrame, source: DataFrame, days: Collection[str] | None
) -> Change:
    """Build a change that overwrites the given daily partitions, or the whole table if ``days`` is None."""
    rows = range_partition_by_day(history, source.count())
    return (
        ReplaceTable(rows, deal=False)
        if days is None
        else ReplacePartitions(rows, deal=False, cleared=days)
    )
