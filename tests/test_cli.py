"""Tests for the command-line interface."""

import inspect
from contextvars import ContextVar
from datetime import date

import pytest

from shelftally import cli
from shelftally.jobs.snapshot_load import backfill
from shelftally.operators.filters import ALL_TIME, DateRange, PageRange
from shelftally.plans.index import discover_queries
from shelftally.plans.workspace import AS_OF
from shelftally.sources import files
from shelftally.sources.tables import TableFolder
from tests.support import poll, values, write_tables


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(files, "_SAVED", ContextVar("saved", default=[]))
    return lambda *args: cli.main([str(arg) for arg in args])


def test_options_are_parsed_into_job_parameters():
    line = "backfill --landing in --tables out --dates 2025-09-05..2025-09-08 --pages 2.. --target-date 2025-09-01"
    assert vars(cli.build_parser().parse_args(line.split())) == {
        "function": backfill,
        "landing": "in",
        "tables": "out",
        "dates": DateRange(date(2025, 9, 5), date(2025, 9, 8)),
        "pages": PageRange(2),
        "target_date": date(2025, 9, 1),
        "save": None,
    }


@pytest.mark.parametrize(
    "line",
    [
        "backfill --landing in --tables out",
        "query sales_trend --data-dir d --dates today",
    ],
)
def test_rejects_missing_or_malformed_date_range(line, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(line.split())
    assert "--dates" in capsys.readouterr().err.splitlines()[-1]


@pytest.mark.parametrize("name", discover_queries())
def test_query_has_no_date_range_or_filter_by_default(name):
    options = vars(cli.build_parser().parse_args(["query", name, "--data-dir", "shop"]))
    defaults = {
        name: param.default
        for name, param in inspect.signature(options["function"]).parameters.items()
    }
    effective_args = defaults | options
    assert effective_args.get("dates", ALL_TIME) == ALL_TIME
    assert {
        effective_args.get("category"),
        effective_args.get("keyword"),
        effective_args.get("band"),
    } == {None}
    assert effective_args.get("as_of") != AS_OF


def test_query_result_is_printed_or_saved(spark, main, shop, tmp_path, capsys):
    main("query", "category_slugs", "--data-dir", shop)
    assert "tra-va-ca-phe" in capsys.readouterr().out
    main(
        "query",
        "best_sellers",
        "--data-dir",
        shop,
        "--limit",
        3,
        "--save",
        tmp_path / "best",
    )
    assert values(spark.read.parquet(str(tmp_path / "best")), "rank") == [1, 2, 3]


def test_job_leaves_no_files_in_checkpoint_dir(spark, main, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    folder = write_tables(tmp_path, observations=[poll(1, "2026-01-15")])
    files_before = files.list_directory(spark, checkpoint_dir)
    main("upsert-documents", "--landing", folder, "--store", folder)
    assert files.list_directory(spark, checkpoint_dir) == files_before


def test_stream_processes_all_available_data(spark, main, tmp_path):
    feed_dir = write_tables(
        tmp_path / "feed", observations=[poll(1, "2026-01-15", stock=3)]
    )
    main(
        "stream-inventory",
        "--feed",
        feed_dir,
        "--output",
        tmp_path / "live",
        "--pace",
        ",5",
    )
    assert values(
        TableFolder(spark, tmp_path / "live").read("inventory_counts"), "total_stock"
    ) == [3]
