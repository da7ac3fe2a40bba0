"""Tests that incrementally refreshed histories match a full recomputation from all snapshots."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pytest

from shelftally.jobs.derived_histories import OPEN_DAYS, refresh_histories
from shelftally.jobs.maintenance import partition_tables
from shelftally.jobs.snapshot_load import SNAPSHOT_TABLES
from shelftally.sources.tables import Append, ReplacePartitions, TableFolder
from tests.support import at, make_df, corrupt_files, values, write_tables

DAYS = [date(2025, 12, 25) + timedelta(offset) for offset in range(16)]

StockLevels = dict[date, dict[str, int | None]]


def make_snapshot_rows(days: StockLevels) -> list[dict]:
    """Build rows for either snapshot table, with each product's price equal to its stock level."""
    return [
        {"product_id": product_id, "date": day, "stock_quantity": level, "price": level}
        for day, levels in days.items()
        for product_id, level in levels.items()
    ]


class SnapshotFixture:
    """A folder of snapshot tables, plus an in-memory copy used to compute the expected histories."""

    def __init__(self, spark, path: Path):
        self.spark, self.path, self.days = spark, path, {}

    def folder(self) -> TableFolder:
        return TableFolder(self.spark, self.path)

    def load(self, days: StockLevels) -> None:
        self.days |= days
        rows = make_snapshot_rows(days)
        self.folder().publish(
            {
                name: ReplacePartitions(make_df(self.spark, name, rows))
                for name in SNAPSHOT_TABLES
            }
        )

    def refresh(self) -> tuple[int, int]:
        """Refresh and verify both histories. Return the number of days written to the stock and price histories."""
        days_written = {
            row.table_name: row.days_written
            for row in refresh_histories(self.spark, self.path).collect()
        }
        expected_stock = []
        expected_prices = []
        last_levels = {}
        for row in make_snapshot_rows(dict(sorted(self.days.items()))):
            product_id = row["product_id"]
            midnight = datetime.combine(row["date"], time())
            level = row["stock_quantity"]
            expected_prices.append((product_id, midnight, level))
            if level is not None:
                delta, last_levels[product_id] = (
                    level - last_levels.get(product_id, level),
                    level,
                )
                expected_stock.append(
                    (product_id, midnight, max(delta, 0), max(-delta, 0))
                )
        folder = self.folder()
        key_columns = ("product_id", "date")
        assert values(
            folder.read("stock_history"),
            *key_columns,
            "stock_increased",
            "stock_decreased",
        ) == sorted(expected_stock)
        assert values(folder.read("price_history"), *key_columns, "price") == sorted(
            expected_prices
        )
        return days_written["stock_history"], days_written["price_history"]


@pytest.fixture
def shop(spark, tmp_path) -> SnapshotFixture:
    """Load ten days of snapshots, with one product polled daily and another seen only on the first day."""
    shop = SnapshotFixture(spark, tmp_path)
    daily_levels = {
        day: {"daily": 100 - offset} for offset, day in enumerate(DAYS[:10])
    }
    shop.load(daily_levels | {DAYS[0]: {"daily": 100, "rare": 50}})
    assert shop.refresh() == (10, 10)
    return shop


def test_nightly_refresh_reads_only_recent_partitions_and_retains_older_stock_levels(
    shop,
):
    for day_index, level in ((10, 30), (11, 35)):
        first_open_partition = f"day={DAYS[day_index - 1 - OPEN_DAYS]}"
        assert corrupt_files(
            file
            for file in shop.path.glob("*_snapshots/*/day=*/*.parquet")
            if file.parent.name < first_open_partition
        )
        shop.load({DAYS[day_index]: {"daily": 80, "rare": level, "new": 5}})
        assert shop.refresh() == (1, 1)
    files_before_rerun = set(shop.path.rglob("*.parquet"))
    assert (
        shop.refresh() == (0, 0)
        and set(shop.path.rglob("*.parquet")) == files_before_rerun
    )


def test_late_polls_for_successively_earlier_days_use_correct_previous_levels(shop):
    for day_index in (7, 7 - OPEN_DAYS):
        shop.load({DAYS[day_index]: {"daily": day_index}})
        assert shop.refresh() == (10 - day_index, 1)


def test_backfill_recomputes_later_days_and_empty_partition_is_dropped(shop):
    shop.load({DAYS[2]: {"daily": 0, "rare": 7}})
    assert shop.refresh() == (8, 1)
    shop.load({DAYS[9]: {"daily": None}})
    assert shop.refresh() == (0, 1) and str(DAYS[9]) not in shop.folder().partitions(
        "stock_history"
    )
    shop.load({DAYS[10]: {"daily": 1, "rare": 9}})
    assert shop.refresh() == (1, 1)


def test_refresh_recovers_from_failed_publish_and_external_write(shop, monkeypatch):
    def fail_publish(folder: TableFolder) -> None:
        raise RuntimeError("power cut")

    shop.load({DAYS[10]: {"rare": 20}})
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(TableFolder, "publish", fail_publish)
        shop.refresh()
    assert shop.refresh() == (1, 1)
    external_df = make_df(
        shop.spark,
        "stock_history",
        [{"id": 1, "product_id": "other", "date": at("2020-01-01")}],
    )
    shop.folder().publish({"stock_history": Append(external_df)})
    assert shop.refresh() == (11, 0)


def test_out_of_order_loads_match_full_recomputation(spark, tmp_path):
    shop = SnapshotFixture(spark, tmp_path)
    rng = random.Random(7)
    shop.load({date.min: {"a": 3}, date.max: {"a": 4, "b": None}})
    for _ in range(8):
        days = rng.sample(DAYS, rng.randint(1, 3))
        shop.load(
            {
                day: {
                    key: rng.choice([None, 0, 2, 9]) for key in rng.sample("abcde", 3)
                }
                for day in days
            }
        )
        shop.refresh()


def test_histories_are_fully_recomputed_until_snapshots_are_partitioned(
    spark, tmp_path
):
    shop = SnapshotFixture(spark, tmp_path)
    for days in (
        {},
        {DAYS[0]: {"a": 5}, DAYS[1]: {"a": 2}},
        {DAYS[0]: {"a": 9}, DAYS[1]: {"a": 2}},
    ):
        shop.days = days
        write_tables(
            tmp_path, **dict.fromkeys(SNAPSHOT_TABLES, make_snapshot_rows(days))
        )
        assert shop.refresh() == (len(days), len(days))
    partition_tables(spark, tmp_path, SNAPSHOT_TABLES)
    assert [shop.refresh(), shop.refresh()] == [(2, 2), (0, 0)]
