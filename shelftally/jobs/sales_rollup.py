"""Monthly sales rollup per product, stored with the stock history so that all-time totals avoid a full scan.

A month is recomputed only if one of its daily partitions was written or cleared since the last rollup. Readers run the
same check and fall back to the history for anything the rollup doesn't cover: stale months and unpartitioned rows. A
stale rollup therefore slows a report down but never changes its result. The rollup stores no prices, because revenue
is always calculated at the current price.
"""

from collections import defaultdict
from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from shelftally.operators.frames import union_by_name
from shelftally.operators.sales import monthly_sales
from shelftally.sources.layouts import DAY_PARTITION_LAYOUT
from shelftally.sources.schemas import SCHEMAS
from shelftally.sources.tables import ReplacePartitions, TableFolder

MONTHLY_SALES_TABLE = "monthly_sales"

_HISTORY_TABLE = "stock_history"


def roll_up_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the monthly sales from the stock history and return the first day of each changed month."""
    months = [(month,) for month in update_monthly_sales(TableFolder(spark, tables))]
    return spark.createDataFrame(months, "month string").selectExpr(
        "date(month) AS month"
    )


def update_monthly_sales(folder: TableFolder) -> list[str]:
    """Recompute and publish the stale months, and return those months. No other partitions are read."""
    months = _MonthlyPartitions(folder)
    if months.stale:
        folder.write(
            {
                MONTHLY_SALES_TABLE: ReplacePartitions(
                    monthly_sales(months.stale_rows()), cleared=months.stale
                )
            }
        )
        folder.progress[MONTHLY_SALES_TABLE] = months.digests
        folder.publish()
    return months.stale


def read_monthly_sales(folder: TableFolder) -> DataFrame | None:
    """Return ``monthly_sales`` for the full history, or None if no stored month is up to date.

    A product's total for a month may be split across two rows.
    """
    if MONTHLY_SALES_TABLE not in folder.progress:
        return None
    months = _MonthlyPartitions(folder)
    if not (fresh_months := months.digests.keys() - months.stale):
        return None
    unaggregated_rows = union_by_name(
        months.stale_rows(), folder.read_loose(_HISTORY_TABLE)
    )
    return union_by_name(
        folder.read(MONTHLY_SALES_TABLE, fresh_months), monthly_sales(unaggregated_rows)
    )


class _MonthlyPartitions:
    """The history's daily partitions grouped by month. ``stale`` lists the months changed since the last rollup."""

    def __init__(self, folder: TableFolder):
        self._folder = folder
        self._paths: dict[str, list[str]] = defaultdict(list)
        for day, paths in folder.partitions(_HISTORY_TABLE).items():
            self._paths[f"{day[:-2]}01"] += paths
        self.digests = {
            month: _fingerprint_paths(paths) for month, paths in self._paths.items()
        }
        changed_digests = (
            self.digests.items() ^ folder.progress.get(MONTHLY_SALES_TABLE, {}).items()
        )
        self.stale = sorted({month for month, _ in changed_digests})

    def stale_rows(self) -> DataFrame:
        """Read the stock movements from the daily partitions of the stale months."""
        paths = [path for month in self.stale for path in self._paths.get(month, [])]
        return union_by_name(
            self._folder.read(_HISTORY_TABLE, []),
            *DAY_PARTITION_LAYOUT.scans(
                self._folder.spark, SCHEMAS[_HISTORY_TABLE], paths
            ),
        )


def _fingerprint_paths(paths: Iterable[str]) -> str:
    """Hash the write and day components of the paths.

    Files are immutable, so these components identify the data even if the table folder is moved.
    """
    return sha256(
        " ".join(sorted("/".join(path.split("/")[-2:]) for path in paths)).encode()
    ).hexdigest()
