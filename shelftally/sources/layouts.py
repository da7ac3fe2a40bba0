"""Date and hash partitioning layouts that let a job read and write only the partitions it needs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod
from pyspark.sql.types import DateType, StructField, StructType

from shelftally.functions.periods import STORED_DAY, to_calendar_day

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}
_HISTORY_ROWS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class DayPartitionLayout:
    """Partition a table by the calendar day of its ``date`` column, sorted by product within each partition.

    If ``date`` is a date column, any filter on it enables partition pruning. If it is a timestamp, scans add a
    ``STORED_DAY`` column, which ``DateRange.within`` filters on.
    """

    file_format: str = "parquet"

    def partition(self) -> Column:
        """Return the expression for a row's partition value."""
        return to_calendar_day("date")

    def among(self, partitions: Sequence[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return self.partition().isin([to_calendar_day(lit(day)) for day in partitions])

    def dealt(self, df: DataFrame) -> DataFrame:
        """Rebalance by day so that small partitions produce one file and large ones are split evenly."""
        return (
            df.withColumn("day", self.partition()).hint("rebalance", "day").drop("day")
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write one subdirectory per non-empty partition."""
        with_day_df = df.withColumn("day", self.partition())
        sorted_df = with_day_df.sortWithinPartitions(
            "day", *{"product_id"} & set(df.columns)
        )
        sorted_df.write.partitionBy("day").save(
            path, self.file_format, **_FORMAT_OPTIONS[self.file_format]
        )

    def scans(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield one partitioned scan per table root, covering the partition directories from all of its writes."""
        for base_path, partition_paths in groupby(
            sorted(paths), lambda path: path.rsplit("/", 2)[0]
        ):
            reader = spark.read.schema(
                StructType([*schema, StructField("day", DateType())])
            )
            options = {
                "basePath": base_path,
                "ignoreInvalidPartitionPaths": True,
                **_FORMAT_OPTIONS[self.file_format],
            }
            df = reader.load(list(partition_paths), self.file_format, **options)
            yield df.withColumn(_get_day_partition_column(schema), col("day")).drop(
                "day"
            )

    def conformed(self, df: DataFrame) -> DataFrame:
        """Align unpartitioned rows with the schema returned by ``scans``."""
        return df.withColumn(_get_day_partition_column(df.schema), self.partition())


@dataclass(frozen=True)
class HashBucketLayout:
    """Hash-partition a table into ``buckets`` partitions on the first non-null column of ``keys``, sorted by key.

    ``joinable`` requires a single, unique key. It also writes the partitions as native Spark buckets, so that
    ``bucketed_scan`` can be joined on that key without a shuffle.
    """

    keys: Sequence[str]
    buckets: int
    joinable: bool = False

    def bucket_of(self, key: Column) -> Column:
        """Return the bucket ID for a key."""
        return pmod(F.hash(key), lit(self.buckets))

    def partition(self) -> Column:
        """Return the expression for a row's partition value."""
        return self.bucket_of(coalesce(*self.keys))

    def among(self, partitions: Sequence[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return self.partition().isin(list(map(int, partitions)))

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition so that each bucket produces one file, or several if it has a skewed key."""
        if self.joinable:
            return df.repartition(self.buckets, *self.keys)
        return (
            df.withColumn("bucket", self.partition())
            .hint("rebalance", "bucket")
            .drop("bucket")
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write one subdirectory per non-empty partition."""
        df = df.withColumn("bucket", self.partition())
        if not self.joinable:
            df.sortWithinPartitions("bucket", *self.keys).write.parquet(
                path, partitionBy="bucket"
            )
            return
        with _temp_external_table(df.sparkSession) as table_name:
            writer = (
                df.write.partitionBy("bucket")
                .bucketBy(self.buckets, *self.keys)
                .sortBy(*self.keys)
            )
            writer.saveAsTable(table_name, "parquet", path=path)

    def scans(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield a non-bucketed scan, so joins with much larger history tables aren't limited to one task per bucket."""
        yield spark.read.schema(schema).parquet(*paths)

    def conformed(self, df: DataFrame) -> DataFrame:
        """Return unpartitioned rows unchanged, as they already match the schema returned by ``scans``."""
        return df

    def bucketed_scan(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame | None:
        """Return a scan with one task per bucket, or None unless ``joinable`` and all paths share a file system."""
        if not self.joinable or len({urlsplit(path)[:2] for path in paths}) != 1:
            return None
        root = commonprefix(paths).rpartition("/")[0] + "/"
        path_glob = (
            root + "{" + ",".join(path.removeprefix(root) for path in paths) + "}"
        )
        (key,) = self.keys
        bucket_clause = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
        )
        with _temp_external_table(spark) as table_name:
            statement = f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {bucket_clause} LOCATION :path"
            spark.sql(statement, {"path": path_glob})
            return spark.table(table_name)


Layout = DayPartitionLayout | HashBucketLayout
DAY_PARTITION_LAYOUT = DayPartitionLayout()


def range_partition_by_day(history_df: DataFrame, estimated_rows: int) -> DataFrame:
    """Range-partition a full history table by day and product ahead of a day-partitioned write.

    Even a small history writes hundreds of files, so at least one task per core is used.
    """
    num_partitions = max(
        history_df.sparkSession.sparkContext.defaultParallelism,
        estimated_rows // _HISTORY_ROWS_PER_TASK,
    )
    return history_df.repartitionByRange(
        num_partitions,
        DAY_PARTITION_LAYOUT.partition(),
        "product_id",
        *{"id"} & set(history_df.columns),
    )


def _get_day_partition_column(schema: StructType) -> str:
    return "date" if schema["date"].dataType == DateType() else STORED_DAY


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as bucketing requires a catalog table. Dropping it keeps the files."""
    table_name = f"shelftally_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
