"""File-based table storage with atomic multi-table commits.

Spark can't overwrite files that it is reading, and a job that fails during an overwrite leaves a partial table.
Jobs therefore write to new subdirectories, then commit by publishing a small manifest that lists the current ones::

    shop/products.parquet                         a plain Parquet table, read until jobs have replaced its rows
    shop/migration_log/<write id>/                a full table, or rows appended to it
    shop/price_snapshots/<write id>/day=<date>/   one partition of a day-partitioned table
    shop/products/<write id>/bucket=<number>/     one partition of a hash-bucketed table
    shop/_published/0000000007.json               the manifest of every table's current subdirectories

Files are never modified or deleted, so readers get snapshot isolation. Each table folder supports only one
writer at a time.
"""

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from shelftally.operators.filters import DateRange
from shelftally.operators.frames import union_by_name
from shelftally.session import run_concurrently
from shelftally.sources import files
from shelftally.sources.layouts import (
    DAY_PARTITION_LAYOUT,
    DayPartitionLayout,
    HashBucketLayout,
    Layout,
)
from shelftally.sources.schemas import SCHEMAS

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the folder."""


class SchemaMismatchError(ValueError):
    """Raised when a stored table's schema does not match the schema that a job writes."""


@dataclass(frozen=True)
class Append:
    """Append rows to a table as unpartitioned data, even if the table has partitions."""

    rows: DataFrame


@dataclass(frozen=True)
class ReplacePartitions:
    """Overwrite the partitions present in ``rows`` and any listed in ``cleared``, leaving the others unchanged.

    ``deal`` repartitions the rows before writing, which costs a shuffle. Without it, each task writes one file
    for every partition that it holds rows of.
    """

    rows: DataFrame
    layout: Layout = DAY_PARTITION_LAYOUT
    deal: bool = True
    cleared: Collection[str] = ()


class AppendToPartitions(ReplacePartitions):
    """Append rows to their partitions."""


class ReplaceUnpartitionedRows(AppendToPartitions):
    """Append rows to their partitions and drop all of the table's unpartitioned data."""


class ReplaceTable(ReplacePartitions):
    """Overwrite the entire table with partitioned data."""


# A bare DataFrame overwrites its table and None is a no-op. A callable is evaluated in its table's writer
# thread, which is useful when building the change triggers Spark jobs.
Change = DataFrame | Append | ReplacePartitions | None | Callable[[], "Change"]


@dataclass(frozen=True)
class _Table:
    """A table's manifest entry.

    Rows are stored in ``partitions`` and in the unpartitioned ``folders``. Rows in ``folders`` are ignored if
    their partition is listed in ``replaced``.
    """

    schema: dict
    folders: list[str] = field(default_factory=list)
    partitions: dict[str, list[str]] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)
    layout: Layout | None = None

    @classmethod
    def of(cls, entry: dict) -> "_Table":
        if "days" not in entry:
            layout = entry["layout"]
            return cls(
                **entry
                | {
                    "layout": layout
                    and (HashBucketLayout if "keys" in layout else DayPartitionLayout)(
                        **layout
                    )
                }
            )
        # Legacy manifest format: earlier versions of the library only supported day partitions.
        if entry.get("amendments"):
            raise SchemaMismatchError(
                "an earlier version's stream amended this table; rewrite it with that version"
            )
        partitions = {
            day: [paths] if isinstance(paths, str) else paths
            for day, paths in entry["days"].items()
        }
        return cls(
            entry["schema"],
            entry["folders"],
            partitions,
            list(partitions),
            DayPartitionLayout(entry["file_format"]) if partitions else None,
        )


class TableFolder:
    """A snapshot of a folder's tables at the time it was opened, plus this instance's own writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.qualify_path(spark, str(path))
        self.progress: dict = {}
        self._tables: dict[str, _Table] = {}
        self._version = 0
        if manifest_name := files.find_last_glob_match(
            spark, f"{self.path}/_published/*.json"
        ):
            manifest = json.loads(
                files.read_text(spark, f"{self.path}/_published/{manifest_name}")
            )
            self.progress = manifest["progress"]
            self._tables = {
                name: _Table.of(entry) for name, entry in manifest["tables"].items()
            }
            self._version = int(manifest_name.removesuffix(".json"))

    def names(self) -> list[str]:
        """Return the sorted names of all tables."""
        parquet_names = [
            name
            for name in files.list_directory(self.spark, self.path)
            if name.endswith(".parquet")
        ]
        return sorted(
            {*self._tables, *(name.removesuffix(".parquet") for name in parquet_names)}
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables or files.exists(
            self.spark, f"{self.path}/{name}.parquet"
        )

    def is_published(self, name: str) -> bool:
        """Return whether the table is tracked in the manifest rather than stored only as plain Parquet."""
        return name in self._tables

    def is_partitioned(self, name: str) -> bool:
        """Return whether all of the table's rows are stored in partitions."""
        return name in self._tables and not self._tables[name].folders

    def layout(self, name: str) -> Layout | None:
        """Return the table's partition layout, or None if it is unpartitioned."""
        return self._find(name).layout

    def partitions(self, name: str) -> dict[str, list[str]]:
        """Return the directory paths of each non-empty partition, keyed by partition value."""
        return {
            value: list(map(self._resolve, paths))
            for value, paths in self._find(name).partitions.items()
        }

    def locations(self, name: str) -> list[str]:
        """Return the paths of all the table's data directories, or of its single Parquet file."""
        table = self._find(name, SCHEMAS.get(name))
        return list(
            map(self._resolve, chain(table.folders, *table.partitions.values()))
        )

    def read(
        self,
        name: str,
        partitions: Collection | None = None,
        layout: Layout = DAY_PARTITION_LAYOUT,
    ) -> DataFrame:
        """Read a table, or only the given days or buckets. Unpartitioned tables are filtered using ``layout``."""
        partition_filter = None if partitions is None else set(map(str, partitions))
        return union_by_name(
            *self._scans(self._find(name, SCHEMAS.get(name)), partition_filter, layout)
        )

    def read_within(self, name: str, date_range: DateRange) -> DataFrame:
        """Read the rows whose ``date`` is in the range. Other day partitions are pruned before file listing."""
        table = self._find(name, SCHEMAS.get(name))
        if isinstance(table.layout, DayPartitionLayout):
            partitions_in_range = {
                day: paths
                for day, paths in table.partitions.items()
                if date_range.includes(day)
            }
            table = replace(table, partitions=partitions_in_range)
        return date_range.within(union_by_name(*self._scans(table)))

    def read_since(self, name: str, start_date: date) -> DataFrame:
        """Read the rows dated on or after ``start_date``."""
        return self.read_within(name, DateRange(start_date))

    def read_loose(self, name: str) -> DataFrame:
        """Read only the table's unpartitioned rows."""
        return union_by_name(
            *self._scans(replace(self._find(name, SCHEMAS.get(name)), partitions={}))
        )

    def scans(self, name: str) -> list[DataFrame]:
        """Return the individual scans that ``read`` unions. Each still exposes its source file metadata."""
        return self._scans(self._find(name, SCHEMAS.get(name)))

    def ensure(
        self, name: str, schema: StructType | None = None, exact: bool = False
    ) -> None:
        """Create an empty table if it does not exist, otherwise validate and evolve its schema.

        Stored fields that are not in ``schema`` are kept and missing columns are added as nulls, unless ``exact``
        requires the schemas to match. A type mismatch always raises ``SchemaMismatchError``.
        """
        schema = schema or SCHEMAS[name]
        table = self._find(name) if self.has(name) else _Table(schema.jsonValue())
        stored_schema = StructType.fromJson(table.schema)
        actual_types = _get_leaf_types(stored_schema)
        expected_types = _get_leaf_types(
            StructType(
                [
                    column
                    for column in schema
                    if exact or column.name in stored_schema.names
                ]
            )
        )
        mismatches = [
            f"{field_path} is {actual_types.get(field_path, 'absent')}, expected {expected_types.get(field_path, 'absent')}"
            for field_path in (
                actual_types | expected_types if exact else expected_types
            )
            if actual_types.get(field_path) != expected_types.get(field_path)
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"table {name} in {self.path}: {'; '.join(mismatches)}"
            )
        merged_schema = StructType(
            stored_schema.fields
            + [column for column in schema if column.name not in stored_schema.names]
        )
        self._tables[name] = replace(table, schema=merged_schema.jsonValue())

    def write(self, changes: Mapping[str, Change]) -> None:
        """Stage changes to several tables concurrently. They are invisible to other readers until ``publish``."""
        write_tasks = {
            name: partial(self._write, name, change) for name, change in changes.items()
        }
        self._tables.update(run_concurrently(self.spark, write_tasks))

    def publish(self, changes: Mapping[str, Change] | None = None) -> None:
        """Write any remaining changes, then atomically commit all staged writes together with ``progress``."""
        self.write(changes or {})
        manifest = {
            "tables": {name: asdict(table) for name, table in self._tables.items()},
            "progress": self.progress,
        }
        manifest_name = f"{self._version + 1:010d}.json"
        files.create_file_atomically(
            self.spark,
            f"{self.path}/_published/{manifest_name}",
            json.dumps(manifest).encode(),
        )
        self._version += 1

    def copy_to(self, path: str, names: Collection[str]) -> "TableFolder":
        """Shallow-clone the given tables to ``path``. No data is scanned, and later writes don't affect the source."""
        clone = TableFolder(self.spark, path)
        for name, table in run_concurrently(
            self.spark, {name: partial(self._find, name) for name in names}
        ).items():
            partitions = {
                value: list(map(self._resolve, paths))
                for value, paths in table.partitions.items()
            }
            clone._tables[name] = replace(
                table,
                folders=list(map(self._resolve, table.folders)),
                partitions=partitions,
            )
        clone.publish()
        return clone

    def unused_folders(self) -> list[str]:
        """Return the directories of superseded or uncommitted writes, for a retention job to expire."""
        unreferenced_dirs = []
        for name, table in self._tables.items():
            referenced_dirs = {
                *table.folders,
                *(
                    path.rpartition("/")[0]
                    for path in chain(*table.partitions.values())
                ),
            }
            write_dirs = [
                f"{name}/{child}"
                for child in files.list_directory(self.spark, f"{self.path}/{name}")
            ]
            unreferenced_dirs += [
                self._resolve(path)
                for path in write_dirs
                if path not in referenced_dirs
            ]
        return unreferenced_dirs

    def _find(self, name: str, declared_schema: StructType | None = None) -> _Table:
        if name in self._tables:
            return self._tables[name]
        if not self.has(name):
            raise MissingTableError(f"no table {name} in {self.path}")
        parquet_path = f"{name}.parquet"
        return _Table(
            (
                declared_schema
                or self.spark.read.parquet(self._resolve(parquet_path)).schema
            ).jsonValue(),
            [parquet_path],
        )

    def _resolve(self, location: str) -> str:
        return location if ":/" in location else f"{self.path}/{location}"

    def _scans(
        self,
        table: _Table,
        partition_filter: set[str] | None = None,
        layout: Layout = DAY_PARTITION_LAYOUT,
    ) -> list[DataFrame]:
        schema = StructType.fromJson(table.schema)
        layout = table.layout or layout
        scans = []
        partition_paths = [
            paths
            for value, paths in table.partitions.items()
            if partition_filter is None or value in partition_filter
        ]
        if partition_paths:
            scans += layout.scans(
                self.spark, schema, list(map(self._resolve, chain(*partition_paths)))
            )
        unpartitioned_paths = (
            table.folders
            if partition_filter is None or partition_filter.difference(table.replaced)
            else []
        )
        if unpartitioned_paths or not scans:
            df = self.spark.read.schema(schema).parquet(
                *map(self._resolve, unpartitioned_paths)
            )
            if partition_filter is not None:
                df = df.filter(
                    layout.among(sorted(partition_filter.difference(table.replaced)))
                )
            elif table.replaced:
                df = df.filter(~layout.among(table.replaced))
            df = layout.conformed(df) if table.layout else df
            scans.append(df if unpartitioned_paths else df.limit(0))
        return scans

    def _write(self, name: str, change: Change) -> _Table:
        if callable(change):
            with files.discarding_saved(self.spark):
                return self._write(name, change())
        if change is None:
            return self._find(name)
        is_full_overwrite = isinstance(change, DataFrame | ReplaceTable)
        write_dir = f"{name}/{uuid4().hex}"
        df = change if isinstance(change, DataFrame) else change.rows
        table = (
            _Table(df.schema.jsonValue())
            if is_full_overwrite or not self.has(name)
            else self._find(name)
        )
        if isinstance(change, ReplacePartitions):
            return self._write_partitions(write_dir, table, change)
        if table.replaced:
            raise ValueError(
                f"table {name} in {self.path} is only partly partitioned, so nothing can be appended"
            )
        df.write.parquet(self._resolve(write_dir))
        return replace(table, folders=[*table.folders, write_dir])

    def _write_partitions(
        self, write_dir: str, table: _Table, change: ReplacePartitions
    ) -> _Table:
        layout = change.layout
        path = self._resolve(write_dir)
        layout.write(layout.dealt(change.rows) if change.deal else change.rows, path)
        written_partitions = {
            child.split("=")[1]: child
            for child in files.list_directory(self.spark, path)
            if "=" in child
        }
        if _NULL_PARTITION in written_partitions:
            raise ValueError(f"rows without a date can't be kept by day in {path}")
        is_append = isinstance(change, AppendToPartitions)
        existing_partitions = table.partitions if is_append else {}
        updated_partitions = {
            value: [*existing_partitions.get(value, []), f"{write_dir}/{child}"]
            for value, child in written_partitions.items()
        }
        retained_partitions = {
            value: paths
            for value, paths in table.partitions.items()
            if value not in change.cleared
        }
        table = replace(
            table, partitions=retained_partitions | updated_partitions, layout=layout
        )
        if isinstance(change, ReplaceUnpartitionedRows):
            return replace(table, folders=[], replaced=[])
        if is_append or not table.folders:
            return table
        replaced = sorted({*table.replaced, *written_partitions, *change.cleared})
        all_buckets_replaced = (
            isinstance(layout, HashBucketLayout) and len(replaced) == layout.buckets
        )
        return (
            replace(table, folders=[], replaced=[])
            if all_buckets_replaced
            else replace(table, replaced=replaced)
        )


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct values of the ``date`` column. There is at most one per day, so the result is small."""
    return [row.date for row in df.select("date").distinct().collect()]


def _get_leaf_types(data_type: DataType, path: str = "") -> dict[str, str]:
    """Return the type of each leaf field, keyed by a path such as ``price_history[].date``."""
    if isinstance(data_type, ArrayType):
        return _get_leaf_types(data_type.elementType, f"{path}[]")
    if isinstance(data_type, StructType):
        child_types = [
            _get_leaf_types(
                child.dataType, f"{path}.{child.name}" if path else child.name
            )
            for child in data_type
        ]
        return {
            field_path: type_name
            for leaf_types in child_types
            for field_path, type_name in leaf_types.items()
        }
    return {path: data_type.simpleString()}
