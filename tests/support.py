"""Helpers for building test tables and comparing results."""

import json
import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelftally.sources.schemas import SCHEMAS

at = datetime.fromisoformat


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write unpartitioned Parquet tables to a folder and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def poll(
    seq: int, moment: str, sold: int | None = 0, stock: int | None = 0, **fields
) -> dict:
    """Build an observation row for product ``a``. ``fields`` overrides the defaults."""
    row = {"seq": seq, "product_id": "a", "observed_at": at(moment), "category": "tea"}
    return row | {"total_sold": sold, "stock_quantity": stock} | fields


def variant(
    product_id: object = "a", price: object = 100, stock: object = 5, **fields
) -> dict:
    """Build a valid product variant as returned by the listing API."""
    prices = {"originalPrice": 120, "discountPrice": price}
    return {
        "id": product_id,
        "name": "Tea",
        **prices,
        "orderedCounter": 7,
        "stockItem": {"quantity": stock},
    } | fields


def make_listing_body(*products: object) -> str:
    """Build a valid JSON response body listing the given products."""
    return json.dumps({"data": {"listingProductsBySlug": {"data": list(products)}}})


def response(
    response_id: int, *variants: object, moment: str = "2026-01-20 10:00", **fields
) -> dict:
    """Build a landed page 1 response listing one product with the given variants, or an empty page if there are none."""
    body = (
        make_listing_body({"variants": list(variants)})
        if variants
        else make_listing_body()
    )
    row = {
        "response_id": response_id,
        "run_id": 1,
        "slug": "tea",
        "page": 1,
        "observed_at": at(moment),
    }
    return row | {"status_code": 200, "body": body} | fields


def make_export_lines(*documents: object) -> list[dict]:
    """Build numbered export lines. Strings are used verbatim; other values are serialized as JSON."""
    lines = [
        document if isinstance(document, str) else json.dumps(document)
        for document in documents
    ]
    return [
        {"line_no": line_no, "doc": line} for line_no, line in enumerate(lines, start=1)
    ]


def query_duckdb(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the unpartitioned Parquet tables in a folder and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def comparable(value: object) -> object:
    """Convert a row to a hashable form, preserving column order and rounding floats to 10 significant digits."""
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple((name, comparable(field)) for name, field in value.items())
    if isinstance(value, list):
        return tuple(map(comparable, value))
    return f"{value + 0.0:.10g}" if isinstance(value, float) else value


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same columns and rows, including duplicates, ignoring row order."""
    actual_counts, expected_counts = (
        Counter(
            map(comparable, data.collect() if isinstance(data, DataFrame) else data)
        )
        for data in (actual, expected)
    )
    unexpected, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:1]}; {len(missing)} missing, such as {missing[:1]}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = [
        tuple(row)
        for row in df.select(*columns).orderBy(*range(1, len(columns) + 1)).collect()
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def get_executed_plan(df: DataFrame, capsys) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator counting the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def corrupt_files(files: Iterable[Path]) -> int:
    """Zero out files, preserving size and timestamps, so any job that reads one fails. Return the file count."""
    file_stats = {file: file.stat() for file in files}
    for file, stat in file_stats.items():
        file.write_bytes(bytes(stat.st_size))
        os.utime(file, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    return len(file_stats)


def list_bucket_files(folder: Path) -> set[Path]:
    """Return the bucket data files of every version of every table in a folder."""
    return set(folder.glob("*/*/bucket=*/*.parquet"))
