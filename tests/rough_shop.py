"""Generate a sample shop with as much dirty data as its schemas allow. All defects are synthetic."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from shelftally.sources.schemas import SCHEMAS
from tests.support import write_tables

# Non-nullable columns, in addition to the first column of each table.
_REQUIRED_COLUMNS = defaultdict(
    set,
    category_urls={"line"},
    category_pages={"run_id", "url", "captured_at"},
    listing_pages={"run_id", "slug", "page", "observed_at"},
    observations={"observed_at", "category"},
    document_export={"doc"},
    stock_history={"product_id", "date"},
    price_history={"product_id", "date"},
    stock_snapshots={"date"},
    price_snapshots={"date"},
)


def write_dirty_shop(shop: str, folder: Path) -> str:
    """Copy a shop, injecting nulls, truncating poll times to 12 hours and heavily duplicating one row per feed."""
    rng = random.Random(0)

    def inject_nulls(value: object, null_rate: float) -> object:
        if rng.random() < null_rate:
            return None
        if isinstance(value, list):
            return [inject_nulls(entry, 0.01) for entry in value]
        return (
            {name: inject_nulls(field, 0.01) for name, field in value.items()}
            if isinstance(value, dict)
            else value
        )

    tables = {}
    for name, schema in SCHEMAS.items():
        key = schema.names[0]
        required = {key, *_REQUIRED_COLUMNS[name]}
        rows = pq.read_table(f"{shop}/{name}.parquet").to_pylist()
        rows = [
            {
                column: (
                    row[column]
                    if column in required
                    else inject_nulls(row[column], 0.1)
                )
                for column in row
            }
            for row in rows
        ]
        if "observed_at" in required:
            for row in rows:
                timestamp = row["observed_at"]
                row["observed_at"] = timestamp.replace(
                    hour=timestamp.hour // 12 * 12, minute=0, second=0, microsecond=0
                )
            rows = list({row[key]: row for row in rows}.values())
            rows += [rng.choice([row for row in rows if None not in row.values()])] * (
                len(rows) // 2
            )
        tables[name] = rows
    return write_tables(folder, **tables)
