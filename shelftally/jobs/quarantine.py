"""Quarantine tables for records skipped or rejected during a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelftally.operators.listings import (
    VARIANT_KEY,
    accepted,
    rejected_variants,
    skipped_pages,
)
from shelftally.operators.upserts import with_snapshot_date, replace_rows
from shelftally.sources.tables import (
    Change,
    ReplacePartitions,
    TableFolder,
    collect_distinct_dates,
)


def build_quarantine_changes(
    folder: TableFolder, responses: DataFrame
) -> dict[str, Change]:
    """Build changes that upsert the skipped pages and rejected variants of validated responses, partitioned by day.

    Both tables are keyed, so reloading a response doesn't create duplicates.
    """

    def build_upsert(
        name: str, new_rows: DataFrame, key: Sequence[str]
    ) -> ReplacePartitions:
        rows = with_snapshot_date(new_rows)
        if folder.has(name):
            rows = replace_rows(
                folder.read(name, collect_distinct_dates(rows)), rows, key
            )
        return ReplacePartitions(rows)

    return {
        "skipped_pages": lambda: build_upsert(
            "skipped_pages", skipped_pages(responses), ["response_id"]
        ),
        "rejected_variants": lambda: build_upsert(
            "rejected_variants", rejected_variants(accepted(responses)), VARIANT_KEY
        ),
    }
