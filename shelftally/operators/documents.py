"""Product documents: the latest state of a product, with nested daily sales, stock and price histories.

Polls are aggregated to one row per product and day before nesting, so document size depends on the
number of days rather than the polling frequency.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    md5,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField

from shelftally.functions.measures import decrease_amount, zero_if_null, increase_amount
from shelftally.functions.periods import period_label
from shelftally.operators import frames, skew
from shelftally.operators.daily import (
    DAILY_VALUES,
    FEED_ORDER,
    after,
    daily_history,
    drop_late_polls,
    usable,
)
from shelftally.operators.timelines import Timelines, split_timelines
from shelftally.sources.files import saved

_POLLED_FIELDS = (
    "name",
    "category",
    "stock_quantity",
    "total_sold",
    "price",
    "original_price",
    "promotion",
    "description",
)
_ENTRY_FIELDS = {
    "sales_history": ("date", "total_sold", "sold_in_date"),
    "stock_history": ("date", "stock_quantity", "stock_increased", "stock_decreased"),
    "price_history": ("date", "price", "original_price"),
}
_MONGO_ID_LENGTH = 24


@dataclass(frozen=True)
class PreparedPolls:
    """Polls that are ready to be applied to documents.

    ``timelines`` holds the polls to apply. ``closing`` is any subset of the valid observations that includes
    the latest one for each product.
    """

    timelines: Timelines
    closing: DataFrame


def prepare_polls(
    observations: DataFrame, order: Sequence[str] = FEED_ORDER, skip_late: bool = False
) -> PreparedPolls:
    """Prepare the valid observations for applying to documents. ``skip_late`` drops out-of-order observations.

    Streaming jobs use ``skip_late``, and every scan of a micro-batch decodes all columns. A single pass therefore
    materializes the polled products, their latest state, and the sample used to detect hot keys.
    """
    polls = usable(observations)
    if not skip_late:
        return PreparedPolls(split_timelines(polls, order), polls)
    polls_with_sample_id = skew.with_sample_id(
        polls.select("product_id", *_POLLED_FIELDS, *order)
    )
    latest_polls = saved(
        frames.latest(polls_with_sample_id, ["product_id", skew.SAMPLE_ID], order)
    )
    return PreparedPolls(
        drop_late_polls(split_timelines(polls, order, drawn=latest_polls)), latest_polls
    )


def apply_observations(
    documents: DataFrame,
    observations: DataFrame | PreparedPolls,
    order: Sequence[str] = FEED_ORDER,
    skip_late: bool = False,
) -> DataFrame:
    """Upsert the valid observations into the documents, inserting a document for each unknown product.

    Polls at or before a document's ``last_observed_at`` watermark are skipped, so the operation is idempotent.
    If the documents have a ``last_seq`` column, it is also maintained and breaks ties between equal timestamps.
    When several documents share an id, the one with the smallest ``mongo_id`` is updated. Fields that aren't
    polled are preserved, including those in history entries. ``skip_late`` drops out-of-order polls.
    ``skip_late`` and ``order`` are ignored for ``PreparedPolls``, which already have them applied.
    """
    updates = saved(compute_document_updates(documents, observations, order, skip_late))
    update_ids = updates.select("mongo_id")
    broadcast_ids = frames.broadcast_if_small(update_ids)
    if broadcast_ids is update_ids:
        # With too many ids to broadcast, all documents are shuffled anyway.
        return _apply_updates(documents, updates, "full")
    unmatched, matched = (
        documents.join(broadcast_ids, "mongo_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched.unionByName(get_updated_documents(matched, updates))


def get_updated_documents(
    matched_documents: DataFrame, updates: DataFrame
) -> DataFrame:
    """Apply the output of ``compute_document_updates`` and return only the updated or inserted documents.

    All of ``matched_documents`` is shuffled, so pass only documents that have an update.
    """
    return _apply_updates(matched_documents, updates, "right")


def compute_document_updates(
    documents: DataFrame,
    observations: DataFrame | PreparedPolls,
    order: Sequence[str] = FEED_ORDER,
    skip_late: bool = False,
) -> DataFrame:
    """Compute the per-document updates for ``apply_observations`` without reading any stored history."""
    target_documents = (
        documents.filter(col("id").isNotNull())
        .groupBy(col("id").alias("product_id"))
        .agg(
            F.min(struct("mongo_id", *_get_watermark_columns(documents))).alias("owner")
        )
        .select("product_id", "owner.*")
    )
    polls = (
        observations
        if isinstance(observations, PreparedPolls)
        else prepare_polls(observations, order, skip_late)
    )
    new_polls = after(polls.timelines, target_documents.drop("mongo_id"))
    # Aggregate the text columns separately, with a map-side combine, to avoid shuffling them with every poll.
    latest_polls = frames.latest(
        polls.closing.select("product_id", *_POLLED_FIELDS, *new_polls.order),
        ["product_id"],
        new_polls.order,
    )
    return _build_updates(daily_history(new_polls), latest_polls, target_documents)


def _get_watermark_columns(documents: DataFrame) -> list[str]:
    return [
        column
        for column in ("last_observed_at", "last_seq")
        if column in documents.columns
    ]


def _apply_updates(documents: DataFrame, updates: DataFrame, how: str) -> DataFrame:
    # Join on the unique mongo_id to avoid skew from null or heavily duplicated ids.
    joined = documents.join(updates, "mongo_id", how)

    update = col("_update")
    polled_columns = ("id", *_POLLED_FIELDS, "date", *_get_watermark_columns(documents))
    new_values = {column: update["fields"][column] for column in polled_columns}
    new_values |= {
        name: _extend_history(documents.schema[name], update) for name in _ENTRY_FIELDS
    }
    has_update = update.isNotNull()
    updated = joined.withColumns(
        {
            name: when(has_update, value).otherwise(col(name))
            for name, value in new_values.items()
        }
    )
    return updated.drop("_update")


def _build_updates(
    daily_rows: DataFrame, latest_polls: DataFrame, target_documents: DataFrame
) -> DataFrame:
    """Build one row per document to upsert, with its new ``fields``, newly polled ``days`` and an ``is_new`` flag."""
    entry = struct(
        period_label("date", "day").alias("date"),
        *DAILY_VALUES,
        "opening_total_sold",
        "opening_stock_quantity",
    )
    days_by_product = daily_rows.groupBy("product_id").agg(
        sort_array(collect_list(entry)).alias("days")
    )
    fields = struct(
        col("product_id").alias("id"),
        *_POLLED_FIELDS,
        period_label("observed_at", "day").alias("date"),
        col("observed_at").alias("last_observed_at"),
        (
            col("seq") if "seq" in latest_polls.columns else lit(None).cast("bigint")
        ).alias("last_seq"),
    )
    return (
        days_by_product.join(latest_polls, "product_id")
        .join(target_documents.select("product_id", "mongo_id"), "product_id", "left")
        .select(
            coalesce(
                "mongo_id", substring(md5("product_id"), 1, _MONGO_ID_LENGTH)
            ).alias("mongo_id"),
            struct(
                fields.alias("fields"), "days", isnull("mongo_id").alias("is_new")
            ).alias("_update"),
        )
    )


def _extend_history(history_field: StructField, update: Column) -> Column:
    """Append the new days to a stored history, merging the first into the last stored entry if their dates match."""
    stored_entries = coalesce(history_field.name, array())
    last_entry = try_element_at(stored_entries, lit(-1))
    first_day = update["days"][0]
    is_same_day = last_entry["date"].eqNullSafe(first_day["date"])
    carryover = _compute_carryover(
        history_field.name, last_entry, first_day, is_same_day, update["is_new"]
    )

    def build_entry(day: Column, index: Column) -> Column:
        is_first = index == 0

        def get_field_value(name: str) -> Column:
            if name not in _ENTRY_FIELDS[history_field.name]:
                return when(is_first & is_same_day, last_entry[name])
            return (
                day[name] + zero_if_null(when(is_first, carryover[name]))
                if name in carryover
                else day[name]
            )

        return struct(
            *(
                get_field_value(name).alias(name)
                for name in history_field.dataType.elementType.names
            )
        )

    unchanged_entries = F.slice(
        stored_entries, 1, size(stored_entries) - is_same_day.cast("int")
    )
    return concat(unchanged_entries, transform(update["days"], build_entry))


def _compute_carryover(
    history_name: str,
    last_entry: Column,
    first_day: Column,
    is_same_day: Column,
    is_new: Column,
) -> Mapping[str, Column]:
    """Compute the amounts to add to the first new day: the merged entry's movements and the delta from the stored value."""
    if history_name == "sales_history":
        sales_delta = when(is_new, 0).otherwise(
            increase_amount(
                zero_if_null(last_entry["total_sold"]), first_day["opening_total_sold"]
            )
        )
        return {
            "sold_in_date": zero_if_null(when(is_same_day, last_entry["sold_in_date"]))
            + sales_delta
        }
    if history_name == "stock_history":
        previous_stock = zero_if_null(last_entry["stock_quantity"])
        opening_stock = first_day["opening_stock_quantity"]
        return {
            "stock_increased": when(
                is_same_day,
                zero_if_null(last_entry["stock_increased"])
                + increase_amount(previous_stock, opening_stock),
            ),
            "stock_decreased": when(
                is_same_day,
                zero_if_null(last_entry["stock_decreased"])
                + decrease_amount(previous_stock, opening_stock),
            ),
        }
    return {}
