"""Parse a JSON Lines export of hand-edited documents into rows of the typed document store.

Ids, numbers, dates and histories are accepted in every format that the migration supports. Nothing is dropped
silently: a value that can't be parsed, or that has no column in the schema, is reported with its raw JSON. An
unparseable date is kept as text.

A document without a ``last_observed_at`` key has no watermark recording which polls it includes. Its watermark defaults
to the end of its last day, so an overlapping feed isn't double-counted; sales made later that day are attributed to the
next polled day. Its histories are sorted by day. If its sales history doesn't end with a counter reading, a closing
entry with the document's own counter is appended, as the next load would otherwise count the whole counter as sales.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_filter,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField

from shelftally.functions.cleaning import clean_number, clean_timestamp, exact_day
from shelftally.functions.export_rules import mongo_id
from shelftally.functions.json_values import (
    as_text,
    bind,
    is_empty,
    is_integer,
    is_missing,
    is_json_string,
    allow_duplicate_keys,
    parse_json_as,
    extract_raw_text,
)
from shelftally.operators.frames import latest, with_column_computed_once
from shelftally.sources.schemas import LONG, MOMENT, SCHEMAS

_JSON_OBJECT_TYPE = "map<string, variant>"
_FIELDS = [field for field in SCHEMAS["product_documents"] if field.name != "mongo_id"]
_HISTORY_FIELDS = {
    field.name: field.dataType.elementType.fields
    for field in _FIELDS
    if field.name.endswith("_history")
}
_SCALAR_FIELDS = [field for field in _FIELDS if field.name not in _HISTORY_FIELDS]
_KEY_ALIASES = {"stock_increased": "increased", "stock_decreased": "decreased"}


def parse_document_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a store row with its ``line_no`` and ``losses``. Rejected lines get a ``reason``."""
    allow_duplicate_keys(lines.sparkSession)
    document = col("document")
    documents = with_column_computed_once(
        lines, "document", parse_json_as(col("doc"), _JSON_OBJECT_TYPE)
    )
    histories = [
        _parse_history(document[name], name).alias(name) for name in _HISTORY_FIELDS
    ]
    scalars = _parse_object(
        document,
        _SCALAR_FIELDS,
        "",
        lit(None),
        also_known=("_id", "product_id", *_HISTORY_FIELDS),
    )
    parsed = with_column_computed_once(
        documents, "read", struct(scalars.alias("plain"), *histories)
    )

    use_fallback_id = is_empty(document["id"]) & ~is_empty(document["product_id"])
    primary_id, fallback_id = (
        extract_raw_text(col("doc"), key, document[key]) for key in ("id", "product_id")
    )
    reason = when(document.isNull(), "not_object").when(mongo_id() == "", "missing_id")
    parsed_lines = parsed.select(
        "line_no",
        reason.alias("reason"),
        when(reason.isNotNull(), col("doc")).alias("raw"),
        concat(*(f"read.{part}.losses" for part in ("plain", *_HISTORY_FIELDS))).alias(
            "losses"
        ),
        document["last_observed_at"].isNull().alias("is_unplaced"),
        mongo_id().alias("mongo_id"),
        when(use_fallback_id, fallback_id).otherwise(primary_id).alias("id"),
        *(
            f"read.plain.value.{field.name}"
            for field in _SCALAR_FIELDS
            if field.name != "id"
        ),
        *(col(f"read.{name}.value").alias(name) for name in _HISTORY_FIELDS),
    )
    return _with_resume_state(parsed_lines).drop("is_unplaced")


def get_latest_versions(parsed: DataFrame) -> DataFrame:
    """Deduplicate the valid rows of ``parse_document_lines`` by ``mongo_id``, keeping each document's last line."""
    cols = SCHEMAS["product_documents"].names
    return latest(
        parsed.filter(isnull("reason")).select("line_no", *cols),
        ["mongo_id"],
        ["line_no"],
    ).select(*cols)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rows of ``parse_document_lines`` that aren't JSON objects or have no ``_id``."""
    return parsed.filter(isnotnull("reason")).select("line_no", "reason", "raw")


def rejected_values(parsed: DataFrame) -> DataFrame:
    """Return one row per dropped value, with its ``field``, ``entry_pos`` in a history, ``reason`` and raw JSON."""
    return parsed.filter(isnull("reason")).select(
        "line_no", "mongo_id", inline("losses")
    )


def _with_resume_state(parsed: DataFrame) -> DataFrame:
    """Backfill the state that an incremental load needs for documents without a watermark."""
    no_watermark = col("is_unplaced")
    days = concat(
        array("date"), *(coalesce(f"{name}.date", array()) for name in _HISTORY_FIELDS)
    )
    ordered = {
        name: when(no_watermark, _sort_by_day(col(name))).otherwise(col(name))
        for name in _HISTORY_FIELDS
    }
    dated = parsed.withColumns(
        {
            "last_day": when(no_watermark, array_max(transform(days, exact_day))),
            **ordered,
        }
    )

    last_reading = try_element_at("sales_history", lit(-1))["total_sold"]
    lacks_counter = (
        last_reading.isNull() & (col("total_sold") > 0) & isnotnull("last_day")
    )
    closing_entry = struct(
        col("last_day").cast("string").alias("date"),
        "total_sold",
        expr("0L AS sold_in_date"),
    )
    backfilled_history = concat(
        coalesce("sales_history", array()), array(closing_entry)
    )
    end_of_day = concat(col("last_day").cast("string"), lit(" 23:59:59.999999")).cast(
        MOMENT
    )
    resume_cols = {
        "sales_history": when(lacks_counter, backfilled_history).otherwise(
            col("sales_history")
        ),
        "last_observed_at": coalesce("last_observed_at", end_of_day),
    }
    return dated.withColumns(resume_cols).drop("last_day")


def _sort_by_day(history: Column) -> Column:
    """Stable-sort history entries by day, with missing or invalid dates first."""

    def with_sort_key(entry: Column, index: Column) -> Column:
        return struct(
            exact_day(entry["date"]).alias("day"),
            index.alias("place"),
            entry.alias("entry"),
        )

    return sort_array(transform(history, with_sort_key))["entry"]


def _parse_history(source: Column, name: str) -> Column:
    """Parse a history, given as an array or a JSON-encoded array, into its typed ``value`` and ``losses``."""

    def parse_entry(element: Column, index: Column) -> Column:
        entry = bind(
            element.try_cast(_JSON_OBJECT_TYPE),
            lambda obj: _parse_object(obj, _HISTORY_FIELDS[name], f"{name}.", index),
        )
        return bind(
            entry,
            lambda parsed: _value_or_loss(parsed, element, name, index, "not_object"),
        )

    def combine_entries(entries: Column) -> Column:
        valid_entries = F.filter(
            entries,
            lambda entry: entry["value"].isNotNull() | (size(entry["losses"]) == 0),
        )
        return struct(
            valid_entries["value"].alias("value"),
            flatten(entries["losses"]).alias("losses"),
        )

    elements = coalesce(
        source.try_cast("array<variant>"),
        parse_json_as(as_text(source), "array<variant>"),
    )
    history = bind(transform(elements, parse_entry), combine_entries)
    return bind(
        history,
        lambda parsed: _value_or_loss(parsed, source, name, lit(None), "unreadable"),
    )


def _value_or_loss(
    parsed: Column, source: Column, field: str, entry_pos: Column, reason: str
) -> Column:
    """Return the parse result. If its value is null, record ``source`` as the only loss, unless it is missing."""
    losses = F.filter(
        array(_build_loss(lit(field), entry_pos, reason, source)),
        lambda _: ~is_missing(source),
    )
    return parsed.withField(
        "losses", when(parsed["value"].isNull(), losses).otherwise(parsed["losses"])
    )


def _parse_object(
    obj: Column,
    fields: Sequence[StructField],
    prefix: str,
    entry_pos: Column,
    also_known: Sequence[str] = (),
) -> Column:
    """Parse a JSON object into its typed ``value`` and ``losses``."""
    aliases = {
        field.name: _KEY_ALIASES[field.name]
        for field in fields
        if field.name in _KEY_ALIASES
    }
    sources = {
        field.name: coalesce(obj[field.name], obj[aliases.get(field.name, field.name)])
        for field in fields
    }
    value = struct(
        *(
            _get_field_parser(field)(sources[field.name]).alias(field.name)
            for field in fields
        )
    )
    unknown_entries = map_entries(
        map_filter(
            obj, lambda key, _: ~key.isin(*sources, *aliases.values(), *also_known)
        )
    )

    def to_no_column_loss(entry: Column) -> Column:
        return _build_loss(
            concat(lit(prefix), entry["key"]), entry_pos, "no_column", entry["value"]
        )

    def with_losses(parsed: Column) -> Column:
        parse_errors = [
            when(
                parsed[name].isNull() & ~is_missing(source),
                _build_loss(lit(prefix + name), entry_pos, "unreadable", source),
            )
            for name, source in sources.items()
        ]
        losses = concat(
            F.filter(array(*parse_errors), isnotnull),
            transform(unknown_entries, to_no_column_loss),
        )
        return struct(parsed.alias("value"), losses.alias("losses"))

    return bind(when(obj.isNotNull(), value), with_losses)


def _build_loss(field: Column, entry_pos: Column, reason: str, value: Column) -> Column:
    columns = {
        "field": field,
        "entry_pos": entry_pos.cast("int"),
        "reason": lit(reason),
        "raw": to_json(value),
    }
    return struct(*(column.alias(name) for name, column in columns.items()))


def _get_field_parser(field: StructField) -> Callable[[Column], Column]:
    if field.dataType == MOMENT:
        return lambda value: as_text(value).try_cast(MOMENT)
    return (
        _parse_number
        if field.dataType == LONG
        else _parse_day if field.name == "date" else as_text
    )


def _parse_number(value: Column) -> Column:
    """Cast integers directly, and apply the migration's cleaning rules to any other value that contains a number."""
    has_number = when(is_json_string(value), as_text(value).rlike("[0-9]")).otherwise(
        value.try_cast("double").isNotNull()
    )
    return when(is_integer(value), value.cast("bigint")).when(
        has_number, clean_number(value)
    )


def _parse_day(value: Column) -> Column:
    return coalesce(
        clean_timestamp(value).cast("date").cast("string"),
        when(is_json_string(value), as_text(value)),
    )
