"""Jobs that monitor the source tables without modifying them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelftally.operators import histories, price_profiles, quality
from shelftally.operators.filters import ALL_TIME, DateRange
from shelftally.operators.frames import combine_single_rows, union_by_name
from shelftally.session import create_count_pushdown_session
from shelftally.sources.tables import TableFolder

LAST_CHECK_TABLE = "last_check"

# Tables required by the reports, mapped to their row count column in the health check.
REPORT_TABLES = {
    "products": "product_rows",
    "stock_history": "stock_history_rows",
    "price_history": "price_history_rows",
}


def check_health(
    spark: SparkSession, tables: str, output: str, dates: DateRange = ALL_TIME
) -> DataFrame:
    """Publish table row counts and a profile and sample of the price history within ``dates``. Returns a summary row.

    A missing table raises ``MissingTableError``; an unreadable table raises a Spark error that names the file.
    """
    source = TableFolder(create_count_pushdown_session(spark), tables)
    output_folder = TableFolder(spark, output)
    table_dfs = {name: source.read(name) for name in REPORT_TABLES}
    output_folder.publish(
        {
            "table_counts": quality.table_counts(table_dfs),
            "price_profile": quality.price_history_profile(
                table_dfs["price_history"], dates
            ),
            "price_sample": histories.price_history_sample(
                table_dfs["price_history"], table_dfs["products"], dates
            ),
        }
    )
    row_count_columns = [
        when(col("table_name") == name, col("row_count")).alias(column)
        for name, column in REPORT_TABLES.items()
    ]
    return combine_single_rows(
        output_folder.read("table_counts").select(*row_count_columns),
        output_folder.read("price_profile"),
    )


def check_for_change(spark: SparkSession, tables: str, state: str) -> DataFrame:
    """Return one row indicating whether products or stock movements changed since the last check saved in ``state``."""
    state_folder = TableFolder(spark, state)
    state_folder.publish(
        {LAST_CHECK_TABLE: build_next_check(TableFolder(spark, tables), state_folder)}
    )
    return state_folder.read(LAST_CHECK_TABLE)


def build_next_check(source: TableFolder, state_folder: TableFolder) -> DataFrame:
    """Build the result row of ``check_for_change`` without saving it."""
    previous_check = (
        state_folder.read(LAST_CHECK_TABLE).first()
        if state_folder.has(LAST_CHECK_TABLE)
        else None
    )
    return quality.fingerprint(
        source.read("products"), source.read("stock_history")
    ).select(
        lit(previous_check.check_no + 1 if previous_check else 1).alias("check_no"),
        "*",
        (
            col("fingerprint") != (previous_check.fingerprint if previous_check else "")
        ).alias("changed"),
    )


def summarize_prices(
    spark: SparkSession, tables: str, output: str, dates: DateRange = ALL_TIME
) -> DataFrame:
    """Refresh the stored daily price history summaries within ``dates`` and return the monthly profile.

    ``price_profiles.build_monthly_profile`` can profile any other range using only the ``price_summaries`` table.
    """
    output_folder = TableFolder(spark, output)
    summaries = price_profiles.summarize_daily_prices(
        TableFolder(spark, tables).read_within("price_history", dates)
    )
    if output_folder.has("price_summaries"):
        summaries = union_by_name(
            summaries, output_folder.read("price_summaries").filter(~dates.holds())
        )
    output_folder.publish({"price_summaries": summaries})
    return price_profiles.build_monthly_profile(output_folder.read("price_summaries"))
