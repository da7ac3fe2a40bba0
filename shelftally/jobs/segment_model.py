"""Train the price segment model once, and label products using the saved model."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.operators import segments
from shelftally.operators.daily import FEED_ORDER, usable
from shelftally.operators.frames import latest
from shelftally.sources.feeds import read_feed
from shelftally.sources.tables import TableFolder

MODEL_TABLE = "segment_model"


def learn_segments(spark: SparkSession, tables: str, model: str) -> DataFrame:
    """Fit segments on the product table, then save and return their scaling parameters, centroids and names."""
    folder = TableFolder(spark, model)
    folder.publish(
        {
            MODEL_TABLE: segments.fit_segments(
                TableFolder(spark, tables).read("products")
            )
        }
    )
    return folder.read(MODEL_TABLE)


def score_observations(spark: SparkSession, landing: str, model: str) -> DataFrame:
    """Label each product in the feed using its latest observation that has a price and a stock level."""
    observations = segments.members(
        usable(read_feed(spark, landing, "observations"), [])
    )
    latest_observations = latest(
        observations.select("product_id", *segments.FEATURES, *FEED_ORDER),
        ["product_id"],
        FEED_ORDER,
    )
    return segments.label(
        latest_observations.drop(*FEED_ORDER),
        TableFolder(spark, model).read(MODEL_TABLE),
    )
