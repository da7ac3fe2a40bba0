"""Import listing responses that a crawler saved as one JSON file per page."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.operators.frames import broadcast_if_small
from shelftally.sources.feeds import read_response_files
from shelftally.sources.tables import Append, TableFolder

RESPONSES_TABLE = "listing_pages"


def import_responses(spark: SparkSession, files: str, landing: str) -> DataFrame:
    """Append a folder's response files to the landing table read by the load jobs, and return that table.

    Bodies aren't parsed here, so a malformed file doesn't fail the import. Previously imported files are skipped,
    but a file that has since been overwritten by a retry counts as a new response.
    """
    folder = TableFolder(spark, landing)
    folder.ensure(RESPONSES_TABLE)
    existing_ids = broadcast_if_small(
        folder.read(RESPONSES_TABLE).select("response_id")
    )
    new_responses = (
        read_response_files(spark, files)
        .join(existing_ids, "response_id", "left_anti")
        .dropDuplicates(["response_id"])
    )
    folder.publish({RESPONSES_TABLE: Append(new_responses)})
    return folder.read(RESPONSES_TABLE)
