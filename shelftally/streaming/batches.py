"""Exactly-once micro-batch writes to a table folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelftally.sources.files import discarding_saved
from shelftally.sources.tables import TableFolder


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    ``interval`` is a processing-time interval such as ``"1 minute"``. Without one, the query processes all
    available data and stops. ``max_files`` limits the number of files per micro-batch.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerConfig()


def start_micro_batch_stream(
    stream_df: DataFrame,
    tables_path: str,
    query_name: str,
    write_batch: Callable[[DataFrame, TableFolder], None],
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a query that stages each micro-batch's changes with ``write_batch`` and then commits them.

    The batch ID is committed atomically with the changes. On restart, Spark resumes from the checkpoint under
    ``tables_path`` and may replay the last batch, which is skipped if its ID has already been committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        folder = TableFolder(batch_df.sparkSession, tables_path)
        last_committed_id = folder.progress.get(query_name, -1)
        if batch_id not in (last_committed_id, last_committed_id + 1):
            raise RuntimeError(
                f"the checkpoint of {query_name} is at batch {batch_id}, but its tables are at {last_committed_id}"
            )
        if batch_id == last_committed_id:
            return
        with discarding_saved(batch_df.sparkSession):
            write_batch(batch_df, folder)
        folder.progress[query_name] = batch_id
        folder.publish()

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{tables_path}/_checkpoints/{query_name}"
    ).start()
