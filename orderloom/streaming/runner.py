"""Helpers for running ``foreachBatch`` queries with a unique ID for each micro-batch."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchWriter = Callable[[DataFrame, str], None]

# Without this, a small batch that is shuffled and cached writes one file per shuffle partition.
# It is set on the streaming query's cloned session.
_COALESCE_CACHED_SHUFFLES = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def start_stream(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch(df, batch_id)`` for each micro-batch, checkpointing to ``checkpoint_dir``.

    With a ``trigger_interval`` (such as "30 seconds") the query runs until it is stopped.
    Otherwise it processes all available data and terminates.

    A batch that is replayed after a failure has the same rows and the same ID, which lets sinks
    skip it. The ID is prefixed with the checkpoint's query ID because batch numbers restart from 0
    in a new deployment, whose batches must not be mistaken for replays.
    """
    query_id: Future[str] = Future()

    def process_batch(df: DataFrame, batch_number: int) -> None:
        df.sparkSession.conf.set(_COALESCE_CACHED_SHUFFLES, "true")
        write_batch(df, f"{query_id.result()}-{batch_number:010d}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=checkpoint_dir)
    query_id.set_result(query.id)
    return query


def catch_up(stream: DataFrame, write_batch: BatchWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last checkpoint, then return."""
    start_stream(stream, write_batch, checkpoint_dir).awaitTermination()
