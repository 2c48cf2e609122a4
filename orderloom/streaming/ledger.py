"""Message deduplication across batches, however often or late the broker redelivers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, raise_error, unix_micros

from orderloom.plans.membership import not_in_history
from orderloom.plans.parallelism import computed_once, run_concurrently
from orderloom.sinks.merge import MergeTable

_ENTRY_SCHEMA = "message_id BIGINT, instant BIGINT, batch STRING"


@dataclass(frozen=True)
class MessageLedger:
    """The IDs of the messages a job has processed, stored in a self-compacting ``MergeTable``.

    Unlike streaming ``dropDuplicates``, this deduplicates map-side before the shuffle, so a
    heavily redelivered message does not cause skew. The ledger also outlives the stream's
    checkpoint. Shuffle volume scales with the size of the batch, not of the ledger.
    """

    path: str

    def deliver(
        self,
        messages: DataFrame,
        batch_id: str,
        consumers: Sequence[Callable[[DataFrame], None]],
    ) -> None:
        """Pass messages not seen in any other batch to the consumers, then record their IDs.

        A replayed batch ignores its own entries and so delivers the same rows again.
        """
        spark = messages.sparkSession
        # Sorting enables row group pruning by time, and a local sort keeps merges shuffle-free.
        table = MergeTable(
            self.path, _ENTRY_SCHEMA, lambda df: df.sortWithinPartitions("instant")
        )
        publish_micros = unix_micros("publish_time").alias("instant")

        def deliver_and_record(df: DataFrame) -> None:
            with computed_once(df) as new_messages:
                run_concurrently(
                    spark, [partial(consumer, new_messages) for consumer in consumers]
                )
                entries = new_messages.select(
                    "message_id", publish_micros, lit(batch_id).alias("batch")
                )
                table.merge(entries, batch_id)

        # Fail on null IDs, which would otherwise all be treated as duplicates of one message.
        required_id = coalesce("message_id", raise_error("a ledger needs message ids"))
        deduplicated = messages.withColumn("message_id", required_id).dropDuplicates(
            ["message_id"]
        )
        if table.is_new(spark):
            deliver_and_record(deduplicated)
            return
        with computed_once(deduplicated) as cached:
            # Duplicates share a publish time, so only the batch's time range needs to be scanned.
            min_micros, max_micros = cached.agg(
                F.min(publish_micros), F.max(publish_micros)
            ).first()
            in_range = col("instant").between(min_micros, max_micros) | isnull(
                "instant"
            )
            history = table.read_uncombined(spark).where(
                in_range & (col("batch") != batch_id)
            )
            deliver_and_record(not_in_history(cached, history, "message_id"))
