"""A materialized aggregate that is updated incrementally from a stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.plans.lineage import new_scratch_dir
from orderloom.sinks.merge import MergeTable
from orderloom.streaming.ledger import MessageLedger
from orderloom.streaming.runner import start_stream

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class LiveTable:
    """The definition of an incrementally maintained aggregate.

    Attributes:
        schema: The schema of the state table.
        contribute: Transforms a micro-batch into rows of that schema.
        combine: Reduces those rows to one per key; see ``MergeTable``.
        present: Derives the final result from the state table.
        narrow_once: If set, messages are deduplicated by ID. This step runs first and projects
            them to ``message_id``, ``publish_time`` and the columns ``contribute`` needs.

    The result is independent of arrival order and batch boundaries, and a batch that is replayed
    after a restart is not double-counted.
    """

    schema: str
    contribute: Transform
    combine: Transform
    present: Transform = _identity
    narrow_once: Transform | None = None

    def start(
        self, stream: DataFrame, path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume updating the table at ``path``; see ``start_stream`` for triggers."""
        table = self._table(path)
        ledger = MessageLedger(f"{path}/recorded_messages")

        def write_batch(messages: DataFrame, batch_id: str) -> None:
            def merge(rows: DataFrame) -> None:
                table.merge(self.contribute(rows), batch_id)

            if self.narrow_once:
                ledger.deliver(self.narrow_once(messages), batch_id, [merge])
            else:
                merge(messages)

        return start_stream(stream, write_batch, f"{path}/_progress", trigger_interval)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.present(self._table(path).read(spark))

    def catch_up(self, stream: DataFrame, path: str | None = None) -> DataFrame:
        """Process all available data into the table at ``path``, or a new one, and read it."""
        path = path or new_scratch_dir(stream.sparkSession, "live-table")
        self.start(stream, path).awaitTermination()
        return self.read(stream.sparkSession, path)

    def _table(self, path: str) -> MergeTable:
        return MergeTable(f"{path}/table", self.schema, self.combine)
