"""Message sinks that publish a ``payload`` column without message attributes."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)

from orderloom.files import Location
from orderloom.sinks import Sink
from orderloom.sinks.batches import CREATION_BATCH, BatchFolder
from orderloom.sinks.tables import empty_dataframe
from orderloom.sources.messages import KAFKA_SCHEME, read_messages, parse_kafka_url

_BYTE_ORDER_MARK = "\ufeff"
# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROWS_PER_TASK = 2**33


def open_topic(target: str, file_format: str = "text", **options: str) -> Sink:
    """Return a topic sink for ``target``, either ``kafka://host:port/topic`` or a directory.

    ``options`` are passed to Spark's writer.
    """
    if target.startswith(KAFKA_SCHEME):
        return KafkaTopic(target, options)
    if file_format == "text":
        return LineTopic(target, options)
    return FileTopic(target, options, file_format)


@dataclass(frozen=True)
class FileTopic:
    """A file-backed topic that stores messages in a ``value`` column.

    Each batch is written atomically and exactly once.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"

    def create(self, spark: SparkSession) -> None:
        if not Location(spark, self.path).exists():
            self.append(empty_dataframe(spark, "payload STRING"), CREATION_BATCH)

    def append(self, df: DataFrame, batch_id: str) -> None:
        topic_dir = BatchFolder(
            Location(df.sparkSession, self.path), self.file_format, self.options
        )
        topic_dir.append(df.select(self._value().alias("value")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_messages(spark, self.path, self.file_format, **self.options)

    def _value(self) -> Column:
        return col("payload").cast("string")


@dataclass(frozen=True)
class LineTopic(FileTopic):
    """A topic backed by text files with one message per line.

    Line breaks in a payload are replaced with spaces, which are equivalent between JSON tokens.
    All other bytes round-trip unchanged.
    """

    file_format: str = "text"

    def _value(self) -> Column:
        line = super()._value()
        for line_break in "\r\n":
            line = replace(line, lit(line_break), lit(" "))
        # Readers strip a byte order mark (BOM) at the start of a file. If the first message starts
        # with one, prepend an extra BOM so that the payload is preserved.
        is_first_row = monotonically_increasing_id() % _ROWS_PER_TASK == 0
        with_bom = concat(lit(_BYTE_ORDER_MARK), line)
        return when(
            is_first_row & line.startswith(_BYTE_ORDER_MARK), with_bom
        ).otherwise(line)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic sink. Requires Spark's Kafka connector on the classpath.

    Delivery is at least once: Spark's Kafka writer is not transactional, so a batch that is
    replayed after a failure is published again.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> None:
        """Do nothing; topics are created on the broker."""

    def append(self, df: DataFrame, batch_id: str) -> None:
        servers, topic = parse_kafka_url(self.url)
        records = df.select(col("payload").cast("binary").alias("value"))
        options = {"kafka.bootstrap.servers": servers, "topic": topic, **self.options}
        records.write.save(format="kafka", mode="append", **options)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_messages(spark, self.url, **self.options)
