"""Message sources: a Kafka topic, or any Spark source with a ``payload`` or ``value`` column.

Every source is normalized to ``schemas.MESSAGE_SCHEMA``, so jobs are source-agnostic.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftleft
from pyspark.sql.types import StructType

from orderloom.operators.stock import decode_stock_updates
from orderloom.schemas import MESSAGE_SCHEMA
from orderloom.sources.scans import scan_files

KAFKA_SCHEME = "kafka://"

# A message ID packs the Kafka partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 48
# Limits the micro-batch size so that a backlog on the broker is processed incrementally.
_BATCH_MESSAGES_PER_CORE = 500_000

# Spark's file formats, which require an explicit schema for streaming reads.
_FILE_FORMATS = ("parquet", "orc", "json", "avro", "xml", "text", "csv")


def read_messages(
    spark: SparkSession,
    source: str,
    file_format: str = "parquet",
    *,
    streaming: bool = False,
    **options: str | int,
) -> DataFrame:
    """Read messages from ``kafka://host:port/topic`` or from a path in any format.

    The message body comes from ``payload``, falling back to ``value``; in text files, each line is
    a message. Other message columns are null if the source lacks them. ``options`` are passed to
    Spark's reader.
    """
    reader = spark.readStream if streaming else spark.read
    if source.startswith(KAFKA_SCHEME):
        servers, topic = parse_kafka_url(source)
        num_cores = spark.sparkContext.defaultParallelism
        kafka_options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": num_cores * _BATCH_MESSAGES_PER_CORE,
        }
        return from_kafka_records(
            reader.load(format="kafka", **(kafka_options | options))
        )
    if file_format not in _FILE_FORMATS:
        return _as_messages(reader.load(source, file_format, **options))
    schema = _infer_schema(spark, source, file_format, options)
    df = scan_files(spark, source, schema, file_format, streaming=streaming, **options)
    return _as_messages(df)


def read_stock_updates(
    spark: SparkSession,
    source: str,
    file_format: str = "parquet",
    *,
    streaming: bool = False,
    **options: str | int,
) -> DataFrame:
    """Read a published stock feed as typed updates; see ``decode_stock_updates``."""
    messages = read_messages(spark, source, file_format, streaming=streaming, **options)
    return decode_stock_updates(messages)


def parse_kafka_url(url: str) -> tuple[str, str]:
    """Parse ``kafka://host:port[,host:port]/topic`` into its bootstrap servers and topic."""
    servers, _, topic = url.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {url!r}")
    return servers, topic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages. A null value becomes an empty payload."""
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("message_id"),
        col("timestamp").alias("publish_time"),
        col("key").cast("string").alias("ordering_key"),
        coalesce("value", lit(b"")).alias("payload"),
    )


def _infer_schema(
    spark: SparkSession, path: str, file_format: str, options: dict
) -> str | StructType:
    if file_format == "text" or (file_format == "csv" and "header" not in options):
        return "value STRING"
    try:
        return scan_files(spark, path, None, file_format, **options).schema
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # No files have arrived yet, so allow for either a payload or a value column.
        return f"{MESSAGE_SCHEMA}, value STRING"


def _as_messages(df: DataFrame) -> DataFrame:
    # Spark does not decode the strings it reads, so invalid UTF-8 reaches validation unchanged.
    body_cols = [
        col(name).cast("binary") for name in ("payload", "value") if name in df.columns
    ]
    if not body_cols:
        raise ValueError(
            f"the source needs a payload or value column, but has {df.columns}"
        )
    source_cols = {name: col(name) for name in df.columns} | {
        "payload": coalesce(*body_cols)
    }
    fields = (field_ddl.split() for field_ddl in MESSAGE_SCHEMA.split(","))
    columns = (
        source_cols.get(name, lit(None)).try_cast(dtype).alias(name)
        for name, dtype in fields
    )
    return df.select(*columns)
