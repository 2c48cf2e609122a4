"""File scans, shared by all file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Limits the micro-batch size so that any backlog is processed in batches the cluster can cache.
BATCH_BYTES_SETTING = "spark.orderloom.batchBytes"
DEFAULT_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def scan_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None,
    file_format: str = "parquet",
    *,
    streaming: bool = False,
    **options: str | int,
) -> DataFrame:
    """Read a single file, or a directory recursively. ``options`` are passed to Spark's reader."""
    options = {"recursiveFileLookup": "true", **options}
    if not streaming:
        return spark.read.load(path, file_format, schema, **options)
    if "maxFilesPerTrigger" not in options:
        default_bytes = (
            spark.sparkContext.defaultParallelism * DEFAULT_BATCH_BYTES_PER_CORE
        )
        options.setdefault(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)),
        )
    return spark.readStream.load(path, file_format, schema, **options)
