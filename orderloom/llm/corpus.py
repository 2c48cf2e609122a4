"""Shared helpers for corpus operators: text access, row keys and row selection."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from orderloom.plans.parallelism import get_shuffle_parallelism
from orderloom.sources.tables import table_path

# Per-row overhead in a task on top of the text, so that empty texts count towards group size.
ROW_OVERHEAD_BYTES = 64


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids. Sorts by id, nulls last."""
    key = struct(isnull("doc_id"), document_id(), xxhash64(text_or_empty()))
    # Make the fields nullable to match stored keys, so joins need no cast or extra shuffle.
    return key.cast("struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>")


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``keys``.

    Duplicate rows are dropped map-side before a single shuffle, which the join reuses.
    """
    keyed = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    return (
        keyed.dropDuplicates(["row_key"]).join(keys, "row_key", "semi").select("row.*")
    )


class CorpusSize(NamedTuple):
    """Total corpus size in bytes, and the most bytes added by duplicates of any single row."""

    total: int
    repeats: int

    def has_hot_row(self, num_groups: int) -> bool:
        """Check if one row's duplicates, which hashing cannot split, exceed the mean group size."""
        return self.repeats * num_groups > self.total


def measure_corpus(docs: DataFrame) -> CorpusSize:
    row_bytes = octet_length(text_or_empty()) + ROW_OVERHEAD_BYTES
    bytes_by_key = docs.groupBy(xxhash64(row_key())).agg(
        F.sum(row_bytes).alias("total"),
        (F.sum(row_bytes) - F.max(row_bytes)).alias("repeats"),
    )
    total_bytes, max_duplicate_bytes = bytes_by_key.agg(
        F.sum("total"), F.max("repeats")
    ).first()
    return CorpusSize(total_bytes or 0, max_duplicate_bytes or 0)


def count_row_copies(docs: DataFrame) -> DataFrame:
    """Count the rows for each distinct ``doc_id`` and ``text`` as ``copies``."""
    grouped = docs.groupBy(document_id(), text_or_empty().alias("text"))
    return grouped.agg(count("*").alias("copies"))


def explode_copies(row_counts: DataFrame, *, hot: bool) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index.

    Set ``hot`` if the counts may be skewed. A row's n copies are then shuffled as sqrt(n) slices
    first, so that no single task has to generate them all.
    """
    first, last = lit(0), col("copies") - 1
    if hot:
        step = ceil(sqrt("copies"))
        slices = row_counts.withColumn("copy", explode(sequence(first, last, step)))
        row_counts = slices.repartition(
            get_shuffle_parallelism(row_counts.sparkSession)
        )
        first = col("copy")
        last = least(col("copy") + step - 1, last)
    return row_counts.withColumn("copy", explode(sequence(first, last))).drop("copies")


def compute_num_partitions(total_size: float, partition_size: float) -> int:
    return max(1, math.ceil(total_size / partition_size))


def assign_hash_group(num_groups: int, seed: int | Column = 0) -> Column:
    """Hash each row to one of ``num_groups`` groups, deterministically across task retries."""
    return pmod(xxhash64(lit(seed), row_key()), lit(num_groups)).cast("int")
