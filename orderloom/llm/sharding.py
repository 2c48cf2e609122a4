"""Size-bounded sharding with extendible hashing, using only DataFrame functions.

A bucket holds the rows that share a hash prefix. It splits on the next bit only while it exceeds
the size limit, so corpus growth does not reassign rows in other buckets. The directory has one level
per hash byte. Each level has slots only for buckets still oversized at the previous level, and all
slots that start with a bucket's prefix point to that bucket.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    least,
    left,
    lit,
    lpad,
    octet_length,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from orderloom.llm.corpus import text_or_empty
from orderloom.plans.lineage import stored
from orderloom.plans.skew import HotKeys

SHARD_BYTES = 64 * 1024 * 1024

# The high bits hash the key and the low bits hash the whole row, so that hot keys can be split.
_KEY_BITS, _ROW_BITS = 32, 24
_HASH_BITS = _KEY_BITS + _ROW_BITS
_LEVEL_BITS = 8
_ADDED_COLUMNS = ("shard", "depth", "n_bytes", "shard_bytes")


def assign_shards(
    docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Assign rows to shards of at most ``limit`` bytes of UTF-8 text each.

    Adds ``shard`` ("b" followed by the hash prefix), its ``depth`` in bits, the row's ``n_bytes``
    and ``shard_bytes``, replacing existing columns with those names. Each input row appears exactly
    once, and rows with the same ``key`` share a shard if they fit. Null is treated as a regular key.

    Duplicate rows have identical hashes and cannot be split by prefix. If they exceed the limit,
    they go to overflow shards, whose names have an extra suffix. A shard exceeds the limit only if
    it consists of a single oversized text. Null and empty texts count as zero bytes, and empty
    input produces empty output.
    """
    rows = docs.select(
        struct("*").alias("row"),
        _shard_hash(col(key), struct("*")).alias("hash"),
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
    )
    sizes = stored(rows.drop("row"), "shard-sizes")

    assigned = rows.withColumn(
        "bucket", lit(None).cast("struct<depth: int, bytes: bigint>")
    )
    has_overflow = False
    for bits, slots in _build_directory(sizes, limit):
        has_overflow = (
            has_overflow or not slots.where(col("found.bytes") > limit).isEmpty()
        )
        hot_keys = HotKeys.of(sizes.withColumn("slot", _hash_prefix(bits)), "slot")
        assigned = hot_keys.join(
            assigned.withColumn("slot", _hash_prefix(bits)),
            slots,
            "slot",
            "left",
            ["hash"],
        )
        assigned = assigned.withColumn("bucket", coalesce("bucket", "found")).drop(
            "found"
        )

    hash_bits = lpad(F.bin("hash"), _HASH_BITS, "0")
    assigned = assigned.withColumns(
        {
            "shard": concat(lit("b"), left(hash_bits, col("bucket.depth"))),
            "depth": col("bucket.depth"),
            "shard_bytes": col("bucket.bytes"),
        }
    ).select("row", *_ADDED_COLUMNS)
    if has_overflow:
        fits = col("shard_bytes") <= limit
        assigned = assigned.where(fits).unionByName(
            _split_overflow_shards(assigned.where(~fits), limit)
        )
    input_columns = [
        col("row")[name].alias(name) for name in docs.drop(*_ADDED_COLUMNS).columns
    ]
    return assigned.select(*input_columns, *_ADDED_COLUMNS)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per shard to the new directory ``path`` and read the result back."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def _shard_hash(key: Column, row: Column) -> Column:
    key_bits = shiftrightunsigned(xxhash64(key), 64 - _KEY_BITS)
    row_bits = shiftrightunsigned(xxhash64(row.cast("string")), 64 - _ROW_BITS)
    return shiftleft(key_bits, _ROW_BITS) + row_bits


def _hash_prefix(bits: int) -> Column:
    return shiftright("hash", _HASH_BITS - bits)


def _build_directory(sizes: DataFrame, limit: int) -> Iterator[tuple[int, DataFrame]]:
    """Yield the prefix length and ``slot``-to-bucket (``found``) mapping of each level with buckets."""
    for bits in range(_LEVEL_BITS, _HASH_BITS + 1, _LEVEL_BITS):
        slots = stored(_build_directory_level(sizes, bits, limit), "shard-directory")
        n_slots, n_resolved = slots.agg(count("*"), count("found")).first()
        if n_resolved:
            yield bits, slots.where("found IS NOT NULL")
        if n_resolved == n_slots:
            return
        sizes = sizes.withColumn("slot", _hash_prefix(bits))
        sizes = HotKeys.of(sizes, "slot").join(
            sizes, slots.where("found IS NULL"), "slot", "semi"
        )


def _build_directory_level(sizes: DataFrame, bits: int, limit: int) -> DataFrame:
    """Map each ``slot`` to its shallowest enclosing bucket that fits or cannot be split, if any."""
    slots = sizes.groupBy(_hash_prefix(bits).alias("slot")).agg(
        F.sum("n_bytes").alias("bytes"),
        F.min("hash").alias("first"),
        F.max("hash").alias("last"),
    )
    depths = sequence(lit(bits - _LEVEL_BITS), lit(bits))
    bucket_window = Window.partitionBy(
        "depth", expr(f"shiftright(slot, {bits} - depth)")
    )
    ancestors = slots.withColumn("depth", explode(depths)).select(
        "slot",
        "depth",
        F.sum("bytes").over(bucket_window).alias("bytes"),
        (F.min("first").over(bucket_window) == F.max("last").over(bucket_window)).alias(
            "indivisible"
        ),
    )
    is_leaf = (col("bytes") <= limit) | col("indivisible")
    shallowest = F.min(when(is_leaf, struct("depth", "bytes")))
    return ancestors.groupBy("slot").agg(shallowest.alias("found"))


def _split_overflow_shards(oversized: DataFrame, limit: int) -> DataFrame:
    """Collapse duplicate rows into counts, then explode them back out across overflow shards."""
    digest = left(sha2(to_json("row"), 256), lit(32))
    row_counts = oversized.groupBy(
        "shard", "depth", "n_bytes", digest.alias("digest")
    ).agg(first("row").alias("row"), count("*").alias("copies"))
    rows_per_shard = expr(f"greatest({limit} div greatest(n_bytes, 1), 1)")
    starts = sequence(lit(0), col("copies") - 1, rows_per_shard)
    shards = row_counts.withColumn("before", explode(starts))
    copies = least(rows_per_shard, col("copies") - col("before"))
    shards = shards.withColumns(
        {
            "shard": concat_ws("-", "shard", "digest", "before"),
            "copies": copies,
            "shard_bytes": copies * col("n_bytes"),
        }
    )
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        shards.repartition("shard")
        .withColumn("copy", copy_index)
        .select(*oversized.columns)
    )
