"""Bloom filtering of a large table by the keys of a smaller one, ahead of any shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# The filter uses one 64-bit word for every few keys, capped to limit its broadcast size.
MAX_FILTER_WORDS = 2_000_000
_KEYS_PER_WORD = 2
_BITS_PER_KEY = 5


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows of ``df`` whose ``key`` is in ``keys_df``, plus a few false positives.

    A Bloom filter of the keys is broadcast to the tasks that scan ``df``. The false positive rate
    is under 7% for up to 20 million keys and rises beyond that, but there are no false negatives.
    ``keys_df`` is read twice.
    """
    num_words = min(1 + keys_df.count() // _KEYS_PER_WORD, MAX_FILTER_WORDS)
    word_index = pmod(xxhash64(key), lit(num_words)).alias("_word")
    bits = (
        expr(f"shiftleft(1L, hash({seed}, {key}) & 63)")
        for seed in range(_BITS_PER_KEY)
    )
    mask = reduce(Column.bitwiseOR, bits)

    bloom_filter = keys_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    probed = df.select("*", word_index).join(broadcast(bloom_filter), "_word")
    return probed.where(col("_bits").bitwiseAND(mask) == mask).drop("_word", "_bits")


def not_in_history(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Anti-join ``batch`` against ``history`` on ``key``, without shuffling the full history."""
    return batch.join(
        apply_bloom_filter(history.select(key), batch, key).hint("merge"), key, "anti"
    )
