"""Hot key detection and salted joins for skewed data."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderloom.plans.parallelism import estimate_size_bytes, get_shuffle_parallelism

# A key with fewer rows than this is never split.
HOT_KEY_ROWS_SETTING = "spark.orderloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Hot keys are split into shards, sized so that this many fill an average shuffle partition.
_SHARDS_PER_PARTITION = 4
# Expected number of sampled rows for the smallest hot key; determines the sampling fraction.
_HOT_KEY_SAMPLE_HITS = 100
# Spark's default broadcast join threshold, and the equivalent number of narrow rows.
_BROADCAST_BYTES = 10 * 1024 * 1024
_BROADCAST_ROWS = _BROADCAST_BYTES // 32


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that exceed one shard, grouped by the number of shards they need.

    The hashes only determine how rows are routed through the plan. Every row is still processed, so
    a wrong estimate or a hash collision can affect performance but not correctness.
    """

    by_shards: Mapping[int, Sequence[int]]
    table_rows: float

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "HotKeys":
        """Detect hot keys by sampling the key columns in a single pass.

        The number of hot keys is bounded by the total shard count, regardless of table size.
        """
        spark = df.sparkSession
        min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / min_rows)
        total_shards = _SHARDS_PER_PARTITION * get_shuffle_parallelism(spark)
        # The rollup adds the total row count under a null hash.
        row_counts = dict(
            df.select(xxhash64(*keys).alias("hash"))
            .sample(fraction, seed=1)
            .rollup("hash")
            .agg((F.count("*") / fraction).alias("size"))
            .orderBy(desc("size"))
            .take(total_shards + 1)
        )
        table_rows = row_counts.pop(None, 0)
        rows_per_shard = table_rows / total_shards
        by_shards = defaultdict(list)
        for key_hash, row_count in row_counts.items():
            if row_count > max(rows_per_shard, min_rows):
                by_shards[2 ** math.ceil(math.log2(row_count / rows_per_shard))].append(
                    key_hash
                )
        return cls(dict(by_shards), table_rows)

    def __bool__(self) -> bool:
        return bool(self.by_shards)

    def holds(self, *keys: str) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        return _matches_key_hashes(keys, chain.from_iterable(self.by_shards.values()))

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        salt_by: Sequence[str | Column] = (),
    ) -> DataFrame:
        """Join ``facts`` to ``lookup`` (inner, left, semi or anti), salting the hot keys.

        Only lookup rows with hot keys are replicated per salt value. Spark decides whether the
        lookup is small enough to broadcast. The salt is a hash of ``salt_by``, which defaults to
        the whole row.
        """
        keys = [on] if isinstance(on, str) else list(on)
        if how == "inner" and self._is_underestimated(facts):
            lookup = lookup.hint("merge")
        if not self:
            return facts.join(lookup, keys, how)
        # Hashes depend on the data type, so cast the keys for both sides to agree on which are hot.
        cast_keys = [col(key).try_cast(dict(facts.dtypes)[key]) for key in keys]
        shard_counts = (
            when(_matches_key_hashes(cast_keys, hashes), count)
            for count, hashes in self.by_shards.items()
        )
        num_shards = coalesce(*shard_counts, lit(1)).cast("bigint")
        # The salt is deterministic per row, so a retried task assigns the same values.
        salted = facts.withColumn(
            "_salt", pmod(xxhash64(*salt_by or facts.columns), num_shards)
        )
        replicated = lookup.withColumn(
            "_salt", explode(sequence(lit(0), num_shards - 1))
        )
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")

    def _is_underestimated(self, facts: DataFrame) -> bool:
        """Return whether Spark might broadcast ``facts`` because it underestimates their size.

        Spark's size estimates ignore the rows added by exploding an array.
        """
        return (
            self.table_rows > _BROADCAST_ROWS
            and estimate_size_bytes(facts) <= _BROADCAST_BYTES
        )


def _matches_key_hashes(keys: Sequence[str | Column], hashes: Iterable[int]) -> Column:
    return xxhash64(*keys).isin(*hashes)
