"""Exact search for item pairs that share a minimum number of groups (baskets or customers).

A self-join on the group is quadratic in the largest group size, so this uses a prefix-filter join
instead (Chaudhuri, Ganti and Kaushik, 2006). If an item needs t shared groups to qualify, at least
one is outside its t - 1 largest, so those can be skipped during candidate generation. The skipped
groups are checked afterwards, only for candidate pairs that can still reach the threshold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderloom.plans.lineage import checkpoint
from orderloom.plans.skew import HotKeys

# Up to this size, self-joining a group is cheaper than looking it up during verification.
MAX_SMALL_GROUP_SIZE = 32
# Larger groups are distributed across tasks in blocks of about this many members.
BLOCK_SIZE = 64

_PAIR_COLUMNS = ("item_a", "item_b", "size_a", "size_b")


def overlapping_pairs(members: DataFrame, *, min_shared: int = 1) -> DataFrame:
    """Find all item pairs that have at least ``min_shared`` groups in common.

    ``members`` has one row per ``group`` and ``item``, with the group size in ``crowd``, and is
    scanned several times.

    Returns ``item_a`` < ``item_b``, their group counts ``size_a`` and ``size_b``, and the number of
    common groups in ``shared``.
    """
    hot_keys = HotKeys.of(members, "item")
    profiles = _build_item_profiles(members, min_shared).where(
        col("size") >= min_shared
    )
    profiled = checkpoint(hot_keys.join(members, profiles, "item"))
    in_prefix = col("crowd") <= col("limit")

    pair_counts = _count_cooccurrences(profiled.where(in_prefix))
    candidates = checkpoint(
        pair_counts.where(col("shared") + col("skipped") >= min_shared)
    )
    fully_counted = candidates.where("skipped = 0").drop("skipped")
    verified = _add_skipped_groups(
        candidates.where("skipped > 0").drop("skipped"),
        profiled.where(~in_prefix),
        profiled,
        hot_keys,
    )
    return normalize_pair_order(
        fully_counted.unionByName(verified).where(col("shared") >= min_shared)
    )


def join_within_groups(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Join each probe row to all members of its ``group``. Both inputs must include ``crowd``.

    This is a salted join: members of a large group are hashed into blocks, and each probe row is
    replicated to every block. Spark's size estimates ignore that replication, so a sort-merge hint
    prevents it from choosing a broadcast join.
    """
    num_blocks = ceil(col("crowd") / BLOCK_SIZE)
    salted = members.withColumn(
        "block", pmod(xxhash64(*members.columns), num_blocks)
    ).drop("crowd")
    replicated = probes.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
    return replicated.join(salted.hint("merge"), ["group", "block"]).drop("block")


def _build_item_profiles(members: DataFrame, min_shared: int) -> DataFrame:
    """Compute each item's prefix-filter cutoff for the ``min_shared`` threshold.

    Per item: ``size`` is its group count, ``limit`` the largest group size included in the
    self-join, and ``skipped`` the number of its larger groups, which is less than ``min_shared``.

    The windows process one row per distinct group size: fewer than sqrt(2n) for n memberships.
    """
    size_counts = members.groupBy(
        "item", greatest("crowd", lit(MAX_SMALL_GROUP_SIZE)).alias("limit")
    ).count()
    item_window = Window.partitionBy("item")
    num_larger = F.sum("count").over(item_window.orderBy(desc("limit"))) - col("count")
    return (
        size_counts.withColumns(
            {"skipped": num_larger, "size": F.sum("count").over(item_window)}
        )
        .where(col("skipped") < min_shared)
        .groupBy("item", "size")
        .agg(F.min("limit").alias("limit"), F.max("skipped").alias("skipped"))
    )


def _count_cooccurrences(prefix_members: DataFrame) -> DataFrame:
    """Count, for each pair, the groups that pass the prefix filter for both items.

    ``item_a`` has the lower limit, so any other common group is one that ``item_a`` skipped.
    """
    a, b = (
        prefix_members.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("item", "size", "limit")}
        )
        for side in "ab"
    )
    a_is_first = "limit_a < limit_b OR (limit_a = limit_b AND item_a < item_b)"
    cooccurrences = join_within_groups(a, b.drop("skipped")).where(a_is_first)
    return cooccurrences.groupBy(*_PAIR_COLUMNS, "skipped").agg(
        count("*").alias("shared")
    )


def _add_skipped_groups(
    pairs: DataFrame, skipped: DataFrame, members: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    probes = hot_keys.join(
        skipped.select("group", col("item").alias("item_a")), pairs, "item_a"
    )
    large_groups = members.where(col("crowd") > MAX_SMALL_GROUP_SIZE).withColumnRenamed(
        "item", "item_b"
    )
    matches = probes.join(large_groups, ["group", "item_b"], "semi").select(
        *_PAIR_COLUMNS, lit(1).alias("shared")
    )
    return (
        pairs.unionByName(matches)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )


def normalize_pair_order(pairs: DataFrame) -> DataFrame:
    needs_swap = col("item_a") > col("item_b")
    swap_map = {
        "item_a": "item_b",
        "item_b": "item_a",
        "size_a": "size_b",
        "size_b": "size_a",
    }
    return pairs.withColumns(
        {
            name: when(needs_swap, col(other)).otherwise(col(name))
            for name, other in swap_map.items()
        }
    )
