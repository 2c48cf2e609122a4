"""Exact set-similarity join of items by their groups, using prefix filtering (Xiao et al., 2008).

Every item's groups are sorted in the same global order, smallest first. Two similar items must then
share a group in their prefixes, so the large groups in the suffixes never need a self-join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, least, lit

from orderloom.functions.numbers import ceil_fraction
from orderloom.operators.ordered import with_running_totals
from orderloom.operators.overlap import (
    MAX_SMALL_GROUP_SIZE,
    normalize_pair_order,
    join_within_groups,
)
from orderloom.plans.lineage import checkpoint
from orderloom.plans.skew import HotKeys

_PAIR_COLUMNS = ("item_a", "item_b", "size_a", "size_b")


def similar_pairs(
    members: DataFrame, min_similarity: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all item pairs with a Jaccard index of at least ``min_similarity`` (must be positive).

    Only items in at least ``min_size`` groups are considered. The input and output schemas match
    those of ``overlapping_pairs``.
    """
    hot_keys = HotKeys.of(members, "item")
    candidates = checkpoint(
        candidate_pairs(members, min_similarity, min_size, hot_keys)
    )
    fully_counted = candidates.where("skipped = 0").drop("skipped")

    members_a, members_b = (
        members.selectExpr("group", f"item AS item_{side}") for side in "ab"
    )
    probes = hot_keys.join(members_a, candidates.where("skipped > 0"), "item_a")
    shared_groups = probes.join(members_b, ["group", "item_b"], "semi")
    recounted = shared_groups.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("shared"))
    min_overlap = _min_overlap(col("size_a"), col("size_b"), min_similarity)
    return normalize_pair_order(
        fully_counted.unionByName(recounted).where(col("shared") >= min_overlap)
    )


def candidate_pairs(
    members: DataFrame, min_similarity: Fraction, min_size: int, hot_keys: HotKeys
) -> DataFrame:
    """Return the item pairs whose prefixes overlap and that could reach ``min_similarity``.

    ``shared`` counts the groups common to both prefixes, and ``skipped`` is an upper bound on the
    remaining overlap. ``item_a`` is never larger than ``item_b``, so it can use a shorter prefix.
    """
    size = col("size")
    item_stats = members.groupBy("item").agg(
        count("*").alias("size"),
        count_if(col("crowd") <= MAX_SMALL_GROUP_SIZE).alias("small"),
    )
    ranked = hot_keys.join(
        members, item_stats.where(size >= min_size), "item"
    ).withColumn("one", lit(1))
    ranked = checkpoint(
        with_running_totals(
            ranked, ["item"], ["crowd", "group"], {"place": "one"}, hot_keys
        )
    )

    def select_prefixes(side: str, min_overlap: Column) -> DataFrame:
        skipped = least(min_overlap - 1, size - col("small"))
        columns = {"item": col("item"), "size": size, "skipped": skipped}
        aliased = (column.alias(f"{name}_{side}") for name, column in columns.items())
        return ranked.where(col("place") <= size - skipped).select("group", *aliased)

    prefixes_a = select_prefixes("a", _min_overlap(size, size, min_similarity))
    prefixes_b = select_prefixes("b", ceil_fraction(size, min_similarity))
    group_sizes = prefixes_a.groupBy("group").agg(count("*").alias("crowd"))
    hot_groups = HotKeys.of(prefixes_b, "group")
    sides = (
        hot_groups.join(side, group_sizes, "group") for side in (prefixes_b, prefixes_a)
    )
    prefix_matches = join_within_groups(*sides)

    size_a, size_b = col("size_a"), col("size_b")
    return (
        prefix_matches.where("size_a < size_b OR (size_a = size_b AND item_a < item_b)")
        .where(size_a >= ceil_fraction(size_b, min_similarity))
        .groupBy(*_PAIR_COLUMNS, greatest("skipped_a", "skipped_b").alias("skipped"))
        .agg(count("*").alias("shared"))
        .where(
            col("shared") + col("skipped")
            >= _min_overlap(size_a, size_b, min_similarity)
        )
    )


def _min_overlap(size_a: Column, size_b: Column, similarity: Fraction) -> Column:
    return ceil_fraction(size_a + size_b, similarity / (1 + similarity))
