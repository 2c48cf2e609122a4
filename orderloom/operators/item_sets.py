"""Exact frequent itemset mining over baskets.

Frequent pairs come from ``overlapping_pairs``. They are extended one item at a time, as in Apriori
(Agrawal and Srikant, 1994): a candidate is counted only if it joins two frequent itemsets that
differ in their last item. Each itemset is generated once: rarest item first, then the others by id.

MLlib's FP-growth is not used, because a single basket of thousands of frequent items crashes it.

Each iteration uses three tables:

* ``level``: the frequent itemsets of one size, each stored as a ``prefix`` and a last ``item``;
* ``pruned_projections``: per ``prefix``, the remaining items (``rest``) of the baskets containing
  it, with identical projections aggregated;
* ``projections``: the same for every prefix extended by one item, before pruning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    explode,
    posexplode,
    sort_array,
    when,
)

from orderloom.operators.overlap import overlapping_pairs
from orderloom.plans.lineage import checkpoint
from orderloom.plans.skew import HotKeys


def find_frequent_itemsets(members: DataFrame, min_support: int) -> DataFrame:
    """Return the itemsets of two or more ``items`` found in at least ``min_support`` baskets.

    The ``baskets`` column holds the support count. ``members`` has the schema of ``basket_members``
    and is scanned several times.
    """
    itemsets = level = checkpoint(_frequent_pairs(members, min_support))
    projections = _build_initial_projections(members, level)
    while not level.isEmpty():
        projections = _extend_projections(
            checkpoint(_prune_projections(projections, level))
        )
        level = checkpoint(
            _count_support(projections).where(col("baskets") >= min_support)
        )
        itemsets = itemsets.unionByName(level)
    items = sort_array(array_append("prefix", col("item")))
    return itemsets.select(items.alias("items"), "baskets")


def _frequent_pairs(members: DataFrame, min_support: int) -> DataFrame:
    a_is_rarer = col("size_a") <= col("size_b")
    a, b = col("item_a"), col("item_b")
    return overlapping_pairs(members, min_shared=min_support).select(
        array(when(a_is_rarer, a).otherwise(b)).alias("prefix"),
        when(a_is_rarer, b).otherwise(a).alias("item"),
        col("shared").alias("baskets"),
    )


def _build_initial_projections(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build the projected baskets for single-item prefixes.

    Only items in frequent pairs can appear in larger itemsets, so the others are filtered out
    first. A basket is replicated only for items that are the prefix of at least two frequent pairs.
    """
    pair_items = pairs.select(
        posexplode(array_append("prefix", col("item"))).alias("at", "item")
    )
    pair_items = pair_items.groupBy("item").agg(
        (count_if(col("at") == 0) > 1).alias("begins")
    )
    item_exprs = {"rest": col("item"), "firsts": when(col("begins"), col("item"))}
    baskets = (
        HotKeys.of(members, "item")
        .join(members.where("crowd > 2"), pair_items, "item")
        .groupBy("group")
        .agg(
            *(
                sort_array(collect_list(expr)).alias(name)
                for name, expr in item_exprs.items()
            )
        )
        .where(array_size("rest") > 2)
        .groupBy(*item_exprs)
        .agg(count("*").alias("baskets"))
    )
    exploded = baskets.withColumn("first", explode("firsts"))
    return exploded.select(array("first").alias("prefix"), "rest", "baskets")


def _prune_projections(projections: DataFrame, level: DataFrame) -> DataFrame:
    """Restrict ``rest`` to frequent extensions of its prefix, keeping rows with at least two.

    The arrays contain only frequent items. When ``min_support`` is a fraction of the basket count,
    their length is at most the mean basket size divided by that fraction, regardless of table size.
    """
    extensions = level.groupBy("prefix").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return (
        HotKeys.of(projections, "prefix")
        .join(projections, extensions.where(array_size("items") > 1), "prefix")
        .groupBy("prefix", array_intersect("items", "rest").alias("rest"))
        .agg(F.sum("baskets").alias("baskets"))
        .where(array_size("rest") > 1)
    )


def _extend_projections(pruned_projections: DataFrame) -> DataFrame:
    return pruned_projections.select(
        "*", posexplode("rest").alias("at", "item")
    ).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("rest", col("at") + 2, array_size("rest")).alias("rest"),
        "baskets",
    )


def _count_support(projections: DataFrame) -> DataFrame:
    candidates = projections.select("prefix", explode("rest").alias("item"), "baskets")
    return candidates.groupBy("prefix", "item").agg(F.sum("baskets").alias("baskets"))
