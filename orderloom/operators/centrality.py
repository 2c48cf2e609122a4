"""Centrality metrics on the item co-occurrence graph, without materialising its edges.

The edge weight between two items is the number of groups containing both. All operators take one
row per ``group`` and ``item``, with the group size in ``crowd``, and scan that input several times.
A group is one order's basket, so its size is bounded by the message size.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    max_by,
    row_number,
    shiftright,
    sort_array,
    struct,
)

from orderloom.operators.overlap import join_within_groups
from orderloom.plans.lineage import checkpoint
from orderloom.plans.parallelism import computed_once, estimate_task_count
from orderloom.plans.skew import HotKeys

ITERATIONS_PER_CHECKPOINT = 5
# Maximum number of scores (16 bytes each) to broadcast to the executors.
MOST_BROADCAST_SCORES = 2_000_000


def pagerank(
    members: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the weighted PageRank ``score`` of each ``item``, starting from uniform scores.

    An item contributes the same fraction of its score per unit of edge weight. Its incoming score
    from a group is therefore the group's total contribution minus its own, so each iteration
    processes one row per membership regardless of group size.
    """
    strength = F.sum(col("crowd") - 1).alias("strength")
    items = checkpoint(
        members.groupBy("item").agg(strength, count("*").alias("groups"))
    )
    is_isolated = col("strength") == 0
    totals = items.agg(count("*"), count_if(is_isolated), F.sum("groups"))
    num_items, num_isolated, num_memberships = totals.first()
    if num_items == num_isolated:
        return items.select("item", lit(1 / max(num_items, 1)).alias("score"))

    contrib = (col("score") / col("strength")).alias("offer")
    group_contrib = F.sum("offer").over(Window.partitionBy("group")) - col("offer")
    # Isolated items are dangling nodes: they spread their score uniformly and get the base score.
    isolated_score = 1 / num_items
    scores = items.where(~is_isolated).withColumn("score", lit(1 / num_items))
    num_tasks = estimate_task_count(members.sparkSession, num_memberships)
    by_group = (
        members.where("crowd > 1")
        .repartition(num_tasks, "group")
        .sortWithinPartitions("group")
    )
    with computed_once(by_group) as connected_members:
        join_on_item = _make_item_joiner(connected_members, num_items)
        for iteration in range(1, iterations + 1):
            isolated_score = (
                1 - damping + damping * num_isolated * isolated_score
            ) / num_items
            incoming = join_on_item(scores.select("item", contrib)).withColumn(
                "received", group_contrib
            )
            score = isolated_score + damping * F.sum("received")
            scores = incoming.groupBy("item").agg(strength, score.alias("score"))
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint(scores)
    isolated_items = items.where(is_isolated).select(
        "item", lit(isolated_score).alias("score")
    )
    return scores.select("item", "score").unionByName(isolated_items)


def neighbour_counts(members: DataFrame) -> DataFrame:
    """Count the other items that share a group with each ``item``, as ``neighbours``.

    Members of an item's largest group (``home``) are counted from the group size without being
    enumerated. Its other groups contribute only members outside that group. To deduplicate them,
    each group is encoded as a sparse bitmap of 64-bit words, merged per item before the shuffle.
    """
    largest_groups, bitmaps, other_group_bitmaps = build_group_bitmaps(members)
    largest_group_bitmaps = bitmaps.selectExpr(
        "group AS home", "word", "bits AS home_bits"
    )
    extra_counts = (
        other_group_bitmaps.groupBy("item", "home", "word")
        .agg(bit_or("bits").alias("bits"))
        .join(largest_group_bitmaps, ["home", "word"], "left")
        .selectExpr("item", "bit_count(bits & ~coalesce(home_bits, 0)) AS met")
    )
    counts_with_self = extra_counts.unionByName(
        largest_groups.select("item", "met")
    ).groupBy("item")
    return counts_with_self.agg((F.sum("met") - 1).alias("neighbours"))


def build_group_bitmaps(members: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each item's largest group, all group bitmaps, and those of each item's other groups.

    Identical groups are deduplicated. Items are indexed within their largest group, so the bitmap
    words of a large group are densely packed regardless of its item ids.
    """
    baskets = members.groupBy("group").agg(
        sort_array(collect_list("item")).alias("items")
    )
    baskets = baskets.groupBy("items").agg(F.min("group").alias("group"))
    member_exprs = "group", "explode(items) AS item", "size(items) AS crowd"
    members = checkpoint(baskets.selectExpr(*member_exprs))

    largest = max_by("group", struct("crowd", "group"))
    largest_groups = members.groupBy("item").agg(
        largest.alias("home"), F.max("crowd").alias("met")
    )
    item_index = row_number().over(Window.partitionBy("home").orderBy("item"))
    largest_groups = largest_groups.withColumn("number", item_index)
    indexed = checkpoint(
        HotKeys.of(members, "item").join(members, largest_groups, "item")
    )

    word_key = struct("home", shiftright("number", 6).alias("part")).alias("word")
    bits = bit_or(expr("shiftleft(1L, number & 63)")).alias("bits")
    bitmaps = indexed.groupBy("group", word_key).agg(bits)
    bitmaps = bitmaps.withColumn("crowd", count("*").over(Window.partitionBy("group")))
    sizes = bitmaps.select("group", "crowd").distinct()
    other_groups = (
        indexed.where("group != home")
        .select("group", "item", "home")
        .join(sizes, "group")
    )
    return (
        indexed.where("group = home"),
        bitmaps,
        join_within_groups(other_groups, bitmaps),
    )


def _make_item_joiner(
    members: DataFrame, num_items: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a join against one row per item. Broadcast small catalogues to avoid a reshuffle."""
    if num_items <= MOST_BROADCAST_SCORES:
        return lambda item_df: members.join(broadcast(item_df), "item")
    hot_keys = HotKeys.of(members, "item")
    return lambda item_df: hot_keys.join(members, item_df, "item")
