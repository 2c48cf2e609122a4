"""Market basket analysis of items bought together."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col

from orderloom.operators.baskets import (
    basket_members,
    build_baskets,
    customer_members,
    purchases,
)
from orderloom.operators.centrality import neighbour_counts, pagerank
from orderloom.operators.item_sets import find_frequent_itemsets
from orderloom.operators.overlap import overlapping_pairs
from orderloom.operators.similar_sets import similar_pairs
from orderloom.plans.lineage import checkpoint
from orderloom.sources.tables import read_table


def item_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Compute confidence and lift for item pairs that share at least ``min_baskets`` baskets."""
    baskets = _load_baskets(spark, data_dir)
    pair_count, count_a, count_b = (
        col(name).cast("double") for name in ("shared", "size_a", "size_b")
    )
    return overlapping_pairs(basket_members(baskets), min_shared=min_baskets).select(
        "item_a",
        "item_b",
        col("shared").alias("together"),
        col("size_a").alias("baskets_a"),
        col("size_b").alias("baskets_b"),
        (pair_count / count_a).alias("confidence"),
        (pair_count * baskets.count() / (count_a * count_b)).alias("lift"),
    )


def approx_similar_items(
    spark: SparkSession,
    data_dir: str,
    min_similarity: Fraction = Fraction(2, 5),
    min_buyers: int = 5,
) -> DataFrame:
    """Find similar item pairs by the Jaccard similarity of their buyer sets.

    The search is exact, although the use case would tolerate a few false negatives. MinHash would
    not be cheaper: one wholesaler who buys everything puts most items into the same buckets.
    """
    customer_purchases = checkpoint(
        purchases(read_table(spark, data_dir, "order_archive"))
    )
    members = checkpoint(customer_members(customer_purchases))
    pairs = similar_pairs(members, min_similarity, min_buyers)
    shared_buyers = col("shared")
    return pairs.select(
        "item_a",
        "item_b",
        shared_buyers.alias("shared_buyers"),
        (shared_buyers / (col("size_a") + col("size_b") - shared_buyers)).alias(
            "similarity"
        ),
    )


def item_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank and degree in the co-purchase graph."""
    members = basket_members(_load_baskets(spark, data_dir))
    ranked = neighbour_counts(members).join(pagerank(members), "item")
    return ranked.withColumnRenamed("item", "item_id")


def frequent_item_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 10,
    min_support: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Find all frequent itemsets of two or more items, as candidates for bundles."""
    baskets = _load_baskets(spark, data_dir)
    min_support_count = max(min_baskets, math.ceil(min_support * baskets.count()))
    return find_frequent_itemsets(basket_members(baskets), min_support_count).select(
        array_join(col("items").cast("array<string>"), ",").alias("item_ids"),
        array_size("items").alias("set_size"),
        "baskets",
    )


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(build_baskets(read_table(spark, data_dir, "order_archive")))
