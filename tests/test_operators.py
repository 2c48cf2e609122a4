"""Tests comparing skew-aware operators with brute-force results on data with hot keys."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import ceil
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct

from orderloom.operators import centrality, components, similar_sets, similar_text
from orderloom.operators.centrality import neighbour_counts
from orderloom.operators.components import connected_components
from orderloom.operators.item_sets import find_frequent_itemsets
from orderloom.operators.ordered import with_adjacent_rows, with_running_totals
from orderloom.operators.overlap import overlapping_pairs
from orderloom.operators.quantiles import with_currency_quantiles
from orderloom.operators.similar_sets import similar_pairs
from orderloom.operators.similar_text import similar_text_pairs
from orderloom.plans.skew import HotKeys
from tests import brute_force
from tests.brute_force import edit_distance, connected_groups
from tests.support import to_multiset, settings


def table(spark, column_names: str, rows):
    return spark.createDataFrame(pa.table(list(zip(*rows)), column_names.split()))


def make_members_df(spark, groups):
    rows = [
        (group_id, item, len(group))
        for group_id, group in enumerate(groups)
        for item in group
    ]
    return table(spark, "group item crowd", rows)


@pytest.fixture
def skewed(strained):
    rng = random.Random(1)
    keys = [0] * 300 + [1] * 100 + [rng.randrange(2, 150) for _ in range(500)]
    rng.shuffle(keys)
    rows = [
        (key, i, rng.randrange(-5, 9), rng.choice(["a", None]))
        for i, key in enumerate(keys)
    ]
    return table(strained, "key at amount note", rows)


def test_detects_hot_keys(skewed):
    hot_keys = HotKeys.of(skewed, "key")
    assert set(to_multiset(skewed.where(hot_keys.holds("key")).select("key"))) == {
        (0,),
        (1,),
    }
    assert 1 < min(hot_keys.by_shards) < max(hot_keys.by_shards)
    assert not HotKeys.of(skewed, "at")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(strained, skewed, how):
    lookup_df = table(
        strained, "key label", [(0, "a"), (0, "b"), (5, "c"), (999, "d"), (None, "e")]
    )
    salted_df = HotKeys.of(skewed, "key").join(skewed, lookup_df, "key", how)
    assert to_multiset(salted_df) == to_multiset(skewed.join(lookup_df, "key", how))


def test_salted_join_supports_mixed_int_and_bigint_keys(strained, skewed):
    lookup_df = strained.range(150).select(col("id").cast("int").alias("key"))
    assert to_multiset(
        HotKeys.of(skewed, "key").join(skewed, lookup_df, "key")
    ) == to_multiset(skewed)


def test_skew_aware_windows_match_native_windows(skewed):
    hot_keys = HotKeys.of(skewed, "key")
    window = Window.partitionBy("key").orderBy("at")
    note = struct("note")
    window_functions = (row_number(), lag(note), lead(note))
    expected_df = skewed.select(
        "*", *(function.over(window) for function in window_functions)
    )
    assert to_multiset(
        with_adjacent_rows(skewed, ["key"], ["at"], ["note"], hot_keys)
    ) == to_multiset(expected_df)

    totals_df = with_running_totals(
        skewed, ["key"], ["at"], {"total": "amount"}, hot_keys
    )
    assert to_multiset(totals_df) == to_multiset(
        skewed.withColumn("total", F.sum("amount").over(window))
    )


@pytest.mark.parametrize("band_bits", [0, 4, 62])
def test_quantiles_are_exact(spark, band_bits):
    rng = random.Random(2)
    values = {
        "USD": [7] * 200 + [rng.randrange(-900, 900) for _ in range(401)],
        "EUR": [-3],
    }
    df = table(
        spark,
        "currency value",
        [(currency, v) for currency in values for v in values[currency]],
    )
    probabilities = {
        "low": Fraction(1, 100),
        "middle": Fraction(1, 2),
        "top": Fraction(1),
    }
    actual_df = with_currency_quantiles(df, "value", probabilities, band_bits).drop(
        "value"
    )
    expected = {}
    for currency, amounts in values.items():
        quantiles = (
            sorted(amounts)[ceil(p * len(amounts)) - 1] for p in probabilities.values()
        )
        expected[currency, len(amounts), *quantiles] = len(amounts)
    assert to_multiset(actual_df) == expected


def make_overlap_cases() -> tuple[list[set], list[tuple]]:
    """Return groups of skewed sizes, and all co-occurring item pairs with item and pair counts."""
    rng = random.Random(3)
    sizes = [150, 150, 140, 70, 40, 33, 32] + [rng.randrange(1, 6) for _ in range(90)]
    groups = [{0, *rng.sample(range(160), size)} for size in sizes]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    return groups, [
        (a, b, item_counts[a], item_counts[b], overlap)
        for (a, b), overlap in pair_counts.items()
    ]


@pytest.mark.parametrize("min_shared", [1, 3])
def test_overlapping_pairs_match_brute_force(strained, min_shared):
    groups, pairs = make_overlap_cases()
    actual_df = overlapping_pairs(
        make_members_df(strained, groups), min_shared=min_shared
    )
    assert (
        to_multiset(actual_df)
        == Counter(pair for pair in pairs if pair[-1] >= min_shared)
        != {}
    )


@pytest.mark.parametrize(
    "min_similarity, min_size", [(Fraction(2, 5), 5), (Fraction(3, 4), 1)]
)
def test_similar_pairs_match_brute_force(strained, min_similarity, min_size):
    groups, pairs = make_overlap_cases()
    expected = Counter(
        (a, b, size_a, size_b, overlap)
        for a, b, size_a, size_b, overlap in pairs
        if Fraction(overlap, size_a + size_b - overlap) >= min_similarity
        and min(size_a, size_b) >= min_size
    )
    actual_df = similar_pairs(
        make_members_df(strained, groups), min_similarity, min_size
    )
    assert to_multiset(actual_df) == expected != {}


def test_equal_sized_large_groups_generate_no_candidate_pairs(spark):
    # Five customers buy all 2,000 items, and each item has six buyers who buy nothing else.
    buyers_df = spark.range(2_000).selectExpr(
        "id AS item", "explode(sequence(0, 10)) AS n"
    )
    members_df = buyers_df.selectExpr(
        "if(n < 5, -1 - n, 11 * item + n) AS group",
        "item",
        "if(n < 5, 2000, 1) AS crowd",
    )
    candidates_df = similar_sets.candidate_pairs(
        members_df, Fraction(2, 5), 5, HotKeys({}, 0)
    )
    assert candidates_df.isEmpty()


def test_overlapping_pairs_avoids_self_join_of_large_groups(spark):
    # Enumerating the item pairs in these two groups would produce ten billion rows.
    large_groups_df = spark.range(200_000).selectExpr(
        "id % 2 - 2 AS group", "id DIV 2 AS item", "100000 AS crowd"
    )
    small_groups_df = spark.range(100_000).selectExpr(
        "id DIV 2 AS group", "id AS item", "2 AS crowd"
    )
    actual_df = overlapping_pairs(large_groups_df.union(small_groups_df), min_shared=3)
    assert to_multiset(actual_df.select(col("item_b") - col("item_a"), "shared")) == {
        (1, 3): 50_000
    }


def test_frequent_itemsets_match_brute_force(strained):
    rng = random.Random(7)
    groups = [set(rng.sample(range(-3, 14), rng.randrange(1, 9))) for _ in range(150)]
    groups += [{1, 3, 5, 7, 9, 11}] * 70 + [set(range(90)), set(range(5, 70))]
    actual_df = find_frequent_itemsets(make_members_df(strained, groups), 5)
    assert to_multiset(actual_df) == Counter(
        brute_force.frequent_itemsets(groups, 5).items()
    )


def test_frequent_itemsets_handle_basket_with_thousands_of_frequent_items(spark):
    groups = (
        [{item} for item in range(6_000)] * 2 + [{1, 2, 3}] * 2 + [set(range(6_000))]
    )
    actual_df = find_frequent_itemsets(make_members_df(spark, groups), 3)
    assert to_multiset(actual_df) == Counter(
        (itemset, 3) for itemset in [(1, 2), (1, 3), (2, 3), (1, 2, 3)]
    )


def test_counts_neighbours_in_large_group_without_materializing_edges(spark):
    # Materializing the edges would produce ten billion rows.
    large_group_df = spark.range(100_000).selectExpr(
        "-1L AS group", "64 * id AS item", "100000 AS crowd"
    )
    small_group_df = table(
        spark, "group item crowd", [(1, 0, 3), (1, 64, 3), (1, 5, 3)]
    )
    counts_df = neighbour_counts(large_group_df.union(small_group_df))
    assert to_multiset(counts_df.select("neighbours")) == {
        (99_999,): 99_998,
        (100_000,): 2,
        (2,): 1,
    }


@pytest.mark.parametrize("changed, most_rows", [(0, 0), (1, 3_000 * 48)])
def test_bitmap_rows_are_bounded_for_repeated_large_order_with_sparse_ids(
    spark, changed, most_rows
):
    item_ids = range(0, 3_000_000, 1_000)
    members_df = make_members_df(spark, [set(item_ids), set(item_ids[changed:])])
    assert centrality.build_group_bitmaps(members_df)[-1].count() <= most_rows
    assert to_multiset(neighbour_counts(members_df).select("neighbours")) == {
        (2_999,): 3_000
    }


def test_pagerank_matches_brute_force_above_broadcast_threshold(strained, monkeypatch):
    rng = random.Random(6)
    groups = [{0, *rng.sample(range(90), size)} for size in [60, 50, *[2] * 40]] + [
        {99}
    ]
    monkeypatch.setattr(centrality, "MOST_BROADCAST_SCORES", 10)
    scores = dict(centrality.pagerank(make_members_df(strained, groups)).collect())
    expected = {
        item: score for item, (_, score) in brute_force.pagerank(groups).items()
    }
    assert scores == pytest.approx(expected)


def test_similar_text_pairs_match_brute_force_in_small_and_large_groups(strained):
    rng = random.Random(4)
    alphabet = "abé𠮷 "

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 3, 5, 8, 9, 15, 16, 23, 40)
    ]
    variants = sorted(
        {apply_random_edits(base) for base in base_texts for _ in range(35)} - {""}
    )
    groups = {"large": variants, "small": variants[:40], "single": variants[:1]}
    expected = [
        (group, a, b, distance)
        for group, texts in groups.items()
        for a, b in combinations(texts, 2)
        if abs(len(a) - len(b)) <= 2 and (distance := edit_distance(a, b)) <= 2
    ]
    rows = [(group, text) for group, texts in groups.items() for text in texts]
    assert to_multiset(
        similar_text_pairs(table(strained, "group text", rows))
    ) == Counter(expected)


def test_similar_text_pairs_match_brute_force_with_long_common_affixes(strained):
    rng = random.Random(8)
    infixes = {"".join(rng.choices("abc", k=rng.randrange(4, 8))) for _ in range(600)}
    format_name = "Northern Trading {} Company of the Far West".format
    expected = [
        ("depot", *sorted([format_name(a), format_name(b)]), distance)
        for a, b in combinations(infixes, 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    rows = [("depot", format_name(infix)) for infix in infixes]
    assert to_multiset(
        similar_text_pairs(table(strained, "group text", rows))
    ) == Counter(expected)


def test_candidate_pairs_grow_near_linearly_with_long_common_prefix(spark):
    def count_candidates(num_names: int) -> int:
        rng = random.Random(num_names)
        suffixes = {
            "".join(rng.choices(ascii_lowercase, k=7)) for _ in range(num_names)
        }
        rows = [("depot", f"Northern Trading Company {suffix}") for suffix in suffixes]
        return similar_text.candidate_pairs(table(spark, "group text", rows)).count()

    assert count_candidates(2_000) < 2.2 * count_candidates(1_000)


def test_connected_components_of_graph_split_across_tasks(strained, monkeypatch):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(600)]
    edges += [(1_000, leaf) for leaf in range(1_001, 1_400)]
    edges += [
        (rng.randrange(2_000, 2_500), rng.randrange(2_000, 2_500)) for _ in range(250)
    ]
    edges = [edge for edge in edges if edge[0] != edge[1]]
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 60)
    with settings(strained, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        labels = connected_components(table(strained, "a b", edges)).collect()

    vertices_by_root = defaultdict(list)
    for vertex, root in labels:
        vertices_by_root[root].append(vertex)
    assert sorted(map(sorted, vertices_by_root.values())) == sorted(
        map(sorted, connected_groups(edges))
    )
