"""Test near-duplicate detection against an all-pairs comparison, and its cost on large buckets."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderloom.llm import near_dedup
from orderloom.llm.minhash import MinHash
from orderloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from orderloom.llm.queries import near_duplicate_groups
from orderloom.plans.lineage import stored
from orderloom.statements import load_statement
from tests.llm.support import (
    by_id,
    with_clashing_columns,
    corpus,
    replace_words,
    edge_case_rows,
    random_text,
    run_sql,
)
from tests.support import assert_same_table, to_multiset, collect_dicts


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        is_similar = sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(
            sets[a] | sets[b]
        )
        if b not in components[a] and (is_similar or rows[a] == rows[b]):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    roots = [
        min(members, key=lambda i: (by_id(rows[i][0]), i)) for members in components
    ]
    return Counter(
        (rows[i][0], len(sets[i]), rows[root][0], i == root)
        for i, root in enumerate(roots)
    )


def make_shingled_text(start, count):
    """Build a text with ``count`` shingles. Texts with overlapping ranges share those shingles."""
    return " ".join(f"w{number}" for number in range(start, start + count + 4))


@pytest.fixture
def stored_counts(monkeypatch):
    """Track the row counts of materialised intermediate tables, keyed by purpose."""
    counts = Counter()

    def store_and_count(df, purpose):
        stored_df = stored(df, purpose)
        counts[purpose] += stored_df.count()
        return stored_df

    monkeypatch.setattr(near_dedup, "stored", store_and_count)
    return counts


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(strained):
    rows = edge_case_rows() + [
        (200 - step, make_shingled_text(10 * step, 70)) for step in range(12)
    ]
    rows += [(30, make_shingled_text(1000, 100)), (31, make_shingled_text(1000, 75))]
    rows += [(32, make_shingled_text(2000, 100)), (33, make_shingled_text(2000, 74))]
    actual = to_multiset(
        find_near_duplicates(with_clashing_columns(corpus(strained, rows))).drop(
            "row_key"
        )
    )
    assert actual == brute_force(rows)
    assert {(31, 75, 30, False), (33, 74, 33, True), (200, 70, 189, False)} <= set(
        actual
    )


def test_matches_brute_force_near_similarity_threshold(spark):
    rows = [
        (n, replace_words(random_text(n % 2, 110), n, 2 + n % 3)) for n in range(160)
    ]
    result_df = find_near_duplicates(corpus(spark, rows), tile_weight=10_000).drop(
        "row_key"
    )
    assert to_multiset(result_df) == brute_force(rows)


def test_large_duplicate_and_shared_template_groups_scale_linearly(
    spark, stored_counts
):
    original = random_text(1, 200)
    template = random_text(2, 100)
    rows = [(n, original) for n in range(500)]
    rows += [(n, replace_words(original, n, 1)) for n in range(500, 1000)]
    rows += [(n, f"{template} {random_text(n, 20)}") for n in range(1000, 1500)]
    actual = collect_dicts(
        find_near_duplicates(corpus(spark, rows), tile_weight=50_000), "doc_id"
    )
    assert [row["component_id"] for row in actual] == [0] * 1000 + list(
        range(1000, 1500)
    )
    assert stored_counts["links"] < 20 * len(rows) and stored_counts[
        "seats"
    ] < 30 * len(rows)


def test_keeps_first_row_per_component_with_all_columns(spark):
    rows = [
        (2, random_text(1, 80)),
        (1, replace_words(random_text(1, 80), 0, 1)),
        (3, random_text(2, 80)),
    ]
    rows += [(4, None), (5, "")]
    deduped_df = drop_near_duplicates(with_clashing_columns(corpus(spark, rows)))
    assert to_multiset(deduped_df) == to_multiset(
        with_clashing_columns(corpus(spark, rows[1:]))
    )


def test_odd_sketches_estimate_high_jaccard_similarity(spark):
    minhash, shifts = MinHash(), (0, 10, 30, 70, 250)
    docs = corpus(spark, [(shift, make_shingled_text(shift, 500)) for shift in shifts])
    sketches = collect_dicts(
        docs.select("doc_id", minhash.signature(col("text")).alias("of")), "doc_id"
    )
    bitmaps = np.array([row["of"]["sketch"] for row in sketches])
    distances = minhash.odd_bits(bitmaps, bitmaps[0])
    num_bits = minhash.sketch_bits
    estimates = 1 + num_bits / (4 * minhash.samples) * np.log(
        1 - 2 * distances / num_bits
    )
    assert estimates == pytest.approx(
        [(500 - shift) / (500 + shift) for shift in shifts], abs=0.08
    )
    assert list(distances <= minhash.most_odd_bits) == [True, True, True, True, False]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, load_statement(near_duplicate_groups))
    assert_same_table(near_duplicate_groups(spark, sample_dir), expected)
