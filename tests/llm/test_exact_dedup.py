"""Test exact deduplication against an in-memory implementation and the reference SQL."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from orderloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from orderloom.llm.queries import exact_duplicate_groups
from orderloom.statements import load_statement
from tests.llm.support import (
    by_id,
    with_clashing_columns,
    corpus,
    edge_case_rows,
    get_executed_plan,
    run_sql,
)
from tests.support import assert_same_table, to_multiset


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalised = re.sub("[ \t-\r]+", " ", text or "")
        groups[hashlib.sha256(normalised.encode()).hexdigest()].append(doc_id)
    return Counter(
        (doc_id, min(ids, key=by_id), len(ids), rank == 0, digest)
        for digest, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids, key=by_id))
    )


@pytest.mark.parametrize("tree", [{}, {"fan_in": 2, "rounds": 4, "run_length": 16}])
def test_matches_brute_force_on_edge_cases_and_skewed_data(strained, tree):
    rows = edge_case_rows() + [
        (n, f"text {n % 170}" if n % 3 else "hot") for n in range(1000, 100, -1)
    ]
    result_df = find_exact_duplicates(
        with_clashing_columns(corpus(strained, rows)), **tree
    )
    assert to_multiset(result_df.drop("row_key")) == brute_force(rows)
    assert not re.search("Python|Arrow", get_executed_plan(result_df))


def test_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (2, "a  b"),
        (1, "a\nb"),
        (1, "a\nb"),
        (None, "a b"),
        (3, "a b "),
        (4, None),
        (5, ""),
    ]
    deduped_df = drop_exact_duplicates(with_clashing_columns(corpus(spark, rows)))
    assert to_multiset(deduped_df) == to_multiset(
        with_clashing_columns(corpus(spark, [(1, "a\nb"), (3, "a b "), (4, None)]))
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, load_statement(exact_duplicate_groups))
    assert_same_table(exact_duplicate_groups(spark, sample_dir), expected)
