"""Tests for substring deduplication against a brute-force reference that indexes every window."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import repeats
from orderloom.llm.anchors import iter_anchored_runs
from orderloom.llm.arrays import lengths_to_offsets
from orderloom.llm.blocks import unpack_rows
from orderloom.llm.repeats import remove_duplicate_substrings
from orderloom.llm.suffix_sort import HASH_BASE, sort_suffixes
from tests.llm.support import (
    by_id,
    with_clashing_columns,
    corpus,
    edge_case_rows,
    get_executed_plan,
    random_text,
)
from tests.support import to_multiset, read_stored_rows


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(texts, key=lambda row: by_id(row[0])):
        for pos in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[pos : pos + length], by_id(doc_id))
    expected = Counter()
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if first_doc_by_window[text[pos : pos + length]] < by_id(doc_id):
                duplicate_mask[pos : pos + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        expected[doc_id, len(text), spans, deduplicated] += 1
    return expected


def test_removes_only_duplicates_of_at_least_50_bytes(spark):
    letters = "".join(random.Random(0).choices("abcdefghij", k=120))
    rows = [(1, letters), (2, f"<{letters[:49]}>"), (3, f"<{letters[60:110]}>")]
    rows += [(4, letters[:25]), (5, letters[25:60])]
    actual = {
        row.doc_id: row
        for row in remove_duplicate_substrings(corpus(spark, rows)).collect()
    }
    assert [doc_id for doc_id, row in actual.items() if row.spans] == [3]
    assert (list(map(tuple, actual[3].spans)), actual[3].kept) == ([(1, 51)], b"<>")


def test_matches_brute_force_on_edge_case_rows(spark):
    actual = remove_duplicate_substrings(
        with_clashing_columns(corpus(spark, edge_case_rows())), block_bytes=50_000
    )
    assert to_multiset(actual) == brute_force(edge_case_rows(), 50)


@pytest.mark.parametrize(
    "length, hot_documents", [(1, 9999), (13, 9999), (13, 2), (20, 30)]
)
def test_matches_brute_force_on_overlapping_duplicates(spark, length, hot_documents):
    rng = random.Random(length)
    rows = [
        (rng.randrange(150), "".join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(200)
    ]
    actual = remove_duplicate_substrings(
        corpus(spark, rows), length, block_bytes=1, hot_documents=hot_documents
    )
    assert to_multiset(actual) == brute_force(rows, length)


def test_deduplicates_footer_shared_by_many_documents(spark):
    footer = random_text(0, 15)
    rows = [
        (n, random_text(n, 20) + footer * (n % 3 == 0) + random_text(-n, 9))
        for n in range(1, 600)
    ]
    actual = remove_duplicate_substrings(
        corpus(spark, rows), block_bytes=20_000, hot_documents=50
    )
    assert to_multiset(actual) == brute_force(rows, 50)


def test_only_first_copy_of_hot_text_in_block_is_split_into_windows():
    text, n_copies = random_text(1, 300).encode(), 200
    block = pa.table(
        [[0] * n_copies, range(n_copies), [text] * n_copies],
        ["block", "doc_id", "text"],
    )
    anchors = unpack_rows(repeats._count_anchors(block, length=50, buckets=1))
    shared_anchors = repeats._find_shared_anchors(anchors, hot_documents=2)
    fragments = repeats._unpack_fragments(
        repeats._extract_fragments(block, shared_anchors, length=50, buckets=1)
    )
    assert len(fragments.drop_null()) == len(text) - 49
    assert len(fragments) < n_copies * len(text) / 10


def test_texts_are_shuffled_once_when_input_is_a_join(spark):
    rows = [(doc_id, random_text(doc_id % 2, 50)) for doc_id in range(9)]
    docs = corpus(spark, rows).join(spark.range(9).toDF("doc_id"), "doc_id")
    actual = remove_duplicate_substrings(docs, block_bytes=1)
    assert to_multiset(actual) == brute_force(rows, 50)
    final_plan = get_executed_plan(actual).split("Initial Plan")[0]
    assert (
        final_plan.count("ReusedExchange") == 2 and final_plan.count("- Exchange") == 5
    )


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    assert to_multiset(
        remove_duplicate_substrings(corpus(spark, rows), block_bytes=500_000)
    ) == brute_force(rows, 50)


@pytest.mark.parametrize("base", [HASH_BASE, 1])
@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=9, max_size=200),
    st.integers(1, 9),
    st.integers(1, 3),
)
def test_suffixes_are_sorted_despite_hash_collisions(base, symbols, depth, groups):
    starts = np.arange(len(symbols) - depth + 1)
    keys = [(start % groups, symbols[start : start + depth]) for start in starts]
    data = np.array(symbols, np.uint8)
    order, classes = sort_suffixes(data, starts, starts % groups, depth, base)
    ordered_keys = [keys[i] for i in order]
    assert ordered_keys == sorted(keys) and sorted(order) == list(starts)
    assert list(np.diff(classes)) == [
        a != b for a, b in zip(ordered_keys, ordered_keys[1:])
    ]


def test_each_window_is_anchored_once_and_equal_windows_share_an_anchor():
    texts = [
        random_text(1, 9_000).encode(),
        b"",
        b"short",
        random_text(1, 12_000).encode(),
    ]
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    starts, anchors = [], {}
    for runs in iter_anchored_runs(np.frombuffer(data, np.uint8), offsets, 50):
        for start, n_windows, anchor_offset, key in zip(*runs):
            for pos in range(start, start + n_windows):
                starts.append(pos)
                anchor = (key, start + anchor_offset - pos)
                assert anchors.setdefault(data[pos : pos + 50], anchor) == anchor
    assert starts == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - 49)
    ]
