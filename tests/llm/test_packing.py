"""Test that sequence packing preserves every token, leaves no gaps and adds little padding."""

import os
import struct
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract_all, transform
from tokenizers import Tokenizer

from orderloom.llm.packing import assemble_sequences, first_fit, pack_documents
from orderloom.llm.queries import packed_sequences
from tests.llm.support import with_clashing_columns, corpus, edge_case_rows
from tests.support import to_multiset, collect_dicts, read_stored_rows


def word_lengths(text):
    return transform(
        regexp_extract_all(text, lit("[^ ]+"), 0), lambda word: F.length(word)
    )


def packed_lengths(chunks, capacity):
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@given(st.lists(st.integers(1, 20), max_size=80))
def test_first_fit_tournament_tree_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(first_fit(lengths, 20)) == expected


def test_packs_longest_chunks_first_and_does_not_pad_power_of_two_lengths(spark):
    rows = [(size, "x " * (size - 1)) for size in (2, 3, 4, 7, 8)]
    chunks_df = pack_documents(
        corpus(spark, [*rows, (19, "x " * 18)]), word_lengths, 9, capacity=10
    )
    sequences = collect_dicts(
        assemble_sequences(chunks_df, 0, capacity=10), "sequence_id"
    )
    assert [row["offsets"] for row in sequences] == [[0], [0], [0, 8], [0, 7], [0]]
    assert sequences[1]["ids"] == [1] * 8 + [9, 0]
    assert sequences[4]["ids"] == [1, 1, 1, 9]


def test_packs_edge_cases_deterministically_across_groups(spark):
    def pack(docs):
        return pack_documents(docs, word_lengths, 0, capacity=64, group_bytes=60_000)

    chunks_df = pack(with_clashing_columns(corpus(spark, edge_case_rows())))
    expected = Counter()
    for doc_id, text in edge_case_rows():
        ids = [len(word) for word in (text or "").split(" ") if word] + [0]
        for start in range(0, len(ids), 64):
            expected[doc_id, start, tuple(ids[start : start + 64]), len(ids)] += 1
    assert (
        to_multiset(chunks_df.select("doc_id", "start", "ids", "doc_tokens"))
        == expected
    )
    packed_lengths(collect_dicts(chunks_df), 64)
    assert to_multiset(chunks_df) == to_multiset(
        pack(corpus(spark, edge_case_rows()[::-1]).repartition(2))
    )


def test_query_packs_all_tokens_with_little_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    chunks = collect_dicts(packed_sequences(spark, sample_dir), "start")
    sequence_lengths = packed_lengths(chunks, 2048)
    assert sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)

    chunks_by_doc = defaultdict(list)
    for chunk in chunks:
        chunks_by_doc[chunk["doc_id"]].append(chunk)
    for row in read_stored_rows(sample_dir, "documents"):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        start = 0
        for chunk in chunks_by_doc[row["doc_id"]]:
            chunk_bytes = struct.pack(
                f"<{chunk['length']}I", *ids[start : start + chunk["length"]]
            )
            assert (chunk["start"], chunk["doc_tokens"]) == (start, len(ids))
            assert chunk["ids_crc32"] == zlib.crc32(chunk_bytes)
            start += chunk["length"]
        assert start == len(ids)
