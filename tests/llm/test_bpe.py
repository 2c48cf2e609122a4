"""Test BPE encoding and decoding against the tokenizers library and naive pairwise merging."""

import hashlib
import json
import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from orderloom.llm import chunks
from orderloom.llm.bpe import Vocabulary
from orderloom.llm.merges import MergeTable
from orderloom.llm.queries import token_round_trip
from tests.llm.support import with_clashing_columns, corpus, edge_case_rows
from tests.support import collect_dicts, read_stored_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def edge_case_texts():
    rng = random.Random(0)
    parts = [*"aAbs'.,.!19 \n\t\r\x0b", "  ", "'ll", "the"]
    parts += ["<|endoftext|>", "<|startoftext|>", "</w>"]
    parts += [*"\u0301\u00a0\u0085\u2003\u3000\u1680éßİΣ中😀\x00\u1100\u1161"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    unicode_chars = [
        chr(code) for code in range(1, 0x20000, 7) if not 0xD800 <= code < 0xE000
    ]
    texts += [f"{char} x{char}{char}y {char}" for char in map(chr, range(1, 0x250))]
    return texts + [" a".join(unicode_chars)] + [text for _, text in edge_case_rows()]


@pytest.mark.parametrize(
    "name, method",
    [(WORDS, "encode"), (BYTES, "encode"), (BYTES, "encode_with_library")],
)
def test_encode_and_decode_match_reference_tokenizer(spark, name, method):
    vocabulary = Vocabulary.named(name)
    tokenizer = load_reference_tokenizer(name)
    texts = edge_case_texts()
    docs = with_clashing_columns(corpus(spark, enumerate(texts)))
    ids = getattr(vocabulary, method)(col("text")).alias("ids")
    result_df = docs.select("doc_id", ids).withColumn(
        "decoded", vocabulary.decode(col("ids"))
    )
    for text, row in zip(texts, collect_dicts(result_df, "doc_id"), strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row["ids"] == expected, repr(text)
        assert row["decoded"] == tokenizer.decode(expected, skip_special_tokens=False)
        assert name == WORDS or row["decoded"] == (text or "")


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(spark):
    ids_df = spark.sql(
        "VALUES (array(64, 99999, NULL, -1, 65)), (array(127)), (NULL) AS t(ids)"
    )
    decoded_df = ids_df.select(Vocabulary.named(BYTES).decode(col("ids")))
    assert [text for (text,) in decoded_df.collect()] == ["ab", "\ufffd", ""]


def test_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(chunks, "MEMO_BYTES", 2000)
    monkeypatch.setattr(chunks, "_SLICE_BYTES", 500)
    texts = edge_case_texts()[:500]
    tokenizer = load_reference_tokenizer(BYTES)
    ids = Vocabulary.named(BYTES).encode_with_library(col("text")).alias("ids")
    actual = collect_dicts(
        corpus(spark, enumerate(texts)).select("doc_id", ids), "doc_id"
    )
    assert [row["ids"] for row in actual] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_rejects_tokenizer_with_add_prefix_space(tmp_path):
    spec = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTES).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(tmp_path / "other.json")


@settings(deadline=None, max_examples=300)
@given(st.randoms(use_true_random=True), st.text("ab", min_size=1, max_size=40))
def test_merge_table_matches_naive_pairwise_merging(rng, word):
    vocab, pairs = ["a", "b"], []
    for _ in range(25):
        left, right = (min(rng.choices(range(len(vocab)), k=2)) for _ in "lr")
        if vocab[left] + vocab[right] not in vocab:
            vocab.append(vocab[left] + vocab[right])
            pairs.append((left, right))
    tokens = ["ab".index(symbol) for symbol in word]
    while candidates := [
        (pairs.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in pairs
    ]:
        rank, i = min(candidates)
        tokens[i : i + 2] = [rank + 2]
    assert MergeTable("ab", pairs).encode(word) == tokens


def test_query_hashes_token_ids_and_decoded_text(spark, sample_dir):
    tokenizer = load_reference_tokenizer(WORDS)
    expected = []
    for row in read_stored_rows(sample_dir, "documents"):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in outputs)
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(map(tuple, token_round_trip(spark, sample_dir).collect())) == sorted(
        expected
    )
