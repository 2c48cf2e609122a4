"""Test language model scores against a textbook dictionary-based PPM implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.language_models import PpmModel, WordModel, score_documents
from orderloom.llm.ppm import Level, log_probabilities
from orderloom.llm.queries import language_model_scores
from tests.llm.support import (
    by_id,
    with_clashing_columns,
    corpus,
    edge_case_rows,
    random_text,
)
from tests.support import collect_dicts, read_stored_rows


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def context_symbol_pairs(text, order):
    padded = b"\n" * order + b" ".join(tokens(text)) + b"\n"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_ppm(train_texts, order):
    context_counts = defaultdict(Counter)
    for text in train_texts:
        for (context, symbol), count in Counter(
            context_symbol_pairs(text, order)
        ).items():
            for start in range(order + 1):
                context_counts[context[start:]][symbol] += count

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                s: n
                for s, n in context_counts[context[start:]].items()
                if s not in excluded
            }
            if symbol in counts:
                return escape_prob * (counts[symbol] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        n * math.log10(probability(*pair))
        for pair, n in Counter(context_symbol_pairs(text, order)).items()
    )


def word_scorer(train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    denominator = counts.total() + len(counts) + 1

    def score(text):
        freqs = [counts[token] for token in tokens(text)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 1) / denominator) for n in freqs),
        )

    return score


@pytest.mark.parametrize(
    "order, taken", [(4, slice(0, None, 2)), (6, slice(4)), (2, slice(0))]
)
def test_scores_match_reference_on_edge_cases(spark, order, taken):
    rows = edge_case_rows()
    train_df = with_clashing_columns(corpus(spark, rows[taken]))
    model = PpmModel.fit(train_df, order)
    baseline = WordModel.fit(train_df)
    scored_df = score_documents(
        with_clashing_columns(corpus(spark, rows)), model, baseline, block_bytes=60_000
    )

    train_texts = [text for _, text in rows[taken]]
    score_ppm = reference_ppm(train_texts, order)
    score_words = word_scorer(train_texts)
    expected = sorted(
        (*by_id(doc_id), *score_words(text), score_ppm(text)) for doc_id, text in rows
    )
    actual = sorted(
        (*by_id(row.doc_id), row.n_tokens, row.n_known, row.base_score, row.score)
        for row in scored_df.collect()
    )
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=1e-9
    )


@settings(deadline=None)
@given(st.text("abc", max_size=60), st.text("abcd", min_size=3, max_size=3))
def test_next_symbol_probabilities_sum_to_one(train_text, context):
    text = train_text.encode()
    ngrams = np.array(
        [int.from_bytes(text[i : i + 4]) for i in range(len(text) - 3)], np.int64
    )
    levels = [Level.of(ngrams, np.ones(len(ngrams)), order) for order in range(4)]
    query_ngrams = int.from_bytes(context.encode()) * 256 + np.arange(256)
    assert (10 ** log_probabilities(levels, query_ngrams)).sum() == pytest.approx(1)


def test_unseen_text_has_lower_bits_per_byte_than_shuffled_text(spark):
    train_df = corpus(spark, [(n, random_text(n, 200)) for n in range(40)])
    text = random_text(99, 200)
    docs = corpus(
        spark, [(1, text), (2, "".join(random.Random(0).sample(text, len(text))))]
    )
    scored_df = score_documents(docs, PpmModel.fit(train_df), WordModel.fit(train_df))
    original_bpb, shuffled_bpb = (
        row["bits_per_byte"] for row in collect_dicts(scored_df, "doc_id")
    )
    assert 3 * original_bpb < shuffled_bpb


def test_query_excludes_held_out_split_from_training(spark, sample_dir):
    docs = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }
    held_out = {doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    train_texts = [text for doc_id, text in docs.items() if doc_id not in held_out]
    score_words = word_scorer(train_texts)
    train_tokens = sum(len(tokens(text)) for text in train_texts)
    actual = collect_dicts(language_model_scores(spark, sample_dir), "doc_id")
    assert [row["doc_id"] for row in actual] == sorted(docs)
    for row in actual:
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out,
            train_tokens,
        )
        baseline_metrics = row["n_tokens"], row["n_known"], row["base_score"]
        assert baseline_metrics == pytest.approx(score_words(docs[row["doc_id"]]))
