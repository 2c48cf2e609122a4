"""Tests for the quality classifier on held-out labels, and for the effect of site priors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from orderloom.llm.boosting import BoostedTrees, Split
from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.quality import (
    FEATURES,
    drop_low_quality,
    fit_classifier,
    score_quality,
    parse_site,
)
from orderloom.llm.queries import document_site
from tests.llm.support import with_clashing_columns, corpus, edge_case_rows
from tests.support import to_multiset, collect_dicts

# This model scores mostly uppercase text as low quality and partly uppercase text as borderline.
CAPITALS = FEATURES.index("capitals")
CAPITALS_MODEL = BoostedTrees(
    0.0, (Split(CAPITALS, 0.1, 8.0, Split(CAPITALS, 0.5, 0.0, -8.0)),)
)
GOOD, DOUBTFUL, BAD = "fine", "Hmm", "JUNK"


def scored_pages(spark, pages):
    table = pa.table({"doc_id": range(len(pages)), "url": [url for url, _ in pages]})
    docs = spark.createDataFrame(
        table.append_column("text", [[text for _, text in pages]])
    )
    rows = collect_dicts(score_quality(docs, CAPITALS_MODEL, *parse_site(col("url"))))
    return {(row["url"], row["text"]): row for row in rows}


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_classifier(docs, labels.where("doc_id % 2 = 0"))
    scored = score_quality(docs, classifier, *document_site())
    predictions = dict(scored.select("doc_id", "kept").collect())
    for label in (0, 1):
        held_out = labels.where(f"doc_id % 2 = 1 AND quality = {label}").collect()
        assert np.mean([predictions[row.doc_id] == label for row in held_out]) >= 0.95


def test_borderline_text_uses_path_prior_with_host_fallback(strained):
    counts_by_url = {
        "http://good.example/news/": (60, 2),
        "http://good.example/blog/": (50, 1),
        "http://good.example/ads/": (1, 25),
        "http://bad.example/news/": (2, 60),
        "http://bad.example/blog/": (1, 30),
        "http://good.example/new/": (0, 0),
        "http://bad.example/new/": (0, 0),
        "http://sparse.example/news/": (1, 0),
        "http://unknown.example/news/": (0, 0),
    }
    pages = [
        (url, text)
        for url, (n_good, n_bad) in counts_by_url.items()
        for text in [GOOD] * n_good + [BAD] * n_bad + [DOUBTFUL]
    ]
    scored = scored_pages(strained, pages)
    priors = {
        url.split("//")[1]: scored[url, DOUBTFUL]["site_prior"] for url in counts_by_url
    }
    assert priors["good.example/news/"] > 0.9 and priors["good.example/ads/"] < 0.15
    assert priors["good.example/new/"] > 0.7 and priors["bad.example/new/"] < 0.15
    assert priors["unknown.example/news/"] == pytest.approx(0.5, abs=0.02)
    assert 0.5 < priors["sparse.example/news/"] < priors["good.example/news/"]
    assert not scored["http://good.example/ads/", DOUBTFUL]["kept"]
    unambiguous_rows = [row for row in scored.values() if row["text"] != DOUBTFUL]
    assert all(row["kept"] == (row["text"] == GOOD) for row in unambiguous_rows)


def test_site_priors_shrink_to_global_prior_when_differences_are_noise(spark):
    rng = np.random.default_rng(0)
    texts = [GOOD if rng.random() < 0.7 else BAD for _ in range(500)]
    pages = [(f"http://{i % 50}.example/", text) for i, text in enumerate(texts)]
    priors = [row["site_prior"] for row in scored_pages(spark, pages).values()]
    assert 0.55 < min(priors) and max(priors) < 0.8


def test_keeps_all_edge_case_rows_without_sites_or_usable_labels(strained):
    docs = with_clashing_columns(corpus(strained, edge_case_rows()))
    labels = strained.sql("VALUES (NULL, 1), (5, NULL), (404, 0) AS t(doc_id, quality)")
    filtered_df = drop_low_quality(
        docs, fit_classifier(docs, labels), lit(None), lit(None)
    )
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df
    ) == to_multiset(docs)


def test_training_sample_is_capped_at_sample_rows(spark):
    docs = corpus(spark, [(n % 20, GOOD) for n in range(100)])
    labels = spark.range(20).selectExpr("id AS doc_id", "1 AS quality")
    assert fit_classifier(docs, labels, sample_rows=9).prior == pytest.approx(
        np.log(10)
    )


def test_trees_learn_feature_interaction_and_spark_log_odds_match_numpy(spark):
    features = np.random.default_rng(0).uniform(-1, 1, (1200, 3))
    labels = features[:, 0] * features[:, 1] > 0
    model = BoostedTrees.fit(features[:1000], labels[:1000])
    expected = model.log_odds(features[1000:])
    assert np.mean((expected > 0) == labels[1000:]) > 0.95
    test_df = spark.createDataFrame(pa.table({"features": features[1000:].tolist()}))
    actual = test_df.select(model.evidence(col("features")) + model.prior).toArrow()[0]
    np.testing.assert_allclose(actual, expected)
