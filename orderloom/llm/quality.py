"""Document quality scoring with hierarchical empirical Bayes.

A classifier's evidence for each text is combined with a prior: the fraction of good documents under
the same path, shrunk towards the host mean, which is in turn shrunk towards the corpus mean. Each
level's shrinkage is estimated from its between-group variance. The prior therefore decides
borderline texts on well-sampled sites, while sites with few documents have little influence.
"""

import math
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    try_parse_url,
    xxhash64,
)

from orderloom.llm.arrays import make_list_array, column_to_numpy
from orderloom.llm.boosting import BoostedTrees
from orderloom.llm.corpus import row_key, text_or_empty
from orderloom.plans.expressions import with_column_once
from orderloom.plans.lineage import stored
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.plans.skew import HotKeys

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,",
    "exclamations": "!?",
    "symbols": "#$%&*|^~<>{}[]\\",
    "line_breaks": "\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    *(
        "log_words",
        "word_length",
        "repeated_words",
        "variety",
        "top_word",
        "repeated_lines",
    ),
    "compressed_size",
)
# Clamp site priors this far from 0 and 1 so that strong text evidence can still override them.
_MIN_PROBABILITY = 0.01
# Bounds on a level's prior strength, as an equivalent sample size in documents.
_WEAKEST, _STRONGEST = 1.0, 1e9
_ADDED_COLUMNS = ("evidence", "site_prior", "quality", "kept")


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = 20_000,
) -> BoostedTrees:
    """Fit a classifier on at most ``sample_rows`` labelled documents, sampled by id hash.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col`` (1 = good, 0 = bad).
    Null ids and labels are dropped, and multiple labels for an id are averaged. With no labels, the
    classifier returns zero evidence for every text.
    """
    valid_labels = labels.dropna(subset=["doc_id", label_col])
    valid_labels = valid_labels.groupBy("doc_id").agg(avg(label_col).alias("good"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        sample_rows
    )
    texts = repartition_if_needed(docs).select("doc_id", text_or_empty().alias("text"))
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select(
            row_key().alias("row_key"),
            _extract_features(col("text")).alias("features"),
            "good",
        )
        .orderBy(xxhash64("row_key"))
        .limit(sample_rows)
        .toArrow()
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return BoostedTrees.fit(
        features, column_to_numpy(sample, "good"), feature_share=0.5
    )


def score_quality(
    docs: DataFrame, classifier: BoostedTrees, host: Column, path: Column
) -> DataFrame:
    """Add the ``evidence``, ``site_prior``, posterior ``quality`` and ``kept`` columns.

    A document is kept if its quality is at least 0.5. Priors are leave-one-out estimates over all
    of ``docs``. Existing columns with these names are replaced; other columns are preserved.

    A null host or path forms its own group. Null and empty texts are scored as texts with no words.
    Duplicate rows each contribute to the prior and get the same score. Ids do not affect scores,
    long texts are not truncated, and empty input produces empty output.
    """
    rows = repartition_if_needed(docs).select(
        struct("*").alias("row"),
        struct(host.cast("string").alias("name")).alias("host"),
        struct(path.cast("string").alias("name")).alias("path"),
        xxhash64(row_key()).alias("salt"),
        _extract_features(text_or_empty()).alias("features"),
    )
    rows = with_column_once(rows, "evidence", classifier.evidence(col("features")))
    rows = rows.withColumn("vote", _sigmoid(col("evidence") + classifier.prior)).drop(
        "features"
    )

    join_keys = ["host", "path"]
    priors = _compute_site_priors(rows.select(*join_keys, "vote"))
    sites = docs.select(
        *(struct(column.cast("string")) for column in (host, path))
    ).toDF(*join_keys)
    rows = HotKeys.of(sites, *join_keys).join(
        rows, priors, join_keys, "left", salt_by=["salt"]
    )

    prior = col("prior") - col("own_weight") * col("vote")
    prior = greatest(least(prior, lit(1 - _MIN_PROBABILITY)), lit(_MIN_PROBABILITY))
    # Round so that floating-point summation order cannot flip a tie at the threshold.
    quality = F.round(_sigmoid(col("evidence") + log(prior / (1 - prior))), 9)
    return rows.select(
        *(col("row")[name].alias(name) for name in docs.drop(*_ADDED_COLUMNS).columns),
        "evidence",
        F.round(prior, 9).alias("site_prior"),
        quality.alias("quality"),
        (quality >= 0.5).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, classifier: BoostedTrees, host: Column, path: Column
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with their columns unchanged."""
    wrapped = docs.select(
        "doc_id",
        "text",
        host.alias("host"),
        path.alias("path"),
        struct("*").alias("original"),
    )
    scored = score_quality(wrapped, classifier, col("host"), col("path"))
    return scored.where("kept").select("original.*")


def parse_site(url: Column) -> tuple[Column, Column]:
    """Extract the host and first path directory of a URL, for corpora that have URLs."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return lower(host), regexp_extract(path, "^/([^/]*)/", 1)


def _compute_site_priors(predictions: DataFrame) -> DataFrame:
    """Compute ``prior`` and ``own_weight`` for each host and path.

    A document's leave-one-out prior is ``prior - own_weight * vote``. This holds because both
    levels are beta posterior means, which are linear in the omitted prediction.
    """
    paths = predictions.groupBy("host", "path").agg(
        count("*").alias("n"), F.sum("vote").alias("good")
    )
    paths = stored(paths, "paths")
    n_docs, n_good = paths.agg(F.sum("n"), F.sum("good")).first()
    corpus_mean = lit(((n_good or 0) + 1) / ((n_docs or 0) + 2))

    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    host_strength = _estimate_prior_strength(
        hosts.withColumns({"mean": corpus_mean, "all": lit(n_docs)})
    )
    hosts = hosts.selectExpr("host", "n AS all", "good AS all_good", "good / n AS mean")
    paths = HotKeys.of(paths, "host").join(paths, hosts, "host")
    path_strength = _estimate_prior_strength(paths)

    host_weight = 1 / (col("all") - 1 + host_strength)
    path_weight = 1 / (col("n") - 1 + path_strength)
    host_prior = (col("all_good") + host_strength * corpus_mean) * host_weight
    priors = paths.select(
        "host",
        "path",
        ((col("good") + path_strength * host_prior) * path_weight).alias("prior"),
        ((1 + path_strength * host_weight) * path_weight).alias("own_weight"),
    )
    return stored(priors, "site-priors")


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the equivalent sample size of the parent ``mean`` by the method of moments.

    Under a beta prior of that strength, the intraclass correlation is 1 / (strength + 1), which
    causes overdispersion between groups. ``all`` is the parent's document count.
    """
    n, mean = col("n"), col("mean")
    expected_var = mean * (1 - mean) * (1 - n / col("all"))
    observed_var = (col("good") - n * mean) ** 2 / n
    excess, scale = groups.agg(
        F.sum(observed_var - expected_var), F.sum(expected_var * (n - 1))
    ).first()
    if not scale or excess <= 0:
        return _STRONGEST
    return min(max(scale / excess - 1, _WEAKEST), _STRONGEST)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _extract_features(text: Column) -> Column:
    class_masks = np.array(
        [
            [chr(byte) in chars for byte in range(256)]
            for chars in _BYTE_CLASSES.values()
        ]
    )

    @arrow_udf("array<double>")
    def text_features(texts: pa.Array) -> pa.Array:
        rows = np.array(
            [_compute_text_features(value.as_py(), class_masks) for value in texts]
        )
        return make_list_array(rows.ravel(), np.full(len(texts), len(FEATURES)))

    return text_features(text.cast("binary"))


def _compute_text_features(text: bytes, class_masks: np.ndarray) -> list[float]:
    """Compute ``FEATURES``: language-agnostic composition and repetition statistics."""
    words, lines = text.split(), text.splitlines()
    counts = Counter(words)
    n_bytes, n_words = len(text) + 1, len(words) + 1
    return [
        *(
            class_masks
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        ),
        math.log(n_words),
        n_bytes / n_words,
        (len(words) - len(counts)) / n_words,
        math.log(len(counts) + 2) / math.log(len(words) + 2),
        (max(counts.values(), default=1) - 1) / n_words,
        (len(lines) - len(set(lines))) / (len(lines) + 1),
        len(zlib.compress(text, 1)) / n_bytes,
    ]
