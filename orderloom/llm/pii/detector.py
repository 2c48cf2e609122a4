"""PII detection using gradient boosting over candidate spans.

Strict rules find the definite matches. Permissive patterns then generate overlapping candidates,
boosted trees score their format and context, and a calibrated threshold per PII kind filters them.
The trees are compiled into a column expression, so detection runs as a single narrow stage with no
Python UDFs and no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    exp,
    explode,
    length,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from orderloom.llm.arrays import column_to_numpy
from orderloom.llm.boosting import BoostedTrees, sigmoid
from orderloom.llm.corpus import text_or_empty
from orderloom.llm.pii.features import extract_span_features
from orderloom.llm.pii.patterns import (
    CANDIDATE_PATTERNS,
    PII_KINDS,
    RULES,
    PREFILTER_PATTERN,
)
from orderloom.llm.pii.spans import find_matches, redact_spans, with_previous_max_end
from orderloom.plans.expressions import evaluate_once, with_column_once

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"


@dataclass(frozen=True)
class PiiDetector:
    trees: BoostedTrees
    # Platt scaling parameters: probability = sigmoid(slope * log_odds + shift).
    slope: float
    shift: float
    # Minimum probability for selecting a candidate, by kind. Unlisted kinds are never selected.
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, annotated: DataFrame, precision: float = 0.97, sample_rows: int = 30_000
    ) -> "PiiDetector":
        """Train on up to ``sample_rows`` candidates from rows of ``text`` and labelled ``spans``.

        A quarter of the texts are held out from tree training. They are used to calibrate the
        probabilities and set each kind's threshold as low as ``precision`` allows, down to 0.5.
        """
        text, candidate = text_or_empty(), col("found")
        candidates = annotated.select(
            "spans",
            xxhash64(text).alias("draw"),
            explode(_find_candidate_spans(text)).alias("found"),
        )

        def strictly_contains_candidate(span: Column) -> Column:
            is_contained = (span["start"] <= candidate["start"]) & (
                candidate["end"] <= span["end"]
            )
            return is_contained & (
                candidate["end"] - candidate["start"] < span["end"] - span["start"]
            )

        # Exclude candidates strictly inside a labelled span: they are neither positive nor negative.
        sample = (
            candidates.where(
                ~exists("spans", strictly_contains_candidate).eqNullSafe(True)
            )
            .orderBy("draw", "found")
            .limit(sample_rows)
            .select(
                "found.kind",
                extract_span_features(candidate).alias("features"),
                exists(
                    "spans",
                    lambda span: _span_location(span) == _span_location(candidate),
                ).alias("is_true"),
                (col("draw") % 4 == 0).alias("held_out"),
            )
            .fillna(False)
            .toArrow()
        )
        if not len(sample):
            return cls(BoostedTrees(0.0, ()), 1.0, 0.0, {})
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(sample), -1)
        )
        kinds, labels, is_holdout = (
            column_to_numpy(sample, name) for name in ("kind", "is_true", "held_out")
        )

        trees = BoostedTrees.fit(
            features[~is_holdout], labels[~is_holdout], trees=30, depth=5, rate=0.4
        )
        kinds, labels, log_odds = (
            kinds[is_holdout],
            labels[is_holdout],
            trees.log_odds(features[is_holdout]),
        )
        slope, shift = _fit_platt_scaling(log_odds, labels)
        probs = sigmoid(slope * log_odds + shift)
        thresholds = (
            _find_precision_threshold(
                probs[kinds == kind], labels[kinds == kind], precision
            )
            for kind in PII_KINDS
        )
        return cls(
            trees,
            slope,
            shift,
            {
                kind: threshold
                for kind, threshold in zip(PII_KINDS, thresholds)
                if threshold
            },
        )

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a text, ordered by start position, then by descending length.

        Each span has ``kind``, ``start``, ``end`` (code points, end exclusive), ``certain`` (true
        for rule matches) and ``probability``. Includes all rule matches, plus selected candidates
        not contained in another span. Null and empty texts have no spans, and long texts are not
        truncated.
        """

        def score_span(span: Column) -> Column:
            log_odds = (
                evaluate_once(extract_span_features(span), self.trees.evidence)
                + self.trees.prior
            )
            return _make_span(
                span, False, 1 / (1 + exp(-self.slope * log_odds - self.shift))
            )

        def meets_threshold(span: Column) -> Column:
            thresholds = (
                when(span["kind"] == kind, threshold)
                for kind, threshold in self.thresholds.items()
            )
            return span["probability"] >= coalesce(*thresholds, lit(float("inf")))

        def detect_spans(text: Column) -> Column:
            selected = F.filter(
                transform(_find_candidate_spans(text), score_span), meets_threshold
            )
            ordered = with_previous_max_end(concat(_find_rule_spans(text), selected))
            non_redundant = F.filter(
                ordered, lambda span: span["certain"] | (span["end"] > span["reach"])
            )
            return transform(non_redundant, lambda span: span.dropFields("reach"))

        detected = when(
            text.rlike(PREFILTER_PATTERN),
            evaluate_once(make_valid_utf8(text), detect_spans),
        )
        return detected.otherwise(array()).cast(_SPANS_TYPE)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace PII spans in ``text`` with tags such as ``<EMAIL>`` and update ``n_chars``.

        Rows are processed independently, regardless of ids or duplicates. Rows without spans
        (including null texts) and all other columns are unchanged. Empty input returns an empty
        result.
        """
        text = col("row.text").cast("string")
        rows = with_column_once(
            docs.select(struct("*").alias("row")), "spans", self.spans(text)
        )
        rows = with_column_once(rows, "clean", redact_spans(text, col("spans")))
        replacements = {"text": col("clean"), "n_chars": length("clean")}

        def build_output_column(name: str, data_type: DataType) -> Column:
            value = col("row")[name]
            if name in replacements:
                value = when(
                    size("spans") > 0, replacements[name].cast(data_type)
                ).otherwise(value)
            return value.alias(name)

        return rows.select(
            *(build_output_column(field.name, field.dataType) for field in docs.schema)
        )


def _span_location(span: Column) -> Column:
    return struct(*(span[name].alias(name) for name in ("kind", "start", "end")))


def _make_span(match: Column, certain: bool, probability: Column) -> Column:
    return (
        _span_location(match)
        .withField("certain", lit(certain))
        .withField("probability", probability)
    )


def _find_rule_spans(text: Column) -> Column:
    def apply_rule(kind: str) -> Column:
        pattern, is_valid = RULES[kind]
        return F.filter(
            find_matches(text, kind, pattern), lambda match: is_valid(match["value"])
        )

    return transform(
        concat(*map(apply_rule, RULES)), lambda match: _make_span(match, True, lit(1.0))
    )


def _find_candidate_spans(text: Column) -> Column:
    return concat(
        *(find_matches(text, kind, pattern) for kind, pattern in CANDIDATE_PATTERNS)
    )


def _fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the log odds, with a unit L2 penalty towards the identity."""
    inputs = np.column_stack([log_odds, np.ones(len(labels))])
    identity = np.array([1.0, 0.0])
    weights = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(inputs @ weights)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + np.eye(2)
        weights += np.linalg.solve(
            hessian, inputs.T @ (labels - probs) + identity - weights
        )
    return float(weights[0]), float(weights[1])


def _find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float | None:
    for threshold in np.arange(50, 100) / 100:
        selected = labels[probs >= threshold]
        if len(selected) and selected.mean() >= precision:
            return float(threshold)
    return None
