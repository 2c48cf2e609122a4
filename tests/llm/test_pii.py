"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, length

from orderloom.llm.pii.detector import PiiDetector
from orderloom.llm.pii.examples import generate_annotated_examples
from orderloom.llm.queries import personal_data
from tests.llm.support import (
    with_clashing_columns,
    corpus,
    edge_case_rows,
    get_executed_plan,
)
from tests.support import to_multiset, collect_dicts, read_stored_rows


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    )
    return 16 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def find_reference_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_annotated_examples(spark))


@pytest.fixture(scope="module")
def spans_in(spark, detector):
    spans_col = detector.spans(col("text")).alias("spans")

    def detect_spans(texts):
        rows = collect_dicts(
            corpus(spark, enumerate(texts)).select("doc_id", spans_col), "doc_id"
        )
        return [row["spans"] for row in rows]

    return detect_spans


def test_certain_spans_match_reference_rules(spans_in):
    rng = random.Random(0)
    parts = [*"0125.@.-+ (_aé😀\n", "255", "256", "000", "a@b.c", "1.2.3", "+1 555"]
    parts.append("4111111111111111")
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(4000)]
    texts += ["a@b.c_d@e.f", "1.2.3.999.1.2.3.4", "000000000000255.0.0.1", None]
    seen_kinds = set()
    for text, spans in zip(texts, spans_in(texts)):
        certain_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["certain"]
        ]
        assert sorted(certain_spans) == sorted(find_reference_matches(text)), text
        seen_kinds |= {kind for kind, _, _ in certain_spans}
    assert seen_kinds == set(REFERENCE_RULES)


def test_model_detects_pii_missed_by_rules(spans_in):
    cases = {
        "Reach me on {} tonight": ("phone", "(415) 555-0132"),
        "Please call {}.": ("phone", "4155550132"),
        "Send it to {} please": ("email", "jo.doe [at] example [dot] org"),
        "From {}, Monday": ("email", "zoë@bücher.example"),
        "Seen at {} twice": ("ip", "2001:db8:85a3::8a2e:370:7334"),
        "Paid with {} there": ("card", "3782 822463 10005"),
        "Their number is {}.": ("ssn", "219-09-9999"),
        "Transfer to {} today": ("iban", "DE89 3704 0044 0532 0130 00"),
        "Both +1 (269) 555-3296 {} at once": ("card", "4111111111111111"),
        "Both {} 4111111111111111 at once": ("phone", "+1 (269) 555-3296"),
    }
    texts = [template.format(value) for template, (_, value) in cases.items()]
    for text, expected, spans in zip(texts, cases.values(), spans_in(texts)):
        assert expected in [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ]


def test_phone_span_excludes_adjacent_ip_address(spans_in):
    phones = ["+1 (826) 555-4081", "(415) 555-0132", "415-555-0132"]
    texts = [f"Call {phone} 198.51.100.204 now" for phone in phones]
    for phone, text, spans in zip(phones, texts, spans_in(texts)):
        actual = [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        assert actual == [("phone", phone), ("ip", "198.51.100.204")]


def test_non_pii_values_are_not_flagged(spans_in):
    texts = [
        "Your order 4155550132 has shipped.",
        "We met on 2023-07-14 at 10:45:30, and again on 03.11.1998.",
        "Licensed under the Apache License, Version 2.0.",
        "It has 1 234 567 inhabitants and pi is 3.14159265.",
        "The years 1914-1918 and ISBN 978-3-16-148410-0.",
        "Install left-pad@latest and use std::vector.",
        "commit 04dbebab91ab85687d33eeaaf9ac699e1188f962",
    ]
    assert spans_in(texts) == [[]] * len(texts)


def test_precision_recall_and_calibration_on_unseen_examples(spark, spans_in):
    examples = collect_dicts(generate_annotated_examples(spark, 2000, seed=1))
    predicted, ground_truth = {}, set()
    for i, spans in enumerate(spans_in([row["text"] for row in examples])):
        ground_truth |= {(i, *span.values()) for span in examples[i]["spans"]}
        predicted |= {
            (i, span["kind"], span["start"], span["end"]): span for span in spans
        }
    model_probs = {
        key: span["probability"]
        for key, span in predicted.items()
        if not span["certain"]
    }
    precision = len(ground_truth & set(model_probs)) / len(model_probs)
    assert (
        precision > 0.95
        and len(ground_truth & set(predicted)) / len(ground_truth) > 0.93
    )
    assert sum(model_probs.values()) / len(model_probs) == pytest.approx(
        precision, abs=0.04
    )


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spans_in):
    texts = ["7" * 200_000, "1 " * 50_000, "a" * 300_000 + "@", "x@" + "a." * 50_000]
    texts.append("a@b.co " * 8000)
    assert [len(spans) for spans in spans_in(texts)] == [0, 0, 0, 1, 8000]


def test_redaction_changes_only_detected_spans(spark, detector):
    pii_text = "😀 zoë@mail.example.com\ufeff or 10.0.0.1"
    rows = [*edge_case_rows(), (20, pii_text)]
    docs = with_clashing_columns(corpus(spark, rows)).withColumn(
        "n_chars", length("text")
    )
    expected_rows = [*edge_case_rows(), (20, "😀 <EMAIL>\ufeff or <IP>")]
    expected = with_clashing_columns(corpus(spark, expected_rows)).withColumn(
        "n_chars", length("text")
    )
    redacted = detector.redact(docs)
    assert redacted.dtypes == docs.dtypes and to_multiset(redacted) == to_multiset(
        expected
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(redacted))


def test_personal_data_query_orders_spans_by_kind_and_start(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }
    actual = collect_dicts(personal_data(spark, sample_dir), "doc_id")
    assert [row["doc_id"] for row in actual] == sorted(texts)
    for row in actual:
        text = texts[row["doc_id"]]
        reference_spans = [
            ":".join(map(str, span)) for span in find_reference_matches(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(reference_spans).encode()).hexdigest()
        )
        assert sum(row[f"n_{kind}"] for kind in REFERENCE_RULES) == len(reference_spans)
        assert [
            span for span in row["spans"].split(",") if span in reference_spans
        ] == reference_spans
        assert not row["spans"] or re.search(r"@|\+1 |\d{16}|(\.\d+){3}", text)
        for card_match in re.finditer(r"\b[45]\d{15}\b", text):
            assert f"card:{card_match.start()}:{card_match.end()}" in row["spans"]
