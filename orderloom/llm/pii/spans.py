"""Column expressions for text spans, near-linear in the text length and the number of spans.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code point positions,
and ``end`` is exclusive.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    concat,
    decode,
    encode,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from orderloom.plans.expressions import evaluate_once, prefix_scan

CONTEXT_CHARACTERS = 32
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_matches(text: Column, kind: str, pattern: str) -> Column:
    """Return leftmost non-overlapping matches with ``value`` and ``before``/``after`` context.

    Spark extracts matches without their offsets, so these are derived from the lengths of the
    matches and of the gaps between them.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return struct(
                lit(kind).alias("kind"),
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                right(gaps[index], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(prefix_scan(lengths, lambda a, b: a + b), build_span)

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return evaluate_once(gaps, lambda gaps: build_spans(values, gaps))

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def with_previous_max_end(spans: Column) -> Column:
    """Sort spans by start, longest first, and add ``reach``, the maximum end of preceding spans.

    The sort is stable: spans with equal offsets keep their input order.
    """

    def add_sort_key(span: Column, index: Column) -> Column:
        return struct(span["start"], -span["end"], index, span.alias("span"))

    def add_max_end(sorted_spans: Column) -> Column:
        max_ends = concat(array(lit(0)), prefix_scan(sorted_spans["end"], greatest))
        return evaluate_once(
            max_ends,
            lambda max_ends: transform(
                sorted_spans,
                lambda span, index: span.withField("reach", max_ends[index]),
            ),
        )

    return evaluate_once(
        sort_array(transform(spans, add_sort_key))["span"], add_max_end
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``<EMAIL>``. Overlapping spans share one tag."""

    def build_redacted_text(sorted_spans: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so slicing is linear in the slice length. The decoder strips one
            # leading BOM, so prepend one to preserve any BOM in the text itself.
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BOM), chunk), "UTF-32")

        def render_segment(span: Column) -> Column:
            tag = concat(lit("<"), upper(span["kind"]), lit(">"))
            prefix = slice_text(span["reach"], span["start"])
            return when(span["start"] >= span["reach"], concat(prefix, tag))

        suffix = slice_text(array_max(sorted_spans["end"]), length(text))
        return concat(array_join(transform(sorted_spans, render_segment), ""), suffix)

    def redact(sorted_spans: Column) -> Column:
        return evaluate_once(
            encode(text, "UTF-32"),
            lambda utf32: build_redacted_text(sorted_spans, utf32),
        )

    return when(
        size(spans) > 0, evaluate_once(with_previous_max_end(spans), redact)
    ).otherwise(text)
