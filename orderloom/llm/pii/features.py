"""Features for classifying a candidate span: its format and the surrounding words and symbols."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    regexp_count,
    translate,
    when,
)

from orderloom.llm.pii.patterns import (
    PII_CUES,
    NON_PII_CUES,
    PII_KINDS,
    extract_digits,
    is_ipv4,
    passes_luhn,
    passes_mod97,
)

# Common formats for each PII kind.
_TYPICAL_PII_PATTERNS = {
    "email": r"(?:\.|[\])] ?)\p{L}{2,12}$",
    "ip": (
        r"^(?:[0-9]+(?:\.|\[\.\])){3}"
        r"|^\p{XDigit}{4}:(?:.*:)?:.*\p{XDigit}$|^\p{XDigit}{4}(?::\p{XDigit}+){7}$"
    ),
    "card": r"^[3-6][0-9]{3}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})$",
    "phone": r"^\+|^\([0-9]+\)|^[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}$|^0[1-9][0-9]{0,3}[ ./]",
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-[0-9]{4}$",
    "iban": r"^.{15,}$",
}
# Non-PII number formats: dates, lists of years, decimals and numbers with thousands separators.
_NON_PII_PATTERNS = (
    r"^(?:19|20)[0-9]{2}[./-][01][0-9][./-][0-3][0-9]",
    r"^[0-3]?[0-9][./-][0-3][0-9][./-](?:19|20)[0-9]{2}",
    r"^(?:(?:1[5-9]|20)[0-9]{2}(?:[ /-]|$))++$",
    r"^[0-9]+\.[0-9]+$|^[1-9][0-9]{0,2}(?:[ .][0-9]{3})++$",
)
_COUNT_FEATURE_PATTERNS = ("[0-9]+", r"\p{L}", " ", r"\.", "-", ":")


def extract_span_features(span: Column) -> Column:
    """Build a numeric feature array from a span's ``kind``, ``value``, ``before`` and ``after``."""
    kind, value, before, after = (
        span[name] for name in ("kind", "value", "before", "after")
    )

    def select_by_kind(conditions: dict[str, Column]) -> Column:
        branches = (
            when(kind == pii_kind, condition)
            for pii_kind, condition in conditions.items()
        )
        return coalesce(*branches, lit(False))

    validity_checks = {
        "card": passes_luhn(value),
        "iban": passes_mod97(value),
        "ip": is_ipv4(translate(value, "[]", "")),
    }
    features = [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        length(value),
        length(extract_digits(value)),
        *(regexp_count(value, lit(pattern)) for pattern in _COUNT_FEATURE_PATTERNS),
        select_by_kind(validity_checks),
        select_by_kind(
            {
                pii_kind: value.rlike(pattern)
                for pii_kind, pattern in _TYPICAL_PII_PATTERNS.items()
            }
        ),
        value.rlike("|".join(_NON_PII_PATTERNS)),
        select_by_kind(
            {
                pii_kind: _has_preceding_cue(before, cues)
                for pii_kind, cues in PII_CUES.items()
            }
        ),
        _has_preceding_cue(before, NON_PII_CUES),
        before.rlike(r"[\w#$€£]\z|[0-9][.,-]\z") | after.rlike(r"^[\w%€]|^[.,-][0-9]"),
    ]
    return array(*(feature.cast("double") for feature in features))


def _has_preceding_cue(before: Column, cues: Iterable[str]) -> Column:
    """Check whether a cue word precedes the span with at most two words in between."""
    return before.rlike(rf"(?iU)\b(?:{'|'.join(cues)})(?:\W++\w++){{0,2}}\W*+\z")
