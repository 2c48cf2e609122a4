"""Strict JSON parsing with Spark's built-in parsers. Malformed payloads never cause a failure.

A payload is well formed if it is valid UTF-8 containing one strict JSON object, optionally
surrounded by whitespace. For duplicate keys, the last value is used.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the payload's
hash is appended as a sentinel, which the parser reaches only if there is no trailing content.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    length,
    lit,
    rtrim,
    substring,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

from orderloom.functions.json_limits import within_limits
from orderloom.plans.expressions import (
    evaluate_once,
    built_once,
    with_column_once,
    with_fields_once,
)

_SENTINEL = "_seal"
_CORRUPT_RECORD_COLUMN = "_misfit"
_PARSED_COLUMN = "_read"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def variant_struct_type(keys: Iterable[str]) -> str:
    """Return the DDL string for a struct with one VARIANT field per JSON key."""
    return "struct<" + ", ".join(f"{key}: variant" for key in keys) + ">"


def may_contain_code(code: str) -> Column:
    """Build a prefilter that keeps every raw payload that could contain ``code`` as a JSON string.

    An ASCII letter or digit can appear literally or as a Unicode escape. If ``code`` contains any
    other character, nothing is filtered out.
    """
    if not (code.isascii() and code.isalnum()):
        return lit(True)
    patterns = sorted({code, *(f"\\u00{ord(character) // 16}" for character in code)})
    return reduce(
        or_, (col("payload").cast("string").contains(pattern) for pattern in patterns)
    )


def parse_payloads(messages: DataFrame, object_type: str) -> DataFrame:
    """Add ``document``: the payload parsed as ``object_type``, or null if it is malformed."""
    _allow_duplicate_keys(messages.sparkSession)
    return with_column_once(messages, "document", _parse_document(object_type))


@dataclass(frozen=True, eq=False)
class PayloadDecoder:
    """Decode payloads into typed columns using a fast path with a VARIANT fallback.

    ``from_json`` parses a schema-conforming message much faster than extracting VARIANT fields, but
    it cannot distinguish a missing key from a null. It runs first, and only messages with an
    inconclusive result are parsed again as VARIANT.

    Attributes:
        types: The expected Spark SQL type of each key.
        from_typed: Builds a struct of the output columns from a message that matches ``types``, or
            returns null to trigger the fallback.
        from_variant: Builds the same struct from a struct with one VARIANT per key. Its input is
            null if the message is malformed.
    """

    types: Mapping[str, str]
    from_typed: Callable[[Column], Column]
    from_variant: Callable[[Column], Column]

    def decode(self, messages: DataFrame) -> DataFrame:
        """Add the decoded columns to each message."""
        _allow_duplicate_keys(messages.sparkSession)
        decoded = messages.withColumn(_PARSED_COLUMN, self._first_try()).withColumn(
            _PARSED_COLUMN, self._decision()
        )
        return with_fields_once(decoded, _PARSED_COLUMN)

    @built_once
    def _first_try(self) -> Column:
        fields = {**self.types, _SENTINEL: "bigint", _CORRUPT_RECORD_COLUMN: "string"}
        schema = ", ".join(f"{key} {dtype}" for key, dtype in fields.items())
        return from_json(_object_with_sentinel(), schema, _STRICT_JSON_OPTIONS)

    @built_once
    def _decision(self) -> Column:
        typed = col(_PARSED_COLUMN)
        is_valid = typed[_CORRUPT_RECORD_COLUMN].isNull() & (
            typed[_SENTINEL] == _seal()
        )
        fallback = evaluate_once(
            _parse_document(variant_struct_type(self.types)), self.from_variant
        )
        return coalesce(when(is_valid, self.from_typed(typed)), fallback)


def _allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in VARIANT parsing, which Spark exposes only as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_document(object_type: str) -> Column:
    def extract_document(parsed: Column) -> Column:
        sentinel_matches = try_variant_get(parsed, "$[1]", "bigint") == _seal()
        return when(sentinel_matches, try_variant_get(parsed, "$[0]", object_type))

    return evaluate_once(try_parse_json(_array_with_sentinel()), extract_document)


def _array_with_sentinel() -> Column:
    """Build a JSON array that starts with the payload and its sentinel."""
    elements = concat(_as_text(col("payload")), lit(","), _seal().cast("string"))
    return concat(lit("["), evaluate_once(elements, within_limits), lit("]"))


def _object_with_sentinel() -> Column:
    """Insert the sentinel key before the payload's closing brace, or return null if it has none."""
    suffix = concat(lit(f',"{_SENTINEL}":'), _seal().cast("string"), lit("}"))

    def strip_brace(payload: Column) -> Column:
        without_last_byte = substring(payload, 1, length(payload) - 1)
        return when(substring(payload, -1, 1) == b"}", without_last_byte)

    trimmed = rtrim(_as_text(col("payload")), lit(" \t\r\n")).cast("binary")
    return concat(
        _as_text(coalesce(strip_brace(col("payload")), strip_brace(trimmed))), suffix
    )


def _seal() -> Column:
    return xxhash64("payload")


def _as_text(content: Column) -> Column:
    return try_validate_utf8(content.cast("string"))
