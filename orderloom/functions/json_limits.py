"""Normalize the rare JSON text that would exceed Spark's parser limits or lose precision.

The parser is limited to 1,000 nesting levels, 1,000 digits and 50,000-character keys, and rounds
numbers with an exponent or over 38 digits. The output is valid JSON if and only if the input is.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    encode,
    flatten,
    floor,
    greatest,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    rpad,
    rtrim,
    sort_array,
    struct,
    transform,
    when,
)

from orderloom.plans.expressions import evaluate_once, prefix_scan

_MAX_NESTING_DEPTH = 500
_MAX_KEY_LENGTH = 50_000

_LOSSY_NUMBER_PATTERN = r"[0-9][eE][-+]?[0-9]++\s*+[,\]}]|[0-9.]{38}"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
# Matches a string (with its colon if it is a key), the rest of the input from a malformed string,
# a bracket, a candidate number, or a run of other characters.
_TOKEN_PATTERN = rf'(?s){_STRING_PATTERN}(?:[ \t\r\n]*+:)?|".*|[\[\]{{}}]|[-0-9][-+.0-9eE]*+|[^"\[\]{{}}0-9-]++'
_NUMBER_PATTERN = r"\A(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([-+]?[0-9]++))?\z"
_MAX_ID_DIGITS = 19


def within_limits(elements: Column) -> Column:
    """Rewrite the comma-separated JSON values in ``elements`` so the parser reads them exactly.

    Integers of up to 19 digits are written in plain notation, and other numbers as the nearest
    double. Oversized keys are replaced with their length. Containers nested too deeply are replaced
    with an empty array and appended as extra elements, so they are still validated.
    """
    needs_rewrite = (
        elements.rlike(_LOSSY_NUMBER_PATTERN)
        | (octet_length(elements) > _MAX_KEY_LENGTH)
        | (regexp_count(elements, lit(r"[\[{]")) > _MAX_NESTING_DEPTH)
    )
    tokens = transform(
        regexp_extract_all(elements, lit(_TOKEN_PATTERN), 0), _normalize_token
    )
    return when(needs_rewrite, evaluate_once(tokens, _flatten_deep_nesting)).otherwise(
        elements
    )


def _normalize_token(token: Column) -> Column:
    key = rtrim(token, lit(" \t\r\n:"))
    utf16_units = length(encode(key, "UTF-16BE")) / 2
    is_long_key = (
        token.endswith(":")
        & (utf16_units > _MAX_KEY_LENGTH)
        & key.rlike(rf"\A{_STRING_PATTERN}\z")
    )
    return (
        when(is_long_key, concat(lit('"<'), length(key) - 2, lit(' characters>":')))
        .when(token.rlike(_NUMBER_PATTERN), _normalize_number(token))
        .otherwise(token)
    )


def _normalize_number(token: Column) -> Column:
    sign, integer_part, fraction, exponent = (
        regexp_extract(token, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    shift = coalesce(exponent.try_cast("double"), lit(0.0))
    integer_length = length(digits) - length(fraction) + shift
    is_integer = integer_length.between(length(rtrim(digits, lit("0"))), _MAX_ID_DIGITS)

    double_text = replace(
        token.cast("double").cast("string"), lit("Infinity"), lit("1E999")
    )
    return (
        when(digits == "", "0")
        .when(is_integer, concat(sign, rpad(digits, integer_length.cast("int"), "0")))
        .when(double_text.contains("E"), double_text)
        .otherwise(concat(double_text, lit("E0")))
    )


def _flatten_deep_nesting(tokens: Column) -> Column:
    """Sort tokens by nesting depth bucket, leaving a placeholder for each moved container."""

    def is_opening(token: Column) -> Column:
        return token.isin("[", "{")

    def is_closing(token: Column) -> Column:
        return token.isin("]", "}")

    def assign_bucket(depth: Column, index: Column) -> Column:
        token = tokens[index]
        level = greatest(depth + is_closing(token).cast("int"), lit(0))
        bucket = floor(level / _MAX_NESTING_DEPTH)

        def make_part(bucket: Column, text: Column) -> Column:
            return struct(bucket.alias("band"), index.alias("at"), text.alias("text"))

        moved_parts = array(
            make_part(bucket - 1, lit("[]")), make_part(bucket, concat(lit(","), token))
        )
        starts_bucket = (
            is_opening(token) & (bucket > 0) & (level % _MAX_NESTING_DEPTH == 0)
        )
        return when(starts_bucket, moved_parts).otherwise(
            array(make_part(bucket, token))
        )

    depth_deltas = transform(
        tokens,
        lambda token: is_opening(token).cast("int") - is_closing(token).cast("int"),
    )
    parts = flatten(
        transform(prefix_scan(depth_deltas, lambda a, b: a + b), assign_bucket)
    )
    return array_join(sort_array(parts)["text"], "")
