"""Strictly typed accessors for JSON values in a VARIANT column.

Spark's casts are lenient: they coerce ``"1.5"`` to a number, ``42`` to a string and ``1.5`` to
the integer 1. These functions return null instead. A missing key is SQL null and a JSON null is a
variant null, so the two remain distinguishable.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_variant_null,
    schema_of_variant,
    try_variant_get,
    when,
)

# Matches a serialized array, object, boolean or number. Spark quotes infinite numbers.
_NON_STRING_PATTERN = (
    r'\A(?:[\[{"]|(?:true|false|-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)\z)'
)


def was_string_or_null(text: Column) -> Column:
    """Return false if ``from_json`` may have coerced this string field from another JSON type."""
    return text.isNull() | ~text.rlike(_NON_STRING_PATTERN)


def as_text(value: Column) -> Column:
    """Return the unescaped text of a JSON string."""
    # Strings are the only JSON values that Spark casts to binary.
    return try_variant_get(value, "$", "binary").cast("string")


def as_number(value: Column) -> Column:
    """Return a JSON number as a double."""
    number = value.try_cast("double")
    # The type check is slow, so run it only for 0 and 1, the values a boolean can cast to.
    is_boolean = number.isin(0, 1) & (schema_of_variant(value) == "BOOLEAN")
    return when(as_text(value).isNull() & ~is_boolean, number)


def as_list(value: Column, element_type: str = "variant") -> Column:
    """Cast a JSON array to an array of ``element_type``; incompatible elements become null."""
    return try_variant_get(value, "$", f"array<{element_type}>")


def as_id(value: Column) -> Column:
    """Parse an integral number or a string of ASCII digits (7, 7.0, "7") as a signed 64-bit id.

    Doubles are rejected because they are already rounded; ``within_limits`` prevents ids from being
    parsed as doubles.
    """
    data_type = schema_of_variant(value)
    is_integer = (
        (data_type == "BIGINT")
        | data_type.like("DECIMAL(%,0)")
        | ((data_type == "STRING") & value.try_cast("string").rlike(r"\A[0-9]+\z"))
    )
    return when(is_integer, value.try_cast("bigint"))


def is_id_or_empty(value: Column) -> Column:
    """Return true if the value is missing, null or a valid id."""
    is_bigint_or_null = value.isNull() | schema_of_variant(value).isin("BIGINT", "VOID")
    return is_bigint_or_null | as_id(value).isNotNull()


def type_name(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    return (
        when(as_text(value).isNotNull(), "string")
        .when(as_number(value).isNotNull(), "number")
        .when(is_variant_null(value), "null")
        .when(as_list(value, "binary").isNotNull(), "array")
        .when(value.try_cast("boolean").isNotNull(), "boolean")
        .otherwise("object")
    )
