"""Split strings on a separator, without trimming or dropping empty parts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    regexp_extract_all,
    substr,
    substring_index,
)

# Placeholder stored in the payment histories for a missing name or address field.
BLANK = " "


def get_split_part(text: Column, separator: str, position: int) -> Column:
    """Return the part at the 1-based ``position``. The text must have at least that many parts."""
    prefix = substring_index(text, separator, position)
    return prefix if position == 1 else substring_index(prefix, separator, -1)


def after(text: Column, separator: str, count: int) -> Column:
    """Return the substring after the ``count``-th separator, which must be present."""
    return substr(
        text, length(substring_index(text, separator, count)) + len(separator) + 1
    )


def is_non_empty(column: str) -> Column:
    """Return a predicate matching non-null, non-empty strings."""
    return col(column) != ""


def words(text: Column) -> Column:
    """Tokenize on whitespace and commas. Return an empty array for null input."""
    return coalesce(regexp_extract_all(text, lit(r"[^\s,]+"), 0), array())
