"""Split a customer's full name into the first and last name stored in the payment histories."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from orderloom.functions.text import BLANK, get_split_part


def is_bad_name(name: Column) -> Column:
    """Return true if the name contains no space. A null name is considered valid."""
    return name.isNotNull() & ~name.contains(" ")


def first_name(name: Column) -> Column:
    """Return the text before the first space; blank for a null name, null for an invalid one."""
    return _word(name, 1)


def last_name(name: Column) -> Column:
    """Return the second word, not the last, to match historical data: "Dr. Ann Lee" gives "Ann"."""
    return _word(name, 2)


def _word(name: Column, position: int) -> Column:
    return when(name.isNull(), BLANK).when(
        name.contains(" "), get_split_part(name, " ", position)
    )
