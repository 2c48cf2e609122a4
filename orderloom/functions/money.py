"""Rounding for monetary amounts, which orders store as binary floating point.

Reports sum integer cents, so totals do not depend on how Spark partitions the rows. Converting to
cents returns null if the amount is not finite or the result overflows 64 bits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, when

# At or above this magnitude, adjacent doubles are more than a cent apart, so rounding is a no-op.
_CENT_PRECISION_LIMIT = 2.0**46


def round_amount(amount: Column) -> Column:
    """Round the exact binary value to two decimal places using half-even rounding.

    2.675 is stored just below the tie and gives 2.67; 2.665 is stored just above and gives 2.67
    too. Spark's ``round`` and ``bround`` use the decimal representation, so neither gets both right.
    ``amount`` is evaluated several times, so pass a column rather than an expensive expression.
    """
    scaled = amount * 100
    # Recover the multiplication's rounding error. 100 is 64 + 32 + 4, and each step here is exact.
    rounding_error = amount * 64 - scaled + amount * 32 + amount * 4
    is_halfway = F.abs(scaled - rint(scaled)) == 0.5
    cents = rint(
        when(is_halfway, scaled + signum(rounding_error) / 2).otherwise(scaled)
    )
    return when(F.abs(amount) < _CENT_PRECISION_LIMIT, cents / 100).otherwise(amount)


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents, rounded to the nearest integer."""
    return round_to_integer(amount * 100)


def round_to_integer(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero."""
    nearest = rint(value)
    is_halfway = F.abs(value - nearest) == 0.5
    return (
        when(is_halfway, value + signum(value) / 2)
        .otherwise(nearest)
        .try_cast("bigint")
    )
