"""Integer arithmetic for thresholds, avoiding floating-point errors at the boundary."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit


def ceil_fraction(count: str | Column, fraction: Fraction) -> Column:
    """Return ``ceil(count * fraction)`` for a non-negative count."""
    count_col = col(count) if isinstance(count, str) else count
    dividend = count_col * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", dividend, lit(fraction.denominator))
