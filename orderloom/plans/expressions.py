"""Helpers that avoid rebuilding or re-evaluating expensive expressions."""

from collections.abc import Callable, Hashable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    explode,
    inline,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
)


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse a payload once per predicate. A generator blocks this predicate pushdown, and exploding a
    single-element array is a generator that leaves the rows unchanged.
    """
    return df.withColumn(name, explode(F.array(value)))


def with_fields_once(df: DataFrame, struct_column: str) -> DataFrame:
    """Flatten a struct column, using the same pushdown barrier as ``with_column_once``."""
    return df.select("*", inline(F.array(struct_column))).drop(struct_column)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an integer array, such as a cumulative sum.

    Appending to an array copies it, so a fold would be quadratic. This uses a logarithmic number of
    passes instead, doubling the stride each time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), length(F.bin(size(array))) - 1)
        return aggregate(levels, array.cast("array<int>"), scan_step)

    return evaluate_once(values, scan)


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per Spark context.

    Each step of building an expression calls into the JVM, which a streaming query would otherwise
    repeat for every micro-batch.
    """

    @cache
    def build_for_context(context: SparkContext, *args: Hashable) -> Column:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Column:
        return build_for_context(SparkContext.getOrCreate(), *args)

    return wrapper
