"""Exact quantiles per currency, without sorting a currency's rows.

The first pass builds a histogram to locate the bucket (``band``) containing each target rank. The
second pass counts individual values within those buckets only.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, shiftright, when

from orderloom.functions.numbers import ceil_fraction
from orderloom.functions.structs import make_struct


def with_currency_quantiles(
    df: DataFrame,
    value_col: str,
    fractions: Mapping[str, Fraction],
    band_bits: int = 16,
) -> DataFrame:
    """Add each currency's row count n as ``population``, and its named quantiles of ``value_col``.

    The quantile for a fraction f is the value at rank ceil(f * n) in ascending order. ``value_col``
    must hold non-null integers; each bucket spans ``2 ** band_bits`` values. ``currency`` must be
    one of the routed codes, which limits both broadcasts to a few rows.
    """
    bucketed = df.select(
        "currency", value_col, shiftright(value_col, band_bits).alias("band")
    )
    candidates = bucketed.join(
        broadcast(_locate_quantile_bands(bucketed, fractions)), ["currency", "band"]
    )
    value_counts = candidates.groupBy(
        "currency", "population", "name", "position", value_col
    ).count()
    at_or_above_rank = _with_cumulative_count(
        value_counts, value_col, "currency", "name"
    ).where("reach >= position")
    quantiles = at_or_above_rank.groupBy("currency", "population").agg(
        *(
            F.min(when(col("name") == name, col(value_col))).alias(name)
            for name in fractions
        )
    )
    return df.join(broadcast(quantiles), "currency")


def _locate_quantile_bands(
    bucketed: DataFrame, fractions: Mapping[str, Fraction]
) -> DataFrame:
    """Find each quantile's bucket (``band``) and its ``position`` in that bucket, per currency."""
    histogram = _with_cumulative_count(
        bucketed.groupBy("currency", "band").count(), "band", "currency"
    )
    target_ranks = (
        make_struct(name=lit(name), overall=ceil_fraction("population", fraction))
        for name, fraction in fractions.items()
    )
    bucket_offset = col("reach") - col("count")
    return (
        histogram.withColumn(
            "population", F.sum("count").over(Window.partitionBy("currency"))
        )
        .select("*", inline(array(*target_ranks)))
        .withColumn("position", col("overall") - bucket_offset)
        .where(col("position").between(1, col("count")))
        .select("currency", "band", "population", "name", "position")
    )


def _with_cumulative_count(counts: DataFrame, order: str, *keys: str) -> DataFrame:
    """Add ``reach``, the cumulative sum of ``count`` within each key."""
    return counts.withColumn(
        "reach", F.sum("count").over(Window.partitionBy(*keys).orderBy(order))
    )
