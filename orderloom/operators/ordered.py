"""Skew-tolerant window functions.

A standard window sorts all rows of a key in one task. Regular keys still use that approach, while
the rows of hot keys are split into equally sized range partitions. The window runs within each
partition, and one summary row per partition corrects the results across partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from orderloom.plans.lineage import checkpoint
from orderloom.plans.parallelism import get_shuffle_parallelism
from orderloom.plans.skew import HotKeys

_RANGE_PARTITION_COLUMN = "_slice"


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and its lag and lead values.

    ``previous`` and ``following`` are structs of the ``carry`` columns, null for a key's first and
    last row respectively. Keys must not be null, and ``order`` must be unique within a key.
    """
    carry_struct = struct(*carry)

    def apply_window(subset_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return subset_df.withColumns(
            {
                "position": row_number().over(window).cast("bigint"),
                "previous": lag(carry_struct).over(window),
                "following": lead(carry_struct).over(window),
            }
        )

    if not hot:
        return apply_window(df, *keys)
    regular_df, hot_df = _split_hot_keys(df, keys, order, hot)
    summaries = hot_df.groupBy(*keys, _RANGE_PARTITION_COLUMN).agg(
        count("*").alias("_size"),
        min_by(carry_struct, struct(*order)).alias("_first"),
        max_by(carry_struct, struct(*order)).alias("_last"),
    )
    summary_window = Window.partitionBy(*keys).orderBy(_RANGE_PARTITION_COLUMN)
    boundaries = summaries.select(
        *keys,
        _RANGE_PARTITION_COLUMN,
        (F.sum("_size").over(summary_window) - F.col("_size")).alias("_offset"),
        lag("_last").over(summary_window).alias("_before"),
        lead("_first").over(summary_window).alias("_after"),
    )
    hot_result = (
        apply_window(hot_df, *keys, _RANGE_PARTITION_COLUMN)
        .join(boundaries, [*keys, _RANGE_PARTITION_COLUMN])
        .select(
            *df.columns,
            (F.col("position") + F.col("_offset")).alias("position"),
            coalesce("previous", "_before").alias("previous"),
            coalesce("following", "_after").alias("following"),
        )
    )
    return apply_window(regular_df, *keys).unionByName(hot_result)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    hot: HotKeys,
) -> DataFrame:
    """Add a running total, including the current row, for each ``name: column`` in ``totals``.

    Keys and summed columns must not be null. Ties in ``order`` are broken arbitrarily.
    """

    def apply_window(subset_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return subset_df.withColumns(
            {name: F.sum(col).over(frame) for name, col in totals.items()}
        )

    if not hot:
        return apply_window(df, *keys)
    regular_df, hot_df = _split_hot_keys(df, keys, order, hot)
    summaries = hot_df.groupBy(*keys, _RANGE_PARTITION_COLUMN).agg(
        *(F.sum(col).alias(name) for name, col in totals.items())
    )
    summary_window = Window.partitionBy(*keys).orderBy(_RANGE_PARTITION_COLUMN)
    offsets = struct(
        *(
            (F.sum(name).over(summary_window) - F.col(name)).alias(name)
            for name in totals
        )
    )
    hot_result = (
        apply_window(hot_df, *keys, _RANGE_PARTITION_COLUMN)
        .join(
            summaries.select(*keys, _RANGE_PARTITION_COLUMN, offsets.alias("_earlier")),
            [*keys, _RANGE_PARTITION_COLUMN],
        )
        .withColumns({name: F.col(name) + F.col("_earlier")[name] for name in totals})
        .drop(_RANGE_PARTITION_COLUMN, "_earlier")
    )
    return apply_window(regular_df, *keys).unionByName(hot_result)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so no task receives a whole hot key.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= n)


def _split_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    is_hot = hot.holds(*keys)
    hot_df = df.where(is_hot).repartitionByRange(
        get_shuffle_parallelism(df.sparkSession), *keys, *order
    )
    # Spark resamples the range bounds on each evaluation; checkpoint to keep partition ids stable.
    return df.where(~is_hot), checkpoint(
        hot_df.withColumn(_RANGE_PARTITION_COLUMN, spark_partition_id())
    )
