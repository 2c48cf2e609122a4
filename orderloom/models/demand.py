"""Forecast daily demand per item for restocking.

Most items sell too rarely to estimate their own weekly seasonality, so the forecast is top-down:
total demand across the feed for each weekday, multiplied by the item's share. Both are
exponentially weighted averages that favour recent days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    pmod,
    sequence,
)

from orderloom.functions.times import utc_day
from orderloom.operators.deliveries import deduplicate_messages
from orderloom.operators.stock import decode_valid_updates, units_taken
from orderloom.plans.lineage import checkpoint
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.sources.tables import read_table

HALF_LIFE_DAYS = 28
_DAILY_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)


def daily_demand(updates: DataFrame) -> DataFrame:
    """Count ``units`` per ``item_id`` and ``day``. Days without demand are omitted."""
    deduped = deduplicate_messages(updates, utc_day().alias("day"), "items_list")
    return (
        units_taken(deduped, "day")
        .groupBy("item_id", "day")
        .agg(count("*").alias("units"))
    )


def forecast_demand(demand: DataFrame, start: date, days: int) -> DataFrame:
    """Predict ``forecast_units`` per ``item_id`` and ``forecast_day`` from pre-``start`` demand."""
    age = datediff(lit(start), "day")
    history = demand.where(age > 0).withColumns(
        {"age": age, "weighted": col("units") * F.pow(lit(_DAILY_DECAY), age)}
    )
    item_totals = history.groupBy("item_id").agg(F.sum("weighted").alias("weighted"))
    item_days = item_totals.withColumn(
        "ahead", explode(sequence(lit(0), lit(days - 1)))
    )
    return item_days.select(
        "item_id",
        date_add(lit(start), "ahead").alias("forecast_day"),
        (col("weighted") * _weekday_rates(history)[col("ahead") % 7]).alias(
            "forecast_units"
        ),
    )


def item_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 3, 18), days: int = 14
) -> DataFrame:
    """Return daily forecast and actual units from ``start`` for each item with earlier demand."""
    updates = decode_valid_updates(
        repartition_if_needed(read_table(spark, data_dir, "stock_messages"))
    )
    demand = checkpoint(daily_demand(updates))
    actual = demand.where(col("day") >= start).withColumnRenamed("day", "forecast_day")
    return (
        forecast_demand(demand, start, days)
        .join(actual, ["item_id", "forecast_day"], "left")
        .select(
            "item_id",
            "forecast_day",
            coalesce("units", lit(0)).alias("actual_units"),
            "forecast_units",
        )
    )


def _weekday_rates(history: DataFrame) -> Column:
    """Return the expected units per weighted historical unit for the first seven forecast days."""
    weekday = pmod(-col("age"), lit(7))
    totals = history.groupBy(weekday).agg(F.sum("weighted"), F.max("age")).collect()
    units = {weekday: weighted for weekday, weighted, _ in totals}
    history_days = max((max_age for _, _, max_age in totals), default=0)
    if not sum(units.values()):
        return lit([0.0] * 7)

    # Exposure covers every day since the start of the history, including zero-demand days.
    exposure = [0.0] * 7
    for age in range(1, history_days + 1):
        exposure[-age % 7] += _DAILY_DECAY**age
    rates = [
        (
            units.get(weekday, 0.0) / sum(units.values()) / days
            if days
            else 1 / sum(exposure)
        )
        for weekday, days in enumerate(exposure)
    ]
    return lit(rates)
