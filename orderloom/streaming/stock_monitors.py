"""Live views of item demand from the stock feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, count_distinct, inline, lit

from orderloom.functions.times import period_start
from orderloom.operators.stock import decode_valid_updates, units_taken
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.sources.tables import stream_table
from orderloom.streaming.live_table import LiveTable

WINDOW_HOURS = 24
SLIDE_HOURS = 6
MIN_WINDOW_UNITS = 3

# Items with at least 1/200 of all units are heavy hitters, and those below 1/250 are not. The
# sketch error is under 1/4000 of all units, so the midpoint classifies both cases correctly.
HEAVY_HITTER_THRESHOLD = (1 / 200 + 1 / 250) / 2
MAX_HEAVY_ITEMS = 250
SKETCH_COUNTERS = 10_000


def _decode_updates(messages: DataFrame) -> DataFrame:
    return decode_valid_updates(repartition_if_needed(messages)).drop("order_id")


def _compute_slide_demand(updates: DataFrame) -> DataFrame:
    """Aggregate demand per slide interval to avoid storing it in every overlapping window."""
    slide_start = period_start(timedelta(hours=SLIDE_HOURS)).alias("slide_start")
    units = units_taken(updates, "message_id", slide_start)
    return units.groupBy("slide_start", "item_id").agg(
        count("*").alias("units"), count_distinct("message_id").alias("updates")
    )


def _aggregate_demand(rows: DataFrame, period: str = "slide_start") -> DataFrame:
    return rows.groupBy(period, "item_id").agg(
        F.sum("units").alias("units"), F.sum("updates").alias("updates")
    )


def _select_high_demand_windows(slides: DataFrame) -> DataFrame:
    window = F.window("slide_start", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours")
    demand = _aggregate_demand(
        slides.withColumn("window_start", window["start"]), "window_start"
    )
    return demand.where(col("units") >= MIN_WINDOW_UNITS)


ITEM_DEMAND = LiveTable(
    "slide_start TIMESTAMP, item_id BIGINT, units BIGINT, updates BIGINT",
    narrow_once=_decode_updates,
    contribute=_compute_slide_demand,
    combine=_aggregate_demand,
    present=_select_high_demand_windows,
)


def stream_item_demand(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the high-demand items in each sliding 24-hour window, from deduplicated updates."""
    return ITEM_DEMAND.catch_up(stream_table(spark, data_dir, "stock_messages"), target)


def _build_sketch(messages: DataFrame) -> DataFrame:
    sketch = call_function("approx_top_k_accumulate", "item_id", lit(SKETCH_COUNTERS))
    units = units_taken(_decode_updates(messages))
    return units.agg(sketch.alias("sketch"), count("*").alias("total_units"))


def _merge_sketches(rows: DataFrame) -> DataFrame:
    sketch = call_function("approx_top_k_combine", "sketch", lit(SKETCH_COUNTERS))
    return rows.agg(sketch.alias("sketch"), F.sum("total_units").alias("total_units"))


def _select_heavy_items(stored: DataFrame) -> DataFrame:
    top_k = call_function("approx_top_k_estimate", "sketch", lit(MAX_HEAVY_ITEMS))
    items = stored.select(
        inline(top_k).alias("item_id", "units_estimate"), "total_units"
    )
    return items.where(
        col("units_estimate") >= HEAVY_HITTER_THRESHOLD * col("total_units")
    )


HEAVY_ITEMS = LiveTable(
    "sketch STRUCT<sketch: BINARY, maxItemsTracked: INT, itemDataType: BIGINT, "
    "itemDataTypeDDL: STRING>, total_units BIGINT",
    contribute=_build_sketch,
    combine=_merge_sketches,
    present=_select_heavy_items,
)


def approx_heavy_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate the heavy hitters in the stock feed using a fixed-size frequent-items sketch."""
    return HEAVY_ITEMS.catch_up(stream_table(spark, data_dir, "stock_messages"), target)
