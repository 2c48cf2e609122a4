"""Item-level sales, price and stock reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from orderloom.functions.money import to_cents
from orderloom.functions.times import period_start, utc_day, utc_month
from orderloom.operators.decoding import explode_order_items
from orderloom.operators.ordered import top_per_group, with_running_totals
from orderloom.operators.routing import filter_currency, routed
from orderloom.operators.stock import decode_valid_updates, units_taken
from orderloom.plans.lineage import checkpoint
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.plans.skew import HotKeys
from orderloom.schemas import MESSAGE_SORT_KEYS
from orderloom.sources.tables import read_table


def top_items_by_month(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top items by units sold per month and currency, with their stock item names."""
    units = _sold_units(read_table(spark, data_dir, "order_archive"))
    sales = units.groupBy(utc_month().alias("month_start"), "currency", "item_id").agg(
        F.count("*").alias("units"),
        count_distinct("message_id").alias("messages"),
        coalesce(F.sum(to_cents(col("price"))), lit(0)).alias("revenue_cents"),
    )
    sort_keys = [desc("units"), desc("revenue_cents"), "item_id"]
    top_items = top_per_group(
        sales, ["month_start", "currency"], sort_keys, count, "sales_rank"
    )
    return top_items.join(
        read_table(spark, data_dir, "stock_levels"), "item_id", "left"
    ).select(
        "month_start",
        "currency",
        "sales_rank",
        "item_id",
        "item_name",
        "units",
        "messages",
        "revenue_cents",
    )


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history per item and currency from each day's most common price."""
    units = _sold_units(read_table(spark, data_dir, "order_archive")).where("price > 0")
    item_keys = ["item_id", "currency"]
    daily_prices = (
        units.groupBy(*item_keys, utc_day().alias("day"), "price")
        .count()
        .groupBy(*item_keys, "day")
        .agg(min_by("price", struct(-col("count"), "price")).alias("price"))
    )
    # Window partitions hold one row per day, so their size is bounded by the date range.
    date_window = Window.partitionBy(*item_keys).orderBy("day")
    flagged_prices = daily_prices.withColumns(
        {
            "number": row_number().over(date_window),
            "days": F.count("*").over(Window.partitionBy(*item_keys)),
            "continues": lag("price").over(date_window).eqNullSafe(col("price")),
        }
    )
    next_start = coalesce(lead("number").over(date_window), col("days") + 1)
    return flagged_prices.where("NOT continues").select(
        *item_keys,
        col("day").alias("valid_from"),
        lead("day").over(date_window).alias("valid_to"),
        "price",
        (next_start - col("number")).alias("selling_days"),
    )


def item_price_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 2.0
) -> DataFrame:
    """Find USD order lines that are unlisted, unpriced or mispriced.

    A line is mispriced if it differs from the list price by more than a factor of ``tolerance``.
    """
    orders = filter_currency(read_table(spark, data_dir, "order_archive"), "USD")
    lines = (
        explode_order_items(_priced_items(orders), "message_id")
        .select("message_id", "line_no", "item.*")
        .where(isnotnull("item_id"))
    )
    price_list = read_table(spark, data_dir, "stock_levels").select(
        "item_id", "list_price", lit(True).alias("listed")
    )
    price = col("price")
    list_price = col("list_price")
    finding = (
        when(isnull("listed"), "unlisted")
        .when(price.isNull(), "no_price")
        .when((list_price > 0) & (price > list_price * tolerance), "too_high")
        .when((list_price > 0) & (price < list_price / tolerance), "too_low")
    )
    hot_keys = HotKeys.of(orders.select(explode("order_items.id").alias("id")), "id")
    return (
        hot_keys.join(lines, price_list, "item_id", "left")
        .select(*lines.columns, "list_price", finding.alias("finding"))
        .where(isnotnull("finding"))
    )


def stock_out_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each oversold item, find the first update that exceeded its stock and the units owed.

    Daily totals identify the stock-out day, so only that day's updates need to be sorted.
    """
    updates = decode_valid_updates(
        repartition_if_needed(read_table(spark, data_dir, "stock_messages"))
    )
    day = period_start(timedelta(days=1)).alias("day")
    units = units_taken(
        checkpoint(updates.distinct()), *MESSAGE_SORT_KEYS, "order_id", day
    )
    opening_stock = (
        read_table(spark, data_dir, "stock_levels")
        .where(isnotnull("on_hand"))
        .select("item_id", greatest("on_hand", lit(0)).alias("opening_units"))
    )

    # Window partitions hold one row per day, so their size is bounded by the date range.
    item_window = Window.partitionBy("item_id")
    prior_demand = F.sum("count").over(item_window.orderBy("day")) - col("count")
    stock_out_days = (
        units.groupBy("item_id", "day")
        .count()
        .join(opening_stock, "item_id")
        .withColumn("left", col("opening_units") - prior_demand)
        .withColumn(
            "units_owed", F.sum("count").over(item_window) - col("opening_units")
        )
        .where(col("left").between(0, col("count") - 1))
    )

    item_day_keys = ["item_id", "day"]
    hot_keys = HotKeys.of(units, *item_day_keys)
    stock_out_units = hot_keys.join(units, stock_out_days, item_day_keys).withColumn(
        "unit", lit(1)
    )
    running_totals = with_running_totals(
        stock_out_units, item_day_keys, MESSAGE_SORT_KEYS, {"taken": "unit"}, hot_keys
    )
    return running_totals.where(col("taken") == col("left") + 1).select(
        "item_id",
        "opening_units",
        "message_id",
        "order_id",
        col("publish_time").alias("oversold_at"),
        "units_owed",
    )


def _priced_items(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate messages, pruning their items to ``item_id`` and ``price`` at scan time."""
    ids = col("order_items.id").alias("item_id")
    prices = col("order_items.price").alias("price")
    pruned = orders.select(
        "message_id", *extra_cols, arrays_zip(ids, prices).alias("order_items")
    )
    return pruned.dropDuplicates(["message_id"])


def _sold_units(orders: DataFrame) -> DataFrame:
    """Explode deduplicated messages in routed currencies into one row per unit with an item id."""
    messages = _priced_items(routed(orders), "publish_time", "currency")
    units = messages.select("*", inline("order_items")).drop("order_items")
    return units.where(isnotnull("item_id"))
