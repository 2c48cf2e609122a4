"""Revenue reports by day, month and location, in integer cents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    grouping,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    nullif,
    sequence,
    trim,
    trunc,
    when,
)

from orderloom.functions.money import to_cents, round_to_integer
from orderloom.functions.times import utc_day, utc_month
from orderloom.operators.deliveries import latest_per_order, deduplicate_messages
from orderloom.operators.enrichment import with_total_cents
from orderloom.operators.routing import flatten_address, routed
from orderloom.sources.tables import read_payments, read_table


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per currency with seven-day and running totals, zero-filling gaps.

    An amended order counts once, on the day and in the currency of its latest version.
    """
    orders = with_total_cents(read_table(spark, data_dir, "order_archive"))
    latest_orders = routed(
        latest_per_order(orders, "order_currency", "publish_time", "cents")
    )
    daily_sales = latest_orders.groupBy("currency", utc_day().alias("day")).agg(
        F.count("*").alias("order_count"), F.sum("cents").alias("revenue_cents")
    )
    # Window partitions below hold one row per day, so their size is bounded by the date range.
    next_day = lead("day").over(Window.partitionBy("currency").orderBy("day"))
    date_ranges = daily_sales.withColumn(
        "until", coalesce(date_sub(next_day, 1), "day")
    )
    has_sales = col("publish_day") == col("day")
    gap_filled = date_ranges.withColumn(
        "publish_day", explode(sequence("day", "until"))
    ).select(
        "currency",
        "publish_day",
        *(
            when(has_sales, col(name)).otherwise(0).alias(name)
            for name in ("order_count", "revenue_cents")
        ),
    )
    date_window = Window.partitionBy("currency").orderBy("publish_day")
    return gap_filled.withColumns(
        {
            "week_cents": F.sum("revenue_cents").over(date_window.rowsBetween(-6, 0)),
            "running_cents": F.sum("revenue_cents").over(date_window),
        }
    )


def monthly_revenue_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per currency, converted to USD at the rate as of each order date."""
    orders = read_table(spark, data_dir, "order_archive").where(
        isnotnull("order_currency")
    )
    # Pre-aggregate before the rate join: equal amounts per currency and day convert identically.
    amounts = (
        deduplicate_messages(
            with_total_cents(orders), "order_currency", utc_day().alias("day"), "cents"
        )
        .groupBy("order_currency", "day", "cents")
        .count()
    )
    currency_days = orders.select("order_currency", utc_day().alias("day")).distinct()
    rates = with_effective_rates(
        currency_days, read_table(spark, data_dir, "currency_rates")
    )
    count = col("count")
    cents = col("cents")
    rate = col("usd_rate")
    return (
        amounts.join(rates, ["order_currency", "day"])
        .groupBy(trunc("day", "month").alias("month_start"), "order_currency")
        .agg(
            F.sum(count).alias("messages"),
            F.sum(when(rate.isNull(), count).otherwise(0)).alias("unconverted"),
            F.sum(count * cents).alias("local_cents"),
            F.sum(count * round_to_integer(cents * rate)).alias("usd_cents"),
        )
    )


def with_effective_rates(currency_days: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``usd_rate`` to distinct (``order_currency``, ``day``) rows with an as-of lookup.

    The rate is null before a currency's first quote, except for USD, which is always 1.0.
    """
    quoted_rates = quotes.select(
        col("currency").alias("order_currency"),
        col("rate_date").alias("day"),
        "usd_rate",
    )
    # Window partitions hold at most two rows per day, so their size is bounded by the date range.
    # The window frame includes same-day quotes.
    date_window = Window.partitionBy("order_currency").orderBy("day")
    last_quote = last("usd_rate", ignorenulls=True).over(date_window)
    rate = when(col("order_currency") == "USD", 1.0).otherwise(last_quote)
    return (
        currency_days.unionByName(quoted_rates, allowMissingColumns=True)
        .withColumn("in_force", rate)
        .where(isnull("usd_rate"))
        .select("order_currency", "day", col("in_force").alias("usd_rate"))
    )


def omitted_charges_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shipping and tax missing from recorded totals per month and currency."""
    orders = with_total_cents(
        routed(read_table(spark, data_dir, "order_archive")), into="recorded"
    )
    orders = with_total_cents(orders, include_charges=True, into="intended")
    month = utc_month().alias("month_start")
    return (
        deduplicate_messages(orders, month, "currency", "recorded", "intended")
        .groupBy("month_start", "currency")
        .agg(
            F.count("*").alias("messages"),
            F.sum("recorded").alias("recorded_cents"),
            F.sum("intended").alias("intended_cents"),
            (F.sum("intended") - F.sum("recorded")).alias("missing_cents"),
            count_if(col("intended") != col("recorded")).alias("affected"),
        )
    )


def revenue_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up recorded revenue by currency, state and city, grouping missing locations as null."""
    payments = flatten_address(read_payments(spark, data_dir)).select(
        "currency",
        nullif(trim("order_state_code"), lit("")).alias("state"),
        nullif(trim("order_city"), lit("")).alias("city"),
        lit(1).alias("payments"),
        coalesce(to_cents(col("cost_total")), lit(0)).alias("revenue_cents"),
    )
    group_keys = ["currency", "state", "city"]
    sums = [F.sum(name).alias(name) for name in ("payments", "revenue_cents")]
    level = (
        when(grouping("state") == 1, "currency")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    # Pre-aggregate by city so the grouping sets do not triple the rows of the large payments table.
    city_totals = payments.groupBy(*group_keys).agg(*sums)
    rollup = city_totals.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    )
    return rollup.agg(level.alias("level"), *sums).select("level", *payments.columns)
