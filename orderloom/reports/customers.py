"""Reports on customer spending, retention and address history."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_set,
    count_distinct,
    date_add,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    months_between,
    sequence,
    trim,
    when,
)

from orderloom.functions.addresses import THREE_PART
from orderloom.functions.money import to_cents
from orderloom.functions.text import is_non_empty
from orderloom.functions.times import utc_day, utc_month
from orderloom.operators.deliveries import days_before_latest, deduplicate_messages
from orderloom.operators.enrichment import structure_addresses, with_total_cents
from orderloom.operators.ordered import top_per_group, with_adjacent_rows
from orderloom.operators.quantiles import with_currency_quantiles
from orderloom.operators.routing import routed
from orderloom.plans.lineage import checkpoint
from orderloom.plans.skew import HotKeys
from orderloom.schemas import MESSAGE_SORT_KEYS
from orderloom.sources.tables import read_payments, read_table

# 2 ** 15 registers give a standard error of 0.6% with a 32 kB sketch.
_SKETCH_PRECISION = 15


def top_customers_by_currency(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top customers by recorded spending per currency, excluding blank names."""
    name_cols = ["customer_firstname", "customer_lastname"]
    payments = read_payments(spark, data_dir).where(
        (trim(name_cols[0]) != "") & (trim(name_cols[1]) != "")
    )
    customers = payments.groupBy("currency", *name_cols).agg(
        coalesce(F.sum(to_cents(col("cost_total"))), lit(0)).alias("spent_cents"),
        F.count("*").alias("payments"),
        count_distinct("customer_ip").alias("ips"),
    )
    sort_keys = [desc("spent_cents"), *name_cols]
    top_customers = top_per_group(
        customers, ["currency"], sort_keys, count, "spend_rank"
    )
    return top_customers.select(
        "currency", "spend_rank", *name_cols, "spent_cents", "payments", "ips"
    )


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, spending and spending quintile per customer and currency.

    The quintile is one plus the number of quintile thresholds the customer's spending exceeds, so
    ties fall in the same quintile and no ranking is needed.
    """
    archive = read_table(spark, data_dir, "order_archive")
    orders = with_total_cents(routed(archive).where(isnotnull("customer_name")))
    customers = checkpoint(
        deduplicate_messages(
            orders, "currency", "customer_name", utc_day().alias("day"), "cents"
        )
        .groupBy("currency", "customer_name")
        .agg(
            F.count("*").alias("messages"),
            coalesce(F.sum("cents"), lit(0)).alias("spent_cents"),
            F.max("day").alias("last_day"),
        )
    )
    thresholds = {
        f"bound_{quintile}": Fraction(quintile, 5) for quintile in range(1, 5)
    }
    exceeded_count = sum(
        (col("spent_cents") > col(name)).cast("int") for name in thresholds
    )
    return with_currency_quantiles(customers, "spent_cents", thresholds).select(
        "currency",
        "customer_name",
        "messages",
        "spent_cents",
        days_before_latest("last_day", archive).alias("days_idle"),
        (1 + exceeded_count).alias("spend_quintile"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    # Each customer's collected set is bounded by the number of months in the data.
    customers = (
        read_table(spark, data_dir, "order_archive")
        .where(isnotnull("customer_name"))
        .groupBy("customer_name")
        .agg(collect_set(utc_month()).alias("months"))
    )
    active_months = customers.select(
        array_min("months").alias("cohort_month"), explode("months").alias("month")
    )
    months_later = (
        months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    return (
        active_months.groupBy("cohort_month", months_later)
        .agg(F.count("*").alias("active"))
        .withColumn(
            "cohort_size", F.max("active").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's fully structured order addresses."""
    named_orders = read_table(spark, data_dir, "order_archive").where(
        isnotnull("customer_name")
    )
    structured_orders = structure_addresses(named_orders).where(
        col("shape") == THREE_PART
    )
    address = get("order_address", 0).alias("address")
    orders = deduplicate_messages(
        structured_orders, "customer_name", "publish_time", address
    )
    partition_keys = ["customer_name"]
    hot_keys = HotKeys.of(named_orders, "customer_name")
    numbered = with_adjacent_rows(
        orders, partition_keys, MESSAGE_SORT_KEYS, ["address"], hot_keys
    )

    # Periods span consecutive boundaries: an address change or the position after the last order.
    change_offset = when(~col("address").eqNullSafe(col("previous.address")), 0)
    end_offset = when(isnull("following"), 1)
    offsets = numbered.withColumn(
        "step", explode(array_compact(array(change_offset, end_offset)))
    )
    boundaries = offsets.select(
        "customer_name",
        "address",
        (col("position") + col("step")).alias("first_order"),
        when(col("step") == 0, col("publish_time")).alias("valid_from"),
    )
    periods = with_adjacent_rows(
        boundaries,
        partition_keys,
        ["first_order"],
        ["first_order", "valid_from"],
        hot_keys,
    )
    return periods.where(isnotnull("following")).select(
        "customer_name",
        col("position").cast("int").alias("version"),
        "address.*",
        "valid_from",
        col("following.valid_from").alias("valid_to"),
        (col("following.first_order") - col("first_order")).alias("messages"),
    )


def approx_active_ips(
    spark: SparkSession, data_dir: str, trailing_days: int = 30
) -> DataFrame:
    """Estimate distinct customer IPs per currency, daily and over a trailing window.

    One pass builds a HyperLogLog sketch per day; trailing counts come from unions of the sketches.
    """
    daily_sketches = (
        routed(read_table(spark, data_dir, "order_archive"))
        .where(is_non_empty("customer_ip"))
        .groupBy("currency", utc_day().alias("day"))
        .agg(hll_sketch_agg("customer_ip", _SKETCH_PRECISION).alias("ips"))
    )
    window_end_dates = sequence("day", date_add("day", trailing_days - 1))
    daily_estimate = when(col("day") == col("publish_day"), hll_sketch_estimate("ips"))
    return (
        daily_sketches.withColumn("publish_day", explode(window_end_dates))
        .groupBy("currency", "publish_day")
        .agg(
            F.max(daily_estimate).alias("day_ips"),
            hll_sketch_estimate(hll_union_agg("ips")).alias("trailing_ips"),
        )
        .where(isnotnull("day_ips"))
    )
