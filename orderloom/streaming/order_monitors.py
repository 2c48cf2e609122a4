"""Live views of the raw order topic. Duplicates are counted, as in the payment histories."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from orderloom.functions.times import (
    parse_utc_timestamp,
    period_start,
    utc_day,
    count_elapsed_periods,
)
from orderloom.operators.decoding import decode_orders, decode_text_field
from orderloom.operators.enrichment import with_total_cents
from orderloom.operators.routing import routed
from orderloom.operators.validation import accepted, rejected, validate_orders
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.sources.tables import stream_table
from orderloom.streaming.live_table import LiveTable

# Exclusive upper bound of each lag class, in seconds. The first matching class applies.
LAG_CLASSES = {"ahead": 0, "prompt": 60, "minutes": 3_600, "hours": 86_400}


def _payments(messages: DataFrame) -> DataFrame:
    orders = accepted(
        validate_orders(routed(decode_orders(repartition_if_needed(messages))))
    )
    return with_total_cents(orders).select(
        period_start(timedelta(hours=1)).alias("hour_start"),
        "currency",
        lit(1).alias("payments"),
        col("cents").alias("revenue_cents"),
        col("cents").alias("max_cents"),
    )


def _aggregate_payments(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "currency").agg(
        F.sum("payments").alias("payments"),
        F.sum("revenue_cents").alias("revenue_cents"),
        F.max("max_cents").alias("max_cents"),
    )


HOURLY_REVENUE = LiveTable(
    "hour_start TIMESTAMP, currency STRING, payments BIGINT, revenue_cents BIGINT, "
    "max_cents BIGINT",
    contribute=_payments,
    combine=_aggregate_payments,
)


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the payment count, total revenue and largest payment per UTC hour and currency."""
    return HOURLY_REVENUE.catch_up(
        stream_table(spark, data_dir, "order_messages"), target
    )


def _extract_validation_results(messages: DataFrame) -> DataFrame:
    return validate_orders(decode_orders(repartition_if_needed(messages))).select(
        utc_day().alias("publish_day"),
        "ordering_key",
        "reject_reason",
        lit(1).alias("verdicts"),
        col("message_id").alias("example_message_id"),
    )


def _aggregate_validation_results(rows: DataFrame) -> DataFrame:
    return rows.groupBy("publish_day", "ordering_key", "reject_reason").agg(
        F.sum("verdicts").alias("verdicts"),
        F.min("example_message_id").alias("example_message_id"),
    )


def _compute_reject_rates(verdicts: DataFrame) -> DataFrame:
    daily_shop_total = F.sum("verdicts").over(
        Window.partitionBy("publish_day", "ordering_key")
    )
    return rejected(verdicts.withColumn("messages", daily_shop_total)).select(
        "publish_day",
        "ordering_key",
        "reject_reason",
        col("verdicts").alias("rejected"),
        "messages",
        (col("verdicts") / col("messages")).alias("reject_share"),
        "example_message_id",
    )


REJECT_MONITOR = LiveTable(
    "publish_day DATE, ordering_key STRING, reject_reason STRING, verdicts BIGINT, "
    "example_message_id BIGINT",
    contribute=_extract_validation_results,
    combine=_aggregate_validation_results,
    present=_compute_reject_rates,
)


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each shop's daily message rejection rate, broken down by reason."""
    return REJECT_MONITOR.catch_up(
        stream_table(spark, data_dir, "order_messages"), target
    )


def _extract_lags(messages: DataFrame) -> DataFrame:
    orders = decode_text_field(repartition_if_needed(messages), "customer_time").where(
        "well_formed"
    )
    lag_micros = unix_micros("publish_time") - unix_micros(
        parse_utc_timestamp(col("customer_time"))
    )
    lag_seconds = col("max_lag_seconds")
    lag_class = when(lag_seconds.isNull(), "unknown")
    for name, upper_bound in LAG_CLASSES.items():
        lag_class = lag_class.when(lag_seconds < upper_bound, name)
    return orders.withColumn(
        "max_lag_seconds", count_elapsed_periods(lag_micros, timedelta(seconds=1))
    ).select(
        utc_day().alias("publish_day"),
        lag_class.otherwise("days").alias("lag_class"),
        lit(1).alias("messages"),
        lag_seconds,
    )


def _aggregate_lags(rows: DataFrame) -> DataFrame:
    return rows.groupBy("publish_day", "lag_class").agg(
        F.sum("messages").alias("messages"),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )


LATE_ORDERS = LiveTable(
    "publish_day DATE, lag_class STRING, messages BIGINT, max_lag_seconds BIGINT",
    contribute=_extract_lags,
    combine=_aggregate_lags,
)


def stream_late_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the daily distribution of order lag from customer time to broker publish time."""
    return LATE_ORDERS.catch_up(stream_table(spark, data_dir, "order_messages"), target)
