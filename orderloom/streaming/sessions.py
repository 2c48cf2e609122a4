"""Sessionization of orders by customer IP, based on an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros

from orderloom.functions.items import item_count
from orderloom.functions.text import is_non_empty
from orderloom.functions.times import to_micros, period_start
from orderloom.sources.tables import stream_table
from orderloom.streaming.live_table import LiveTable

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)


def _select_session_orders(archive: DataFrame) -> DataFrame:
    return archive.where(is_non_empty("customer_ip")).select(
        "message_id", "publish_time", "customer_ip", item_count().alias("item_count")
    )


def _to_single_order_sessions(orders: DataFrame) -> DataFrame:
    time = col("publish_time")
    return orders.withColumns(
        {"first_time": time, "last_time": time, "messages": lit(1)}
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge an IP's sessions that overlap or fall within the gap, e.g. after a late order.

    Sessions that start in the same half-hour bucket always merge, so they are pre-aggregated
    before the shuffle. Even a high-volume proxy IP then has at most 48 rows per day to sort.
    """
    partial_sessions = _merge_by_label(
        sessions, period_start(SESSION_GAP, "first_time")
    )
    ip_window = Window.partitionBy("customer_ip").orderBy("first_time")
    previous_end = F.max("last_time").over(
        ip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_time") - unix_micros(previous_end)
    flagged_sessions = partial_sessions.withColumn(
        "is_new", gap_micros > to_micros(SESSION_GAP)
    )
    return _merge_by_label(flagged_sessions, count_if("is_new").over(ip_window))


def _merge_by_label(sessions: DataFrame, label: Column) -> DataFrame:
    return (
        sessions.withColumn("label", label)
        .groupBy("customer_ip", "label")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("messages").alias("messages"),
            F.sum("item_count").alias("item_count"),
        )
        .drop("label")
    )


IP_SESSIONS = LiveTable(
    "customer_ip STRING, first_time TIMESTAMP, last_time TIMESTAMP, messages BIGINT, "
    "item_count BIGINT",
    narrow_once=_select_session_orders,
    contribute=_to_single_order_sessions,
    combine=_merge_sessions,
)


def stream_ip_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each customer IP's sessions, including open ones, from deduplicated messages."""
    return IP_SESSIONS.catch_up(stream_table(spark, data_dir, "order_archive"), target)
