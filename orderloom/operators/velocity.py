"""IP velocity: activity from each order's IP address over a trailing time window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    unix_micros,
)

from orderloom.functions.text import is_non_empty
from orderloom.functions.times import to_micros, count_elapsed_periods
from orderloom.operators.deliveries import deduplicate_messages
from orderloom.operators.ordered import with_running_totals
from orderloom.plans.skew import HotKeys


def ip_velocity(
    orders: DataFrame, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """For each message with an IP, count the IP's ``recent_messages`` and distinct ``recent_names``.

    The window runs from ``lookback`` before the message to its publish time, both inclusive.

    A sliding window would rescan its frame for every row, which is quadratic for a high-volume IP
    such as a relay. Instead, each message and name emits +1 on entering the window and -1 on
    leaving it, and each message reads the running totals at its own timestamp.
    """
    orders_with_ip = orders.where(is_non_empty("customer_ip"))
    event_time = unix_micros("publish_time").alias("at")
    messages = deduplicate_messages(
        orders_with_ip, "customer_ip", "customer_name", event_time
    )
    totals = with_running_totals(
        _message_count_deltas(messages, lookback).unionByName(
            _name_count_deltas(messages, lookback)
        ),
        keys=["customer_ip"],
        order=["at", "is_reading", "message_id"],
        totals={"recent_messages": "messages", "recent_names": "names"},
        hot=HotKeys.of(orders_with_ip, "customer_ip"),
    )
    read_events = totals.where("is_reading")
    return read_events.select(
        "message_id", "customer_ip", "recent_messages", "recent_names"
    )


def _message_count_deltas(messages: DataFrame, lookback: timedelta) -> DataFrame:
    event_time = col("at")
    deltas = array(
        _delta_event(event_time, messages=1),
        _delta_event(event_time),
        _delta_event(event_time + (to_micros(lookback) + 1), messages=-1),
    )
    return messages.select("customer_ip", "message_id", inline(deltas))


def _name_count_deltas(messages: DataFrame, lookback: timedelta) -> DataFrame:
    """Emit a +1 and a -1 event per IP, name and period of length ``lookback``.

    One pair is enough, because a name cannot expire within a period in which it has been seen.
    """
    periods = (
        messages.where(isnotnull("customer_name"))
        .groupBy(
            "customer_ip",
            "customer_name",
            count_elapsed_periods(col("at"), lookback).alias("period"),
        )
        .agg(
            F.min("at").alias("enters"),
            (F.max("at") + (to_micros(lookback) + 1)).alias("leaves"),
            # Tiebreaker only, so that many names with the same timestamp can be split across tasks.
            F.min("message_id").alias("message_id"),
        )
    )
    # There is one row per period, so the time range bounds the size of each window partition.
    period_window = Window.partitionBy("customer_ip", "customer_name").orderBy("period")
    intervals = periods.withColumn(
        "enters", greatest("enters", lag("leaves").over(period_window))
    )
    deltas = array(
        _delta_event(col("enters"), names=1), _delta_event(col("leaves"), names=-1)
    )
    return intervals.select("customer_ip", "message_id", inline(deltas))


def _delta_event(event_time: Column, messages: int = 0, names: int = 0) -> Column:
    """Build a count delta. An all-zero delta is a read event, which sorts last at its timestamp."""
    return struct(
        event_time.alias("at"),
        lit(messages == names == 0).alias("is_reading"),
        lit(messages).alias("messages"),
        lit(names).alias("names"),
    )
