"""Deduplicate redelivered messages and resolve amended orders to their latest version.

These operators aggregate before the shuffle, so duplicates are reduced to one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, isnotnull, max_by, struct

from orderloom.functions.times import utc_day
from orderloom.schemas import MESSAGE_SORT_KEYS


def deduplicate_messages(messages: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``message_id`` and ``columns`` once per message, assuming same-id rows are equal."""
    return messages.select("message_id", *columns).distinct()


def latest_per_order(messages: DataFrame, *columns: str) -> DataFrame:
    """Return ``order_id`` and ``columns`` from the latest message for each non-null order id."""
    latest = max_by(struct(*columns), struct(*MESSAGE_SORT_KEYS)).alias("latest")
    per_order = messages.where(isnotnull("order_id")).groupBy("order_id").agg(latest)
    return per_order.select("order_id", "latest.*")


def days_before_latest(date_col: str, messages: DataFrame) -> Column:
    """Return the number of days from ``date_col`` to the UTC date of the latest message."""
    latest_date = messages.agg(F.max("publish_time").alias("publish_time")).select(
        utc_day()
    )
    return datediff(latest_date.scalar(), date_col)
