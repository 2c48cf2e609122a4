"""Reports for detecting accidental or abusive orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, sort_array, unix_micros

from orderloom.functions.items import item_ids
from orderloom.functions.times import to_micros, count_elapsed_periods
from orderloom.operators.deliveries import deduplicate_messages
from orderloom.operators.ordered import with_adjacent_rows
from orderloom.operators.velocity import ip_velocity
from orderloom.plans.skew import HotKeys
from orderloom.schemas import MESSAGE_SORT_KEYS
from orderloom.sources.tables import read_table


def double_submitted_orders(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find likely double charges: baskets a customer quickly resubmitted under another order id."""
    sender_keys = ["customer_name", "customer_ip", "order_currency"]
    submission_keys = [*sender_keys, "basket"]
    orders = (
        read_table(spark, data_dir, "order_archive")
        .dropna(subset=["order_id", *sender_keys])
        .withColumn("basket", sort_array(item_ids()))
        .where(array_size("basket") > 0)
    )
    sequenced_orders = with_adjacent_rows(
        deduplicate_messages(orders, "order_id", "publish_time", *submission_keys),
        keys=submission_keys,
        order=MESSAGE_SORT_KEYS,
        carry=[*MESSAGE_SORT_KEYS, "order_id"],
        hot=HotKeys.of(orders, *submission_keys),
    )
    gap_micros = unix_micros("publish_time") - unix_micros("previous.publish_time")
    is_different_order = col("order_id") != col("previous.order_id")
    return sequenced_orders.where(
        is_different_order & (gap_micros <= to_micros(within))
    ).select(
        "message_id",
        "order_id",
        col("previous.message_id").alias("previous_message_id"),
        col("previous.order_id").alias("previous_order_id"),
        count_elapsed_periods(gap_micros, timedelta(seconds=1)).alias("gap_seconds"),
    )


def ip_order_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, count the orders and distinct names from its IP in the preceding hour."""
    return ip_velocity(read_table(spark, data_dir, "order_archive"))
