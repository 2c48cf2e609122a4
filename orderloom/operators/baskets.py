"""Group purchased items by basket and by customer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    explode,
    isnotnull,
)

from orderloom.functions.items import item_ids
from orderloom.operators.deliveries import deduplicate_messages
from orderloom.plans.skew import HotKeys


def build_baskets(orders: DataFrame) -> DataFrame:
    """Return ``message_id`` and the distinct item IDs (``items``) for each message with items."""
    deduped = deduplicate_messages(orders, array_distinct(item_ids()).alias("items"))
    return deduped.where(array_size("items") > 0)


def basket_members(baskets: DataFrame) -> DataFrame:
    """Explode baskets into rows of ``group``, ``item`` and the group size (``crowd``)."""
    return baskets.select(
        col("message_id").alias("group"),
        explode("items").alias("item"),
        array_size("items").alias("crowd"),
    )


def purchases(orders: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``customer_name`` and ``item``."""
    named_orders = orders.where(isnotnull("customer_name"))
    return named_orders.select(
        "customer_name", explode(item_ids()).alias("item")
    ).distinct()


def customer_members(purchased: DataFrame) -> DataFrame:
    """Return one group of purchased items per customer, with the columns of ``basket_members``."""
    members = purchased.withColumnRenamed("customer_name", "group")
    group_sizes = members.groupBy("group").agg(count("*").alias("crowd"))
    return HotKeys.of(members, "group").join(members, group_sizes, "group")
