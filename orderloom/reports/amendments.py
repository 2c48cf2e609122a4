"""Reports on amended orders and the stock deducted for each version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from orderloom.operators.deliveries import latest_per_order, deduplicate_messages
from orderloom.operators.enrichment import with_total_cents
from orderloom.operators.ordered import with_adjacent_rows
from orderloom.operators.stock import decode_valid_updates, units_taken
from orderloom.plans.lineage import checkpoint
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.plans.skew import HotKeys
from orderloom.schemas import MESSAGE_SORT_KEYS
from orderloom.sources.tables import read_table

_CHANGE_FLAGS = {
    "address_changed": "order_address",
    "currency_changed": "order_currency",
    "items_changed": "order_items",
}


def order_amendment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each amended order, with its changes from the previous version.

    Versions are numbered using only ids and timestamps. Addresses and items are joined in
    afterwards, and only for the few messages that belong to an order with multiple versions.
    """
    orders = read_table(spark, data_dir, "order_archive").where(isnotnull("order_id"))
    numbered = with_adjacent_rows(
        deduplicate_messages(orders, "order_id", "publish_time"),
        keys=["order_id"],
        order=MESSAGE_SORT_KEYS,
        carry=["publish_time"],
        hot=HotKeys.of(orders, "order_id"),
    )
    amended = numbered.where("position > 1 OR following IS NOT NULL").select(
        "order_id",
        col("position").cast("int").alias("version"),
        "message_id",
        col("publish_time").alias("valid_from"),
        col("following.publish_time").alias("valid_to"),
    )
    details = orders.select("message_id", *_CHANGE_FLAGS.values()).dropDuplicates(
        ["message_id"]
    )
    versions = checkpoint(
        with_total_cents(amended.join(details, "message_id"), into="total_cents")
    )

    previous_versions = versions.select(
        "order_id",
        (col("version") + 1).alias("version"),
        struct("total_cents", *_CHANGE_FLAGS.values()).alias("before"),
    )
    before = col("before")
    return versions.join(previous_versions, ["order_id", "version"], "left").select(
        *amended.columns,
        "total_cents",
        (col("total_cents") - before["total_cents"]).alias("change_cents"),
        *(
            when(before.isNotNull(), ~before[column].eqNullSafe(col(column))).alias(
                flag
            )
            for flag, column in _CHANGE_FLAGS.items()
        ),
    )


def stock_amendment_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units to restock per item, to reverse deductions made by superseded updates."""
    feed = decode_valid_updates(
        repartition_if_needed(read_table(spark, data_dir, "stock_messages"))
    )
    updates = checkpoint(feed.where(isnotnull("order_id")).distinct())
    latest = latest_per_order(updates, "message_id").select(
        "message_id", lit(1).alias("due")
    )
    units = units_taken(updates.join(latest, "message_id", "left"), "order_id", "due")
    superseded_order_id = when(isnull("due"), col("order_id"))
    corrections = units.groupBy("item_id").agg(
        count(superseded_order_id).alias("units_to_return"),
        count_distinct(superseded_order_id).alias("order_ids"),
        count("due").alias("units_due"),
    )
    return corrections.where("units_to_return > 0")
