"""Stock updates: ``{"order_id": 1, "items_list": [7, 3, 7]}``, one id per unit taken."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode_outer,
    forall,
    isnotnull,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from orderloom.functions.items import item_ids
from orderloom.functions.json_values import as_id, as_list, is_id_or_empty
from orderloom.functions.structs import make_struct
from orderloom.operators.payloads import PayloadDecoder

# Field names and types of a stock update.
UPDATE_FIELDS = {"order_id": "bigint", "items_list": "array<bigint>"}


def select_items(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Select any ``extra_columns``, followed by the order columns that the stock feed needs."""
    return orders.select(*extra_columns, "order_id", "order_items")


def extract_item_ids(orders: DataFrame) -> DataFrame:
    """Replace ``order_items`` with its ids in ``items_list``, preserving order and duplicates.

    Items without an id are skipped. Decoded orders distinguish an explicit null id from a missing
    one and keep the null; typed tables treat both as missing.
    """
    if "has_id" in orders.schema["order_items"].dataType.elementType.names:
        ids = coalesce(
            F.filter("order_items", lambda item: item["has_id"])["id"], array()
        )
    else:
        ids = item_ids()
    return orders.withColumn("items_list", ids).drop("order_items")


def encode_stock_updates(updates: DataFrame) -> DataFrame:
    """Serialize each update to compact JSON in ``payload``, writing null order ids explicitly."""
    payload = to_json(struct(*UPDATE_FIELDS), {"ignoreNullFields": "false"})
    return updates.withColumn("payload", payload)


def decode_stock_updates(messages: DataFrame) -> DataFrame:
    """Add ``readable``, ``order_id`` and ``items_list`` to each stock feed message.

    An update is readable if it is well formed, has an item list, and all its ids are valid or null.
    The typed columns are null for all other messages.
    """
    return _UPDATE_DECODER.decode(messages)


def decode_valid_updates(messages: DataFrame) -> DataFrame:
    """Decode stock feed messages into typed updates, dropping unreadable messages."""
    updates = decode_stock_updates(messages).where("readable")
    return updates.select("message_id", "publish_time", *UPDATE_FIELDS)


def units_taken(updates: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Explode ``items_list`` into one row per non-null ``item_id``, keeping ``extra_columns``."""
    units = updates.select(*extra_columns, explode_outer("items_list").alias("item_id"))
    return units.where(isnotnull("item_id"))


def _decode_typed_update(update: Column) -> Column:
    order_id = update["order_id"]
    items = update["items_list"]
    decoded = make_struct(readable=lit(True), order_id=order_id, items_list=items)
    return when(items.isNotNull(), decoded)


def _decode_variant_update(update: Column) -> Column:
    order_id = update["order_id"]
    items = as_list(update["items_list"])
    readable = is_id_or_empty(order_id) & forall(items, is_id_or_empty)
    return make_struct(
        readable=coalesce(readable, lit(False)),
        order_id=when(readable, as_id(order_id)),
        items_list=when(readable, transform(items, as_id)),
    )


_UPDATE_DECODER = PayloadDecoder(
    UPDATE_FIELDS, _decode_typed_update, _decode_variant_update
)
