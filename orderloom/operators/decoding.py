"""Decode raw payloads into typed orders. These operators never fail on a malformed payload."""

from functools import cache, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    forall,
    get,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from orderloom.functions.json_values import (
    as_id,
    as_list,
    as_number,
    as_text,
    is_id_or_empty,
    was_string_or_null,
)
from orderloom.functions.structs import make_struct
from orderloom.operators.payloads import PayloadDecoder, variant_struct_type

_TEXT_KEYS = (
    "customer_name",
    "customer_ip",
    "customer_time",
    "order_address",
    "order_currency",
)
_NUMBER_KEYS = ("cost_shipping", "cost_tax")
# Keys for which validation distinguishes a missing key from an explicit null.
_TRACKED_KEYS = (
    "order_id",
    "customer_name",
    "customer_ip",
    "order_currency",
    "order_items",
)


def decode_orders(messages: DataFrame, *, item_names: bool = False) -> DataFrame:
    """Add ``well_formed`` and the nine typed order fields to each message.

    A field is null if it is missing, null or of the wrong JSON type. Flags distinguish these cases:

    * ``has_<key>`` is true if the key is present, and each item has an equivalent ``has_id``;
    * ``order_id_ok`` and ``item_ids_ok`` are false if an id is present and non-null but invalid;
    * ``items_ok`` is false if the items are present but are not an array of objects, or if any
      item has a non-numeric price.

    No order job output includes item names, so they are decoded only if ``item_names`` is set.
    """
    return _build_order_decoder(item_names).decode(messages)


def decode_text_field(messages: DataFrame, key: str) -> DataFrame:
    """Add ``well_formed`` and a single text field, matching ``decode_orders`` at a lower cost."""
    return _build_text_decoder(key).decode(messages)


def explode_order_items(orders: DataFrame, *columns: str | Column) -> DataFrame:
    """Explode ``order_items`` into one row per item, with ``columns``, ``line_no`` and ``item``."""
    line_items = orders.select(
        *columns, posexplode("order_items").alias("line_no", "item")
    )
    return line_items.withColumn("line_no", col("line_no") + 1)


@cache
def _build_text_decoder(key: str) -> PayloadDecoder:
    def from_typed(order: Column) -> Column:
        decoded = make_struct(well_formed=lit(True), **{key: order[key]})
        return when(was_string_or_null(order[key]), decoded)

    def from_variant(order: Column) -> Column:
        return make_struct(well_formed=order.isNotNull(), **{key: as_text(order[key])})

    return PayloadDecoder({key: "string"}, from_typed, from_variant)


@cache
def _build_order_decoder(item_names: bool) -> PayloadDecoder:
    item_schema = ", ".join(
        f"{key}: {dtype}" for key, dtype in _item_types(item_names).items()
    )
    types = {
        "order_id": "bigint",
        **dict.fromkeys(_TEXT_KEYS, "string"),
        **dict.fromkeys(_NUMBER_KEYS, "double"),
        "order_items": f"array<struct<{item_schema}>>",
    }
    return PayloadDecoder(
        types,
        partial(_decode_typed_order, item_names),
        partial(_decode_variant_order, item_names),
    )


def _item_types(include_name: bool) -> dict[str, str]:
    return {
        "id": "bigint",
        **({"name": "string"} if include_name else {}),
        "price": "double",
    }


def _decode_typed_order(item_names: bool, order: Column) -> Column:
    """Decode an order, or return null if any validated field may be missing or mistyped."""
    items = order["order_items"]
    conditions = [
        *(order[key].isNotNull() for key in _TRACKED_KEYS),
        *(was_string_or_null(order[key]) for key in _TEXT_KEYS),
        # Nulls sort first. Unlike a higher-order function, this null check supports codegen.
        *(get(sort_array(items[key]), 0).isNotNull() for key in ("id", "price")),
        *([forall(items["name"], was_string_or_null)] if item_names else []),
    ]
    true_lit = lit(True)
    item_fields = (items[key].alias(key) for key in _item_types(item_names))
    has_ids = array_repeat(true_lit, array_size(items)).alias("has_id")
    decoded = make_struct(
        well_formed=true_lit,
        **{key: order[key] for key in ("order_id", *_TEXT_KEYS, *_NUMBER_KEYS)},
        order_items=arrays_zip(*item_fields, has_ids),
        **{f"has_{key}": true_lit for key in _TRACKED_KEYS},
        order_id_ok=true_lit,
        item_ids_ok=true_lit,
        items_ok=true_lit,
    )
    return when(reduce(and_, conditions), decoded)


def _decode_variant_order(item_names: bool, order: Column) -> Column:
    """Decode an order from VARIANT fields, checking the JSON type of each value."""

    def decode_item(item: Column) -> Column:
        return make_struct(
            id=as_id(item["id"]),
            **({"name": as_text(item["name"])} if item_names else {}),
            price=as_number(item["price"]),
            has_id=item["id"].isNotNull(),
        )

    def is_valid_item(item: Column) -> Column:
        return item.isNotNull() & (
            item["price"].isNull() | as_number(item["price"]).isNotNull()
        )

    items = as_list(order["order_items"], variant_struct_type(_item_types(item_names)))
    all_ids_valid = forall(items, lambda item: is_id_or_empty(item["id"]))
    return make_struct(
        well_formed=order.isNotNull(),
        order_id=as_id(order["order_id"]),
        **{key: as_text(order[key]) for key in _TEXT_KEYS},
        **{key: as_number(order[key]) for key in _NUMBER_KEYS},
        order_items=transform(items, decode_item),
        **{f"has_{key}": order[key].isNotNull() for key in _TRACKED_KEYS},
        order_id_ok=is_id_or_empty(order["order_id"]),
        item_ids_ok=coalesce(all_ids_valid, lit(True)),
        items_ok=coalesce(forall(items, is_valid_item), order["order_items"].isNull()),
    )
