"""Order validation, quarantine of invalid orders, and repair of bad names and addresses."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, when

from orderloom.functions.addresses import BAD, classify_address
from orderloom.functions.names import is_bad_name
from orderloom.plans.expressions import built_once, with_column_once
from orderloom.schemas import REJECT_COLUMNS, ROUTED_CURRENCIES

MALFORMED_MESSAGE = "malformed_message"
BAD_NAME = "bad_name"
BAD_ADDRESS = "bad_address"

# Reject reasons that ``repair_orders`` can fix.
REPAIRABLE_REASONS = (BAD_NAME, BAD_ADDRESS)


def validate_orders(
    orders: DataFrame,
    *,
    currencies: Iterable[str] = ROUTED_CURRENCIES,
    stock: bool = True
) -> DataFrame:
    """Add ``reject_reason`` to decoded orders: the first failed rule, or null if valid.

    The required fields depend on the job's outputs. ``currencies`` lists the currencies it keeps a
    payment history for, and ``stock`` is whether it publishes stock updates. An order that is
    invalid for any output is excluded from all of them, so the outputs stay consistent.
    """
    return with_column_once(
        orders, "reject_reason", _reject_reason(tuple(currencies), stock)
    )


def validate_typed_orders(orders: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to typed orders, where only the name and address rules can fail."""
    return with_column_once(
        orders,
        "reject_reason",
        when(is_bad_name(col("customer_name")), BAD_NAME).when(
            _has_bad_address(), BAD_ADDRESS
        ),
    )


def accepted(orders: DataFrame) -> DataFrame:
    """Return the orders that passed validation."""
    return orders.where(isnull("reject_reason"))


def rejected(orders: DataFrame) -> DataFrame:
    """Return the orders that failed validation."""
    return orders.where(isnotnull("reject_reason"))


def quarantine_rows(orders: DataFrame) -> DataFrame:
    """Return the raw rejected messages and their reasons, matching ``schemas.REJECT_SCHEMA``."""
    return rejected(orders).select(*REJECT_COLUMNS)


def drop_accepted_payloads(orders: DataFrame) -> DataFrame:
    """Null out ``payload`` except on quarantined orders, to reduce cache and shuffle size."""
    return orders.withColumn(
        "payload", when(isnotnull("reject_reason"), col("payload"))
    )


def repair_orders(orders: DataFrame) -> DataFrame:
    """Replace bad names and addresses in decoded orders with defaults that pass validation.

    A one-word name is kept as the first name, any other bad name is treated as missing, and a bad
    address becomes an empty string.
    """
    name = col("customer_name")
    return orders.withColumns(
        {
            "customer_name": when(is_bad_name(name), concat(name, lit(" "))).otherwise(
                name
            ),
            "has_customer_name": name.isNotNull(),
            "order_address": when(_has_bad_address(), "").otherwise(
                col("order_address")
            ),
        }
    )


@built_once
def _has_bad_address() -> Column:
    return classify_address(col("order_address")) == BAD


@built_once
def _reject_reason(currencies: tuple[str, ...], stock: bool) -> Column:
    name = col("customer_name")
    is_routed = col("order_currency").isin(*currencies) if currencies else lit(False)
    return (
        when(~col("well_formed"), MALFORMED_MESSAGE)
        .when(col("has_customer_name") & (name.isNull() | is_bad_name(name)), BAD_NAME)
        .when(_has_bad_address(), BAD_ADDRESS)
        .when(~col("items_ok"), "bad_items")
        .when(~col("has_order_id") & (is_routed | stock), "missing_order_id")
        .when(~col("has_order_items") & stock, "missing_items")
        .when(~col("has_order_currency") & bool(currencies), "missing_currency")
        .when(~col("has_customer_ip") & is_routed, "missing_ip")
        .when(~col("order_id_ok") | (~col("item_ids_ok") & stock), "bad_id")
    )
