"""Enrichment shared by all outputs: split names, structured addresses and order totals."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from orderloom.functions.addresses import parse_address_fields, classify_address
from orderloom.functions.items import sum_prices
from orderloom.functions.money import round_amount, to_cents
from orderloom.functions.names import first_name, last_name
from orderloom.plans.expressions import built_once


def split_names(orders: DataFrame) -> DataFrame:
    """Add ``customer_firstname`` and ``customer_lastname``."""
    return orders.withColumns(
        {
            "customer_firstname": _name_part(first_name),
            "customer_lastname": _name_part(last_name),
        }
    )


def structure_addresses(orders: DataFrame) -> DataFrame:
    """Parse ``order_address`` into a one-element struct array and add its format as ``shape``."""
    return orders.withColumn("shape", _address_shape_column()).withColumn(
        "order_address", _address_records()
    )


def total_orders(
    orders: DataFrame,
    *,
    rounded: bool = True,
    include_charges: bool = False,
    into: str = "cost_total",
) -> DataFrame:
    """Add the total of each order, which is never null.

    By default only item prices are summed, as the payment histories have always recorded. With
    ``include_charges``, shipping and then tax are added before rounding.
    """
    with_totals = orders.withColumn(into, _order_total(include_charges))
    return with_totals.withColumn(into, _round_column(into)) if rounded else with_totals


def with_total_cents(
    orders: DataFrame, *, include_charges: bool = False, into: str = "cents"
) -> DataFrame:
    """Add the rounded total of each order in whole cents."""
    with_totals = total_orders(orders, include_charges=include_charges, into=into)
    return with_totals.withColumn(into, to_cents(col(into)))


def enrich_orders(
    orders: DataFrame,
    *,
    rounded: bool = True,
    include_charges: bool = False,
    drop_time: bool = True,
) -> DataFrame:
    """Split names, parse addresses, add ``cost_total`` and optionally drop ``customer_time``."""
    structured = structure_addresses(split_names(orders))
    enriched = total_orders(
        structured, rounded=rounded, include_charges=include_charges
    )
    return enriched.drop("customer_time") if drop_time else enriched


@built_once
def _name_part(part: Callable[[Column], Column]) -> Column:
    return part(col("customer_name"))


@built_once
def _address_shape_column() -> Column:
    return classify_address(col("order_address"))


@built_once
def _address_records() -> Column:
    return array(parse_address_fields(col("order_address"), col("shape")))


@built_once
def _order_total(include_charges: bool) -> Column:
    charges = ("cost_shipping", "cost_tax") if include_charges else ()
    return sum((coalesce(charge, lit(0.0)) for charge in charges), sum_prices())


@built_once
def _round_column(column: str) -> Column:
    return round_amount(col(column))
