"""Route enriched orders to the payment history for their currency.

Currency codes must match exactly: "usd" and "USD " are not routed. Amounts are never converted.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when

from orderloom.schemas import ADDRESS_FIELDS, PAYMENT_COLUMNS, ROUTED_CURRENCIES

UNROUTED = "unrouted"


def currency_route(currency: Column) -> Column:
    """Return the currency code if it has a payment history, otherwise "unrouted" (never null)."""
    return when(currency.isin(*ROUTED_CURRENCIES), currency).otherwise(UNROUTED)


def filter_currency(orders: DataFrame, *codes: str) -> DataFrame:
    """Filter orders to the given currency codes."""
    return orders.where(col("order_currency").isin(*codes))


def routed(orders: DataFrame) -> DataFrame:
    """Return orders whose currency has a payment history, adding the code as ``currency``."""
    routed_orders = filter_currency(orders, *ROUTED_CURRENCIES)
    return routed_orders.withColumn("currency", col("order_currency"))


def select_payments(orders: DataFrame, *extra: str) -> DataFrame:
    """Select the payment history columns from enriched orders, with any ``extra`` columns first."""
    return orders.select(*extra, *PAYMENT_COLUMNS)


def route_payments(
    orders: DataFrame,
    currencies: Iterable[str] = ROUTED_CURRENCIES,
    extra: Iterable[str] = (),
) -> dict[str, DataFrame]:
    """Split enriched orders into disjoint sets of payment rows, one per currency."""
    return {
        code: select_payments(filter_currency(orders, code), *extra)
        for code in currencies
    }


def union_by_currency(
    histories: Mapping[str, DataFrame], column: str = "currency"
) -> DataFrame:
    """Union per-currency DataFrames, adding the currency code as the first column."""
    labelled_dfs = (
        df.select(lit(code).alias(column), "*") for code, df in histories.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def flatten_address(payments: DataFrame) -> DataFrame:
    """Replace ``order_address`` with the five fields of its first element, keeping column order."""
    address = get("order_address", 0)
    columns = payments.columns
    address_index = columns.index("order_address")
    fields = (address[name].alias(name) for name in ADDRESS_FIELDS)
    return payments.select(
        *columns[:address_index], *fields, *columns[address_index + 1 :]
    )
