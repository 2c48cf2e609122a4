"""Compute all order job outputs in one row per message, then select each output from those rows.

A job caches the rows while it writes its outputs. Spark caches struct and binary columns as is but
dictionary-encodes every string column, so each output's fields are packed into a single column.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from orderloom.operators.enrichment import enrich_orders
from orderloom.operators.routing import filter_currency
from orderloom.operators.stock import encode_stock_updates, extract_item_ids
from orderloom.operators.validation import accepted, rejected, validate_orders
from orderloom.schemas import (
    MESSAGE_SORT_KEYS,
    PAYMENT_COLUMNS,
    REJECT_COLUMNS,
    ROUTED_CURRENCIES,
)


def prepare_outputs(
    orders: DataFrame,
    *,
    currencies: Collection[str] = ROUTED_CURRENCIES,
    stock: bool = True,
    rounded: bool = True,
    include_charges: bool = False,
) -> DataFrame:
    """Validate and enrich decoded orders; see ``validate_orders`` and ``total_orders``."""
    reject = when(isnotnull("reject_reason"), struct(*REJECT_COLUMNS))
    df = validate_orders(orders, currencies=currencies, stock=stock).withColumn(
        "reject", reject
    )
    columns = [*MESSAGE_SORT_KEYS, "reject_reason", "reject"]
    if currencies:
        df = enrich_orders(df, rounded=rounded, include_charges=include_charges)
        columns += ["order_currency", struct(*PAYMENT_COLUMNS).alias("payment")]
    if stock:
        df = encode_stock_updates(extract_item_ids(df))
        columns += [col("payload").cast("binary").alias("update")]
    return df.select(*columns)


def select_rejects(prepared: DataFrame) -> DataFrame:
    """Return the rejected records to quarantine."""
    return rejected(prepared).select("reject.*")


def select_payments(
    prepared: DataFrame, currencies: Collection[str], *extra: str
) -> DataFrame:
    """Return the payment history rows for ``currencies``, with any ``extra`` columns first."""
    return filter_currency(accepted(prepared), *currencies).select(*extra, "payment.*")


def select_stock_updates(prepared: DataFrame) -> DataFrame:
    """Return the payloads for the stock feed."""
    return accepted(prepared).select(col("update").alias("payload"))


def count_outcomes(prepared: DataFrame) -> dict[str, int]:
    """Count messages by outcome: "accepted" or one of a small set of reject reasons."""
    outcome = coalesce("reject_reason", lit("accepted"))
    return dict(sorted(prepared.groupBy(outcome).count().collect()))
