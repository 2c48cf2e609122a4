"""Pipeline steps that read the typed ``order_archive`` table. Duplicate rows are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from orderloom.functions.items import item_count
from orderloom.functions.names import is_bad_name
from orderloom.jobs.histories import history_tables, write_payments
from orderloom.jobs.readback import read_payment_histories
from orderloom.operators.enrichment import (
    enrich_orders,
    split_names,
    structure_addresses,
    total_orders,
)
from orderloom.operators.routing import (
    filter_currency,
    flatten_address,
    route_payments,
    select_payments,
)
from orderloom.operators.stock import (
    encode_stock_updates,
    extract_item_ids,
    select_items,
)
from orderloom.operators.validation import accepted, rejected, validate_typed_orders
from orderloom.plans.lineage import new_scratch_dir, resolve_output_dir
from orderloom.plans.parallelism import computed_once
from orderloom.schemas import PAYMENT_COLUMNS
from orderloom.sources.tables import read_table


def customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's first and last name as the payment histories would store them."""
    return split_names(read_table(spark, data_dir, "order_archive")).select(
        "message_id",
        "customer_firstname",
        "customer_lastname",
        is_bad_name(col("customer_name")).alias("bad_name"),
    )


def structured_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's comma-separated address into five fields and classify its ``shape``."""
    structured = structure_addresses(read_table(spark, data_dir, "order_archive"))
    return flatten_address(structured.select("message_id", "shape", "order_address"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of each order's item prices, before and after rounding."""
    archive = read_table(spark, data_dir, "order_archive")
    totals = total_orders(total_orders(archive, rounded=False, into="raw_total"))
    return totals.select("message_id", "order_id", "raw_total", "cost_total")


def order_totals_with_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's gross total of items, shipping and tax, rounded once."""
    archive = read_table(spark, data_dir, "order_archive")
    totals = total_orders(archive, include_charges=True, into="gross_total")
    return totals.select("message_id", "order_id", "gross_total")


def enriched_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enrich valid orders and quarantine those with a bad name or address.

    Rejected orders are written with their reject reason to the new directory ``target``.
    """
    validated = validate_typed_orders(read_table(spark, data_dir, "order_archive"))
    rejected(validated).write.parquet(target or new_scratch_dir(spark, "set-aside"))
    enriched = enrich_orders(accepted(validated)).select(
        "message_id",
        *PAYMENT_COLUMNS,
        "customer_name",
        "order_currency",
        item_count().alias("item_count"),
        "cost_shipping",
        "cost_tax",
    )
    return flatten_address(enriched)


def routed_payments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write payments to three currency histories in the new directory ``target`` and return them."""
    orders = accepted(
        validate_typed_orders(read_table(spark, data_dir, "order_archive"))
    )
    histories = history_tables(resolve_output_dir(spark, target, "routed"))
    payments = select_payments(
        enrich_orders(filter_currency(orders, *histories)), "order_currency"
    )
    with computed_once(payments) as cached:
        write_payments(route_payments(cached), histories, "archive")
    return read_payment_histories(spark, histories)


def encoded_stock_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON stock update for each order."""
    items = select_items(read_table(spark, data_dir, "order_archive"), "message_id")
    return encode_stock_updates(extract_item_ids(items)).select(
        "message_id", "payload", array_size("items_list").alias("item_count")
    )
