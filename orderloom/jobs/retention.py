"""Erase the PII of inactive customers from the order archive while preserving financial data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from orderloom.functions.names import first_name, last_name
from orderloom.functions.text import BLANK
from orderloom.functions.times import published_before
from orderloom.operators.decoding import decode_text_field
from orderloom.operators.enrichment import total_orders
from orderloom.plans.lineage import checkpoint, resolve_output_dir, working_copy
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.plans.skew import HotKeys
from orderloom.schemas import ARCHIVED_ORDER_SCHEMA
from orderloom.sources.scans import scan_files
from orderloom.sources.tables import read_payments, read_table

PII_COLUMNS = ("customer_name", "customer_ip", "order_address")
_NAME_COLUMNS = ("customer_firstname", "customer_lastname")


def find_active_customers(
    archive: DataFrame, messages: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Return the distinct first and last names of active customers.

    A customer is active if they have an order since ``cutoff``, any payment or a pending message.
    Names with a null, empty or blank part are excluded.
    """
    recent_names = archive.where(~published_before(cutoff)).select(*_split_name())
    pending_names = decode_text_field(
        repartition_if_needed(messages), "customer_name"
    ).select(*_split_name())
    names = recent_names.union(pending_names).union(payments.select(*_NAME_COLUMNS))
    has_first_name, has_last_name = (
        ~col(column).isin("", BLANK) for column in _NAME_COLUMNS
    )
    return names.distinct().where(has_first_name & has_last_name)


def flag_expired_rows(
    archive: DataFrame, active_customers: DataFrame, cutoff: date
) -> DataFrame:
    """Add an ``erased`` flag marking rows older than ``cutoff`` that match no active customer."""
    with_names = archive.select("*", *_split_name())
    active_lookup = active_customers.withColumn("active", lit(True))
    joined = HotKeys.of(with_names, *_NAME_COLUMNS).join(
        with_names, active_lookup, _NAME_COLUMNS, "left", salt_by=["message_id"]
    )
    is_expired = published_before(cutoff) & isnull("active")
    return joined.select(*archive.columns, is_expired.alias("erased"))


def erase_expired_pii(
    archive: DataFrame, active_customers: DataFrame, cutoff: date
) -> DataFrame:
    """Set the PII columns of expired rows to null. This operation is idempotent."""
    masked_columns = {name: when(~col("erased"), col(name)) for name in PII_COLUMNS}
    return (
        flag_expired_rows(archive, active_customers, cutoff)
        .withColumns(masked_columns)
        .drop("erased")
    )


def customer_data_retention(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = date(2023, 10, 1),
) -> DataFrame:
    """Write the archive to the new directory ``target`` with inactive customers' PII erased.

    The job reads from a snapshot so that orders arriving mid-run cannot cause inconsistent results,
    and deletes the snapshot when it ends. Returns the written rows with their totals.
    """
    output_dir = resolve_output_dir(spark, target, "retained")
    messages = read_table(spark, data_dir, "order_messages")
    payments = read_payments(spark, data_dir)
    with working_copy(read_table(spark, data_dir, "order_archive")) as archive:
        active_customers = checkpoint(
            find_active_customers(archive, messages, payments, cutoff)
        )
        erase_expired_pii(archive, active_customers, cutoff).write.mode(
            "append"
        ).parquet(output_dir)
    retained = flag_expired_rows(
        scan_files(spark, output_dir, ARCHIVED_ORDER_SCHEMA), active_customers, cutoff
    )
    return total_orders(retained).select(
        "message_id", "order_id", *PII_COLUMNS, "order_currency", "cost_total", "erased"
    )


def _split_name() -> list[Column]:
    name = col("customer_name")
    return [
        extract(name).alias(column)
        for extract, column in zip((first_name, last_name), _NAME_COLUMNS)
    ]
