"""Pipeline steps that read the raw ``order_messages`` table. Duplicate rows are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnull, when

from orderloom.operators.decoding import decode_orders, explode_order_items
from orderloom.operators.enrichment import enrich_orders
from orderloom.operators.payloads import may_contain_code
from orderloom.operators.routing import (
    filter_currency,
    flatten_address,
    select_payments,
)
from orderloom.operators.validation import accepted, validate_orders
from orderloom.plans.lineage import new_scratch_dir
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.schemas import ORDER_FIELDS, REJECT_SCHEMA, REJECT_COLUMNS
from orderloom.sources.scans import scan_files
from orderloom.sources.tables import read_table


def decoded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed fields of every message, with ``item_count`` in place of the item list."""
    return decode_orders(_messages(spark, data_dir)).select(
        "message_id",
        "well_formed",
        *(name for name in ORDER_FIELDS if name != "order_items"),
        array_size("order_items").alias("item_count"),
    )


def decoded_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per line item in each message, without validation."""
    orders = decode_orders(_messages(spark, data_dir), item_names=True)
    return explode_order_items(orders, "message_id", "order_id").select(
        "message_id",
        "order_id",
        "line_no",
        "item.has_id",
        col("item.id").alias("item_id"),
        col("item.name").alias("item_name"),
        "item.price",
    )


def reject_reasons(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each message's reject reason under the full job's rules, or null if it is valid.

    A single pass writes the messages, payloads unchanged, to the ``verdict=accepted`` and
    ``verdict=rejected`` partitions of the new directory ``target``. The accepted partition can be
    used as input to another job.
    """
    target = target or new_scratch_dir(spark, "screened")
    verdict = (
        when(isnull("reject_reason"), "accepted").otherwise("rejected").alias("verdict")
    )
    validated = validate_orders(decode_orders(_messages(spark, data_dir)))
    validated.select(*REJECT_COLUMNS, verdict).write.partitionBy("verdict").parquet(
        target
    )
    return scan_files(spark, target, REJECT_SCHEMA).select(
        "message_id", "reject_reason"
    )


def payment_history(messages: DataFrame, currency: str) -> DataFrame:
    """Return the rows that the full job would append to one currency's payment history.

    Messages that cannot be in this currency are filtered out before parsing.
    """
    candidates = decode_orders(messages.where(may_contain_code(currency)))
    orders = accepted(validate_orders(filter_currency(candidates, currency)))
    return select_payments(enrich_orders(orders))


def usd_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The USD payment history, straight from the messages and without writing anything."""
    return flatten_address(payment_history(_messages(spark, data_dir), "USD"))


def eur_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EUR payment history from the raw messages without writing any output."""
    return flatten_address(payment_history(_messages(spark, data_dir), "EUR"))


def gbp_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GBP payment history from the raw messages without writing any output."""
    return flatten_address(payment_history(_messages(spark, data_dir), "GBP"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "order_messages"))
