"""Maintenance of the append-only payment histories: backfill, deduplication and compaction."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, isnull, lit

from orderloom.operators.deliveries import latest_per_order
from orderloom.operators.enrichment import enrich_orders
from orderloom.operators.routing import (
    filter_currency,
    flatten_address,
    route_payments,
    select_payments,
    union_by_currency,
)
from orderloom.operators.validation import accepted, validate_typed_orders
from orderloom.plans.lineage import checkpoint, new_scratch_dir, resolve_output_dir
from orderloom.plans.parallelism import run_concurrently
from orderloom.schemas import HISTORY_NAMES, PAYMENT_SCHEMA
from orderloom.sinks import INITIAL_BATCH, Sink
from orderloom.sinks.tables import FILE_BYTES, AppendTable
from orderloom.sources.tables import read_histories, read_payments, read_table


def history_tables(base_dir: str) -> dict[str, AppendTable]:
    """Return the three history tables with their default names, keyed by currency."""
    return {
        currency: AppendTable(f"{base_dir}/{name}", PAYMENT_SCHEMA)
        for currency, name in HISTORY_NAMES.items()
    }


def write_payments(
    payments: Mapping[str, DataFrame], histories: Mapping[str, Sink], batch_id: str
) -> None:
    """Append each currency's rows to its history table, creating it even if there are no rows."""
    writes = [
        partial(histories[currency].append, df, batch_id)
        for currency, df in payments.items()
    ]
    run_concurrently(next(iter(payments.values())).sparkSession, writes)


def compact_histories(
    spark: SparkSession,
    histories: Mapping[str, AppendTable],
    file_bytes: int = FILE_BYTES,
) -> None:
    """Compact small files written by a stream. Stop the stream first; it resumes where it left off."""
    run_concurrently(
        spark,
        [partial(table.compact, spark, file_bytes) for table in histories.values()],
    )


def backfill(archive: DataFrame, histories: Mapping[str, Sink]) -> None:
    """Append the latest payable version of each archived order missing from all history tables.

    Missing orders are identified by id before any write. A rerun, even after a failure between two
    table writes, adds only the orders still missing, and is cheap if there are none.
    """
    spark = archive.sparkSession
    orders = filter_currency(archive, *histories)
    latest = latest_per_order(accepted(validate_typed_orders(orders)), "message_id")
    existing = union_by_currency(
        {currency: history.read(spark) for currency, history in histories.items()}
    )
    missing = checkpoint(
        latest.join(existing.select("order_id").distinct(), "order_id", "anti")
    )
    if missing.isEmpty():
        return

    payments = route_payments(enrich_orders(orders), histories, extra=["message_id"])
    new_payments = {
        currency: df.dropDuplicates(["message_id"]).join(missing, "message_id", "semi")
        for currency, df in payments.items()
    }
    batch_id = f"backfill-{uuid.uuid4().hex}"
    write_payments(
        {currency: select_payments(df) for currency, df in new_payments.items()},
        histories,
        batch_id,
    )


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate identical rows and record each row's count in ``copies``.

    Rows with a null order id are all retained, since they may belong to different orders.
    """
    with_order_id = payments.where(isnotnull("order_id"))
    deduplicated = with_order_id.groupBy(*payments.columns).agg(
        count("*").alias("copies")
    )
    without_order_id = payments.where(isnull("order_id")).withColumn("copies", lit(1))
    return deduplicated.unionByName(without_order_id)


def payment_history_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill copies of the existing histories twice and return the added rows."""
    histories = history_tables(target or new_scratch_dir(spark, "backfill"))
    write_payments(read_histories(spark, data_dir), histories, INITIAL_BATCH)
    archive = read_table(spark, data_dir, "order_archive")
    backfill(archive, histories)
    backfill(archive, histories)
    new_payments = {
        currency: history.read_batches(spark, history.batches(spark) - {INITIAL_BATCH})
        for currency, history in histories.items()
    }
    return flatten_address(union_by_currency(new_payments))


def payment_history_deduplicate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated histories to the new directory ``target`` and return their rows."""
    histories = history_tables(resolve_output_dir(spark, target, "deduplicated"))
    deduplicated = checkpoint(deduplicate_payments(read_payments(spark, data_dir)))
    payments_by_currency = route_payments(
        deduplicated.withColumnRenamed("currency", "order_currency")
    )
    write_payments(payments_by_currency, histories, INITIAL_BATCH)
    return flatten_address(deduplicated)
