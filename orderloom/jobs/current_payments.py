"""Maintain the latest payment per order; the history tables keep every retry and amendment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from orderloom.operators.decoding import decode_orders
from orderloom.operators.outputs import select_payments, prepare_outputs, select_rejects
from orderloom.plans.lineage import new_scratch_dir
from orderloom.plans.parallelism import fan_out, repartition_if_needed
from orderloom.schemas import (
    MESSAGE_SORT_KEYS,
    PAYMENT_SCHEMA,
    PAYMENT_COLUMNS,
    REJECT_SCHEMA,
    ROUTED_CURRENCIES,
)
from orderloom.sinks import INITIAL_BATCH
from orderloom.sinks.merge import MergeTable
from orderloom.sinks.tables import AppendTable
from orderloom.sources.tables import read_payments, stream_table
from orderloom.streaming.runner import catch_up

CURRENT_PAYMENT_SCHEMA = f"{PAYMENT_SCHEMA}, currency STRING, publish_time TIMESTAMP, message_id BIGINT, status STRING"
_VERSION_COLUMNS = (*PAYMENT_COLUMNS[1:], "currency", *MESSAGE_SORT_KEYS)


class CurrentPayments:
    """A table of the latest payment for each order, with a quarantine for rejected messages.

    ``status`` is "kept" for an order found only in the initial load, "inserted" for one found only
    in messages, and "updated" for one found in both.
    """

    def __init__(self, base_dir: str):
        self.table = MergeTable(
            f"{base_dir}/current_payments",
            CURRENT_PAYMENT_SCHEMA,
            _select_latest_version,
        )
        self.quarantine = AppendTable(f"{base_dir}/rejects", REJECT_SCHEMA)

    def open_with(self, payments: DataFrame) -> None:
        """Seed the table with historical payments, which have a ``currency`` but no message."""
        initial_payments = payments.where(isnotnull("order_id")).withColumns(
            {
                "publish_time": lit(None).cast("timestamp"),
                "message_id": lit(None).cast("bigint"),
                "status": lit("kept"),
            }
        )
        self.table.merge(initial_payments, INITIAL_BATCH)

    def write(self, messages: DataFrame, batch_id: str) -> None:
        """Upsert payments from a batch of raw order messages and quarantine the rejects."""

        def upsert_payments(prepared: DataFrame) -> None:
            versions = (
                select_payments(
                    prepared, ROUTED_CURRENCIES, "order_currency", *MESSAGE_SORT_KEYS
                )
                .where(isnotnull("order_id"))
                .withColumnRenamed("order_currency", "currency")
                .withColumn("status", lit("inserted"))
            )
            self.table.merge(versions, batch_id)

        def quarantine_rejects(prepared: DataFrame) -> None:
            self.quarantine.append(select_rejects(prepared), batch_id)

        # Apply the full job's validation rules, even though no stock update is published.
        outputs = prepare_outputs(decode_orders(repartition_if_needed(messages))).drop(
            "update"
        )
        fan_out(outputs, [upsert_payments, quarantine_rejects])


def payment_history_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert streamed messages into the historical payments and return the latest per order."""
    output_dir = target or new_scratch_dir(spark, "current-payments")
    current = CurrentPayments(output_dir)
    current.open_with(read_payments(spark, data_dir))
    catch_up(
        stream_table(spark, data_dir, "order_messages"),
        current.write,
        f"{output_dir}/_progress",
    )
    return current.table.read(spark).select(
        "order_id", "currency", "cost_total", "message_id", "status"
    )


def _select_latest_version(versions: DataFrame) -> DataFrame:
    """Select the version from the latest message for each order.

    Ties between historical rows are broken by highest total, then first currency alphabetically.
    """
    currencies_desc = lit(sorted(ROUTED_CURRENCIES, reverse=True))
    precedence = struct(
        *MESSAGE_SORT_KEYS,
        "cost_total",
        array_position(currencies_desc, col("currency")),
    )
    status = when(F.min("status") == F.max("status"), F.min("status")).otherwise(
        "updated"
    )
    latest_versions = versions.groupBy("order_id").agg(
        max_by(struct(*_VERSION_COLUMNS), precedence).alias("winner"),
        status.alias("status"),
    )
    return latest_versions.select("order_id", "winner.*", "status")
