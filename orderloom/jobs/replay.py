"""Repair and replay orders that were quarantined only for an invalid name or address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from orderloom.jobs.order_job import OrderJob
from orderloom.operators.decoding import decode_orders
from orderloom.operators.enrichment import split_names, total_orders
from orderloom.operators.validation import (
    REPAIRABLE_REASONS,
    quarantine_rows,
    repair_orders,
    validate_orders,
)
from orderloom.plans.lineage import new_scratch_dir
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.schemas import REJECT_SCHEMA
from orderloom.sinks.tables import AppendTable
from orderloom.sources.tables import stream_table
from orderloom.streaming.runner import catch_up

_RECOVERED_COLUMNS = (
    "order_id",
    "order_currency",
    "customer_firstname",
    "customer_lastname",
    "cost_total",
)


def replay_rejects(rejects: DataFrame, job: OrderJob, batch_id: str) -> DataFrame:
    """Repair quarantined rows and reprocess them through ``job`` as one batch.

    Recovered orders are written to their payment history and the stock feed. The rest are written
    with their original payload to the job's quarantine, which should be a new table that
    supersedes the one being replayed.

    Returns the outcome for each message that had a repairable reject reason.
    """
    job.write_decoded(_repair_rejects(rejects), batch_id)
    return _build_replay_outcomes(rejects, job)


def reject_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the invalid order messages, replay them, and report what was recovered.

    Reruns with the same ``target`` are incremental: only new messages are replayed, exactly once.
    """
    output_dir = target or new_scratch_dir(spark, "replay")
    quarantine = AppendTable(f"{output_dir}/first_rejects", REJECT_SCHEMA)
    job = OrderJob.in_folder(output_dir)

    def process_batch(messages: DataFrame, batch_id: str) -> None:
        quarantine.append(
            quarantine_rows(
                validate_orders(decode_orders(repartition_if_needed(messages)))
            ),
            batch_id,
        )
        job.write_decoded(
            _repair_rejects(quarantine.read_batches(messages.sparkSession, [batch_id])),
            batch_id,
        )

    catch_up(
        stream_table(spark, data_dir, "order_messages"),
        process_batch,
        f"{output_dir}/_progress",
    )
    job.create_outputs(spark)
    return _build_replay_outcomes(quarantine.read(spark), job)


def _repair_rejects(rejects: DataFrame) -> DataFrame:
    return repair_orders(
        decode_orders(rejects.withColumnRenamed("reject_reason", "first_reason"))
    )


def _build_replay_outcomes(rejects: DataFrame, job: OrderJob) -> DataFrame:
    repaired = _repair_rejects(
        rejects.where(col("reject_reason").isin(*REPAIRABLE_REASONS))
    )
    validated = validate_orders(
        repaired, currencies=job.histories, stock=bool(job.stock_feed)
    )
    is_recovered = isnull("reject_reason")
    return total_orders(split_names(validated)).select(
        "message_id",
        "first_reason",
        "reject_reason",
        *(when(is_recovered, col(name)).alias(name) for name in _RECOVERED_COLUMNS),
    )
