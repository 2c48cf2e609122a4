"""Common deployments of the order job, each run on a data directory's ``order_messages``.

Each function writes its outputs and streaming checkpoints under ``target``, then reads back and
returns the outputs. Rerunning with the same target processes only new messages. The default target
is a new directory under ``spark.checkpoint.dir``.
"""

import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.times import published_before
from orderloom.jobs.histories import write_payments
from orderloom.jobs.launcher import Deployment
from orderloom.jobs.order_job import OrderJob
from orderloom.jobs.readback import read_all_outputs, read_payment_histories
from orderloom.operators.stock import decode_stock_updates
from orderloom.plans.lineage import new_scratch_dir
from orderloom.schemas import HISTORY_NAMES
from orderloom.sinks import INITIAL_BATCH
from orderloom.sources.messages import read_messages
from orderloom.sources.tables import read_histories, stream_table, table_path


def order_job_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full job, streaming to three payment histories, the stock feed and the quarantine."""
    return read_all_outputs(
        spark, _run_order_job(spark, _order_topic_path(data_dir), target)
    )


def payment_history_job(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: str | None = None,
    tables: Mapping[str, str] = HISTORY_NAMES,
) -> DataFrame:
    """Write only payments, with unrounded totals. Orders without item ids are accepted.

    ``source`` overrides the input topic, and ``tables`` maps each currency to its history table.
    """
    source = source or _order_topic_path(data_dir)
    job = _run_order_job(
        spark, source, target, tables=tables, stock=False, rounded=False
    )
    return read_payment_histories(spark, job.histories)


def stock_update_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish only stock updates. Orders without a currency or IP are accepted."""
    job = _run_order_job(spark, _order_topic_path(data_dir), target, tables={})
    stock_updates = decode_stock_updates(job.stock_feed.read(spark))
    return stock_updates.select("order_id", col("payload").cast("string"))


def payments_without_redeliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full job with deduplication by message id and return the payment histories."""
    job = _run_order_job(
        spark, _order_topic_path(data_dir), target, skip_redeliveries=True
    )
    payments = read_payment_histories(spark, job.histories)
    return payments.select("message_id", *payments.drop("message_id").columns)


def payment_history_append(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    redeployed_on: date = date(2024, 4, 8),
) -> DataFrame:
    """Copy the existing histories, then append from two deployments with separate checkpoints."""
    output_dir = target or new_scratch_dir(spark, "continued-histories")
    job = OrderJob.in_folder(output_dir)
    write_payments(read_histories(spark, data_dir), job.histories, INITIAL_BATCH)
    messages = stream_table(spark, data_dir, "order_messages")
    is_before_redeploy = published_before(redeployed_on)
    job.catch_up(messages.where(is_before_redeploy), f"{output_dir}/_first_progress")
    job.catch_up(messages.where(~is_before_redeploy), f"{output_dir}/_second_progress")
    return read_payment_histories(spark, job.histories)


def order_job_named_targets(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    project: str = "shop",
    dataset: str = "billing",
    outputs: tuple[str, str, str] = ("pay_usd", "pay_eur", "pay_gbp"),
) -> DataFrame:
    """Run the full job from CLI arguments, writing unrounded totals to the specified tables."""
    deployment = Deployment.from_arguments(
        [
            f"--input={_order_topic_path(data_dir)}",
            f"--warehouse={target or new_scratch_dir(spark, 'warehouse')}",
            f"--project={project}",
            f"--dataset={dataset}",
            *(f"--output{number}={table}" for number, table in enumerate(outputs, 1)),
            "--unrounded",
        ]
    )
    deployment.run(spark)
    return read_all_outputs(spark, deployment.job(), deployment.table_names())


def order_job_broker_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    subscription: str | None = None,
    stock_topic: str | None = None,
) -> DataFrame:
    """Run the full job as a service that polls its input and writes to catalog tables.

    ``subscription`` and ``stock_topic`` may be ``kafka://`` URLs. By default the job polls the order
    topic export in ``data_dir`` and publishes to files. This function stops it after all available
    input is processed, then reads its tables from a database whose name is derived from the target.
    """
    warehouse = target or new_scratch_dir(spark, "warehouse")
    deployment = Deployment(
        input=subscription or _order_topic_path(data_dir),
        warehouse=warehouse,
        dataset=f"orders_{uuid.uuid5(uuid.NAMESPACE_URL, warehouse).hex}",
        stock_topic=stock_topic,
        register=True,
        every="100 milliseconds",
    )
    query = deployment.start(spark)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_all_outputs(spark, deployment.job())


def _order_topic_path(data_dir: str) -> str:
    return table_path(data_dir, "order_messages")


def _run_order_job(
    spark: SparkSession, source: str, target: str | None, **job_options
) -> OrderJob:
    output_dir = target or new_scratch_dir(spark, "order-job")
    job = OrderJob.in_folder(output_dir, **job_options)
    job.catch_up(
        read_messages(spark, source, streaming=True), f"{output_dir}/_progress"
    )
    return job
