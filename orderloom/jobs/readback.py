"""Read the outputs of an order job as flat DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json

from orderloom.jobs.order_job import OrderJob
from orderloom.operators.routing import flatten_address, union_by_currency
from orderloom.operators.stock import decode_stock_updates
from orderloom.sinks import Sink


def read_payment_histories(
    spark: SparkSession, histories: Mapping[str, Sink]
) -> DataFrame:
    """Union all histories, adding ``currency`` and flattening the address into five columns."""
    payments_by_currency = {
        code: history.read(spark) for code, history in histories.items()
    }
    return flatten_address(union_by_currency(payments_by_currency))


def read_all_outputs(
    spark: SparkSession, job: OrderJob, table_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Union the outputs of a job that has every sink configured; missing columns are null.

    ``target`` is "stock", "rejects", or a history's currency unless ``table_names`` overrides it.
    """
    names = table_names or {}
    histories = {
        names.get(code, code): history for code, history in job.histories.items()
    }
    payments = read_payment_histories(spark, histories).withColumnRenamed(
        "currency", "target"
    )
    stock_updates = decode_stock_updates(job.stock_feed.read(spark)).select(
        lit("stock").alias("target"), "order_id", to_json("items_list").alias("items")
    )
    rejects = job.quarantine.read(spark).select(
        lit("rejects").alias("target"), "message_id", "reject_reason"
    )
    return payments.unionByName(stock_updates, allowMissingColumns=True).unionByName(
        rejects, allowMissingColumns=True
    )
