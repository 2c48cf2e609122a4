"""Typed archive of well-formed order messages, deduplicated and partitioned by UTC day."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    transform,
    when,
)

from orderloom.files import Location
from orderloom.functions.items import item_count
from orderloom.functions.times import utc_day, utc_month
from orderloom.operators.decoding import decode_orders
from orderloom.operators.validation import (
    MALFORMED_MESSAGE,
    accepted,
    drop_accepted_payloads,
    quarantine_rows,
)
from orderloom.plans.lineage import checkpoint, new_scratch_dir
from orderloom.plans.membership import not_in_history
from orderloom.plans.parallelism import run_concurrently
from orderloom.plans.skew import HotKeys
from orderloom.schemas import (
    ARCHIVED_ORDER_SCHEMA,
    ORDER_FIELDS,
    REJECT_SCHEMA,
    REJECT_COLUMNS,
)
from orderloom.sinks.tables import AppendTable, empty_dataframe
from orderloom.sources.tables import read_table


class OrderArchive:
    """Parquet files partitioned by month and day, with a quarantine for malformed messages."""

    def __init__(self, base_dir: str):
        self.path = f"{base_dir}/orders"
        self.quarantine = AppendTable(f"{base_dir}/rejects", REJECT_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        schema = f"{ARCHIVED_ORDER_SCHEMA}, publish_month DATE, publish_day DATE"
        if not Location(spark, self.path).exists():
            return empty_dataframe(spark, schema)
        return spark.read.schema(schema).parquet(self.path)

    def add_orders(self, orders: DataFrame) -> None:
        """Append typed orders whose message id is not yet in the archive."""
        if (new_orders := self._unseen(orders)) is not None:
            self._append(checkpoint(new_orders))

    def add_messages(self, messages: DataFrame) -> None:
        """Decode and append raw messages that are not yet in the archive.

        Writes are append-only and touch only partitions with new rows. New messages are identified
        by id before any write, so a rerun or retry adds only missing rows, and reads no payloads if
        there are none. The archive's ids are scanned but not shuffled.
        """
        if (new_messages := self._unseen(messages)) is None:
            return
        parsed = checkpoint(_parse_archive_messages(new_messages))
        writes = [
            lambda: self._append(accepted(parsed)),
            lambda: self.quarantine.append(quarantine_rows(parsed), uuid.uuid4().hex),
        ]
        run_concurrently(messages.sparkSession, writes)

    def _unseen(self, messages: DataFrame) -> DataFrame | None:
        """Return deduplicated messages not yet archived or quarantined, or None if none are new."""
        spark = messages.sparkSession
        archived = self.read(spark)
        rejected = self.quarantine.read(spark)
        existing_ids = archived.select("message_id").union(
            rejected.select("message_id")
        )
        incoming_ids = checkpoint(messages.select("message_id").distinct())
        new_ids = checkpoint(not_in_history(incoming_ids, existing_ids, "message_id"))
        if not (new_count := new_ids.count()):
            return None
        if new_count == incoming_ids.count():
            return messages.dropDuplicates(["message_id"])
        # Deduplicate before the join to avoid shuffling all rows of a hot key to one task.
        if HotKeys.of(messages, "message_id"):
            messages = messages.dropDuplicates(["message_id"])
        return messages.join(new_ids, "message_id", "semi").dropDuplicates(
            ["message_id"]
        )

    def _append(self, orders: DataFrame) -> None:
        partition_cols = {"publish_month": utc_month(), "publish_day": utc_day()}
        dated_orders = orders.select(
            "message_id", "publish_time", *ORDER_FIELDS
        ).withColumns(partition_cols)
        # Range partitioning writes one file for a low-volume day and splits large days across tasks.
        repartitioned = dated_orders.repartitionByRange("publish_day", "message_id")
        repartitioned.write.partitionBy(*partition_cols).mode("append").parquet(
            self.path
        )


def compute_daily_totals(archived: DataFrame) -> DataFrame:
    """Compute daily control totals for the archive."""
    return archived.groupBy("publish_day").agg(
        count("*").alias("messages"),
        count_distinct("order_id").alias("order_ids"),
        F.sum(item_count()).alias("item_count"),
        count_if(isnull("order_currency")).alias("without_currency"),
    )


def order_archive_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive the historical orders, load the new messages twice and return daily totals."""
    archive = OrderArchive(target or new_scratch_dir(spark, "archive"))
    archive.add_orders(read_table(spark, data_dir, "order_archive"))
    messages = read_table(spark, data_dir, "order_messages")
    archive.add_messages(messages)
    archive.add_messages(messages)
    return compute_daily_totals(archive.read(spark))


def _parse_archive_messages(messages: DataFrame) -> DataFrame:
    """Decode messages, accepting all well-formed ones even if the order job would reject them."""
    decoded = decode_orders(messages, item_names=True).withColumns(
        {
            "reject_reason": when(~col("well_formed"), MALFORMED_MESSAGE),
            "order_items": transform(
                "order_items", lambda item: item.dropFields("has_id")
            ),
        }
    )
    return drop_accepted_payloads(decoded).select(*REJECT_COLUMNS, *ORDER_FIELDS)
