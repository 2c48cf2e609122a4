"""Stock feed consumer: reads stock updates and maintains the warehouse's stock levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_or, col, lit, to_json, when

from orderloom.operators.stock import decode_stock_updates, units_taken
from orderloom.operators.validation import drop_accepted_payloads, quarantine_rows
from orderloom.plans.lineage import new_scratch_dir
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.schemas import REJECT_SCHEMA, REJECT_COLUMNS
from orderloom.sinks import INITIAL_BATCH
from orderloom.sinks.merge import MergeTable
from orderloom.sinks.tables import AppendTable
from orderloom.sources.messages import read_stock_updates
from orderloom.sources.tables import read_table, stream_table, table_path
from orderloom.streaming.ledger import MessageLedger
from orderloom.streaming.runner import catch_up

STOCK_LEVEL_SCHEMA = """
    item_id BIGINT, listed BOOLEAN, opening_units BIGINT, units_taken BIGINT, on_hand BIGINT,
    last_update TIMESTAMP"""


class StockLevels:
    """Persisted stock levels to which each update is applied exactly once.

    ``on_hand`` may become negative. It is null for unlisted items and items with no opening count.
    """

    def __init__(self, output_dir: str):
        self.table = MergeTable(
            f"{output_dir}/stock_levels", STOCK_LEVEL_SCHEMA, _aggregate_stock_levels
        )
        self.quarantine = AppendTable(f"{output_dir}/rejects", REJECT_SCHEMA)
        self.ledger = MessageLedger(f"{output_dir}/recorded_messages")

    def open_with(self, inventory: DataFrame) -> None:
        """Initialize the table with the opening count of each item."""
        opening_levels = inventory.select(
            "item_id",
            lit(True).alias("listed"),
            col("on_hand").alias("opening_units"),
            lit(0).alias("units_taken"),
            lit(None).cast("timestamp").alias("last_update"),
        )
        self.table.merge(opening_levels, INITIAL_BATCH)

    def write(self, messages: DataFrame, batch_id: str) -> None:
        """Apply a batch of raw feed messages to the stock levels, quarantining unreadable ones."""

        def merge_updates(updates: DataFrame) -> None:
            deltas = units_taken(
                updates,
                lit(False).alias("listed"),
                lit(None).cast("bigint").alias("opening_units"),
                lit(1).alias("units_taken"),
                col("publish_time").alias("last_update"),
            )
            self.table.merge(deltas, batch_id)

        def write_rejects(updates: DataFrame) -> None:
            self.quarantine.append(quarantine_rows(updates), batch_id)

        validated = decode_stock_updates(repartition_if_needed(messages)).withColumn(
            "reject_reason", when(~col("readable"), "unreadable_update")
        )
        updates = drop_accepted_payloads(validated).select(
            *REJECT_COLUMNS, "items_list"
        )
        self.ledger.deliver(updates, batch_id, [merge_updates, write_rejects])


def stock_levels_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the streaming stock feed into the opening counts and return each item's stock level."""
    output_dir = target or new_scratch_dir(spark, "stock-levels")
    levels = StockLevels(output_dir)
    levels.open_with(read_table(spark, data_dir, "stock_levels"))
    catch_up(
        stream_table(spark, data_dir, "stock_messages"),
        levels.write,
        f"{output_dir}/_progress",
    )
    return levels.table.read(spark).drop("opening_units")


def stock_feed_readback(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the published feed into a table of parsed updates, flagging unreadable messages."""
    output_dir = target or new_scratch_dir(spark, "stock-readback")
    updates = read_stock_updates(
        spark, table_path(data_dir, "stock_messages"), streaming=True
    )
    parsed = updates.select("message_id", "readable", "order_id", "items_list")
    writer = parsed.writeStream.format("parquet").trigger(availableNow=True)
    writer.start(
        f"{output_dir}/updates", checkpointLocation=f"{output_dir}/_progress"
    ).awaitTermination()
    stored_updates = spark.read.schema(parsed.schema).parquet(f"{output_dir}/updates")
    return stored_updates.select(
        "message_id",
        "readable",
        "order_id",
        to_json("items_list").alias("items"),
        array_size("items_list").alias("item_count"),
    )


def _aggregate_stock_levels(levels: DataFrame) -> DataFrame:
    return levels.groupBy("item_id").agg(
        bool_or("listed").alias("listed"),
        F.max("opening_units").alias("opening_units"),
        F.sum("units_taken").alias("units_taken"),
        (F.max("opening_units") - F.sum("units_taken")).alias("on_hand"),
        F.max("last_update").alias("last_update"),
    )
