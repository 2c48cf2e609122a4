"""Order job: reads orders once and writes to payment histories, a stock feed and a quarantine."""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.decoding import decode_orders
from orderloom.operators.outputs import (
    count_outcomes,
    select_payments,
    prepare_outputs,
    select_rejects,
    select_stock_updates,
)
from orderloom.plans.parallelism import fan_out, run_concurrently, repartition_if_needed
from orderloom.schemas import HISTORY_NAMES, PAYMENT_SCHEMA, REJECT_SCHEMA
from orderloom.sinks import Sink
from orderloom.sinks.tables import AppendTable
from orderloom.sinks.topics import LineTopic
from orderloom.streaming.ledger import MessageLedger
from orderloom.streaming.runner import catch_up, start_stream

# Default names for the outputs other than the payment histories.
STOCK_FEED_NAME = "stock_updates"
QUARANTINE_NAME = "rejects"
LEDGER_NAME = "recorded_messages"

_log = logging.getLogger(__name__)


def history_schema(with_message_id: bool) -> str:
    """Return the payment history schema. Jobs that skip redeliveries also store ``message_id``."""
    return f"message_id BIGINT, {PAYMENT_SCHEMA}" if with_message_id else PAYMENT_SCHEMA


@dataclass(frozen=True)
class OrderJob:
    """Decode, validate and enrich orders, then write them to the configured sinks.

    Attributes:
        quarantine: Sink for rejected messages, with their raw payload and reject reason.
        histories: Payment history sink per currency. Payments in other currencies are not written.
        stock_feed: Sink that receives one JSON update per valid order, regardless of currency.
        ledger: If set, redelivered messages are deduplicated. Otherwise duplicates are kept.
        rounded: Whether totals are rounded to two decimal places.
        include_charges: Whether totals include shipping and tax.

    Each batch is decoded once for all sinks. Without a ledger the job never shuffles by key, so it
    is not affected by key skew. Writes are not atomic across sinks, but retrying a batch writes
    only to the sinks that have not committed it.
    """

    quarantine: Sink
    histories: Mapping[str, Sink] = field(default_factory=dict)
    stock_feed: Sink | None = None
    ledger: MessageLedger | None = None
    rounded: bool = True
    include_charges: bool = False

    @classmethod
    def in_folder(
        cls,
        output_dir: str,
        *,
        tables: Mapping[str, str] = HISTORY_NAMES,
        stock: bool = True,
        skip_redeliveries: bool = False,
        rounded: bool = True,
        include_charges: bool = False,
    ) -> "OrderJob":
        """Build a job that writes under ``output_dir``. ``tables`` maps currency to table name."""
        schema = history_schema(skip_redeliveries)
        return cls(
            quarantine=AppendTable(f"{output_dir}/{QUARANTINE_NAME}", REJECT_SCHEMA),
            histories={
                code: AppendTable(f"{output_dir}/{name}", schema)
                for code, name in tables.items()
            },
            stock_feed=LineTopic(f"{output_dir}/{STOCK_FEED_NAME}") if stock else None,
            ledger=(
                MessageLedger(f"{output_dir}/{LEDGER_NAME}")
                if skip_redeliveries
                else None
            ),
            rounded=rounded,
            include_charges=include_charges,
        )

    def run(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Process a static DataFrame of messages as a single batch.

        Each run appends a new batch. To resume a failed run instead, reuse its ``batch_id``.
        """
        self.write(messages, batch_id or uuid.uuid4().hex)

    def start(
        self,
        messages: DataFrame,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over ``messages``; see ``start_stream`` for the arguments."""
        self.create_outputs(messages.sparkSession)
        return start_stream(messages, self.write, checkpoint_dir, trigger_interval)

    def catch_up(self, messages: DataFrame, checkpoint_dir: str) -> None:
        """Process all messages that have arrived since the last checkpoint, then return."""
        catch_up(messages, self.write, checkpoint_dir)
        self.create_outputs(messages.sparkSession)

    def create_outputs(self, spark: SparkSession) -> None:
        """Create any missing outputs so that they can be read before the first order arrives."""
        sinks = [self.quarantine, *self.histories.values(), self.stock_feed]
        run_concurrently(spark, [partial(sink.create, spark) for sink in sinks if sink])

    def write(self, messages: DataFrame, batch_id: str) -> None:
        """Write one batch of raw messages to all outputs."""
        self.write_decoded(decode_orders(repartition_if_needed(messages)), batch_id)

    def write_decoded(self, orders: DataFrame, batch_id: str) -> None:
        """Write one batch of decoded orders to all outputs."""
        prepared = self.prepare(orders)
        writers = self._writers(batch_id)
        if self.ledger:
            self.ledger.deliver(prepared, batch_id, writers)
        else:
            fan_out(prepared, writers)

    def prepare(self, orders: DataFrame) -> DataFrame:
        """Validate and enrich decoded orders, keeping only what this job's outputs need."""
        return prepare_outputs(
            orders,
            currencies=self.histories,
            stock=self.stock_feed is not None,
            rounded=self.rounded,
            include_charges=self.include_charges,
        )

    def _writers(self, batch_id: str) -> list[Callable[[DataFrame], None]]:
        extra_columns = ["message_id"] if self.ledger else []

        def write_rejects(prepared: DataFrame) -> None:
            self.quarantine.append(select_rejects(prepared), batch_id)

        def write_payments(code: str, prepared: DataFrame) -> None:
            self.histories[code].append(
                select_payments(prepared, [code], *extra_columns), batch_id
            )

        def write_stock_updates(prepared: DataFrame) -> None:
            self.stock_feed.append(select_stock_updates(prepared), batch_id)

        def log_outcomes(prepared: DataFrame) -> None:
            _log.info("batch %s: %s", batch_id, count_outcomes(prepared))

        writers = [
            write_rejects,
            *(partial(write_payments, code) for code in self.histories),
        ]
        if self.stock_feed:
            writers.append(write_stock_updates)
        if _log.isEnabledFor(logging.INFO):
            writers.append(log_outcomes)
        return writers
