"""Command-line launcher for the order job.

Usage: ``python -m orderloom orders --input ... --warehouse ...``.

A table is identified by project, dataset and table name, and is stored in
``<warehouse>/<project>/<dataset>/<table>``. With ``--register`` it is also registered in the Spark
catalog under that three-part name, using the project as the catalog name. With ``--managed`` the
payment histories are managed tables, so the catalog controls where and how they are stored.
"""

import argparse
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.jobs.order_job import OrderJob
from orderloom.schemas import HISTORY_NAMES, ROUTED_CURRENCIES
from orderloom.sinks import Sink
from orderloom.sinks.tables import (
    AppendTable,
    CatalogTable,
    ManagedTable,
    require_catalog,
)
from orderloom.sinks.topics import open_topic
from orderloom.sources.messages import read_messages
from orderloom.streaming.ledger import MessageLedger


@dataclass(frozen=True)
class Deployment:
    """Source and sink configuration for an order job. Fields match the command-line options."""

    input: str
    warehouse: str
    input_format: str = "parquet"
    input_options: Mapping[str, str] = field(default_factory=dict)
    project: str = "spark_catalog"
    dataset: str = "orders"
    output1: str = HISTORY_NAMES["USD"]
    output2: str = HISTORY_NAMES["EUR"]
    output3: str = HISTORY_NAMES["GBP"]
    register: bool = False
    managed: bool = False
    table_format: str = "parquet"
    table_options: Mapping[str, str] = field(default_factory=dict)
    stock_topic: str | None = None
    topic_format: str = "text"
    topic_options: Mapping[str, str] = field(default_factory=dict)
    only: str | None = None
    unrounded: bool = False
    include_charges: bool = False
    skip_redeliveries: bool = False
    progress: str | None = None
    every: str | None = None
    batch: str | None = None

    def __post_init__(self) -> None:
        if self.skip_redeliveries and self.input_format == "text":
            raise ValueError(
                "skipping redeliveries needs message ids, which text files lack"
            )
        if len({self.output1, self.output2, self.output3}) < len(ROUTED_CURRENCIES):
            raise ValueError(
                "the three outputs must differ: a history has no currency column"
            )

    @classmethod
    def from_arguments(cls, argv: Sequence[str]) -> "Deployment":
        """Parse command-line arguments, exiting with a usage message if they are invalid."""
        parser = _build_parser()
        try:
            return cls(**vars(parser.parse_args(argv)))
        except ValueError as exc:
            parser.error(str(exc))

    def run(self, spark: SparkSession) -> None:
        """Process all available input and return, or run until stopped if ``every`` is set."""
        if self.batch:
            self.job().run(
                self._messages(spark, streaming=False), self._own(self.batch)
            )
        elif self.every:
            self.start(spark).awaitTermination()
        else:
            self.job().catch_up(self._messages(spark, streaming=True), self._progress())

    def start(self, spark: SparkSession) -> StreamingQuery:
        """Start the job as a streaming query without blocking."""
        return self.job().start(
            self._messages(spark, streaming=True), self._progress(), self.every
        )

    def job(self) -> OrderJob:
        """Build the order job with the configured sinks."""
        job = OrderJob.in_folder(
            self._folder(),
            tables=self._tables(),
            stock=self.only != "payments",
            skip_redeliveries=self.skip_redeliveries,
            rounded=not self.unrounded,
            include_charges=self.include_charges,
        )
        histories = {
            code: self._history(code, table) for code, table in job.histories.items()
        }
        job = replace(job, histories=histories)
        if job.stock_feed:
            target = self.stock_topic or job.stock_feed.path
            topic = open_topic(target, self.topic_format, **self.topic_options)
            job = replace(job, stock_feed=topic)
        if job.ledger:
            job = replace(job, ledger=MessageLedger(self._own(job.ledger.path)))
        return job

    def table_names(self) -> dict[str, str]:
        """Map each currency to the ``project.dataset.table`` name of its payment history."""
        return {code: ".".join(self._full_name(code)) for code in self._tables()}

    def _tables(self) -> dict[str, str]:
        names = (
            () if self.only == "stock" else (self.output1, self.output2, self.output3)
        )
        return dict(zip(ROUTED_CURRENCIES, names))

    def _history(self, currency: str, default_table: AppendTable) -> Sink:
        full_name = self._full_name(currency)
        storage_kwargs = {
            "file_format": self.table_format,
            "options": self.table_options,
        }
        if self.managed:
            commit_marker_dir = f"{self._folder()}/_receipts/{full_name[-1]}"
            return ManagedTable(
                full_name, default_table.schema, commit_marker_dir, **storage_kwargs
            )
        if self.register:
            return CatalogTable(
                default_table.path, default_table.schema, full_name, **storage_kwargs
            )
        return replace(default_table, **storage_kwargs)

    def _full_name(self, currency: str) -> tuple[str, str, str]:
        return self.project, self.dataset, self._tables()[currency]

    def _folder(self) -> str:
        return f"{self.warehouse}/{self.project}/{self.dataset}"

    def _progress(self) -> str:
        return self.progress or self._own(f"{self._folder()}/_progress")

    def _own(self, name: str) -> str:
        """Suffix ``name`` so that payments and stock jobs sharing a dataset keep separate state."""
        return f"{name}_{self.only}" if self.only else name

    def _messages(self, spark: SparkSession, streaming: bool) -> DataFrame:
        """Read the input messages, first checking that the output catalog exists if one is used."""
        if self.register or self.managed:
            require_catalog(spark, self.project)
        return read_messages(
            spark,
            self.input,
            self.input_format,
            streaming=streaming,
            **self.input_options,
        )


class _KeyValueAction(argparse.Action):
    """Collects KEY=VALUE arguments in a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes KEY=VALUE")
        options = dict(value.split("=", 1) for value in values)
        setattr(namespace, self.dest, getattr(namespace, self.dest, {}) | options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "orderloom orders",
        description="Run the order job.",
        argument_default=argparse.SUPPRESS,
    )
    add = parser.add_argument
    add("--input", required=True, help="a path, or kafka://host:port/topic")
    add("--warehouse", required=True, help="the folder that holds all projects")
    add("--project", help=f"default: {Deployment.project}")
    add("--dataset", help=f"default: {Deployment.dataset}")
    for index, (code, name) in enumerate(HISTORY_NAMES.items(), 1):
        add(f"--output{index}", help=f"the table of {code} payments (default: {name})")
    add_catalog_flag = parser.add_mutually_exclusive_group().add_argument
    add_catalog_flag(
        "--register",
        action="store_true",
        help="enter the three tables in Spark's catalog",
    )
    add_catalog_flag(
        "--managed", action="store_true", help="append to the catalog's own tables"
    )
    add(
        "--stock-topic",
        help="a folder or kafka://host:port/topic (default: in the dataset)",
    )
    for prefix in ("input", "table", "topic"):
        default = getattr(Deployment, f"{prefix}_format")
        add(
            f"--{prefix}-format",
            help=f"any format that Spark knows (default: {default})",
        )
        add(
            f"--{prefix}-options",
            nargs="+",
            action=_KeyValueAction,
            metavar="KEY=VALUE",
            help="for Spark",
        )
    add("--only", choices=["payments", "stock"], help="leave the other output out")
    add("--unrounded", action="store_true", help="do not round totals to two places")
    add("--include-charges", action="store_true", help="add shipping and tax to totals")
    add("--skip-redeliveries", action="store_true", help="record each message id once")
    add(
        "--progress",
        help="the folder for the stream's progress (default: in the dataset)",
    )
    run_mode = parser.add_mutually_exclusive_group()
    run_mode.add_argument(
        "--every", help='keep running, with a batch every e.g. "30 seconds"'
    )
    run_mode.add_argument(
        "--batch", metavar="NAME", help="no stream: read all input as this batch"
    )
    return parser
