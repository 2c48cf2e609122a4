"""Sinks that write rows in named batches, making writes idempotent."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

# The batch that holds a table's initial rows.
INITIAL_BATCH = "opening"


class Sink(Protocol):
    """Interface for job outputs."""

    def create(self, spark: SparkSession) -> None:
        """Create an empty output if it does not exist."""

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append the named batch, creating the output if needed even when the batch is empty."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows from the output."""
