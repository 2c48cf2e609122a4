"""Readers for the tables in a data directory, as listed in ``schemas.TABLE_SCHEMAS``."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.routing import union_by_currency
from orderloom.schemas import ROUTED_CURRENCIES, TABLE_SCHEMAS
from orderloom.sources.scans import scan_files


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_files(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], streaming=True
    )


def read_histories(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the payment history tables, keyed by currency code."""
    return {
        code: read_table(spark, data_dir, f"{code.lower()}_payments")
        for code in ROUTED_CURRENCIES
    }


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all payment histories, adding a ``currency`` column that identifies the source."""
    return union_by_currency(read_histories(spark, data_dir))
