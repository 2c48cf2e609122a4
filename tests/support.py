"""Helpers for building small test tables and comparing results. All test orders are synthetic."""

import json
import threading
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import ADDRESS_FIELDS

START = datetime(2024, 4, 1, tzinfo=UTC)

ORDER = {
    "order_id": 1,
    "customer_name": "Ann Lee",
    "customer_ip": "192.0.2.1",
    "customer_time": "2024-04-01 00:00:00",
    "order_address": "742 Alder Terrace, Springfield, IL 62704",
    "order_currency": "USD",
    "order_items": [
        {"id": 7, "name": "bolt", "price": 10.25},
        {"id": 3, "name": "ring", "price": 5.5},
    ],
    "cost_shipping": 4.0,
    "cost_tax": 1.5,
}

_TEXT = pa.string()
_INTEGER = pa.int64()
_NUMBER = pa.float64()
_ENVELOPE_FIELDS = {"message_id": _INTEGER, "publish_time": pa.timestamp("us", "UTC")}
_PAYMENT_FIELDS = {
    "order_id": _INTEGER,
    "order_address": pa.list_(pa.struct(dict.fromkeys(ADDRESS_FIELDS, _TEXT))),
    **dict.fromkeys(["customer_firstname", "customer_lastname", "customer_ip"], _TEXT),
    "cost_total": _NUMBER,
}
ARROW_SCHEMAS = {
    "order_messages": {
        **_ENVELOPE_FIELDS,
        "ordering_key": _TEXT,
        "payload": pa.binary(),
    },
    "order_archive": {
        **_ENVELOPE_FIELDS,
        **dict.fromkeys(ORDER, _TEXT),
        "order_id": _INTEGER,
        "order_items": pa.list_(
            pa.struct({"id": _INTEGER, "name": _TEXT, "price": _NUMBER})
        ),
        "cost_shipping": _NUMBER,
        "cost_tax": _NUMBER,
    },
    "usd_payments": _PAYMENT_FIELDS,
    "eur_payments": _PAYMENT_FIELDS,
    "gbp_payments": _PAYMENT_FIELDS,
    "stock_messages": {**_ENVELOPE_FIELDS, "payload": pa.binary()},
    "stock_levels": {
        "item_id": _INTEGER,
        "item_name": _TEXT,
        "list_price": _NUMBER,
        "on_hand": _INTEGER,
    },
    "currency_rates": {
        "rate_date": pa.date32(),
        "currency": _TEXT,
        "usd_rate": _NUMBER,
    },
}


def payload(without: Iterable[str] = (), **overrides) -> bytes:
    """Serialize the valid default order as JSON, with the given keys overridden or omitted."""
    order = {
        key: value for key, value in (ORDER | overrides).items() if key not in without
    }
    return json.dumps(order).encode()


def message_rows(payloads: Iterable[bytes], first_id: int = 0) -> list[dict]:
    """Build one message row per payload, with publish times one minute apart."""
    return [
        {
            "message_id": message_id,
            "publish_time": START + timedelta(minutes=message_id),
            "payload": body,
        }
        for message_id, body in enumerate(payloads, first_id)
    ]


def archive_row(message_id: int, minutes: float = 0, **overrides) -> dict:
    """Build a typed order archive row published ``minutes`` after ``START``."""
    envelope = {
        "message_id": message_id,
        "publish_time": START + timedelta(minutes=minutes),
    }
    return envelope | ORDER | overrides


def items(*ids: int | None, price: float = 1.0) -> list[dict]:
    return [{"id": item_id, "price": price} for item_id in ids]


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(ARROW_SCHEMAS[name]))


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of table ``name``."""
    return spark.createDataFrame(arrow_table(name, rows))


def messages(spark: SparkSession, payloads: Iterable[bytes]) -> DataFrame:
    return make_dataframe(spark, "order_messages", message_rows(payloads))


def add_parquet_file(table_dir: Path, name: str, rows: list[dict]) -> None:
    """Atomically add one Parquet file with the schema of table ``name``."""
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_arriving"
    pq.write_table(arrow_table(name, rows), staging_path)
    staging_path.rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in ARROW_SCHEMAS:
        for part in range(files):
            add_parquet_file(
                data_dir / f"{name}.parquet", name, tables.get(name, [])[part::files]
            )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ARROW_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_unique_messages(data_dir: str, name: str = "order_archive") -> list[dict]:
    """Read the rows of a message table, deduplicated by ``message_id``."""
    return list(
        {row["message_id"]: row for row in read_stored_rows(data_dir, name)}.values()
    )


def collect_dicts(df: DataFrame, *sort_columns: str) -> list[dict]:
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: [row[name] for name in sort_columns])


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, with timestamps as UTC microseconds."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return Counter(zip(*(map(_to_hashable, column.to_pylist()) for column in columns)))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual_table = actual.toArrow()
    assert _column_types(actual_table) == _column_types(expected)
    actual_rows = to_multiset(actual_table)
    expected_rows = to_multiset(expected)
    assert (
        list((actual_rows - expected_rows).items())[:3],
        list((expected_rows - actual_rows).items())[:3],
    ) == ([], [])


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffle_files(spark: SparkSession) -> Iterator[dict[Path, int]]:
    """Record the size of each shuffle file created in the block, even if Spark later deletes it."""
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def record_new_files() -> None:
        for file in list_shuffle_files() - existing_files - sizes.keys():
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size

    def poll() -> None:
        while not stop_event.wait(0.1):
            record_new_files()
        record_new_files()

    existing_files = list_shuffle_files()
    sizes = {}
    stop_event = threading.Event()
    poll_thread = threading.Thread(target=poll)
    poll_thread.start()
    try:
        yield sizes
    finally:
        stop_event.set()
        poll_thread.join()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
