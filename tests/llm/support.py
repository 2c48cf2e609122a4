"""Helpers for small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

Row = tuple[int | None, str | None]

_SYLLABLES = (
    "an",
    "ber",
    "çe",
    "do",
    "él",
    "fu",
    "Ge",
    "ß",
    "in",
    "ka",
    "lo",
    "mi",
    "th",
    "ñu",
)

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "row",
        "row_key",
        "block",
        "bucket",
        "node",
        "root",
        "group",
        "ids",
        "start",
        "length",
    ),
    *(
        "hash",
        "slot",
        "shard",
        "Depth",
        "kept",
        "spans",
        "clean",
        "found",
        "host",
        "path",
        "count",
    ),
    *(
        "features",
        "evidence",
        "quality",
        "original",
        "signature",
        "digest",
        "_salt",
        "a.b",
    ),
)


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with words that occur nowhere else."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return rows with nulls, ties, duplicates, unusual characters and empty, blank or long text."""
    passage = random_text(1, 60)
    return [
        (5, passage),
        (5, passage),
        (5, passage.replace(" ", " \t")),
        (5, random_text(2, 40)),
        (-3, f"{random_text(3, 30)} {passage}"),
        (2**62, passage.upper()),
        (None, passage),
        (None, random_text(4, 30)),
        (None, None),
        (7, None),
        (8, ""),
        (8, ""),
        (9, " \t\n\x0b\x0c\r "),
        (10, "one"),
        (11, " One\n"),
        (
            12,
            "\x00\x00 \ufeff😀 e\u0301\u00a0\u2003x\x1c\x85y ΣΑΣ İ 中文 <|endoftext|>'s  \n\n 12.5",
        ),
        (13, random_text(5, 12_000)),
        (14, replace_words(random_text(5, 12_000), 1, 20)),
        (15, "a" * 70_000),
        (16, "ab " * 5_000 + "a" * 60),
    ]


def corpus(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add unhashable map columns whose names collide with internal column names."""
    extra_columns = {name: create_map(lit(name), lit(1)) for name in CLASHING_NAMES}
    return docs.withColumns(extra_columns)


def by_id(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
