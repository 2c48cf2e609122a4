"""Tests for the corpus pipeline, and for every query on empty tables. All input is synthetic."""

import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.bpe import Vocabulary
from tests.llm.support import (
    by_id,
    with_clashing_columns,
    corpus,
    replace_words,
    edge_case_rows,
    random_text,
)
from tests.support import collect_dicts

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source"], pa.string()),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and "data_dir" in function.__annotations__
    and function.__annotations__["return"].__name__ == "DataFrame"
]


def write_data_dir(data_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def low_quality_text(seed):
    return random_text(seed, 100).upper().replace(" ", "$$$ ")


def test_pipeline_filters_deduplicates_redacts_and_tokenizes(spark, tmp_path):
    clean_rows = [(n, random_text(n, 100)) for n in range(40)]
    dirty_rows = [
        *((n, low_quality_text(n)) for n in range(40, 60)),
        (60, random_text(1, 100).replace(" ", "  ", 3)),
        (61, replace_words(random_text(2, 100), 0, 1)),
        (62, f"{random_text(62, 100)} Write to ann@mail.example.com today."),
    ]
    labels = [(n, int(n < 40)) for n in range(0, 60, 2)]
    data_dir = write_data_dir(
        tmp_path, documents=clean_rows + dirty_rows, labels=labels
    )
    packed_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    def read_stage_ids(stage):
        return sorted(pq.read_table(tmp_path / "out" / stage)["doc_id"].to_pylist())

    assert read_stage_ids("quality") == [*range(40), 60, 61, 62]
    assert read_stage_ids("exact_dedup") == [*range(40), 61, 62]
    assert read_stage_ids("near_dedup") == read_stage_ids("pii") == [*range(40), 62]
    decoded = Vocabulary.named("byte_bpe_50k.json").decode(
        F.slice("ids", 1, size("ids") - 1)
    )
    expected = [*clean_rows, (62, f"{random_text(62, 100)} Write to <EMAIL> today.")]
    assert sorted(map(tuple, packed_df.select("doc_id", decoded).collect())) == expected


def test_all_stages_handle_edge_case_rows_and_clashing_columns(spark, tmp_path):
    data_dir = write_data_dir(tmp_path)
    null_columns = dict.fromkeys(["lang", "source"], lit(None).cast("string"))
    docs = input_docs = with_clashing_columns(
        corpus(spark, edge_case_rows())
    ).withColumns(null_columns)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    packed_ids = [row["doc_id"] for row in collect_dicts(docs.where("start = 0"))]
    assert sorted(packed_ids, key=by_id) == [
        -3,
        5,
        5,
        7,
        9,
        10,
        12,
        13,
        15,
        16,
        2**62,
        None,
    ]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_data_dir(tmp_path)).collect() == []
