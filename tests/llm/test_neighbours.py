"""Test the permutation index against brute-force nearest-neighbour search in NumPy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from orderloom.llm import neighbours
from orderloom.llm.neighbours import PermutationIndex
from orderloom.llm.queries import nearest_neighbours
from tests.support import collect_dicts, read_stored_rows


def embeddings(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"])).coalesce(3)


def recall(results, vectors, query_ids):
    """Check scores and ranks, then return recall@5. IDs are row indices into ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in results:
        cosine = unit_vectors[row["query_id"]] @ unit_vectors[row["vec_id"]]
        assert row["score"] == pytest.approx(cosine, abs=1e-12)
    assert [(row["query_id"], row["rank"]) for row in results] == [
        (query, rank) for query in query_ids for rank in range(1, 6)
    ]
    expected = {
        (query, vec_id)
        for query in query_ids
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query])[1:6]
    }
    return len(expected & {(row["query_id"], row["vec_id"]) for row in results}) / len(
        expected
    )


def test_recall_across_multiple_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 150)
    vectors = np.random.default_rng(0).normal(size=(4000, 32)).astype(np.float32)
    df = embeddings(spark, list(enumerate(vectors)))
    index = PermutationIndex.build(df, pivots=1024, shard_rows=1500)
    queries_df = df.where("vec_id % 20 = 0")
    results = collect_dicts(index.search(queries_df), "query_id", "rank")
    measured_recall = recall(results, vectors.astype(float), range(0, 4000, 20))
    assert index.radius < 0.99 and measured_recall >= 0.95
    assert index.measure_recall(queries_df) == pytest.approx(measured_recall)


def test_queries_on_clustered_vectors_probe_few_pivots(strained):
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.normal(size=(30, 24)), 100, axis=0)
    vectors = (centres + 0.3 * rng.normal(size=centres.shape)).astype(np.float32)
    df = embeddings(strained, list(enumerate(vectors)))
    index = PermutationIndex.build(df, pivots=300, shard_rows=20)
    results = collect_dicts(
        index.search(df.where("vec_id % 20 = 0")), "query_id", "rank"
    )
    assert (
        index.reach < 30
        and recall(results, vectors.astype(float), range(0, 3000, 20)) >= 0.95
    )


def test_query_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(
        read_stored_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    results = collect_dicts(nearest_neighbours(spark, sample_dir), "query_id", "rank")
    vectors = np.array([row["embedding"] for row in rows])
    assert recall(results, vectors, range(0, len(rows), 50)) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1], [1, 0, 0]]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 0]),
        (2, [5, 0]),
        (1, [-1, 0]),
        (None, [1, 0]),
    ]
    df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    df = df.withColumns(
        {name: lit("x") for name in ("vector", "nearest", "rank", "shard")}
    )
    result_df = PermutationIndex.build(df).search(
        df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert [tuple(row.values()) for row in collect_dicts(result_df, "rank")] == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -1.0),
    ]


def test_heavily_duplicated_vector_breaks_ties_by_id(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.astype(np.float32))))
    result_df = PermutationIndex.build(df, shard_rows=300).search(
        df.where("vec_id = 6")
    )
    assert [row["vec_id"] for row in collect_dicts(result_df, "rank")] == [
        0,
        3,
        9,
        12,
        15,
    ]
