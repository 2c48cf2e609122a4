"""Test skew handling when one row is a third of the corpus: no lost rows and no overloaded task."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, length, lit, spark_partition_id

from orderloom.llm.blocks import Blocks
from orderloom.llm.corpus import explode_copies
from orderloom.llm.exact_dedup import find_exact_duplicates
from orderloom.llm.language_models import PpmModel, WordModel, score_documents
from orderloom.llm.near_dedup import find_near_duplicates
from orderloom.llm.packing import pack_documents
from orderloom.llm.repeats import remove_duplicate_substrings
from tests.llm.support import with_clashing_columns, corpus, random_text
from tests.support import to_multiset, collect_dicts

REPEATS = 300
# The hot row has a null ID and the same text as document 0.
ROWS = [(n, random_text(n, 30)) for n in range(2 * REPEATS)] + [
    (None, random_text(0, 30))
] * REPEATS
GROUP_BYTES = 20_000


@pytest.fixture
def docs(strained):
    return with_clashing_columns(corpus(strained, ROWS)).withColumns(
        {"copy": lit("x"), "Copies": lit(7)}
    )


def check_hot_row_results(result_df):
    """Assert that no rows are lost and hot rows are spread across partitions; return the hot rows."""
    rows = collect_dicts(result_df.withColumn("task", spark_partition_id()))
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    hot_rows = [row for row in rows if row["doc_id"] is None]
    assert max(Counter(row["task"] for row in hot_rows).values()) < REPEATS / 3
    return hot_rows


@pytest.mark.parametrize("hot", [False, True])
def test_explode_copies_assigns_unique_copy_indices(spark, hot):
    counts_df = spark.range(1, 40).selectExpr("id", "id AS copies")
    expected = Counter((count, copy) for count in range(1, 40) for copy in range(count))
    assert to_multiset(explode_copies(counts_df, hot=hot)) == expected


def test_blocks_collapse_duplicates_only_for_skewed_corpus(docs):
    blocks = Blocks.of(docs, GROUP_BYTES)
    assert to_multiset(blocks.rows.select("copies")) == {
        (1,): 2 * REPEATS,
        (REPEATS,): 1,
    }
    assert not Blocks.of(docs.dropna(subset="doc_id"), GROUP_BYTES).collapsed


def test_substring_dedup_handles_skew(docs):
    hot_rows = check_hot_row_results(
        remove_duplicate_substrings(docs, block_bytes=GROUP_BYTES)
    )
    assert {row["kept"] for row in hot_rows} == {b""}


def test_scoring_handles_skew(docs):
    models = PpmModel.fit(docs), WordModel.fit(docs)
    expected = score_documents(docs.where("doc_id = 0"), *models).first()
    scores = [
        row["score"]
        for row in check_hot_row_results(score_documents(docs, *models, GROUP_BYTES))
    ]
    assert scores == pytest.approx([expected.score] * REPEATS)


def test_packing_handles_skew(docs):
    chunks_df = pack_documents(
        docs, lambda text: array(length(text)), 0, group_bytes=GROUP_BYTES
    )
    assert (
        len(
            {
                (row["sequence_id"], row["offset"])
                for row in check_hot_row_results(chunks_df)
            }
        )
        == REPEATS
    )


def test_exact_dedup_handles_skew(docs):
    hot_rows = check_hot_row_results(find_exact_duplicates(docs, run_length=64))
    actual = {(row["keep_id"], row["group_size"], row["kept"]) for row in hot_rows}
    assert actual == {(0, REPEATS + 1, False)}


def test_near_dedup_handles_skew(docs):
    hot_rows = check_hot_row_results(find_near_duplicates(docs))
    assert {(row["component_id"], row["kept"]) for row in hot_rows} == {(0, False)}
