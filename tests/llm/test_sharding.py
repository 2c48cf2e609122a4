"""Tests that shards respect the size limit and that only oversized buckets are split."""

import re
from collections import Counter
from pathlib import Path

from orderloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    with_clashing_columns,
    corpus,
    edge_case_rows,
    get_executed_plan,
)
from tests.support import to_multiset, collect_dicts

ROWS = [(doc_id, "é" * (doc_id % 97)) for doc_id in range(3000)]


def check_shard_sizes(rows, limit):
    sizes = Counter()
    row_counts = Counter(row["shard"] for row in rows)
    for row in rows:
        assert row["n_bytes"] == len((row["text"] or "").encode())
        sizes[row["shard"]] += row["n_bytes"]
    assert all(row["shard_bytes"] == sizes[row["shard"]] for row in rows)
    assert all(size <= limit or row_counts[shard] == 1 for shard, size in sizes.items())
    return sizes


def test_buckets_are_split_only_while_over_size_limit(spark):
    sharded = assign_shards(corpus(spark, ROWS), limit=1500)
    sizes = check_shard_sizes(collect_dicts(sharded), 1500)
    ancestor_sizes = Counter()
    for shard, size in sizes.items():
        for prefix_length in range(1, len(shard)):
            ancestor_sizes[shard[:prefix_length]] += size
    assert not set(ancestor_sizes) & set(sizes) and min(ancestor_sizes.values()) > 1500
    assert min(map(len, sizes)) <= 9 < max(map(len, sizes))
    assert not re.search("Python|Arrow", get_executed_plan(sharded))


def test_adding_rows_moves_existing_rows_only_to_child_shards(spark):
    before, after = (
        dict(
            assign_shards(corpus(spark, rows), 9000).select("doc_id", "shard").collect()
        )
        for rows in (ROWS[:2800], ROWS)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] != shard for doc_id, shard in before.items())
        < len(before) / 2
    )


def test_handles_edge_case_rows_hot_keys_and_duplicates(strained):
    rows = [
        *edge_case_rows(),
        *((None, f"text {n}" * 9) for n in range(300)),
        *[(77, "again" * 9)] * 300,
    ]
    docs = with_clashing_columns(corpus(strained, rows))
    sharded = assign_shards(docs, limit=2000).toArrow()
    check_shard_sizes(sharded.to_pylist(), 2000)
    passthrough_df = docs.drop("shard", "depth")
    assert to_multiset(sharded.select(passthrough_df.columns)) == to_multiset(
        passthrough_df
    )


def test_writes_one_file_per_shard(spark, tmp_path):
    sharded = assign_shards(corpus(spark, ROWS), limit=40_000)
    written = write_shards(sharded, f"{tmp_path}/shards")
    assert to_multiset(written.select(*sharded.columns)) == to_multiset(sharded)
    file_counts = Counter(
        file.parent.name for file in Path(tmp_path).rglob("*.parquet")
    )
    assert file_counts == {f"shard={row['shard']}": 1 for row in collect_dicts(written)}
