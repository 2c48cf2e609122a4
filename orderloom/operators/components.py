"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, 2020)."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from orderloom.plans.lineage import checkpoint
from orderloom.plans.skew import HotKeys

# Approximate number of edges a task processes at a time.
EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the undirected edges ``a``, ``b`` with its component's ``root``.

    Each iteration merges vertices into the vertex with the lowest random priority reachable within
    a task, then drops the resulting self-loops. The graph shrinks geometrically, so the number of
    iterations is logarithmic even for a single long chain.
    """
    root_mappings = []
    edges = checkpoint(_normalize_edges(edges))
    while (num_edges := edges.count()) > EDGES_PER_CHUNK:
        roots = _compute_roots(
            edges.coalesce(math.ceil(num_edges / EDGES_PER_CHUNK)),
            seed=len(root_mappings),
        )
        root_mappings.append(checkpoint(roots))
        for endpoint in ("a", "b"):
            edges = _replace_with_roots(edges, endpoint, root_mappings[-1])
        edges = checkpoint(_normalize_edges(edges))
    # The remaining edges fit in one chunk, so a single task can resolve them fully.
    labels = checkpoint(_compute_roots(edges.coalesce(1), seed=len(root_mappings)))
    # Compose the mappings from smallest to largest so that each is joined only once.
    while root_mappings:
        labels = _replace_with_roots(root_mappings.pop(), "root", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where("a != b").select(*endpoints).distinct()


def _replace_with_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each vertex in ``column`` with its root, leaving unmatched vertices unchanged."""
    lookup = roots.select(col("vertex").alias(column), col("root").alias("_root"))
    joined = HotKeys.of(rows, column).join(rows, lookup, column, "left")
    return joined.withColumn(column, coalesce("_root", column)).select(*rows.columns)


def _compute_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``vertex`` to its lowest-priority candidate ``root`` across all tasks."""

    def priority(vertex_col: str) -> Column:
        return xxhash64(lit(seed), vertex_col)

    vertex_type = edges.schema["a"].dataType.simpleString()
    candidates = edges.select("a", "b", priority("a"), priority("b")).mapInArrow(
        _make_local_contractor(EDGES_PER_CHUNK),
        f"vertex {vertex_type}, root {vertex_type}",
    )
    min_priority_root = min_by("root", struct(priority("root"), "root"))
    return candidates.groupBy("vertex").agg(min_priority_root.alias("root"))


def _make_local_contractor(chunk_size: int) -> Callable[[Iterator], Iterator]:
    """Build the task closure. It is pickled by value, so workers need not import this package."""

    def read_chunk(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
        chunk = []
        while (
            sum(map(len, chunk)) < chunk_size
            and (batch := next(batches, None)) is not None
        ):
            chunk.append(batch)
        return chunk

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := read_chunk(batches):
            # Index the chunk's vertices from 0 in ascending priority order.
            a, b, priority_a, priority_b = pa.Table.from_batches(chunk).columns
            endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            priorities = np.empty(len(endpoints.dictionary), np.int64)
            priorities[codes] = np.concatenate([priority_a, priority_b])
            priority_order = np.argsort(priorities, kind="stable")
            left, right = np.split(np.argsort(priority_order)[codes], 2)

            # Union-find: link each edge's higher root to its lower root, then compress the paths.
            root = np.arange(len(priority_order))
            while (roots_differ := root[left] != root[right]).any():
                left = root[left[roots_differ]]
                right = root[right[roots_differ]]
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while (root != root[root]).any():
                    root = root[root]

            vertices = endpoints.dictionary.take(priority_order)
            yield pa.record_batch([vertices, vertices.take(root)], ["vertex", "root"])

    return find_local_roots
