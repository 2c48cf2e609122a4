"""Approximate cosine nearest-neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranking of its nearest pivots and stored, with the rank, in each
pivot's posting list. Similar vectors have similar pivot rankings, so a query scores vectors by the
footrule distance between rankings and computes exact cosine similarity for those within a radius.

Vectors are ordered by their nearest pivot (the ``home`` pivot) and split into equal-sized shards,
each with its own inverted index. A hot pivot or heavily duplicated vector therefore causes no task
skew, and a query probes only the shards of its ``reach`` nearest pivots. Radius and reach are tuned
on the data against brute-force search; the number of candidates within them is not capped.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from orderloom.llm.arrays import column_to_numpy, lengths_to_offsets, concat_ranges
from orderloom.plans.lineage import stored
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.plans.skew import HotKeys

_QUERIES_PER_BLOCK = 16_384
_VECTOR_BATCH_SIZE = 512


@dataclass(frozen=True)
class PermutationIndex:
    """An index over a DataFrame of ``vec_id`` and ``embedding``; other columns are ignored.

    A row is excluded if its id is null, or if its vector is null, all zeros, not of the most common
    dimension, or contains a null or non-finite value. Rows with a duplicate id are separate
    candidates for other queries, and are never returned for a query with that id.
    """

    # ``vec_id``, ``vector`` and its ``nearest`` pivots.
    entries: DataFrame
    # The pivots as unit vectors, and the number of entries nearest to each.
    pivots: np.ndarray
    residents: np.ndarray
    shard_rows: int
    asked: int
    # A query probes the shards of its ``reach`` nearest pivots and reranks the vectors whose
    # normalised footrule distance is at most ``radius``.
    radius: float
    reach: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 5,
        recall: float = 0.97,
        *,
        pivots: int = 4096,
        pivots_per_entry: int = 32,
        pivots_per_query: int = 96,
        tuning_rows: int = 256,
        shard_rows: int = 16_384,
    ) -> "PermutationIndex":
        """Index all valid rows and tune the search for the target ``recall`` at ``k``.

        Samples up to ``pivots`` distinct vectors as pivots and ``tuning_rows`` as tuning queries.
        A vector is indexed under ``pivots_per_entry`` pivots; a query uses ``pivots_per_query``.
        """
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("vector").alias("length"))
            .count()
        )
        dimension, _ = dimension_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        valid_vectors = _filter_valid_vectors(repartition_if_needed(vectors), dimension)
        distinct_vectors = valid_vectors.groupBy("vector").agg(
            F.min("vec_id").alias("vec_id")
        )
        pivot_sample = (
            distinct_vectors.orderBy(xxhash64("vector")).limit(pivots).toArrow()
        )
        pivot_vectors = _to_scaled_matrix(
            pivot_sample["vector"].combine_chunks(), dimension
        )
        pivot_vectors /= np.linalg.norm(pivot_vectors, axis=1, keepdims=True)

        nearest = _nearest_pivots(
            pivot_vectors, min(pivots_per_entry, pivots_per_query)
        )
        entries = stored(valid_vectors.withColumn("nearest", nearest), "index")
        entry_counts = np.zeros(len(pivot_vectors), np.int64)
        for pivot_id, count in entries.groupBy(col("nearest")[0]).count().take(pivots):
            entry_counts[pivot_id] = count
        index = cls(
            entries,
            pivot_vectors,
            entry_counts,
            shard_rows,
            pivots_per_query,
            1.0,
            len(pivot_vectors),
        )
        tuning_queries = distinct_vectors.orderBy(xxhash64("vec_id"), "vector").limit(
            tuning_rows
        )
        return index._tuned(
            stored(_deduplicate_by_id(tuning_queries), "trials"), k, recall
        )

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Find the ``k`` approximate nearest neighbours of each query, or all if there are fewer.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as
        ``score``. Ties are broken by ascending id. Queries are deduplicated by id, keeping the
        smallest vector. The result is empty if there are no queries or the index is empty.
        """
        valid_queries = _deduplicate_by_id(
            _filter_valid_vectors(queries, self.pivots.shape[1])
        )
        return self._search(valid_queries, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def exact(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Run a brute-force ``search`` that reranks every row of every shard."""
        return replace(self, radius=1.0, reach=len(self.pivots)).search(queries, k)

    def measure_recall(self, queries: DataFrame, k: int = 5) -> float:
        """Return the fraction of the queries' true neighbours that ``search`` finds."""
        join_keys = ["query_id", "vec_id"]
        retrieved = (
            self.search(queries, k).select(*join_keys, lit(1).alias("hit")).distinct()
        )
        ground_truth = self.exact(queries, k).join(retrieved, join_keys, "left")
        hits, total = ground_truth.agg(F.count("hit"), F.count("*")).first()
        return hits / total if total else 1.0

    def _tuned(self, queries: DataFrame, k: int, recall: float) -> "PermutationIndex":
        """Tune an exhaustive index, splitting the allowed misses evenly over radius and reach."""
        ground_truth = (
            self._search(queries, k)
            .join(queries.toDF("query_id", "vector"), "query_id")
            .toArrow()
        )
        if not len(ground_truth):
            return self
        pivot_scores = (
            _to_scaled_matrix(
                ground_truth["vector"].combine_chunks(), self.pivots.shape[1]
            )
            @ self.pivots.T
        )
        home_scores = np.take_along_axis(
            pivot_scores, column_to_numpy(ground_truth, "home")[:, None], axis=1
        )
        required_limits = column_to_numpy(ground_truth, "footrule"), (
            pivot_scores >= home_scores
        ).sum(axis=1)
        radius, reach = np.quantile(
            required_limits, (1 + recall) / 2, axis=1, method="higher"
        )
        return replace(self, radius=float(radius), reach=int(reach))

    def _search(self, queries: DataFrame, k: int) -> DataFrame:
        routed = stored(queries.withColumn("route", self._route(k)), "queries")
        shards = explode("route.shards").alias("shard")
        probes = routed.select("vec_id", "vector", "route.nearest", shards)
        # Replicate each shard once per block of queries that probe it.
        num_blocks = ceil(F.count("*") / _QUERIES_PER_BLOCK).alias("blocks")
        block_counts = stored(probes.groupBy("shard").agg(num_blocks), "loads")
        queries = HotKeys.of(probes, "shard").join(
            probes, block_counts, "shard", "left", ["vec_id"]
        )
        queries = queries.withColumn("block", pmod(F.hash("vec_id"), "blocks"))
        entries = self.entries.withColumn("shard", self._shard()).join(
            block_counts, "shard", "left"
        )
        entries = entries.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )

        search = partial(_search_shard, self.pivots.shape, self.radius, k)
        entry_groups, query_groups = (
            rows.drop("blocks").groupBy("shard", "block") for rows in (entries, queries)
        )
        candidates = entry_groups.cogroup(query_groups).applyInArrow(
            lambda shard, block: search(shard, block),
            "query_id bigint, vec_id bigint, home bigint, score double, footrule double",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return candidates.withColumn("rank", row_number().over(rank_window)).where(
            f"rank <= {k}"
        )

    def _shard(self) -> Column:
        """Assign each entry a shard by hashing it to a position in its nearest pivot's range."""
        entry_counts = self.residents
        offsets = lengths_to_offsets(self.residents)
        shard_rows = self.shard_rows

        @arrow_udf("int")
        def assign_shard(pivot_ids: pa.Array, hashes: pa.Array) -> pa.Array:
            positions = offsets[pivot_ids] + hashes.to_numpy() % entry_counts[pivot_ids]
            return pa.array(positions // shard_rows, pa.int32())

        return assign_shard(col("nearest")[0], xxhash64("vec_id", "vector"))

    def _route(self, k: int) -> Column:
        """Return each query's ``nearest`` pivots and the ``shards`` to probe.

        More than ``reach`` pivots are probed if those contain too few entries.
        """
        pivots = self.pivots
        entry_counts = self.residents
        pivots_per_query = self.asked
        reach = self.reach
        offsets = lengths_to_offsets(entry_counts)
        first_shards = offsets[:-1] // self.shard_rows
        shard_counts = np.where(
            entry_counts > 0, (offsets[1:] - 1) // self.shard_rows - first_shards + 1, 0
        )
        route_type = pa.struct(
            {"nearest": pa.list_(pa.int32()), "shards": pa.list_(pa.int32())}
        )

        def plan_route(ranking: np.ndarray) -> dict[str, np.ndarray]:
            pivot_ids = ranking[
                : max(
                    reach, 1 + np.searchsorted(np.cumsum(entry_counts[ranking]), k + 1)
                )
            ]
            shards = np.unique(
                concat_ranges(first_shards[pivot_ids], shard_counts[pivot_ids])
            )
            return {
                "nearest": ranking[:pivots_per_query].astype(np.int32),
                "shards": shards.astype(np.int32),
            }

        @arrow_udf("nearest array<int>, shards array<int>")
        def route(vectors: pa.Array) -> pa.Array:
            return pa.array(
                map(plan_route, _rank_pivots(vectors, pivots, len(pivots))), route_type
            )

        return route("vector")


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    rows = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    rows = rows.where(
        isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0)
    )
    return rows.where(size("vector") == dimension) if dimension else rows


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_scaled_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert vectors to a matrix, scaling each row by a power of two.

    Scaling preserves cosine similarity and keeps squared values within floating-point range.
    """
    values = vectors.flatten().to_numpy().reshape(-1, dimension)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _rank_pivots(
    vectors: pa.ListArray, pivots: np.ndarray, count: int
) -> Iterator[np.ndarray]:
    """Yield the ``count`` nearest pivots of each vector, nearest first."""
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        distances = (
            _to_scaled_matrix(
                vectors[start : start + _VECTOR_BATCH_SIZE], pivots.shape[1]
            )
            @ -pivots.T
        )
        nearest = np.argpartition(distances, min(count, len(pivots)) - 1, axis=1)[
            :, :count
        ]
        by_distance = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        yield from np.take_along_axis(nearest, by_distance, axis=1).astype(np.int32)


def _nearest_pivots(pivots: np.ndarray, count: int) -> Column:
    @arrow_udf("array<int>")
    def nearest_pivots(vectors: pa.Array) -> pa.Array:
        return pa.array(_rank_pivots(vectors, pivots, count), pa.list_(pa.int32()))

    return nearest_pivots("vector")


def _get_pivot_rankings(rows: pa.Table) -> np.ndarray:
    return rows["nearest"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _build_inverted_index(
    rankings: np.ndarray, pivots: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function computing the normalised footrule distance from a query to every row.

    A pivot missing from a ranking is ranked just after the query's last pivot (Fagin et al., 2003),
    so only rows in the query's posting lists are closer than the maximum distance.
    """
    postings = np.argsort(rankings.ravel(), kind="stable")
    rows, ranks = np.divmod(postings, rankings.shape[1])
    lengths = np.bincount(rankings.ravel(), minlength=pivots)
    offsets = lengths_to_offsets(lengths)

    def compute_footrule(ranking: np.ndarray) -> np.ndarray:
        missing_rank = len(ranking)
        query_ranks = np.arange(len(ranking))
        max_distance = (missing_rank - query_ranks).sum() + (
            missing_rank - query_ranks[: rankings.shape[1]]
        ).sum()
        posting_indices = concat_ranges(offsets[ranking], lengths[ranking])
        reductions = 2 * (
            missing_rank
            - np.maximum(
                ranks[posting_indices], np.repeat(query_ranks, lengths[ranking])
            )
        )
        return (
            1
            - np.bincount(rows[posting_indices], reductions, len(rankings))
            / max_distance
        )

    return compute_footrule


def _search_shard(
    shape: tuple[int, int], radius: float, k: int, entries: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return a shard's top ``k`` rows per query, widening the radius if it covers too few."""
    results = [(np.empty(0, np.int64),) * 3 + (np.empty(0),) * 2]
    if len(entries) and len(queries):
        pivots, dimension = shape
        ids = column_to_numpy(entries, "vec_id")
        rankings = _get_pivot_rankings(entries)
        compute_footrule = _build_inverted_index(rankings, pivots)
        vectors = _to_scaled_matrix(entries["vector"].combine_chunks(), dimension)
        norms = np.linalg.norm(vectors, axis=1)
        query_vectors = _to_scaled_matrix(queries["vector"].combine_chunks(), dimension)
        query_ids = column_to_numpy(queries, "vec_id")
        for query_id, query, ranking in zip(
            query_ids, query_vectors, _get_pivot_rankings(queries)
        ):
            distances = np.where(ids == query_id, np.inf, compute_footrule(ranking))
            kth_distance = (
                np.partition(distances, k - 1)[k - 1] if len(ids) >= k else 1.0
            )
            candidates = np.flatnonzero(
                distances <= min(max(radius, kth_distance), 1.0)
            )
            scores = (vectors[candidates] * query).sum(axis=1) / (
                norms[candidates] * np.linalg.norm(query)
            )
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            rows = candidates[top_k]
            repeated_query_id = np.full(len(top_k), query_id)
            results.append(
                (
                    repeated_query_id,
                    ids[rows],
                    rankings[rows, 0],
                    scores[top_k],
                    distances[rows],
                )
            )
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.table(columns, ["query_id", "vec_id", "home", "score", "footrule"])
