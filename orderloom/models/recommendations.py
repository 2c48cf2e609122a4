"""Recommend items that a customer has not purchased yet, excluding best sellers.

Implicit ALS (Hu, Koren and Volinsky, 2008) learns customer and item factors from all purchases,
with one row per (customer, item) pair. Each customer gets their top-k items over the full
catalogue. Items are sorted by descending L2 norm and split into fixed-size blocks. A score cannot
exceed the product of the two norms, so a customer's search stops once no later block can improve
their top-k (after Teflioudi, Gemulla and Mykytiuk, 2015). If all norms are equal, nothing is pruned.

Customer blocks and item blocks are each materialized once and paired in a Cartesian product. The
join reads them in place, so disk usage grows with the sum of their sizes rather than the product.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    sqrt,
    try_divide,
)

from orderloom.functions.times import published_before
from orderloom.models import TRAINING_END
from orderloom.operators.baskets import purchases
from orderloom.operators.ordered import top_per_group, with_running_totals
from orderloom.plans.lineage import checkpoint, prompt_cleanup, stored
from orderloom.plans.parallelism import estimate_task_count
from orderloom.plans.skew import HotKeys
from orderloom.sinks.tables import empty_dataframe
from orderloom.sources.tables import read_table

BEST_SELLERS = 20
FACTORS = 48

# These sizes only control batching; they do not affect the results.
ITEMS_PER_SHELF = 65_536
VISITS_PER_BLOCK = 5_000
ITEMS_PER_PRODUCT = 512
_MATMUL_BATCH_SIZE = 512
_PASS_GROWTH_FACTOR = 8

# Round scores to millionths so floating-point noise in the factors does not break ties.
_SCORE_SCALE = 1e6
# Upper bound on the error of a float32 score, relative to the product of the norms.
_FLOAT32_ERROR_BOUND = FACTORS * 2.0**-22
_SCORED_SCHEMA = "customer_name STRING, item BIGINT, rank BIGINT, score DOUBLE"


def recommend(orders: DataFrame, k: int = 10) -> DataFrame:
    """Recommend ``k`` new items to each customer with a purchase, or all that remain if fewer."""
    purchased = stored(purchases(orders), "purchases")
    ranks = checkpoint(_rank_by_popularity(purchased))
    if ranks.count() <= BEST_SELLERS:
        return empty_dataframe(
            orders.sparkSession, "customer_name STRING, choice INT, item_id BIGINT"
        )
    with prompt_cleanup(orders.sparkSession):
        customers, items = (stored(df, "factors") for df in _factors(purchased, ranks))
        item_blocks = checkpoint(
            _build_item_blocks(items.where(col("rank") > BEST_SELLERS))
        )
        top_items = _find_top_items(customers, item_blocks, purchased, k)
    return top_items.select("customer_name", "choice", col("item").alias("item_id"))


def item_recommendations(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Rank the top ten new items per customer, training on orders before ``training_end``."""
    archive = read_table(spark, data_dir, "order_archive")
    return recommend(
        archive.where(published_before(training_end) & isnotnull("customer_name"))
    )


def _rank_by_popularity(purchased: DataFrame) -> DataFrame:
    """Return each ``item`` and its ``rank`` by descending number of buyers."""
    items = purchased.groupBy("item").agg((-count("*")).alias("unpopularity"))
    return _with_row_number(items, ["unpopularity", "item"], "rank").select(
        "item", "rank"
    )


def _with_row_number(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add a 1-based row number as column ``name``. A large table is handled as one hot key."""
    keyed = rows.withColumn("one", lit(1))
    hot_keys = HotKeys.of(keyed, "one")
    return with_running_totals(keyed, ["one"], order, {name: "one"}, hot_keys).drop(
        "one"
    )


def _l2_norm(vector_col: str) -> Column:
    """Compute the L2 norm, unrolled so Spark uses codegen instead of interpreting a lambda."""
    squares = (f"double({vector_col}[{i}]) * {vector_col}[{i}]" for i in range(FACTORS))
    return sqrt(expr(" + ".join(squares)))


def _factors(purchased: DataFrame, ranks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the customer factors (``taste``) and item factors (``traits``).

    ALS requires 32-bit IDs. Customers get sequential IDs because 32-bit hashes would collide.
    """
    customers = purchased.select("customer_name").distinct()
    customers = checkpoint(_with_row_number(customers, ["customer_name"], "id"))
    ratings = purchased
    for key, id_lookup in (("item", ranks), ("customer_name", customers)):
        ratings = HotKeys.of(purchased, key).join(ratings, id_lookup, key)
    num_blocks = estimate_task_count(purchased.sparkSession, 4 * purchased.count())
    als = ALS(
        rank=FACTORS, implicitPrefs=True, alpha=20, regParam=1.0, maxIter=8, seed=1
    )
    als = als.setUserCol("id").setItemCol("rank").setNumBlocks(num_blocks)
    # Each iteration shuffles all factors several times; checkpointing allows shuffle file cleanup.
    als = als.setCheckpointInterval(1)
    ratings = ratings.select("id", "rank", lit(1.0).alias("rating"))
    model = als.fit(
        ratings.repartition(num_blocks, "id").sortWithinPartitions("id", "rank")
    )

    customers = customers.join(model.userFactors.toDF("id", "taste"), "id").drop("id")
    return customers, ranks.join(model.itemFactors.toDF("rank", "traits"), "rank")


def _build_item_blocks(items: DataFrame) -> DataFrame:
    """Serialize ``items`` into blocks with a 0-based ID (``shelf``) and max norm (``longest``)."""

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        header = (
            rows.select(["shelf", "length"])
            .slice(0, 1)
            .rename_columns(["shelf", "longest"])
        )
        return header.append_column(
            "items", [[_serialize_rows(rows.drop_columns(["shelf", "place"]))]]
        )

    sort_keys = items.select("rank", (-_l2_norm("traits")).alias("shortness"))
    indexed = items.join(
        _with_row_number(checkpoint(sort_keys), ["shortness", "rank"], "place"), "rank"
    )
    block_id = floor((col("place") - 1) / ITEMS_PER_SHELF).cast("int").alias("shelf")
    norm = (-col("shortness")).alias("length")
    assigned = indexed.select("item", "rank", "traits", "place", norm, block_id)
    return assigned.groupBy("shelf").applyInArrow(
        pack_block, "shelf INT, longest DOUBLE, items BINARY"
    )


def _find_top_items(
    customers: DataFrame, item_blocks: DataFrame, purchased: DataFrame, k: int
) -> DataFrame:
    """Return each customer's top ``k`` new items, ranked in ``choice``; popularity breaks ties.

    Each pass scans several times as many item blocks and raises the score thresholds for the next.
    """
    max_norms = (
        item_blocks.select("shelf", "longest")
        .toArrow()
        .sort_by("shelf")["longest"]
        .to_pylist()
    )
    history = purchased.groupBy("customer_name").agg(
        collect_list("item").alias("owned")
    )
    customers = customers.withColumn("length", _l2_norm("taste")).join(
        history, "customer_name"
    )

    top_items = empty_dataframe(customers.sparkSession, f"{_SCORED_SCHEMA}, choice INT")
    order = [desc("score"), "rank"]
    start, end = 0, 1
    while start < len(max_norms):
        thresholds = top_items.where(col("choice") == k).select(
            "customer_name", "score", "rank"
        )
        customer_blocks = _blocks(
            customers.join(thresholds, "customer_name", "left"), max_norms[start]
        )
        pass_blocks = item_blocks.where(col("shelf").between(start, end - 1))
        # Each Cartesian product task holds one partition of this side in memory: one item block.
        pass_blocks = pass_blocks.repartitionById(end - start, col("shelf") - start)
        candidates = _score_item_blocks(
            checkpoint(customer_blocks), checkpoint(pass_blocks), k
        )
        candidates = candidates.unionByName(top_items.drop("choice"))
        top_items = stored(
            top_per_group(candidates, ["customer_name"], order, k, "choice"), "offers"
        )
        start = end
        end = min(end * _PASS_GROWTH_FACTOR, len(max_norms))
    return top_items


def _blocks(customers: DataFrame, max_norm: float) -> DataFrame:
    """Serialize customers whose ``score`` is reachable at ``max_norm`` into ``visitors`` blocks.

    ``needed`` is the minimum item norm that could benefit any customer in the block. A null score
    means the customer's top-k is not full yet, so every item is a candidate.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), VISITS_PER_BLOCK):
                block = batch.slice(start, VISITS_PER_BLOCK)
                yield pa.record_batch(
                    {
                        "needed": block["needed"][:1],
                        "visitors": [_serialize_rows(block)],
                    }
                )

    # Subtract one unit to include items whose score rounds up to a tie.
    min_norm = try_divide((col("score") - 1) / _SCORE_SCALE, "length")
    active = customers.withColumn("needed", coalesce(min_norm, lit(0.0)))
    active = active.where(col("needed") <= max_norm).sortWithinPartitions("needed")
    return active.mapInArrow(pack_blocks, "needed DOUBLE, visitors BINARY")


def _score_item_blocks(
    customer_blocks: DataFrame, item_blocks: DataFrame, k: int
) -> DataFrame:
    """Score each customer block against every item block that could improve a customer's top-k."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for customers, items in zip(batch["visitors"], batch["items"]):
                yield from _top_items_in_block(
                    _deserialize_rows(customers), _deserialize_rows(items), k
                ).to_batches()

    block_pairs = customer_blocks.join(
        item_blocks.hint("shuffle_replicate_nl"), col("needed") <= col("longest")
    )
    return block_pairs.select("visitors", "items").mapInArrow(
        score_batches, _SCORED_SCHEMA
    )


def _top_items_in_block(visitors: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return each customer's top ``k`` unpurchased items that beat their current k-th best."""
    customer_factors = _to_matrix(visitors["taste"])
    item_factors = _to_matrix(items["traits"])
    customer_norms = visitors["length"].to_numpy()
    ranks = items["rank"].to_numpy()
    purchased_idx = pc.index_in(pc.list_flatten(visitors["owned"]), items["item"])
    buyer_idx = (
        pc.list_parent_indices(visitors["owned"])
        .filter(purchased_idx.is_valid())
        .to_numpy()
    )
    purchased_idx = purchased_idx.drop_null().to_numpy()
    # Seed each top-k with copies of the current k-th best item, which belongs to another block.
    top_scores = (
        visitors["score"].fill_null(-np.inf).to_numpy()[:, None].repeat(k, axis=1)
    )
    top_ranks = visitors["rank"].fill_null(0).to_numpy()[:, None].repeat(k, axis=1)

    for start in range(0, len(items), ITEMS_PER_PRODUCT):
        chunk = slice(start, start + ITEMS_PER_PRODUCT)
        # Require a strictly higher score if the k-th best item is more popular than all of these.
        thresholds = top_scores[:, -1] + (top_ranks[:, -1] < ranks[chunk].min())
        bounds = customer_norms * items["length"][start].as_py()
        in_chunk = (purchased_idx >= chunk.start) & (purchased_idx < chunk.stop)
        buyers = buyer_idx[in_chunk]
        item_idx = purchased_idx[in_chunk] - start
        for rows in _iter_matmul_batches(
            _prune_candidates(customer_factors, item_factors[chunk], bounds, thresholds)
        ):
            scores = np.rint(
                (customer_factors[rows].astype(np.float64) * _SCORE_SCALE)
                @ item_factors[chunk].T
            )
            in_batch = np.isin(buyers, rows)
            scores[np.searchsorted(rows, buyers[in_batch]), item_idx[in_batch]] = (
                -np.inf
            )
            merged = _merged(top_scores[rows], top_ranks[rows], scores, ranks[chunk])
            top_scores[rows], top_ranks[rows] = merged

    item_idx = pc.index_in(top_ranks.ravel(), items["rank"])
    names = visitors["customer_name"].take(np.arange(len(visitors)).repeat(k))
    top_items = (
        items.select(["item", "rank"])
        .take(item_idx)
        .add_column(0, "customer_name", names)
    )
    return top_items.append_column("score", [top_scores.ravel()]).filter(
        item_idx.is_valid()
    )


def _prune_candidates(
    customer_factors: np.ndarray,
    item_factors: np.ndarray,
    bounds: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the indices of customers not pruned by their norm bound or best float32 score."""
    # Rounding increases a score by at most half a unit.
    cutoffs = (thresholds - 0.5) / _SCORE_SCALE - _FLOAT32_ERROR_BOUND * bounds
    max_scores = bounds.copy()
    for rows in _iter_matmul_batches(np.flatnonzero(bounds >= cutoffs)):
        max_scores[rows] = (item_factors @ customer_factors[rows].T).max(axis=0)
    return np.flatnonzero(max_scores >= cutoffs)


def _merged(
    top_scores: np.ndarray, top_ranks: np.ndarray, scores: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge candidate ``scores`` and ``ranks`` into the current top-k lists, sorted best first."""
    k = top_scores.shape[1]
    num_candidates = min(k, len(ranks))
    # Always below one score unit, so it only breaks ties.
    tiebreaker = ranks.argsort().argsort() / len(ranks)
    indices = np.argpartition(tiebreaker - scores, num_candidates - 1, axis=1)[
        :, :num_candidates
    ]
    scores = np.hstack([top_scores, np.take_along_axis(scores, indices, axis=1)])
    ranks = np.hstack([top_ranks, ranks[indices]])
    top_idx = np.lexsort((ranks, -scores))[:, :k]
    return np.take_along_axis(scores, top_idx, axis=1), np.take_along_axis(
        ranks, top_idx, axis=1
    )


def _iter_matmul_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[i : i + _MATMUL_BATCH_SIZE]
        for i in range(0, len(rows), _MATMUL_BATCH_SIZE)
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _serialize_rows(rows: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize rows to Arrow IPC bytes, which Spark copies without per-element conversion."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_rows(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_buffer()).read_all()
