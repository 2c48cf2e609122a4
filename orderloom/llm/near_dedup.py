"""Near-duplicate detection: MinHash LSH candidates, odd-sketch filtering and exact verification.

Documents with identical shingle sets collapse into one node. Only the connected components are
needed, so candidate pairs are never shuffled: the members of a bucket are compared within a tile
(a group of nodes processed by one task), which emits a spanning forest.

A bucket too large for one tile is first split into overlapping tiles, which connects a cluster of
near duplicates of any size in linear time. Any members left outside its largest component are then
compared with all other members, so no connection is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from orderloom.llm.corpus import (
    select_rows_by_key,
    explode_copies,
    row_key,
    text_or_empty,
)
from orderloom.llm.minhash import MinHash, ShingleSets
from orderloom.operators.components import connected_components
from orderloom.plans.lineage import stored
from orderloom.plans.membership import apply_bloom_filter
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.plans.skew import HotKeys

# A member's weight is its shingle count plus this overhead, which caps the members per tile.
_MEMBER_WEIGHT = 1000


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_weight: int = 1_000_000
) -> DataFrame:
    """Group documents with similar shingle sets into connected components.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the component), a ``kept`` flag and the ``row_key``. ``tile_weight`` is the approximate maximum
    number of shingles from one bucket that a task holds; it affects performance, not the result.

    Exactly one row per component is kept, even with duplicate ids or duplicate rows; null ids sort
    last. A null, empty or blank text has no shingles and matches only exact duplicates of its row.
    Long texts are not truncated. Other columns are ignored, and empty input returns an empty
    result.
    """
    keyed = docs.select(
        row_key().alias("row_key"), text_or_empty().cast("binary").alias("text")
    )
    signatures = repartition_if_needed(keyed).select(
        "row_key", minhash.signature(col("text")).alias("signature")
    )
    signatures = stored(signatures.select("row_key", "signature.*"), "signatures")
    signature_aggs = (
        first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    )
    nodes = signatures.where("n_shingles > 0").groupBy("node")
    nodes = stored(
        nodes.agg(F.min("row_key").alias("row_key"), *signature_aggs), "nodes"
    )
    roots = _NearDuplicateSearch.of(nodes, keyed, minhash, tile_weight).components()

    node_keys = _with_component_root(nodes.select("node", "row_key"), roots)
    canonical_keys = (
        node_keys.groupBy("root").agg(F.min("row_key").alias("keeper")).hint("merge")
    )
    canonical_keys = (
        HotKeys.of(roots, "root")
        .join(node_keys, canonical_keys, "root")
        .select("node", "keeper")
    )
    rows = signatures.groupBy("row_key", "node", "n_shingles").agg(
        count("*").alias("copies")
    )
    hot_nodes = HotKeys.of(signatures, "node")
    rows = hot_nodes.join(rows, canonical_keys.hint("merge"), "node", "left")

    canonical_key = coalesce("keeper", "row_key")
    return explode_copies(rows, hot=bool(hot_nodes)).select(
        "row_key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        ((canonical_key == col("row_key")) & (col("copy") == 0)).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all columns unchanged."""
    return select_rows_by_key(docs, find_near_duplicates(docs, minhash).where("kept"))


@dataclass(frozen=True)
class _NearDuplicateSearch:
    # One row per ``node`` in each multi-node ``bucket``, with its ``weight`` and ``band`` bitmask.
    # A bucket is split into ``parts`` partitions. Buckets with the same ``leader`` mostly have the
    # same members, so they share tiles and each text is shuffled once for all of them.
    members: DataFrame
    # The ``n_shingles``, ``sketch`` and one representative ``text`` for each of those nodes.
    nodes: DataFrame
    minhash: MinHash
    tile_weight: int

    @classmethod
    def of(
        cls, nodes: DataFrame, texts: DataFrame, minhash: MinHash, tile_weight: int
    ) -> Self:
        node_bands = nodes.select(
            posexplode("bands").alias("band", "bucket"),
            "node",
            (col("n_shingles") + _MEMBER_WEIGHT).alias("weight"),
        ).withColumn("band", expr("shiftleft(1L, band % 64)"))
        buckets = node_bands.groupBy("bucket").agg(
            count("*").alias("size"),
            F.min(xxhash64("node")).alias("leader"),
            _parts(F.sum("weight"), tile_weight).alias("parts"),
        )
        buckets = stored(buckets.where("size > 1").drop("size"), "buckets")
        members = apply_bloom_filter(node_bands, buckets, "bucket")
        members = stored(
            HotKeys.of(node_bands, "bucket").join(members, buckets, "bucket"), "members"
        )

        candidate_nodes = stored(
            nodes.drop("bands").join(members, "node", "semi"), "nodes"
        )
        texts = apply_bloom_filter(texts, candidate_nodes, "row_key").dropDuplicates(
            ["row_key"]
        )
        return cls(
            members,
            stored(candidate_nodes.join(texts, "row_key"), "texts"),
            minhash,
            tile_weight,
        )

    def components(self) -> DataFrame:
        """Return each connected ``node`` with the ``root`` that identifies its component."""
        large_buckets = self.members.where("parts > 1")
        if large_buckets.isEmpty():
            return _find_component_roots(
                self._links(_assign_overlapping_tiles(self.members))
            )
        edges = self._links(
            _assign_overlapping_tiles(self.members).unionByName(
                _assign_hub_tiles(large_buckets)
            )
        )
        roots = _find_component_roots(edges)
        unresolved = self._with_strays(_with_component_root(large_buckets, roots))
        if not unresolved.where("stray_parts > 1").isEmpty():
            unresolved = self._with_strays(self._without_hopeless(unresolved))
        if unresolved.isEmpty():
            return roots
        extra_edges = self._links(_assign_unmatched_tiles(unresolved))
        return (
            roots
            if extra_edges.isEmpty()
            else _find_component_roots(edges.union(extra_edges))
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Find the edges within each tile.

        ``asks`` and ``answers`` are bitmasks of the bands in which a node acts as a query and as a
        candidate, respectively, in its assigned tile.
        """
        mask_aggs = (bit_or(name).alias(name) for name in ("asks", "answers"))
        assignments = stored(
            assignments.groupBy("tile", "node", "root").agg(*mask_aggs), "seats"
        )
        assigned_nodes = HotKeys.of(assignments, "node").join(
            assignments, self.nodes.drop("row_key"), "node"
        )
        tiles = assigned_nodes.repartition("tile").sortWithinPartitions("tile", "node")
        edges = tiles.mapInArrow(
            partial(_search_tiles, self.minhash), "a binary, b binary"
        )
        return stored(edges, "links")

    def _with_strays(self, members: DataFrame) -> DataFrame:
        """Keep only buckets with unmatched members, those outside the ``largest`` component."""
        members = stored(members.drop("parts", "stray_parts", "largest"), "members")
        component_weights = members.groupBy("bucket", "root").agg(
            F.sum("weight").alias("weight")
        )
        buckets = component_weights.groupBy("bucket").agg(
            count("*").alias("components"),
            _parts(F.sum("weight"), self.tile_weight).alias("parts"),
            _parts(F.sum("weight") - F.max("weight"), self.tile_weight).alias(
                "stray_parts"
            ),
            F.max(struct("weight", "root"))["root"].alias("largest"),
        )
        buckets = buckets.where("components > 1").drop("components")
        return stored(
            HotKeys.of(members, "bucket").join(members, buckets, "bucket"), "members"
        )

    def _without_hopeless(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot reach the similarity threshold with another component.

        Boilerplate shared by unrelated texts creates buckets with many unmatched members. A node's
        overlap with any candidate is bounded by the number of its shingles that occur in another
        component. This bound removes most such members in linear time, with no false negatives.
        """
        texts = self.nodes.join(members.select("node", "root").distinct(), "node")
        shingle_sets = texts.select(
            "node", "root", self.minhash.shingles(col("text")).alias("set")
        )
        shingles = stored(shingle_sets, "sets").select(
            "node", "root", explode("set").alias("shingle")
        )
        shared_flags = shingles.groupBy("shingle").agg(
            (F.min("root") != F.max("root")).alias("spans")
        )
        flagged_shingles = HotKeys.of(shingles, "shingle").join(
            shingles.drop("root"),
            shared_flags.where("spans").hint("merge"),
            "shingle",
            "left",
        )
        max_overlap, size = count("spans"), count("*")
        eligibility = flagged_shingles.groupBy("node").agg(
            self.minhash.reaches(max_overlap, size, max_overlap).alias("as_larger"),
            self.minhash.reaches(max_overlap, size, size).alias("as_smaller"),
        )
        candidates = stored(
            members.join(eligibility.where("as_larger"), "node"), "members"
        )
        candidate_buckets = candidates.where("as_smaller").select("bucket").distinct()
        return HotKeys.of(candidates, "bucket").join(
            candidates, candidate_buckets, "bucket", "semi"
        )


def _parts(weight: Column, tile_weight: int) -> Column:
    """Return a power-of-two partition count, so buckets of similar weight split the same way."""
    return F.pow(2, ceil(log2(greatest(weight / tile_weight, lit(1))))).cast("bigint")


def _assign_partition(num_partitions_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64("node", lit(seed)), num_partitions_col)


def _explode_partitions(num_partitions_col: str) -> Column:
    return explode(sequence(lit(0), col(num_partitions_col) - 1))


def _assign_tiles(members: DataFrame) -> DataFrame:
    tile = xxhash64("leader", "parts", "part").alias("tile")
    band = col("band")
    masks = band.alias("asks"), band.alias("answers")
    return members.select(tile, "node", col("node").alias("root"), *masks)


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to up to two tiles of its bucket, so the overlap connects the tiles."""
    partition_ids = array_distinct(
        array(_assign_partition("parts", 0), _assign_partition("parts", 1))
    )
    return _assign_tiles(members.withColumn("part", explode(partition_ids)))


def _assign_hub_tiles(members: DataFrame) -> DataFrame:
    """Replicate each bucket's hub to all of the bucket's tiles.

    The hub is the member that appears in the most large buckets, typically the original document.
    """
    with_bucket_counts = members.withColumn(
        "buckets", count("*").over(Window.partitionBy("node"))
    )
    hub = F.max(struct("buckets", "node"))["node"].alias("node")
    hubs = with_bucket_counts.groupBy("bucket", "band", "leader", "parts").agg(hub)
    return _assign_tiles(hubs.withColumn("part", _explode_partitions("parts")))


def _assign_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Build a tile grid pairing each partition of unmatched members with each bucket partition."""
    tile = xxhash64("leader", "parts", "stray_parts", "part", "stray_part").alias(
        "tile"
    )
    band, empty_mask = col("band"), lit(0)
    unmatched = members.where("root != largest").withColumn(
        "stray_part", _assign_partition("stray_parts")
    )
    unmatched = unmatched.withColumn("part", _explode_partitions("parts"))
    members = members.withColumn("part", _assign_partition("parts"))
    members = members.withColumn("stray_part", _explode_partitions("stray_parts"))
    queries = unmatched.select(
        tile, "node", "root", band.alias("asks"), empty_mask.alias("answers")
    )
    return queries.union(members.select(tile, "node", "root", empty_mask, band))


def _find_component_roots(edges: DataFrame) -> DataFrame:
    return stored(
        connected_components(edges).withColumnRenamed("vertex", "node"), "components"
    )


def _with_component_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _search_tiles(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, tile_rows in groupby(rows, itemgetter("tile")):
        tile_rows = list(tile_rows)
        if edges := list(_find_spanning_edges(minhash, tile_rows)):
            endpoints = (
                [tile_rows[member]["node"] for member in side] for side in zip(*edges)
            )
            yield pa.record_batch(list(endpoints), ["a", "b"])


def _find_spanning_edges(
    minhash: MinHash, tile_rows: list[dict]
) -> Iterator[tuple[int, int]]:
    """Yield edges that merge components, filtering candidates by sketch, then exact similarity."""
    query_masks, candidate_masks, sizes, sketches = (
        np.array([row[name] for row in tile_rows])
        for name in ("asks", "answers", "n_shingles", "sketch")
    )
    label_by_root, shingle_sets = {}, None
    labels = np.array(
        [label_by_root.setdefault(row["root"], len(label_by_root)) for row in tile_rows]
    )

    # Process members with the most bands first: they merge most others, leaving few candidates.
    queries = np.flatnonzero(query_masks)
    for member in queries[
        np.argsort(np.bitwise_count(query_masks[queries]), kind="stable")[::-1]
    ]:
        shares_band = (candidate_masks & query_masks[member]) != 0
        candidates = np.flatnonzero(shares_band & (labels != labels[member]))
        sketch_distances = minhash.odd_bits(sketches[candidates], sketches[member])
        if not len(candidates := candidates[sketch_distances <= minhash.most_odd_bits]):
            continue
        shingle_sets = shingle_sets or ShingleSets(
            [minhash.shingle_set(row["text"]) for row in tile_rows]
        )
        max_overlap = np.minimum(
            shingle_sets.most_in_common[candidates], shingle_sets.most_in_common[member]
        )
        candidates = candidates[
            minhash.reaches(max_overlap, sizes[candidates], sizes[member])
        ]
        is_similar = minhash.reaches(
            shingle_sets.in_common(member, candidates), sizes[candidates], sizes[member]
        )
        for candidate in candidates[is_similar]:
            if labels[candidate] != labels[member]:
                labels[labels == labels[candidate]] = labels[member]
                yield member, candidate
