"""Pack documents into training sequences using first-fit decreasing within random groups.

A document is split only if it is longer than a sequence. Groups are assigned by hash, so sequences
mix unrelated documents and no single source or set of duplicates can skew a group.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.corpus import (
    count_row_copies,
    document_id,
    explode_copies,
    compute_num_partitions,
    assign_hash_group,
    measure_corpus,
    text_or_empty,
)
from orderloom.plans.parallelism import repartition_if_needed

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, ids array<int>"""


def pack_documents(
    docs: DataFrame,
    encode: Callable[[Column], Column],
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    *,
    group_bytes: int = 8 * 1024 * 1024,
    seed: int = 0,
) -> DataFrame:
    """Encode each text, append ``eos_id``, and pack into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, its token ``ids``,
    and ``ids_crc32``, their checksum as little-endian 32-bit integers. Each token belongs to exactly
    one piece, and sequences have no gaps. Each group holds about ``group_bytes`` of text. The result
    is deterministic for the same rows and ``seed``, regardless of row order or partitioning.

    A null or empty text produces only the EOS token. Rows with null or duplicate ids and duplicate
    rows are all packed; duplicates are spread across groups if they would overfill one. Pieces of
    equal length are placed in id order. Other columns are ignored, and empty input returns an empty
    result.
    """
    corpus_stats = measure_corpus(docs)
    num_groups = compute_num_partitions(corpus_stats.total, group_bytes)
    if corpus_stats.has_hot_row(num_groups):
        rows = explode_copies(count_row_copies(docs), hot=True)
        salt = xxhash64(lit(seed), "copy")
    else:
        rows, salt = repartition_if_needed(docs), seed
    encoded = rows.select(
        assign_hash_group(num_groups, salt).alias("group"),
        xxhash64(text_or_empty()).alias("text_hash"),
        document_id(),
        array_append(encode(text_or_empty()), eos_id).alias("ids"),
    )
    chunk_starts = sequence(lit(0), size("ids") - 1, lit(capacity))
    chunks = transform(chunk_starts, lambda start: F.slice("ids", start + 1, capacity))
    pieces = encoded.withColumn("doc_tokens", size("ids").cast("bigint"))
    pieces = pieces.select("*", posexplode(chunks).alias("number", "part")).select(
        "group",
        "text_hash",
        "doc_id",
        (col("number").cast("bigint") * capacity).alias("start"),
        size("part").cast("bigint").alias("length"),
        col("part").alias("ids"),
        "doc_tokens",
    )
    grouped_pieces = pieces.repartitionById(num_groups, "group").groupBy("group")
    return grouped_pieces.applyInArrow(
        lambda group: _pack_group(group, num_groups, capacity), _PIECE_SCHEMA
    )


def first_fit(lengths: list[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the first bin that fits each item, and the item's offset in that bin.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in
    its subtree, so placing an item takes logarithmic time.
    """
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        yield node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and piece ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    ids = concat(
        flatten("parts.ids"), array_repeat(lit(pad_id), pad_length.cast("int"))
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        col("parts.offset").alias("offsets"),
    )


def _pack_group(pieces: pa.Table, num_groups: int, capacity: int) -> pa.Table:
    tiebreakers = [(name, "ascending") for name in ("doc_id", "text_hash", "start")]
    pieces = pieces.sort_by([("length", "descending"), *tiebreakers])
    bins, offsets = np.array(list(first_fit(pieces["length"].to_pylist(), capacity))).T
    checksums = [
        zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in pieces["ids"]
    ]
    computed_columns = {
        "ids_crc32": pa.array(checksums, pa.int64()),
        "sequence_id": bins * num_groups + pieces["group"][0].as_py(),
        "offset": offsets,
    }
    passthrough_columns = ("doc_id", "start", "length", "doc_tokens", "ids")
    return pa.table(
        {name: pieces[name] for name in passthrough_columns} | computed_columns
    )
