"""Exact substring deduplication across documents, using a distributed suffix array.

The suffix array is partitioned by the anchor of each suffix's window (its leading bytes). Equal
windows have equal anchors, so groups can be sorted independently, and groups with only one document
can be skipped. Blocks and buckets exchange packed rows in two shuffle rounds:

1. Blocks send 4-byte anchor tags, and buckets return the tags that occur in multiple documents.
2. Blocks send the text fragments around those anchors. Buckets sort their suffixes and return the
   spans that also occur in an earlier document.

A hot anchor, shared by very many documents, would skew its bucket. Its windows are instead shuffled
individually, keyed by their full content, and only from the earliest document that contains them in
each block.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.anchors import Runs, iter_anchored_runs, make_single_window_runs
from orderloom.llm.arrays import (
    make_binary_array,
    to_byte_buffers,
    make_list_array,
    column_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from orderloom.llm.blocks import Blocks, pack_rows, unpack_rows
from orderloom.llm.suffix_sort import sort_suffixes

_TAGS_SCHEMA = "bucket int, block int, tag array<int>, documents array<int>"
_SHARED_TAGS_SCHEMA = "block int, bucket array<int>, tag array<int>, hot array<boolean>"
_FRAGMENTS_SCHEMA = """bucket int, block int, tag array<int>, lead array<int>, doc_id array<bigint>,
    start array<int>, size array<int>, bytes binary"""
_SPANS_SCHEMA = "block int, start array<int>, size array<int>"
_RESULT_SCHEMA = """doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>,
    kept binary, copies bigint"""

_MAX_DOC_ID = np.iinfo(np.int64).max
# Approximate number of fragments per suffix sort batch within a bucket.
_FRAGMENTS_PER_SORT = 20_000
# Batch size for splitting a block's hot-anchor fragments into individual windows.
_FRAGMENTS_PER_SPLIT = 4096


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    *,
    block_bytes: int = 8 * 1024 * 1024,
    hot_documents: int = 5000,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Matching uses the original UTF-8 texts; matches may overlap but never cross document boundaries.
    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    byte offsets (end exclusive), and the ``kept`` bytes, which may contain partial characters.
    ``block_bytes`` and ``hot_documents`` tune performance and do not affect the result.

    Rows with the same id are not deduplicated against each other, and null ids sort last. Null,
    empty and short texts have nothing removed. Long texts are processed in chunks without
    truncation. Other columns are ignored, and empty input produces empty output.
    """
    if length < 1:
        raise ValueError("length must be positive")
    blocks = Blocks.of(docs, block_bytes)
    params = {"length": length, "buckets": blocks.count}
    tags = blocks.apply(partial(_count_anchors, **params), _TAGS_SCHEMA)
    shared_tags = blocks.grouped(tags, "bucket").applyInArrow(
        lambda parcels: _find_shared_anchors(unpack_rows(parcels), hot_documents),
        _SHARED_TAGS_SCHEMA,
    )
    fragments = blocks.apply_with(
        shared_tags, partial(_extract_fragments, **params), _FRAGMENTS_SCHEMA
    )
    duplicate_spans = blocks.grouped(fragments, "bucket").applyInArrow(
        lambda parcels: _find_duplicate_spans(_unpack_fragments(parcels), length),
        _SPANS_SCHEMA,
    )
    return blocks.per_input_row(
        blocks.apply_with(duplicate_spans, _remove_spans, _RESULT_SCHEMA)
    )


def _compute_shuffle_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Map anchors to 64-bit keys with the bucket in the high 32 bits and the tag in the low 32.

    Collisions only cause an unnecessary sort and do not affect correctness.
    """
    return (keys % np.uint64(buckets << 32)).view(np.int64)


def _split_shuffle_keys(keys: np.ndarray) -> dict[str, np.ndarray]:
    return {"bucket": (keys >> 32).astype(np.int32), "tag": keys.astype(np.int32)}


def _count_anchors(block: pa.Table, length: int, buckets: int) -> pa.Table:
    """Compute the document frequency of each distinct anchor in a block."""
    data, offsets = to_byte_buffers(block["text"].chunk(0))
    keys = [np.empty(0, np.int64)]
    rows = [np.empty(0, np.int64)]
    for runs in iter_anchored_runs(data, offsets, length):
        keys.append(_compute_shuffle_keys(runs.key, buckets))
        rows.append(np.searchsorted(offsets, runs.start, "right"))
    keys = np.concatenate(keys)
    rows = np.concatenate(rows)
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    keys = keys[(np.diff(keys, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0)]
    starts, doc_counts = find_runs(keys)
    anchors = {
        **_split_shuffle_keys(keys[starts]),
        "documents": doc_counts.astype(np.int32),
    }
    return pack_rows(pa.table(anchors), "bucket", block=block["block"][0])


def _find_shared_anchors(anchors: pa.Table, hot_documents: int) -> pa.Table:
    _, codes = np.unique(column_to_numpy(anchors, "tag"), return_inverse=True)
    doc_counts = np.bincount(codes, column_to_numpy(anchors, "documents"))[codes]
    flagged = anchors.drop("documents").append_column(
        "hot", pa.array(doc_counts >= hot_documents)
    )
    return pack_rows(flagged.filter(doc_counts > 1), "block")


def _extract_fragments(
    block: pa.Table, answers: pa.Table, length: int, buckets: int
) -> pa.Table:
    """Extract the bytes of each run of windows whose anchor is listed as shared in ``answers``."""
    data, offsets = to_byte_buffers(block["text"].chunk(0))
    ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
    block_id = block["block"][0]

    def build_fragments(runs: Runs) -> pa.Table:
        sizes = runs.windows + length - 1
        columns = {
            **_split_shuffle_keys(_compute_shuffle_keys(runs.key, buckets)),
            "lead": pa.array(runs.lead, pa.int32()),
            "doc_id": ids[np.searchsorted(offsets, runs.start, "right") - 1],
            "start": pa.array(runs.start, pa.int32()),
            "size": pa.array(sizes, pa.int32()),
            "bytes": make_binary_array(
                data[concat_ranges(runs.start, sizes)], lengths_to_offsets(sizes)
            ),
        }
        return pa.table(columns)

    answers = unpack_rows(answers)
    shared_keys = column_to_numpy(answers, "bucket").astype(np.int64) << 32
    shared_keys |= column_to_numpy(answers, "tag").view(np.uint32)
    order = np.argsort(shared_keys)
    shared_keys = np.append(shared_keys[order], _MAX_DOC_ID)
    is_hot = np.append(column_to_numpy(answers, "hot")[order], False)

    empty = np.empty(0, np.int64)
    empty_fragments = build_fragments(Runs(empty, empty, empty, empty.view(np.uint64)))
    regular_parts = [empty_fragments]
    hot_parts = [empty_fragments]
    for runs in iter_anchored_runs(data, offsets, length) if len(answers) else ():
        keys = _compute_shuffle_keys(runs.key, buckets)
        indices = np.searchsorted(shared_keys, keys)
        is_shared = shared_keys[indices] == keys
        regular_parts.append(build_fragments(runs.where(is_shared & ~is_hot[indices])))
        hot_parts.append(build_fragments(runs.where(is_shared & is_hot[indices])))

    # Splitting into windows inflates the data by a factor of ``length``, so deduplicate first.
    earliest, duplicates = _split_local_duplicates(hot_parts, block_id.as_py())
    for batch in earliest.to_batches(_FRAGMENTS_PER_SPLIT):
        starts = concat_ranges(
            column_to_numpy(batch, "start"), column_to_numpy(batch, "size") - length + 1
        )
        regular_parts.append(
            build_fragments(make_single_window_runs(starts, data, length))
        )
    output_parts = [
        *_split_local_duplicates(regular_parts, block_id.as_py()),
        duplicates,
    ]
    return _pack_fragments(
        pa.concat_tables(output_parts, promote_options="default"), block_id
    )


def _pack_fragments(fragments: pa.Table, block_id: pa.Scalar) -> pa.Table:
    """Pack fragments with one Zstandard frame per row, as Spark's default codec barely shrinks them."""
    packed = pack_rows(fragments, "bucket", block=block_id)
    payloads = (to_byte_buffers(entry.values)[0] for entry in packed["bytes"])
    frames = [pa.compress(data, "zstd", asbytes=True) for data in payloads]
    return packed.drop("bytes").append_column("bytes", pa.array(frames, pa.binary()))


def _unpack_fragments(parcels: pa.Table) -> pa.Table:
    fragments = unpack_rows(parcels.drop("bytes"))
    frames = pa.py_buffer(to_byte_buffers(parcels["bytes"].combine_chunks())[0])
    data = np.frombuffer(pa.input_stream(frames, compression="zstd").read(), np.uint8)
    sizes = column_to_numpy(fragments, "size") * fragments["tag"].is_valid().to_numpy()
    return fragments.append_column(
        "bytes", make_binary_array(data, lengths_to_offsets(sizes))
    )


def _identify_duplicate_fragments(fragments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each fragment's dictionary code and whether an earlier document has the same bytes."""
    encoded = fragments["bytes"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    ids = column_to_numpy(fragments, "doc_id")
    min_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_ids, codes, ids)
    return codes, ids > min_ids[codes]


def _split_local_duplicates(
    parts: list[pa.Table], local_bucket: int
) -> tuple[pa.Table, pa.Table]:
    """Split a block's fragments into earliest occurrences and duplicates from later documents.

    Duplicates need no further matching, so they go to the block's own bucket without tag or bytes.
    """
    fragments = pa.concat_tables(parts).combine_chunks()
    _, is_duplicate = _identify_duplicate_fragments(fragments)
    duplicates = fragments.select(["start", "size"]).filter(is_duplicate)
    duplicates = duplicates.append_column(
        "bucket", pa.array(np.full(len(duplicates), local_bucket, np.int32))
    )
    return fragments.filter(~is_duplicate), duplicates


def _find_duplicate_spans(fragments: pa.Table, length: int) -> pa.Table:
    """Find the spans of a bucket's fragments that also occur in an earlier document."""
    span_columns = ["block", "start", "size"]
    is_unresolved = fragments["tag"].is_valid().to_numpy()
    duplicate_spans = [fragments.select(span_columns).filter(~is_unresolved)]
    fragments = fragments.filter(is_unresolved)
    codes, is_duplicate = _identify_duplicate_fragments(fragments)
    duplicate_spans.append(fragments.select(span_columns).filter(is_duplicate))

    earliest = fragments.append_column("code", pa.array(codes)).filter(~is_duplicate)
    distinct = earliest.take(np.unique(codes[~is_duplicate], return_index=True)[1])
    n_batches = 1 + len(distinct) // _FRAGMENTS_PER_SORT
    batch_ids = column_to_numpy(distinct, "tag") % n_batches
    parts = [
        _find_duplicate_windows(distinct.filter(batch_ids == i), length)
        for i in np.unique(batch_ids)
    ]
    if parts:
        matches = earliest.select(["code", "block", "start"]).join(
            pa.concat_tables(parts), "code", join_type="inner", use_threads=False
        )
        starts = column_to_numpy(matches, "start") + column_to_numpy(matches, "offset")
        duplicate_spans.append(
            pa.table([matches["block"], starts, matches["size"]], span_columns)
        )
    return pack_rows(pa.concat_tables(duplicate_spans), "block")


def _find_duplicate_windows(fragments: pa.Table, length: int) -> pa.Table:
    """Find duplicate windows in distinct fragments by sorting suffixes so equal ones are adjacent."""
    data, offsets = to_byte_buffers(fragments["bytes"].combine_chunks())
    n_windows = np.diff(offsets) - length + 1
    fragment_ids = np.repeat(np.arange(len(fragments)), n_windows)
    offset = concat_ranges(0, n_windows)
    starts = offsets[fragment_ids] + offset
    groups = column_to_numpy(fragments, "tag").astype(np.int64)[fragment_ids] << 32
    groups |= column_to_numpy(fragments, "lead")[fragment_ids] - offset

    order, classes = sort_suffixes(data, starts, groups, length)
    ids = column_to_numpy(fragments, "doc_id")[fragment_ids[order]]
    duplicates = np.sort(
        order[ids > np.minimum.reduceat(ids, find_runs(classes)[0])[classes]]
    )

    run_starts, counts = find_runs(
        duplicates + fragment_ids[duplicates] - np.arange(len(duplicates))
    )
    return pa.table(
        {
            "code": fragments["code"].take(fragment_ids[duplicates[run_starts]]),
            "offset": pa.array(offset[duplicates[run_starts]], pa.int32()),
            "size": pa.array(counts + length - 1, pa.int32()),
        }
    )


def _remove_spans(block: pa.Table, parcels: pa.Table) -> pa.Table:
    data, offsets = to_byte_buffers(block["text"].chunk(0))
    duplicate_spans = unpack_rows(parcels).sort_by("start")
    starts = column_to_numpy(duplicate_spans, "start").astype(np.int64)
    max_ends = np.maximum.accumulate(starts + column_to_numpy(duplicate_spans, "size"))
    rows = np.searchsorted(offsets, starts, "right") - 1

    has_gap = starts > np.roll(max_ends, 1)
    run_starts, counts = find_runs(np.cumsum(has_gap) + rows)
    starts = starts[run_starts]
    ends = max_ends[run_starts + counts - 1]
    rows = rows[run_starts]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )

    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    n_removed = np.bincount(rows, ends - starts, len(block)).astype(np.int64)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": make_list_array(spans, np.bincount(rows, minlength=len(block))),
            "kept": make_binary_array(
                data[keep_mask], offsets - lengths_to_offsets(n_removed)
            ),
            "copies": block["copies"],
        }
    )
