"""Count items in texts, such as words or n-grams, and sum their lookup values per document.

Neither step collects the item table on one node, so the table can scale with the corpus.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    make_list_array,
    extend_dictionary,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from orderloom.llm.blocks import Blocks, pack_rows, unpack_rows
from orderloom.llm.corpus import text_or_empty
from orderloom.plans.parallelism import repartition_if_needed

# A task flushes its buffered counts or lookup table rows once they exceed this many rows.
_MAX_BUFFERED_ROWS = 500_000
_SLICE_BYTES = 1024 * 1024

_SUMS_SCHEMA = """block int, row bigint, doc_id bigint, copies bigint, n_items bigint, n_found bigint,
    total double"""


@dataclass(frozen=True)
class ItemSplitter:
    """A function that splits UTF-8 texts into non-empty lists of items, and the item's SQL type."""

    of: Callable[[pa.Array], pa.ListArray]
    type: str

    def count(self, docs: DataFrame) -> DataFrame:
        """Return each distinct ``item`` with its ``count`` across all texts."""
        texts = repartition_if_needed(docs).select(text_or_empty().cast("binary"))
        counts = texts.mapInArrow(
            partial(_count_items, self.of), f"item {self.type}, count bigint"
        )
        return counts.groupBy("item").agg(F.sum("count").alias("count"))


class DistributedLookup:
    """Looks up the distinct items of each block in a hash-bucketed table of values."""

    def __init__(self, blocks: Blocks, splitter: ItemSplitter):
        self._blocks, self._items = blocks, splitter
        self._by_bucket = partial(blocks.grouped, address="bucket")
        self._questions = blocks.apply(
            partial(_build_lookup_requests, splitter.of, blocks.count),
            f"bucket int, block int, item array<{splitter.type}>",
        )

    def distinct(self) -> DataFrame:
        """Return each distinct ``item`` across all blocks."""
        return self._by_bucket(self._questions).applyInArrow(
            lambda requests: pa.table(
                {"item": pc.list_flatten(requests["item"]).unique()}
            ),
            f"item {self._items.type}",
        )

    def sum(self, values: DataFrame) -> DataFrame:
        """Look up the ``value`` of each ``item`` and sum the values per document.

        Returns ``block``, ``row`` (the index within the block), ``doc_id``, ``copies``,
        ``n_items``, ``n_found`` and ``total``.
        """
        lookup_table = values.select("item", "value").mapInArrow(
            partial(_partition_by_bucket, self._blocks.count),
            f"bucket int, item array<{self._items.type}>, value array<double>",
        )
        cogrouped = self._by_bucket(self._questions).cogroup(
            self._by_bucket(lookup_table)
        )
        responses = cogrouped.applyInArrow(
            _resolve_lookup_requests, "bucket int, block int, value array<double>"
        )
        sum_responses = partial(
            _sum_lookup_responses, self._items.of, self._blocks.count
        )
        return self._blocks.apply_with(responses, sum_responses, _SUMS_SCHEMA)


class _DictionaryEncoder:
    """Dictionary-encodes items in order of first appearance, one slice of texts at a time."""

    def __init__(self, items_of: Callable[[pa.Array], pa.ListArray]):
        self._items_of = items_of
        self.distinct = items_of(pa.array([b""])).flatten()[:0]

    def read(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice, yield the item count per text and the items' dictionary indices."""
        # Each slice rehashes the dictionary, so use larger slices for large blocks.
        for text_slice in slice_by_size(
            texts, pc.binary_length(texts), max(_SLICE_BYTES, texts.nbytes // 32)
        ):
            item_lists = self._items_of(text_slice)
            encoded = item_lists.flatten().dictionary_encode()
            new_items, indices = extend_dictionary(self.distinct, encoded.dictionary)
            self.distinct = pa.concat_arrays([self.distinct, new_items])
            yield item_lists.value_lengths().to_numpy(), indices.take(
                encoded.indices.to_numpy()
            )


def _count_items(
    items_of: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _DictionaryEncoder(items_of)
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for _, indices in encoder.read(batch[0]):
            previous_counts = counts
            counts = np.bincount(indices, minlength=len(encoder.distinct))
            counts[: len(previous_counts)] += previous_counts
            if len(counts) > _MAX_BUFFERED_ROWS:
                yield pa.record_batch([encoder.distinct, counts], ["item", "count"])
                encoder.distinct, counts = encoder.distinct[:0], counts[:0]
    yield pa.record_batch([encoder.distinct, counts], ["item", "count"])


def _hash_to_bucket(items: pa.Array, buckets: int) -> np.ndarray:
    if pa.types.is_integer(items.type):
        hashes = items.to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    else:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, items.to_numpy(False)), np.uint64
        )
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def _build_lookup_requests(
    items_of: Callable, buckets: int, block: pa.Table
) -> pa.Table:
    encoder = _DictionaryEncoder(items_of)
    deque(encoder.read(block["text"].chunk(0)), maxlen=0)
    requests = {
        "bucket": _hash_to_bucket(encoder.distinct, buckets),
        "item": encoder.distinct,
    }
    return pack_rows(pa.table(requests), "bucket", block=block["block"][0])


def _partition_by_bucket(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack_by_bucket(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(buffer)
        bucket_ids = pa.array(_hash_to_bucket(rows["item"].combine_chunks(), buckets))
        return pack_rows(
            rows.append_column("bucket", bucket_ids), "bucket"
        ).to_batches()

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > _MAX_BUFFERED_ROWS:
            yield from pack_by_bucket(buffer)
            buffer = []
    if buffer:
        yield from pack_by_bucket(buffer)


def _resolve_lookup_requests(questions: pa.Table, table: pa.Table) -> pa.Table:
    """Replace each requested item with its value from ``table``, or NaN if it is not found."""
    requested = questions["item"].combine_chunks()
    lookup_table = unpack_rows(table)
    indices = pc.index_in(requested.flatten(), lookup_table["item"].combine_chunks())
    values = lookup_table["value"].combine_chunks().take(indices).fill_null(np.nan)
    value_lists = make_list_array(values, requested.value_lengths().to_numpy())
    return questions.drop("item").append_column("value", value_lists)


def _sum_lookup_responses(
    items_of: Callable, buckets: int, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Sum the looked-up values per document.

    Responses omit the items and match by position: each new item takes its bucket's next value.
    """
    value_lists = answers["value"].combine_chunks()
    response_values = value_lists.flatten().to_numpy()
    cursors = np.zeros(buckets, np.int64)
    cursors[answers["bucket"]] = lengths_to_offsets(
        value_lists.value_lengths().to_numpy()
    )[:-1]

    encoder = _DictionaryEncoder(items_of)
    values = np.zeros(0)
    sums = []
    for lengths, indices in encoder.read(block["text"].chunk(0)):
        bucket_ids = _hash_to_bucket(encoder.distinct[len(values) :], buckets)
        bucket_counts = np.bincount(bucket_ids, minlength=buckets)
        new_values = np.empty(len(bucket_ids))
        new_values[np.argsort(bucket_ids, kind="stable")] = response_values[
            concat_ranges(cursors, bucket_counts)
        ]
        cursors = cursors + bucket_counts
        values = np.append(values, new_values)

        item_values = values[indices]
        starts = lengths_to_offsets(lengths)[:-1]
        num_found = np.add.reduceat(~np.isnan(item_values), starts)
        totals = np.add.reduceat(np.nan_to_num(item_values, copy=False), starts)
        sums.append([lengths.astype(np.int64), num_found, totals])
    passthrough_columns = {name: block[name] for name in ("block", "doc_id", "copies")}
    sum_columns = dict(
        zip(("n_items", "n_found", "total"), map(np.concatenate, zip(*sums)))
    )
    return pa.table(
        {"row": np.arange(len(block)), **passthrough_columns, **sum_columns}
    )
