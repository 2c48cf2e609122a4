"""Partition documents into blocks for batched corpus-wide lookups.

Some operators need a corpus-wide lookup for nearly every position in a text. One row per position
would shuffle many times the size of the corpus. Instead, texts are shuffled once into blocks. Each
block deduplicates its lookup keys and sends them to hash buckets as packed rows (one list per
column); results are returned the same way. A bucket therefore receives a hot key once per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from orderloom.llm.arrays import make_list_array, column_to_numpy, find_runs
from orderloom.llm.corpus import (
    count_row_copies,
    document_id,
    explode_copies,
    compute_num_partitions,
    assign_hash_group,
    measure_corpus,
    text_or_empty,
)

# For very large corpora, the block size grows so that each packed row still covers this much text.
TEXT_BYTES_PER_PACKED_ROW = 1024
MAX_BLOCK_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Blocks:
    """Documents hash-partitioned into ``count`` blocks, with the same number of buckets.

    A task receives a block as a table of ``block``, ``doc_id``, UTF-8 ``text`` and ``copies``.
    Row order is deterministic, so positions are stable across passes and task retries.
    """

    rows: DataFrame
    count: int
    # Whether duplicate rows were collapsed into one row with a ``copies`` count to avoid skew.
    collapsed: bool

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int) -> "Blocks":
        corpus_stats = measure_corpus(docs)
        scaled_block_bytes = min(
            math.sqrt(corpus_stats.total * TEXT_BYTES_PER_PACKED_ROW), MAX_BLOCK_BYTES
        )
        num_blocks = compute_num_partitions(
            corpus_stats.total, max(block_bytes, scaled_block_bytes)
        )
        collapsed = corpus_stats.has_hot_row(num_blocks)
        df = (
            count_row_copies(docs)
            if collapsed
            else docs.withColumn("copies", expr("1L"))
        )
        block = assign_hash_group(num_blocks).alias("block")
        text = text_or_empty().cast("binary").alias("text")
        return cls(
            df.select(block, document_id(), text, "copies"), num_blocks, collapsed
        )

    def per_input_row(self, results: DataFrame) -> DataFrame:
        """Repeat each result ``copies`` times to restore collapsed duplicate rows."""
        expanded = explode_copies(results, hot=True) if self.collapsed else results
        return expanded.drop("copy", "copies")

    def grouped(self, df: DataFrame, address: str) -> GroupedData:
        """Group by ``address``, one partition per block or bucket regardless of shuffle config."""
        return df.repartitionById(self.count, address).groupBy(address)

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        blocks = self.grouped(self.rows, "block")
        return blocks.applyInArrow(lambda block: func(_sort_block(block)), schema)

    def apply_with(
        self,
        packed_rows: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its packed rows and apply ``func`` to the pair."""
        cogrouped = self.grouped(self.rows, "block").cogroup(
            self.grouped(packed_rows, "block")
        )
        return cogrouped.applyInArrow(
            lambda block, packed: func(_sort_block(block), packed), schema
        )


def pack_rows(entries: pa.Table, address: str, **constants: pa.Scalar) -> pa.Table:
    """Group by the ``address`` column, collecting the other columns into lists.

    Each keyword in ``constants`` is added as a constant column.
    """
    entries = entries.sort_by(address)
    starts, lengths = find_runs(column_to_numpy(entries, address))
    list_columns = {
        name: make_list_array(entries[name].combine_chunks(), lengths)
        for name in entries.column_names
        if name != address
    }
    constant_columns = {
        name: pa.repeat(value, len(starts)) for name, value in constants.items()
    }
    return pa.table(
        {address: entries[address].take(starts), **constant_columns, **list_columns}
    )


def unpack_rows(packed_rows: pa.Table) -> pa.Table:
    """Explode packed rows into one row per list element."""
    list_columns = [
        field.name for field in packed_rows.schema if pa.types.is_list(field.type)
    ]
    lengths = pc.list_value_length(packed_rows[list_columns[0]]).to_numpy()
    parent_indices = np.repeat(np.arange(len(packed_rows)), lengths)
    return pa.table(
        {
            name: (
                pc.list_flatten(column)
                if name in list_columns
                else column.take(parent_indices)
            )
            for name, column in zip(packed_rows.column_names, packed_rows.columns)
        }
    )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()
