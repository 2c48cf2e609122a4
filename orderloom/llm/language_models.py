"""Score documents with models trained on a corpus: byte-level PPM and a word unigram baseline.

Both models preprocess text the same way (lowercase A to Z, split on ASCII whitespace, append an end
marker), so their log10 probabilities are comparable. Their counts are stored as tables in the
shared directory and are never collected or broadcast.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, shiftright

from orderloom.llm.arrays import (
    to_byte_buffers,
    make_list_array,
    column_to_numpy,
    concat_ranges,
)
from orderloom.llm.blocks import Blocks
from orderloom.llm.items import ItemSplitter, DistributedLookup
from orderloom.llm.ppm import ALPHABET_SIZE, Level, log_probabilities, truncate_ngrams
from orderloom.plans.lineage import stored

# Subtrees of the trie below this depth are processed independently. The levels above it, at most
# 65,536 counts, are sent to every task.
_SUBTREE_DEPTH = 2
# Words never contain a newline, so it serves as both the end marker and initial context padding.
_END_MARKER = "\n"


@dataclass(frozen=True)
class WordModel:
    """A unigram model with add-one smoothing over ``tokens`` total and ``kinds`` distinct words."""

    counts: DataFrame
    tokens: int
    kinds: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "WordModel":
        counts = stored(ItemSplitter(_tokenize, "binary").count(docs), "word-counts")
        num_tokens, vocab_size = counts.agg(F.sum("count"), count("*")).first()
        return cls(counts, num_tokens or 0, vocab_size)

    def score(self, blocks: Blocks) -> DataFrame:
        log_counts = self.counts.withColumn("value", log10(col("count") + 1))
        sums = DistributedLookup(blocks, ItemSplitter(_tokenize, "binary")).sum(
            log_counts
        )
        unseen_log_prob = -log10(lit(self.tokens + self.kinds + 1))
        return sums.select(
            "block",
            "row",
            col("n_items").alias("n_tokens"),
            col("n_found").alias("n_known"),
            (col("total") + col("n_items") * unseen_log_prob).alias("base_score"),
        )


@dataclass(frozen=True)
class PpmModel:
    """A pretrained PPM model, holding next-byte counts for each context of ``order`` bytes.

    Each task holds one subtree of the trie, with at most 256 ** (order - 1) n-grams.
    """

    counts: DataFrame
    order: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 4) -> "PpmModel":
        if not _SUBTREE_DEPTH <= order <= 6:
            raise ValueError(f"order must be from {_SUBTREE_DEPTH} to 6")
        return cls(
            stored(
                ItemSplitter(partial(_extract_ngrams, order), "bigint").count(docs),
                "ppm-counts",
            ),
            order,
        )

    def predict(self, ngrams: DataFrame) -> DataFrame:
        """Return the log10 probability (``value``) of each distinct n-gram ``item``, seen or not."""
        bigram = (col("item") % ALPHABET_SIZE**_SUBTREE_DEPTH).alias("item")
        bigram_counts = (
            self.counts.groupBy(bigram).agg(F.sum("count").alias("count")).toArrow()
        )
        shared_levels = _build_levels(bigram_counts, range(_SUBTREE_DEPTH))
        subtree_orders = range(_SUBTREE_DEPTH, self.order + 1)

        def predict_subtree(rows: pa.Table) -> pa.Table:
            levels = shared_levels + _build_levels(rows.drop_null(), subtree_orders)
            query_ngrams = column_to_numpy(rows.filter(rows["count"].is_null()), "item")
            return pa.table(
                {"item": query_ngrams, "value": log_probabilities(levels, query_ngrams)}
            )

        rows = self.counts.unionByName(ngrams, allowMissingColumns=True)
        subtree = shiftright("item", 8) % ALPHABET_SIZE**_SUBTREE_DEPTH
        by_subtree = rows.withColumn("subtree", subtree).groupBy("subtree")
        return by_subtree.applyInArrow(predict_subtree, "item bigint, value double")

    def score(self, blocks: Blocks) -> DataFrame:
        lookup = DistributedLookup(
            blocks, ItemSplitter(partial(_extract_ngrams, self.order), "bigint")
        )
        sums = lookup.sum(self.predict(lookup.distinct()))
        return sums.select(
            "block",
            "row",
            "doc_id",
            "copies",
            col("total").alias("score"),
            (-col("total") / log10(lit(2)) / col("n_items")).alias("bits_per_byte"),
        )


def score_documents(
    docs: DataFrame,
    model: PpmModel,
    baseline: WordModel,
    block_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Compute the log10 probability of each document's full text under both models.

    Returns one row per input row: ``doc_id``; the PPM ``score`` and its code length in
    ``bits_per_byte``; and ``n_tokens``, ``n_known`` and ``base_score`` from the baseline.

    Null, empty and blank texts consist of just the end marker. Duplicate rows and rows with null or
    duplicate ids all count in training and are all scored. A model trained on no documents gives
    all bytes equal probability. Other columns are ignored, and empty input produces empty output.
    """
    blocks = Blocks.of(docs, block_bytes)
    scores = (
        model.score(blocks).hint("merge").join(baseline.score(blocks), ["block", "row"])
    )
    return blocks.per_input_row(scores.drop("block", "row"))


def _build_levels(counts: pa.Table, orders: range) -> list[Level]:
    ngrams = column_to_numpy(counts, "item")
    frequencies = column_to_numpy(counts, "count")
    return [Level.of(ngrams, frequencies, order) for order in orders]


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercase words. An appended space yields an empty word as the end marker."""
    padded = pc.binary_join_element_wise(texts.view(pa.string()), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(padded)))


def _tokenize(texts: pa.Array) -> pa.ListArray:
    return _split_words(texts).view(pa.list_(pa.binary()))


def _extract_ngrams(order: int, texts: pa.Array) -> pa.ListArray:
    """Extract an n-gram for each byte of each word, each trailing space, and the end marker."""
    padding = np.dtype(np.int64).itemsize - 1
    normalised = pc.binary_join(_split_words(texts), " ")
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise(_END_MARKER * padding, normalised, _END_MARKER, "")
    )
    windows = np.ndarray(len(data) - padding, ">i8", data, strides=(1,))
    cross_text_idx = concat_ranges(
        offsets[1:-1] - padding, np.full(len(texts) - 1, padding)
    )
    return make_list_array(
        np.delete(truncate_ngrams(windows, order), cross_text_idx),
        np.diff(offsets) - padding,
    )
