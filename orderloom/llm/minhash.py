"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from orderloom.llm.arrays import make_list_array, lengths_to_offsets, concat_ranges

# Prune a pair only if its estimated similarity is this many standard deviations below the threshold.
_DEVIATIONS = 5
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash for Jaccard similarity over shingles of ``words`` consecutive words.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with too few words forms one
    shingle, and a text with no words has none. With the defaults, the probability that a pair shares
    no band is 2e-6 at exactly the ``threshold``, and 5e-9 at a similarity of 0.8.
    """

    threshold: Fraction | float = Fraction(3, 4)
    words: int = 5
    bands: int = 48
    rows_per_band: int = 5
    sketch_bits: int = 1024

    @property
    def samples(self) -> int:
        return self.bands * self.rows_per_band

    @cached_property
    def most_odd_bits(self) -> int:
        """The maximum ``odd_bits`` distance at which a candidate pair is still verified.

        Matching samples cancel out, and each mismatch flips one bit in each sketch. After m random
        flips, n (1 - exp(-2m / n)) / 2 of n bits are expected to be set.
        """
        expected_mismatches = self.samples * (1 - self.threshold)
        max_flips = 2 * (
            expected_mismatches
            + _DEVIATIONS * math.sqrt(expected_mismatches * self.threshold)
        )
        return math.ceil(
            self.sketch_bits * -math.expm1(-2 * max_flips / self.sketch_bits) / 2
        )

    def signature(self, text: Column) -> Column:
        """Return a struct of ``node`` (the set's digest), ``n_shingles``, ``bands`` and ``sketch``."""
        permutations = _random_odd_integers(1, self.samples).astype(np.uint32)
        sample_multipliers = _random_odd_integers(2, self.samples)

        @arrow_udf(
            "node binary, n_shingles bigint, bands array<bigint>, sketch array<bigint>"
        )
        def compute_signatures(texts: pa.Array) -> pa.Array:
            digests, sizes = [], []
            minima = np.full((len(texts), self.samples), 2**32 - 1, np.uint32)
            permuted = np.empty((_SHINGLE_BATCH_SIZE, self.samples), np.uint32)
            for doc, doc_minima in zip(texts, minima):
                hashes = self.shingle_set(doc.as_py())
                digests.append(xxhash.xxh3_128_digest(hashes))
                sizes.append(len(hashes))
                for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                    batch = hashes[start : start + _SHINGLE_BATCH_SIZE, None].astype(
                        np.uint32
                    )
                    values = np.multiply(
                        batch, permutations, out=permuted[: len(batch)]
                    )
                    np.minimum(doc_minima, values.min(axis=0), out=doc_minima)
            samples = _splitmix64_finalize(minima * sample_multipliers)
            columns = [
                pa.array(digests, pa.binary()),
                pa.array(sizes, pa.int64()),
                _rows(samples.reshape(len(texts), self.bands, -1).sum(axis=2)),
                _rows(_compute_parity_bitmaps(samples, self.sketch_bits)),
            ]
            return pa.StructArray.from_arrays(
                columns, ["node", "n_shingles", "bands", "sketch"]
            )

        return compute_signatures(text.cast("binary"))

    def shingles(self, text: Column) -> Column:
        """Return the ``shingle_set`` of each text as an array column."""

        @arrow_udf("array<bigint>")
        def hash_shingles(texts: pa.Array) -> pa.Array:
            shingle_sets = [
                self.shingle_set(doc.as_py()).view(np.int64) for doc in texts
            ]
            return pa.array(shingle_sets, pa.list_(pa.int64()))

        return hash_shingles(text.cast("binary"))

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of a text as sorted 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        hashes = np.sort(
            _splitmix64_finalize(
                np.convolve(word_hashes, self._by_place[: len(word_hashes)], "valid")
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def odd_bits(self, sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
        """Return the Hamming distance between sketches, which grows as more samples differ."""
        return np.bitwise_count((sketches ^ sketch).view(np.uint64)).sum(axis=-1)

    def reaches(self, intersection_size, size_a, size_b):
        """Check whether the Jaccard similarity given by these sizes meets the threshold.

        Uses integer arithmetic and accepts scalars, arrays or columns.
        """
        union_size = size_a + size_b - intersection_size
        return (
            intersection_size * self._share.denominator
            >= union_size * self._share.numerator
        )

    @cached_property
    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    @cached_property
    def _by_place(self) -> np.ndarray:
        return _random_odd_integers(0, self.words)


class ShingleSets:
    """Full shingle sets, indexed for intersecting one set with many others at once."""

    def __init__(self, sets: list[np.ndarray]):
        shingles = np.concatenate(sets)
        _, shingle_ids, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        # A shingle that occurs in only one set cannot be part of an intersection.
        is_shared = counts[shingle_ids] > 1
        self._numbers = shingle_ids[is_shared]
        self._offsets = lengths_to_offsets(is_shared)[
            lengths_to_offsets([len(hashes) for hashes in sets])
        ]
        self._marked = np.zeros(len(counts), bool)
        self.most_in_common = np.diff(self._offsets)

    def in_common(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        shingle_ids = self._numbers[self._offsets[index] : self._offsets[index + 1]]
        lengths = self.most_in_common[other_indices]
        self._marked[shingle_ids] = True
        is_match = self._marked[
            self._numbers[concat_ranges(self._offsets[other_indices], lengths)]
        ]
        self._marked[shingle_ids] = False
        return np.diff(lengths_to_offsets(is_match)[lengths_to_offsets(lengths)])


def _random_odd_integers(seed: int, count: int) -> np.ndarray:
    counters = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return _splitmix64_finalize(counters) | np.uint64(1)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _compute_parity_bitmaps(samples: np.ndarray, num_bits: int) -> np.ndarray:
    """Build a bitmap per row, setting each bit that an odd number of the row's samples hash to."""
    word, bit = np.divmod(samples % np.uint64(num_bits), np.uint64(64))
    sketches = np.zeros((len(samples), num_bits // 64), np.uint64)
    np.bitwise_xor.at(
        sketches, (np.arange(len(samples))[:, None], word), np.uint64(1) << bit
    )
    return sketches


def _rows(matrix: np.ndarray) -> pa.ListArray:
    return make_list_array(
        matrix.view(np.int64).ravel(), np.full(len(matrix), matrix.shape[1])
    )
