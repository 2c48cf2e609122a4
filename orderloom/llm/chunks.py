"""Tokenize texts by splitting them into chunks and encoding each distinct chunk once.

GPT-2 and CLIP style tokenizers never merge a word with the text before its leading whitespace, or a
letter with a following period or comma. Texts are split at those boundaries.
"""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from orderloom.llm.arrays import (
    make_binary_array,
    to_byte_buffers,
    make_list_array,
    extend_dictionary,
    slice_by_size,
)

ChunkEncoder = Callable[[pa.BinaryArray], pa.ListArray]

# A task clears its encoding cache once the cached chunks and ids exceed this size.
MEMO_BYTES = 32 * 1024 * 1024
_SLICE_BYTES = 4 * 1024 * 1024


def _make_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SPACE = _make_byte_mask(b" \t\n\r")
_IS_PERIOD_OR_COMMA = _make_byte_mask(b".,")
_IS_LETTER = _make_byte_mask(string.ascii_letters.encode())
# Bytes that cannot start whitespace (non-ASCII whitespace starts with C2 or E1 to E3) or a special
# token (which starts with punctuation).
_IS_WORD_START = _IS_LETTER | _make_byte_mask(
    bytes([*string.digits.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def is_word_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check each position for whitespace followed by a word. No token spans such a boundary."""
    return (
        _IS_SPACE[data[positions]]
        & _IS_WORD_START[data[np.minimum(positions + 1, len(data) - 1)]]
    )


def encode_in_chunks(
    text: Column,
    make_encoder: Callable[[], ChunkEncoder],
    postprocess: Callable[[pa.ListArray], pa.Array] = lambda ids: ids,
    result_type: str = "array<int>",
) -> Column:
    """Encode each text to token ids, optionally transforming them with ``postprocess``.

    Null text produces no ids, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf(result_type)
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = None
        for texts in batches:
            cache = cache or _EncodingCache(make_encoder())
            for text_slice in slice_by_size(
                texts, pc.binary_length(texts), _SLICE_BYTES
            ):
                yield postprocess(_encode_texts(text_slice, cache.encode))

    return encode_batches(make_valid_utf8(coalesce(text, lit(""))))


class _EncodingCache:
    def __init__(self, encode: ChunkEncoder):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, distinct_chunks: pa.BinaryArray) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        new_chunks, indices = extend_dictionary(self._chunks, distinct_chunks)
        if len(new_chunks):
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._ids = pa.concat_arrays([self._ids, self._encode(new_chunks)])
        return self._ids.take(indices)


def _encode_texts(texts: pa.Array, encode: ChunkEncoder) -> pa.ListArray:
    data, offsets = to_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data <= ord("."))
    ends_word = _IS_PERIOD_OR_COMMA[data[candidates]] & _IS_LETTER[data[candidates - 1]]
    is_boundary[candidates] = is_word_boundary(data, candidates) | ends_word
    # Don't split at a text's last byte, because the lookahead byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)

    chunks = make_binary_array(data, chunk_offsets).dictionary_encode()
    ids = encode(chunks.dictionary).take(chunks.indices)
    token_offsets = ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)]
    return make_list_array(ids.flatten(), np.diff(token_offsets))
