"""Encode text to token ids and decode it back, using a byte-level BPE ``tokenizers`` file.

Encoding and decoding are column expressions: they need no shuffle, support streaming, and leave
other columns unchanged. Null and empty texts produce no ids and decode to an empty string. Rows are
processed independently, regardless of id, in time linear in the length of the text or word.
"""

import codecs
import json
import os
import re
import string
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from orderloom.llm.arrays import (
    make_binary_array,
    to_byte_buffers,
    make_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from orderloom.llm.chunks import ChunkEncoder, encode_in_chunks, is_word_boundary
from orderloom.llm.merges import MergeTable

# Code point offset that distinguishes a word's final symbol from the same symbol mid-word.
_WORD_END = 0x1000
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_WORD_CACHE_SIZE = 200_000
_CHUNKS_PER_CALL = 256
# A supported tokenizer must give the same ids for these chunks separately and concatenated.
_PROBE_CHUNKS = [
    "It's",
    " A1",
    " test",
    ",",
    " so \n",
    "\nsee",
    ".",
    " (2.5)",
    "\tcafé",
    " x",
    "...!",
]


class Vocabulary:
    """A tokenizer file loaded on the driver. Executors do not need a copy of the file."""

    def __init__(self, path: str | Path):
        self._source = Path(path).read_text(encoding="utf-8")
        self._spec = json.loads(self._source)
        tokenizer = _load_tokenizer(self._source)
        chunk_ids = [
            tokenizer.encode(chunk, add_special_tokens=False).ids
            for chunk in _PROBE_CHUNKS
        ]
        text_ids = tokenizer.encode(
            "".join(_PROBE_CHUNKS), add_special_tokens=False
        ).ids
        if text_ids != list(chain.from_iterable(chunk_ids)) or not _is_plain_byte_bpe(
            self._spec
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer like GPT-2's or CLIP's"
            )

    @classmethod
    def named(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load the tokenizer file ``name`` from ``folder``, which defaults to TOKENIZER_DIR."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name))

    def encode(self, text: Column) -> Column:
        """Encode text to token ids by dynamic programming over the prefixes of each word.

        Special tokens in the text are recognised, but none are added. Only normalisation and
        pre-tokenization are delegated to the tokenizers library, whose Unicode tables define them.
        """
        return encode_in_chunks(text, partial(_make_prefix_encoder, self._source))

    def encode_with_library(self, text: Column) -> Column:
        """Compute the same ids with the tokenizers library. Requires a file with no normaliser."""
        if self._spec["normalizer"] or self._spec["model"]["end_of_word_suffix"]:
            raise ValueError(
                "the tokens of this vocabulary do not spell the text byte for byte"
            )
        return encode_in_chunks(text, partial(_make_library_encoder, self._source))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, keeping special tokens and skipping unknown ids.

        If the file defines no decoder, the raw token strings are joined with spaces.
        """
        decode_ids = self._speller()

        @arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                yield from map(
                    decode_ids, slice_by_size(id_lists, id_lists.value_lengths())
                )

        return decode_batches(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` text."""
        decode_ids = self._speller()

        def add_decoded_text(ids: pa.ListArray) -> pa.Array:
            return pa.StructArray.from_arrays(
                [ids, decode_ids(ids)], ["ids", "decoded"]
            )

        make_encoder = partial(_make_prefix_encoder, self._source)
        return encode_in_chunks(
            text, make_encoder, add_decoded_text, "ids array<int>, decoded string"
        )

    def _speller(self) -> Callable[[pa.ListArray], pa.StringArray]:
        id_to_token = {
            token_id: token for token, token_id in self._spec["model"]["vocab"].items()
        }
        if self._spec["decoder"]:
            symbol_to_byte = {
                symbol: byte for byte, symbol in enumerate(_byte_symbols())
            }
            pieces = {
                token_id: bytes(map(symbol_to_byte.get, token))
                for token_id, token in id_to_token.items()
            }
        else:
            pieces = {
                token_id: token.encode() for token_id, token in id_to_token.items()
            }
        pieces |= {
            token["id"]: token["content"].encode()
            for token in self._spec["added_tokens"]
        }
        table = pa.array(
            [pieces.get(token_id) for token_id in range(max(pieces) + 2)], pa.binary()
        )
        return partial(_decode_ids, table, b"" if self._spec["decoder"] else b" ")


def _load_tokenizer(source: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_symbols() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise one from U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    latin_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in latin_chars
    ]


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    unsupported = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in spec["added_tokens"]:
        unsupported += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        unsupported.append(set(token["content"]) & set(" \t\n\r.,"))
        unsupported.append(token["content"][0] not in string.punctuation)
    return (
        model["type"] == "BPE"
        and not any(unsupported)
        and (spec["decoder"] or {"type": "ByteLevel"})["type"] == "ByteLevel"
        and all(symbol in model["vocab"] for symbol in _byte_symbols())
    )


def _make_word_encoder(model: dict) -> Callable[[str], tuple[int, ...]]:
    """Build a cached encoder for a single word given as byte symbols."""
    suffix = model["end_of_word_suffix"]
    symbols = {symbol: symbol for symbol in _byte_symbols()}
    if suffix:
        symbols |= {symbol + suffix: chr(ord(symbol) + _WORD_END) for symbol in symbols}
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    tokens = [*symbols, *(left + right for left, right in pairs)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    if len(ranks) < len(tokens):
        raise ValueError("two merges of this vocabulary make the same token")
    merges = MergeTable(
        list(symbols.values()), ((ranks[left], ranks[right]) for left, right in pairs)
    )
    ids = [model["vocab"][token] for token in tokens]

    @lru_cache(_WORD_CACHE_SIZE)
    def encode(word: str) -> tuple[int, ...]:
        marked_word = word[:-1] + chr(ord(word[-1]) + _WORD_END) if suffix else word
        return tuple(map(ids.__getitem__, merges.encode(marked_word)))

    return encode


def _make_prefix_encoder(source: str) -> ChunkEncoder:
    spec = json.loads(source)
    tokenizer = _load_tokenizer(source)
    encode_word = _make_word_encoder(spec["model"])
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    special_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    split_on_special = re.compile(f"({special_pattern or '(?!)'})").split

    def to_symbols(text: str) -> str:
        return "".join(word for word, _ in pre_tokenize(normalise(text)))

    # Fast path: most chunks are a single word, normalised and mapped to symbols letter by letter.
    is_single_word = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch
    translation_table = {ord(letter): to_symbols(letter) for letter in _LATIN_LETTERS}
    translation_table[ord(" ")] = to_symbols(" a").removesuffix("a")

    def encode_chunk(chunk: str) -> Sequence[int]:
        if is_single_word(chunk):
            return encode_word(chunk.translate(translation_table))
        ids = []
        for part in split_on_special(chunk):
            if part in special_tokens:
                ids.append(special_tokens[part])
            else:
                for word, _ in pre_tokenize(normalise(part)):
                    ids += encode_word(word)
        return ids

    return lambda chunks: pa.array(
        map(encode_chunk, _to_strings(chunks)), pa.list_(pa.int32())
    )


def _make_library_encoder(source: str) -> ChunkEncoder:
    """Build an encoder that joins chunks at word boundaries, then splits the ids by byte offset."""
    tokenizer = _load_tokenizer(source)
    token_bytes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        token_bytes[token_id] = len(token)
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = len(token.content.encode())

    # Most chunks are a space plus letters, so they need no special token or word boundary search.
    word_tokenizer = Tokenizer(tokenizer.model)
    symbols = "".join(_byte_symbols())
    word_tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
    space = symbols[ord(" ")]

    def encode_words(text: str) -> list[int]:
        words = codecs.charmap_decode(text.encode(), None, symbols)[0].replace(
            space, f" {space}"
        )
        return word_tokenizer.encode_batch_fast([words], add_special_tokens=False)[
            0
        ].ids

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_batched(
        chunks: pa.BinaryArray, encode_fn: Callable[[str], list[int]]
    ) -> pa.ListArray:
        data, offsets = to_byte_buffers(chunks)
        joins_previous = is_word_boundary(data, offsets[:-1]) & (np.diff(offsets) > 1)
        joins_previous[::_CHUNKS_PER_CALL] = False
        batches = _to_strings(
            make_binary_array(data, offsets[np.append(~joins_previous, True)])
        )
        ids = np.fromiter(chain.from_iterable(map(encode_fn, batches)), np.int32)
        return make_list_array(
            ids, np.diff(np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets))
        )

    def encode(chunks: pa.BinaryArray) -> pa.ListArray:
        is_word = pc.match_substring_regex(
            chunks.view(pa.string()), rf"\A [{_LATIN_LETTERS}]+\z"
        )
        word_idx = pc.indices_nonzero(is_word)
        other_idx = pc.indices_nonzero(pc.invert(is_word))
        ids = encode_batched(chunks.take(word_idx), encode_words), encode_batched(
            chunks.take(other_idx), encode_text
        )
        return pa.concat_arrays(ids).take(
            np.concatenate([word_idx, other_idx]).argsort(kind="stable")
        )

    return encode


def _to_strings(chunks: pa.BinaryArray) -> np.ndarray:
    return chunks.view(pa.string()).to_numpy(zero_copy_only=False)


def _decode_ids(
    table: pa.BinaryArray, separator: bytes, lists: pa.ListArray
) -> pa.StringArray:
    """Decode lists of ids. Out-of-range ids map to the last entry of ``table``, which is null."""
    ids = lists.flatten().fill_null(-1).to_numpy()
    pieces = table.take(np.where((ids < 0) | (ids >= len(table)), len(table) - 1, ids))
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    if pieces.null_count:
        valid_offsets = lengths_to_offsets(
            pieces.is_valid().to_numpy(zero_copy_only=False)
        )
        pieces = pieces.drop_null()
        lengths = np.diff(valid_offsets[lengths_to_offsets(lengths)])
    joined = pc.binary_join(make_list_array(pieces, lengths), separator)
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
