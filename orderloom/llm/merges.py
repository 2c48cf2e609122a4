"""Byte-pair encoding of a word in linear time (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the BPE
encoding of that pair's text. Every prefix of a word therefore has a unique last token: of the tokens
ending at that position, the one compatible with the last token of the preceding prefix.
"""

from collections.abc import Iterable, Sequence
from functools import lru_cache, partial

import ahocorasick

_PAIR_CACHE_SIZE = 200_000


class MergeTable:
    """BPE merge rules. Tokens are numbered by rank: base ``symbols`` first, then merged ``pairs``."""

    def __init__(self, symbols: Sequence[str], pairs: Iterable[tuple[int, int]]):
        self._symbols = len(symbols)
        self._parts = [None] * len(symbols) + list(pairs)
        self._merged = {pair: token for token, pair in enumerate(self._parts) if pair}

        # Skip unreachable tokens, which BPE never produces because other merges take priority.
        token_strings = dict(enumerate(symbols))
        for (left, right), token in self._merged.items():
            if (
                left in token_strings
                and right in token_strings
                and self._stay_apart(left, right, token)
            ):
                token_strings[token] = token_strings[left] + token_strings[right]

        self._suffixes = ahocorasick.Automaton()
        for token, token_string in token_strings.items():
            self._suffixes.add_word(token_string, (token, len(token_string)))
        self._suffixes.make_automaton()
        is_compatible = partial(self._stay_apart, until=len(self._parts))
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(is_compatible)

    def encode(self, word: str) -> list[int]:
        """Encode a string of symbols as a list of token ranks."""
        last_tokens = [None]
        backpointers = [0]
        prefix_length = 0
        is_compatible = self._compatible
        for position, (token, length) in self._suffixes.iter(word):
            if position == prefix_length:
                start = position + 1 - length
                if not start or is_compatible(last_tokens[start], token):
                    last_tokens.append(token)
                    backpointers.append(start)
                    prefix_length += 1
        tokens, end = [], len(word)
        while end:
            tokens.append(last_tokens[end])
            end = backpointers[end]
        return tokens[::-1]

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Check that no merge before rank ``until`` crosses the boundary between two tokens.

        Undoes both tokens' merges in reverse order, checking each pair that meets at the boundary.
        """
        merge_ranks = self._merged
        parts = self._parts
        num_symbols = self._symbols
        while merge_ranks.get((left, right), until) >= until:
            if left > right:
                if left < num_symbols:
                    return True
                until, left = left, parts[left][1]
            elif right < num_symbols:
                return True
            else:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                until, right = right + 1, parts[right][0]
        return False
