"""Prediction by partial matching (Cleary and Witten, 1984) on a subtree of the context trie.

An n-gram is packed into one integer, with the symbol in the lowest byte and progressively older
context bytes above it. Masking off the highest byte moves from a context to its parent in the trie.
"""

from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import find_runs

ALPHABET_SIZE = 256
# Escape method D (Howard, 1993): half a count per distinct symbol is reassigned to the escape.
_DISCOUNT = 0.5
_SENTINEL_KEY = np.iinfo(np.int64).max


class Level(NamedTuple):
    """Trie nodes at one depth, stored as sorted n-grams and their counts."""

    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray, order: int) -> "Level":
        """Truncate n-grams to ``order`` context bytes and sum their counts."""
        distinct, codes = np.unique(truncate_ngrams(grams, order), return_inverse=True)
        return cls(distinct, np.bincount(codes, counts, len(distinct)))


def truncate_ngrams(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & (ALPHABET_SIZE ** (order + 1) - 1)


def log_probabilities(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each n-gram's symbol, given ``levels`` from order 0 up.

    Prediction starts at the longest context. If the symbol is unseen there, the model emits an
    escape and backs off to the parent, excluding the symbols seen in the child. Those include all
    exclusions from longer contexts, so only the immediate child is needed. A context with no
    remaining symbols is skipped at no cost. Below order 0, all unseen bytes are equally likely.
    """
    result = np.zeros(len(grams))
    pending = np.arange(len(grams))
    excluded_count, excluded_distinct = np.zeros((2, len(grams)))
    for order, level in reversed(list(enumerate(levels))):
        queries = truncate_ngrams(grams[pending], order)
        counts = _lookup_values(level.grams, level.counts, queries)
        n_distinct = _sum_by_context(level, np.ones(len(level.grams)), queries)
        total = _sum_by_context(level, level.counts, queries) - excluded_count

        mass = np.where(
            counts > 0, counts - _DISCOUNT, _DISCOUNT * (n_distinct - excluded_distinct)
        )
        has_symbols = total > 0
        result[pending[has_symbols]] += np.log10(mass[has_symbols] / total[has_symbols])

        is_escape = counts == 0
        pending = pending[is_escape]
        excluded_distinct = n_distinct[is_escape]
        if order:
            parent = levels[order - 1]
            parent_counts = _lookup_values(
                parent.grams, parent.counts, truncate_ngrams(level.grams, order - 1)
            )
            excluded_count = _sum_by_context(level, parent_counts, queries[is_escape])
    result[pending] -= np.log10(ALPHABET_SIZE - excluded_distinct)
    return result


def _sum_by_context(
    level: Level, values: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Sum ``values`` over the symbols seen in the context of each query n-gram."""
    contexts = level.grams // ALPHABET_SIZE
    starts, _ = find_runs(contexts)
    return _lookup_values(
        contexts[starts], np.add.reduceat(values, starts), queries // ALPHABET_SIZE
    )


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    indices = np.searchsorted(keys, queries)
    return np.where(
        np.append(keys, _SENTINEL_KEY)[indices] == queries,
        np.append(values, 0)[indices],
        0,
    )
