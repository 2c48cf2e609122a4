"""Brute-force reference implementations used to compute expected test results."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def connected_groups(edges: Iterable[Iterable]) -> set[frozenset]:
    """Return the connected components, where an edge may connect any number of nodes."""
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def basket_of(order: dict) -> set[int]:
    return {
        item["id"]
        for item in order["order_items"] or []
        if item and item["id"] is not None
    }


def pagerank(baskets: list[set[int]]) -> dict[int, tuple[int, float]]:
    """Return each item's degree and PageRank score, using a dense weighted adjacency matrix."""
    items = sorted(set().union(*baskets))
    index_by_item = {item: i for i, item in enumerate(items)}
    weights = np.zeros((len(items), len(items)))
    for basket in baskets:
        indices = [index_by_item[item] for item in basket]
        weights[np.ix_(indices, indices)] += 1
    np.fill_diagonal(weights, 0)
    degrees = (weights > 0).sum(axis=1)
    weights[degrees == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.full(len(items), 1 / len(items))
    for _ in range(20):
        scores = 0.15 / len(items) + 0.85 * scores @ transition_matrix
    return dict(zip(items, zip(degrees, scores)))


def frequent_itemsets(baskets: list[set[int]], min_support: int) -> Counter:
    """Count itemsets of two or more items in at least ``min_support`` baskets, level by level."""
    baskets_by_itemset = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            baskets_by_itemset[(item,)].add(basket_id)
    level = {
        itemset: ids
        for itemset, ids in baskets_by_itemset.items()
        if len(ids) >= min_support
    }
    support_counts = Counter()
    while level:
        level = {
            a + b[-1:]: common_ids
            for a, b in combinations(sorted(level), 2)
            if a[:-1] == b[:-1]
            and len(common_ids := level[a] & level[b]) >= min_support
        }
        support_counts.update({itemset: len(ids) for itemset, ids in level.items()})
    return support_counts
