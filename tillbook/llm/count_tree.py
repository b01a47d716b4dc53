"""An R-tree over the count vectors of the sets in one tile (Zhang et al., TKDE 2020).

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket token counts.
Within a bucket, two sets share at most the smaller count, so the sum of the element-wise minima is an
upper bound on their overlap. The upper corner of a node's bounding box gives a bound for its whole subtree.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillbook.llm.words import enumerate_groups

_LEAF_SIZE = 16
_TOKENS_PER_GROUP = 2


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether the Jaccard similarity is at least `threshold`, using exact arithmetic."""
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


@dataclass(frozen=True)
class _Node:
    """R-tree node. `members` holds sorted set indices; `corner` holds their maximum count per bucket."""

    members: np.ndarray
    corner: np.ndarray
    smallest: int
    largest: int
    children: tuple["_Node", ...]


class CountTree:
    """R-tree index over sets, built from their concatenated hashed `tokens` and their `sizes`."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        # Keep buckets small: larger ones give unrelated sets similar counts, making the bound too loose to prune.
        num_buckets = 1 + len(tokens) // (_TOKENS_PER_GROUP * len(sizes))
        counts = np.bincount(
            enumerate_groups(sizes)[0] * num_buckets + tokens % num_buckets,
            minlength=len(sizes) * num_buckets,
        )
        self._points = counts.astype(np.min_scalar_type(counts.max())).reshape(
            len(sizes), num_buckets
        )
        self._sizes = sizes.astype(np.int64)
        self._root = self._packed(np.arange(len(sizes)))

    def candidates(
        self, threshold: Fraction, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield set indices with their lower-indexed candidate matches, sorted by descending similarity bound.

        Pairs with equal `labels` are skipped. The caller may merge labels between iterations.
        """
        return self._search(self._root, self._root.members, threshold, labels)

    def _search(
        self, node: _Node, queries: np.ndarray, threshold: Fraction, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        queries = queries[queries < node.members[-1]]
        member_labels = labels[node.members]
        if (member_labels == member_labels[0]).all():
            queries = queries[labels[queries] != member_labels[0]]
        overlap = np.minimum(self._overlap_bound(queries, node.corner), node.largest)
        queries = queries[
            meets_jaccard_threshold(
                overlap,
                self._sizes[queries] + np.maximum(overlap, node.smallest),
                threshold,
            )
        ]
        if not len(queries):
            return
        for child in node.children:
            yield from self._search(child, queries, threshold, labels)
        for member in () if node.children else node.members:
            candidates = queries[
                (queries < member) & (labels[queries] != labels[member])
            ]
            overlap = self._overlap_bound(candidates, self._points[member])
            summed_sizes = self._sizes[candidates] + self._sizes[member]
            mask = meets_jaccard_threshold(overlap, summed_sizes, threshold)
            yield member, candidates[mask][
                np.argsort(-overlap[mask] / summed_sizes[mask])
            ]

    def _overlap_bound(self, queries: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.minimum(self._points[queries], point).sum(axis=1, dtype=np.int64)

    def _packed(self, members: np.ndarray) -> _Node:
        """Bulk-load a subtree top-down, splitting at the median of the widest dimension (including set size)."""
        points = self._points[members]
        sizes = self._sizes[members]
        children = ()
        if len(members) > _LEAF_SIZE:
            split_values = max(
                sizes, points[:, np.ptp(points, axis=0).argmax()], key=np.ptp
            )
            halves = np.array_split(members[np.argsort(split_values, kind="stable")], 2)
            children = tuple(self._packed(np.sort(half)) for half in halves)
        return _Node(members, points.max(axis=0), sizes.min(), sizes.max(), children)
