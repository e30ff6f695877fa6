"""A hierarchical index for Hamming search over one page of 64-bit fingerprints in Gray order.

Neighbours in Gray order share most of their leading bits. Each node covers a contiguous range of fingerprints and
stores a `mask` of their common bits and the `pattern` of those bits. A node's mask includes its ancestors' masks,
so comparing two nodes gives a lower bound on the Hamming distance between their fingerprints. Node pairs whose
bound exceeds the maximum distance are pruned. See Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce" (EDBT 2015).
"""

from collections.abc import Iterable, Iterator

import numpy as np

ALL_BITS = np.uint64(2**64 - 1)
PREFIX_SHIFTS = (1, 2, 4, 8, 16, 32)

_PAIRS_PER_BATCH = 2**16

Pairs = tuple[np.ndarray, np.ndarray]


def compute_gray_ranks(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each fingerprint in the reflected Gray code."""
    ranks = fingerprints.copy()
    for shift in PREFIX_SHIFTS:
        ranks ^= ranks >> shift
    return ranks


class GrayIndex:
    """A binary tree over distinct, sorted fingerprints. Each node splits on the first differing bit.

    Node 0 is the root. The children of a node are `child` and `child + 1`, and a leaf has `child` 0. `first` is
    the index of a node's first fingerprint.
    """

    def __init__(self, fingerprints: np.ndarray) -> None:
        levels = list(_iter_tree_levels(compute_gray_ranks(fingerprints)))
        self.first, is_inner = (
            np.concatenate(parts) for parts in zip(*levels, strict=True)
        )
        self.child = np.where(is_inner, 2 * np.cumsum(is_inner) - 1, 0)
        self.pattern = fingerprints[self.first]
        self.mask = np.full(len(self.first), ALL_BITS)
        level_start = len(self.first)
        for _, level_is_inner in reversed(levels):
            level_start -= len(level_is_inner)
            nodes = level_start + np.flatnonzero(level_is_inner)
            left = self.child[nodes]
            right = self.child[nodes] + 1
            self.mask[nodes] = (
                self.mask[left]
                & self.mask[right]
                & ~(self.pattern[left] ^ self.pattern[right])
            )

    def pairs_within(self, max_distance: int) -> Iterator[Pairs]:
        """Yield the indices of all fingerprint pairs within `max_distance`.

        Each pair is emitted once, because it falls under exactly one pair of sibling nodes.
        """
        left = self.child[self.child > 0]
        return self._search(left, self, left + 1, max_distance)

    def pairs_with(self, other: "GrayIndex", max_distance: int) -> Iterator[Pairs]:
        """Yield the indices of all fingerprint pairs within `max_distance` between this index and `other`."""
        root = np.zeros(1, np.int64)
        return self._search(root, other, root, max_distance)

    def _search(
        self,
        nodes: np.ndarray,
        other: "GrayIndex",
        other_nodes: np.ndarray,
        max_distance: int,
    ) -> Iterator[Pairs]:
        """Traverse both trees together depth first, in bounded batches of node pairs."""
        stack = [(nodes, other_nodes)]
        while stack:
            nodes, other_nodes = stack.pop()
            nodes, other_nodes = self._descend(nodes, other, other_nodes, max_distance)
            other_nodes, nodes = other._descend(other_nodes, self, nodes, max_distance)
            is_match = (self.child[nodes] == 0) & (other.child[other_nodes] == 0)
            if is_match.any():
                yield self.first[nodes[is_match]], other.first[other_nodes[is_match]]
                nodes = nodes[~is_match]
                other_nodes = other_nodes[~is_match]
            for start in range(0, len(nodes), _PAIRS_PER_BATCH):
                stack.append(
                    (
                        nodes[start : start + _PAIRS_PER_BATCH],
                        other_nodes[start : start + _PAIRS_PER_BATCH],
                    )
                )

    def _descend(
        self,
        nodes: np.ndarray,
        other: "GrayIndex",
        other_nodes: np.ndarray,
        max_distance: int,
    ) -> Pairs:
        """Expand this tree's inner nodes into their children and prune the pairs that exceed `max_distance`."""
        child = self.child[nodes]
        is_inner = child > 0
        nodes = np.concatenate([np.where(is_inner, child, nodes), child[is_inner] + 1])
        other_nodes = np.concatenate([other_nodes, other_nodes[is_inner]])
        diff_bits = (
            (self.pattern[nodes] ^ other.pattern[other_nodes])
            & self.mask[nodes]
            & other.mask[other_nodes]
        )
        is_candidate = np.bitwise_count(diff_bits) <= max_distance
        return nodes[is_candidate], other_nodes[is_candidate]


def split_into_pages(fingerprints: np.ndarray, page_size: int) -> Iterator[np.ndarray]:
    """Split sorted fingerprints into pages of at most `page_size`.

    A page ends where the most significant bit changes, so that its fingerprints share as many bits as possible.
    """
    while len(fingerprints) > page_size:
        ranks = compute_gray_ranks(fingerprints[: page_size + 1])
        page, fingerprints = np.split(
            fingerprints, [np.argmax(ranks[1:] ^ ranks[:-1]) + 1]
        )
        yield page
    yield fingerprints


def label_connected_components(num_vertices: int, edges: Iterable[Pairs]) -> np.ndarray:
    """Label each vertex with the smallest index in its connected component. Edges are streamed, not stored."""
    roots = np.arange(num_vertices)
    for left, right in edges:
        while (needs_union := roots[left] != roots[right]).any():
            left = roots[left[needs_union]]
            right = roots[right[needs_union]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def _iter_tree_levels(ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the node start indices and inner-node mask of each tree level, starting at the root."""
    starts = np.array([0])
    ends = np.array([len(ranks)])
    while len(starts):
        is_inner = ends - starts > 1
        yield starts, is_inner
        starts, ends = starts[is_inner], ends[is_inner]
        suffix_mask = ranks[starts] ^ ranks[ends - 1]
        for shift in PREFIX_SHIFTS:
            suffix_mask |= suffix_mask >> shift
        splits = ranks.searchsorted(ranks[ends - 1] & ~(suffix_mask >> 1))
        starts = np.column_stack([starts, splits]).ravel()
        ends = np.column_stack([splits, ends]).ravel()
