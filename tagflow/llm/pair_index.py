"""Vectorized byte-pair merging over a batch of words, using an inverted index from pairs to their positions.

A per-word encoder rescans each word for its best pair after every merge. Here all words share one array-backed
linked list. Each merge rank that occurs is visited once, in ascending order, and applied at all its positions
in one step. Only the pairs adjacent to those positions are reindexed.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_WORD_BOUNDARY = -1
_TOMBSTONE = -2
_NO_RANK = -1


class MergeRules:
    """A vocabulary's BPE merges in rank order, each as a (left, right, merged) triple of token ids."""

    def __init__(self, merges: list[tuple[int, int, int]]) -> None:
        self.by_rank = np.array(merges, np.int32).reshape(-1, 3)
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        if any(
            rank_by_token.get(part, -1) >= rank
            for rank, merge in enumerate(merges)
            for part in merge[:2]
        ):
            raise ValueError(
                "every merge must come after the merges that make its parts"
            )
        keys = _pack_pair_keys(self.by_rank[:, 0], self.by_rank[:, 1])
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_RANK).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_RANK)


class _PairIndex:
    """Maps each merge rank to the positions of its pair. Stale entries are not removed."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        entries = _pack_pair_keys(ranks, positions)[ranks != _NO_RANK]
        if not len(entries):
            return
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None], strict=True
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield each active rank with its positions, lowest first, including ranks added during iteration."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            yield rank, np.concatenate(self._positions.pop(rank), dtype=np.intp)


def apply_bpe_merges(
    symbols: np.ndarray, offsets: np.ndarray, rules: MergeRules
) -> pa.ListArray:
    """Return the merged token ids of each word, given the initial symbol ids and the word offsets."""
    tokens = np.insert(symbols, offsets, _WORD_BOUNDARY)
    all_positions = np.arange(len(tokens), dtype=np.int32)
    prev_pos = all_positions - 1
    next_pos = all_positions + 1
    index = _PairIndex()
    index.add(all_positions[:-1], rules.ranks(tokens[:-1], tokens[1:]))
    for rank, positions in index.drain():
        left, right, merged = rules.by_rank[rank]
        positions = positions[
            (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _drop_overlapping_pairs(np.unique(positions), next_pos)
        right_positions = next_pos[positions]
        successors = next_pos[right_positions]
        tokens[positions], tokens[right_positions] = merged, _TOMBSTONE
        next_pos[positions], prev_pos[successors] = successors, positions
        changed = np.concatenate([prev_pos[positions], positions])
        index.add(
            changed,
            rules.ranks(
                tokens[changed], tokens[np.concatenate([positions, successors])]
            ),
        )
    tokens = tokens[tokens != _TOMBSTONE]
    boundaries = np.flatnonzero(tokens == _WORD_BOUNDARY)
    return pa.ListArray.from_arrays(
        boundaries - np.arange(len(boundaries)), tokens[tokens != _WORD_BOUNDARY]
    )


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical symbols, starting with the leftmost."""
    indices = np.arange(len(positions))
    continues_run = np.append(False, next_pos[positions[:-1]] == positions[1:])
    run_start = np.maximum.accumulate(np.where(continues_run, 0, indices))
    return positions[(indices - run_start) % 2 == 0]


def _pack_pair_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low
