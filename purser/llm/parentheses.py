"""Balanced-parentheses encoding of a forest, queried with a range min-max tree (Navarro and Sadakane, 2014)."""

import numpy as np

from purser.llm.words import counts_to_offsets

_BLOCK_SIZE = 16


class BalancedParentheses:
    """A forest encoded in ``bits``: true opens a node and false closes it. Nodes are numbered in preorder.

    The excess at a position is the number of nodes still open after it. Each block of positions stores its minimum
    and maximum excess, as does each block of blocks, so a search can skip blocks that cannot contain its target.
    All operations are vectorised.
    """

    def __init__(self, bits: np.ndarray):
        self.opens = np.flatnonzero(bits)
        self.excess = np.cumsum(np.where(bits, 1, -1), dtype=np.int32)
        self._leaf_ranks = counts_to_offsets((bits[:-1] & ~bits[1:]).astype(np.int64))
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        min_excess = max_excess = self.excess
        while not self._levels or len(min_excess) > 1:
            # Padding never matches a target. At least one slot is added so a search can start past the last entry.
            padding = (0, _BLOCK_SIZE - len(min_excess) % _BLOCK_SIZE)
            min_excess = np.pad(min_excess, padding, constant_values=len(bits)).reshape(
                -1, _BLOCK_SIZE
            )
            max_excess = np.pad(max_excess, padding, constant_values=-1).reshape(
                -1, _BLOCK_SIZE
            )
            self._levels.append((min_excess, max_excess))
            min_excess = min_excess.min(axis=1)
            max_excess = max_excess.max(axis=1)

    def find_close(self, positions: np.ndarray) -> np.ndarray:
        """Return the position of the matching closing parenthesis for each opening position."""
        return self._search(0, positions + 1, self.excess[positions] - 1)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening parentheses up to and including each position."""
        return (self.excess[positions] + positions + 1) // 2

    def leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, i.e. '()' pairs, that start before each position."""
        return self._leaf_ranks[positions]

    def parents(self) -> np.ndarray:
        """Return each node's parent, the closest preceding node one level up. A root is its own parent."""
        nodes = np.arange(len(self.opens))
        depths = self.excess[self.opens].astype(np.int64)
        keys = depths * len(nodes) + nodes
        sorted_keys = np.sort(keys)
        return np.where(
            depths > 1,
            sorted_keys[np.searchsorted(sorted_keys, keys - len(nodes)) - 1]
            % len(nodes),
            nodes,
        )

    def _search(
        self, level: int, starts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Find the first entry of ``level``, at or after each start, whose excess range contains the target.

        Assumes that such an entry exists.
        """
        min_excess, max_excess = self._levels[level]
        blocks = starts // _BLOCK_SIZE
        target_excess = targets[:, None]
        in_range = (min_excess[blocks] <= target_excess) & (
            target_excess <= max_excess[blocks]
        )
        in_range &= np.arange(_BLOCK_SIZE) >= (starts % _BLOCK_SIZE)[:, None]
        matches = blocks * _BLOCK_SIZE + in_range.argmax(axis=1)
        unresolved = ~in_range.any(axis=1)
        if unresolved.any():
            later_blocks = self._search(
                level + 1, blocks[unresolved] + 1, targets[unresolved]
            )
            matches[unresolved] = self._search(
                level, later_blocks * _BLOCK_SIZE, targets[unresolved]
            )
        return matches
