"""Set similarity search within a bounded block, using dual-tree traversal of signature trees.

Each leaf is one set's bitmap. Each internal node stores the bitwise OR of its descendants' bitmaps
and the range of their set sizes. The bits shared by two nodes are an upper bound on the overlap of
any pair of their sets, so node pairs that cannot reach the similarity threshold are pruned along
with their subtrees.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FAN_OUT = 4
WORDS_PER_BATCH = 1 << 19


class TreeLevel(NamedTuple):
    """The nodes at one depth. Node i is the parent of the i-th group of ``FAN_OUT`` nodes below."""

    bitmaps: np.ndarray
    most_bits: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        """Aggregate these nodes into their parent level."""
        starts = np.arange(0, len(self.smallest), FAN_OUT)
        reducers = (np.bitwise_or, np.maximum, np.minimum, np.maximum)
        return TreeLevel(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self, strict=True)
            )
        )


def build_token_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set. Each shared token gets its own bit, so overlaps are exact."""
    _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    set_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[
        is_shared[codes]
    ]
    bits = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    bitmaps = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_indices, bits // 64),
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps


def find_similar_pairs(
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray | None,
    threshold_pct: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return left-right set pairs with a Jaccard similarity of at least ``threshold_pct`` percent.

    ``left`` and ``right`` hold row indices; pruning works best when similar sets are adjacent. If
    ``right`` is None, self-join ``left`` and return each pair once.
    """
    is_self_join = right is None
    right = left if is_self_join else right

    def build_leaves(rows: np.ndarray) -> TreeLevel:
        return TreeLevel(
            bitmaps[rows], _count_bits(bitmaps[rows]), sizes[rows], sizes[rows]
        )

    levels = [(build_leaves(left), build_leaves(right))]
    while max(len(side.smallest) for side in levels[-1]) > 1:
        levels.append(tuple(side.parents() for side in levels[-1]))

    left_nodes = right_nodes = np.zeros(1, np.int64)
    left_child_offsets, right_child_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for left_level, right_level in reversed(levels):
        left_nodes = (left_nodes[:, None] * FAN_OUT + left_child_offsets).ravel()
        right_nodes = (right_nodes[:, None] * FAN_OUT + right_child_offsets).ravel()
        is_valid = (left_nodes < len(left_level.smallest)) & (
            right_nodes < len(right_level.smallest)
        )
        if is_self_join:
            is_valid &= left_nodes <= right_nodes
        left_nodes = left_nodes[is_valid]
        right_nodes = right_nodes[is_valid]
        is_candidate = _may_meet_threshold(
            left_level, left_nodes, right_level, right_nodes, threshold_pct
        )
        left_nodes = left_nodes[is_candidate]
        right_nodes = right_nodes[is_candidate]
    is_distinct = left[left_nodes] != right[right_nodes]
    return left[left_nodes][is_distinct], right[right_nodes][is_distinct]


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _may_meet_threshold(
    left_level: TreeLevel,
    left_nodes: np.ndarray,
    right_level: TreeLevel,
    right_nodes: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Check whether each node pair's Jaccard upper bound meets the threshold. Exact for leaves."""
    overlap = np.minimum(
        left_level.most_bits[left_nodes], right_level.most_bits[right_nodes]
    )
    batch_size = max(1, WORDS_PER_BATCH // left_level.bitmaps.shape[1])
    for start in range(0, len(left_nodes), batch_size):
        batch = slice(start, start + batch_size)
        shared_bits = _count_bits(
            left_level.bitmaps[left_nodes[batch]]
            & right_level.bitmaps[right_nodes[batch]]
        )
        overlap[batch] = np.minimum(overlap[batch], shared_bits)
    size_sums = np.maximum(left_level.smallest[left_nodes], overlap) + np.maximum(
        right_level.smallest[right_nodes], overlap
    )
    return 100 * overlap >= threshold_pct * (size_sums - overlap)
