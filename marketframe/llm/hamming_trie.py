"""A task-local Hamming distance self-join over binary tries of 64-bit fingerprints.

A trie is stored as its sorted leaves, so each node is the range of leaves in its subtree. All active
node pairs are expanded one level at a time using vectorized operations.
"""

import numpy as np

from marketframe.llm.arrays import lengths_to_offsets


def close_pairs(
    leaves: np.ndarray, sizes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all leaf pairs in the same trie with Hamming distance at most ``max_distance``.

    ``leaves`` concatenates tries of the given ``sizes``, each with distinct unsigned values in ascending order.
    """
    offsets = lengths_to_offsets(sizes).astype(np.int32)
    # One column per node pair: both leaf ranges and the Hamming distance between their prefixes.
    pairs = np.stack(
        [
            offsets[:-1],
            offsets[1:],
            offsets[:-1],
            offsets[1:],
            np.zeros(len(sizes), np.int32),
        ]
    )
    matches = [np.empty((2, 0), np.int32)]
    for bit in range(63, -1, -1):
        if not pairs.size:
            break
        cumulative_zeros = lengths_to_offsets(
            (leaves >> np.uint64(bit)) & np.uint64(1) == 0
        ).astype(np.int32)
        pairs = _expand_node_pairs(pairs, cumulative_zeros, max_distance)
        # A pair of single-leaf nodes cannot branch further, so compare all remaining bits at once.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(leaves[left] ^ leaves[right]) <= max_distance
        )
        matches.append(np.stack([left[is_match], right[is_match]]))
        pairs = pairs.compress(~is_leaf_pair, axis=1)
    left, right = np.concatenate(matches, axis=1)
    return left, right


def _expand_node_pairs(
    pairs: np.ndarray, cumulative_zeros: np.ndarray, max_distance: int
) -> np.ndarray:
    """Expand each node pair into its child pairs, pruning those that exceed ``max_distance``."""
    left_start, left_end, right_start, right_end, distances = pairs
    left_split = left_start + cumulative_zeros[left_end] - cumulative_zeros[left_start]
    right_split = (
        right_start + cumulative_zeros[right_end] - cumulative_zeros[right_start]
    )
    left_children = (left_start, left_split), (left_split, left_end)
    right_children = (right_start, right_split), (right_split, right_end)
    allow_mismatch = distances < max_distance
    # When a node is paired with itself, skip (1, 0) because it is a symmetric duplicate of (0, 1).
    allow_reverse_mismatch = allow_mismatch & (left_start != right_start)
    branch_masks = {
        (0, 0): True,
        (1, 1): True,
        (0, 1): allow_mismatch,
        (1, 0): allow_reverse_mismatch,
    }
    children = []
    for (left_bit, right_bit), is_allowed in branch_masks.items():
        left, right = left_children[left_bit], right_children[right_bit]
        active = np.flatnonzero(
            is_allowed & (left[0] < left[1]) & (right[0] < right[1])
        )
        children.append(
            [
                *(bound[active] for bound in (*left, *right)),
                distances[active] + (left_bit ^ right_bit),
            ]
        )
    return np.concatenate([np.stack(child) for child in children], axis=1)


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given edges ``left``-``right``."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
