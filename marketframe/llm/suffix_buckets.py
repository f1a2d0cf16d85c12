"""Sort suffixes to a fixed depth within a single task, using bucket-pointer refinement.

Based on Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
"""

import numpy as np

from marketframe.llm.arrays import lengths_to_offsets, find_equal_runs

# Length in bytes of the q-grams that define the initial buckets. One q-gram fills a machine word.
Q = 8


def q_grams(data: np.ndarray) -> np.ndarray:
    """Return every ``Q``-byte substring of ``data`` as an integer that preserves lexicographic order."""
    return np.ndarray(
        max(len(data) - Q + 1, 0), ">u8", np.ascontiguousarray(data), 0, 1
    ).astype(np.uint64)


def equal_prefix_buckets(
    data: np.ndarray, lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes that share a ``depth``-byte prefix with another suffix, and their bucket sizes.

    ``data`` holds concatenated strings with the given byte ``lengths``. Suffixes do not cross string
    boundaries. They are returned as offsets into ``data``, in suffix array order.

    A suffix's bucket pointer is the suffix array index at which its bucket starts. Each pass refines a
    bucket by sorting on the pointers of the suffixes at a fixed offset. The refined pointers represent
    longer prefixes, so the sorted depth can double on each pass. Singleton buckets need no refinement.
    """
    suffix_lengths = np.repeat(lengths_to_offsets(lengths)[1:], lengths) - np.arange(
        len(data)
    )
    suffixes = np.flatnonzero(suffix_lengths >= Q)
    slots = np.arange(len(suffixes))
    pointers = np.zeros(len(data), np.int64)
    keys, sorted_depth = q_grams(data)[suffixes], Q
    while True:
        order = np.argsort(keys, kind="stable" if sorted_depth > Q else None)
        suffixes = suffixes[order]
        starts, sizes = find_equal_runs(keys[order])
        is_active = np.repeat(sizes > 1, sizes)
        if sorted_depth == depth:
            return suffixes[is_active], sizes[sizes > 1]
        pointers[suffixes] = np.repeat(slots[starts], sizes)
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset
        is_active &= suffix_lengths[suffixes] >= sorted_depth
        suffixes = suffixes[is_active]
        slots = slots[is_active]
        keys = pointers[suffixes] * len(data) + pointers[suffixes + offset]
