"""Task-local training and scoring for a maximum-entropy language model with hashed features.

The model uses a class-based hierarchical softmax (Goodman, "Classes for Fast Maximum Entropy
Training", 2001): a token is predicted as a class, then a subclass and so on, each among a few branches.
Each n-gram or skip-gram feature of the context is hashed to one of the class's weight rows for
those branches (Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models",
2011). With all weights at 0, it reduces to the unigram model.

An example is a target leaf and its context: the 32-bit ids of the two preceding tokens.
Branch decisions are processed in class order so that the active weights stay in the CPU cache.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from operator import iadd
from typing import NamedTuple

import numpy as np

# Id of the end-of-text token, also used to pad the context before a text's first word.
END = 0
BRANCHES = 8
# Lookback offsets (at most 2) of each feature's tokens: a bigram, a skip-bigram and a trigram.
FEATURES = ((1,), (2,), (1, 2))

LEARNING_RATE = 0.7
# A row's learning rate decays with the square root of its visit count plus this offset.
PRIOR_VISITS = 16.0
# Approximate loss curvature. Damps a row's step by its visits within the batch to prevent overshooting.
CURVATURE = 0.4
# Minimum weight rows per class, so that context can influence every branch decision.
MIN_CLASS_ROWS = 8
BATCH_CHOICES = 8192

_TOKENS_PER_BATCH = 2**18
_MAX_LOGIT = 20.0
_FEATURE_MASKS = np.uint64(
    [
        [sum(0xFFFFFFFF << 32 * (offset - 1) for offset in feature)]
        for feature in FEATURES
    ]
)
# Multiplicative hash constant, one half per context id: the fractional parts of the golden ratio and sqrt(2).
_MULTIPLIER = np.uint64(0x9E3779B9_6A09E667)


class ClassTree(NamedTuple):
    """Hierarchical softmax tree, with the unigram priors and range of weight rows for each class.

    Nodes are ordered leaves first, then classes, with the root last. A node's slot is its parent class
    index times ``BRANCHES``, plus its branch index within that class.
    """

    slots: np.ndarray
    priors: np.ndarray
    first_rows: np.ndarray
    n_rows: np.ndarray

    @property
    def size(self) -> int:
        """Total number of weight rows across all classes."""
        return int(self.n_rows.sum())


def build_class_tree(masses: np.ndarray, n_rows: int) -> ClassTree:
    """Group one or more leaves into nested classes of similar mass, giving frequent leaves short paths.

    As in Huffman coding, the lowest-mass nodes are merged first. Among those, nodes adjacent in the input
    order are grouped, so that related words share context weights. Each class gets ``MIN_CLASS_ROWS``
    weight rows, plus a share of ``n_rows`` proportional to its mass.
    """
    nodes = sort_keys = np.arange(len(masses))
    n_nodes = len(nodes)
    # Pad one of the lowest-mass classes with empty branches so that all the others are full.
    padding = (max(BRANCHES - n_nodes, -(n_nodes - 1) % (BRANCHES - 1)), 0)
    nodes = np.pad(nodes + 1, padding) - 1
    sort_keys = np.pad(sort_keys, padding)
    masses = np.pad(masses, padding)
    children, child_masses = [], []
    while len(nodes) > 1:
        order = np.argsort(masses, kind="stable")
        n_candidates = np.count_nonzero(masses <= masses[order[:BRANCHES]].sum())
        to_merge, remaining = np.split(order, [n_candidates - n_candidates % BRANCHES])
        groups = to_merge[np.argsort(sort_keys[to_merge], kind="stable")].reshape(
            -1, BRANCHES
        )
        children.append(nodes[groups])
        child_masses.append(masses[groups])
        nodes = np.append(nodes[remaining], n_nodes + np.arange(len(groups)))
        n_nodes = n_nodes + len(groups)
        masses = np.append(masses[remaining], child_masses[-1].sum(axis=1))
        sort_keys = np.append(sort_keys[remaining], sort_keys[groups[:, BRANCHES // 2]])

    child_masses = np.concatenate(child_masses)
    slots = np.argsort(np.concatenate(children).ravel())[padding[0] :].astype(np.int32)
    totals = child_masses.sum(axis=1)
    row_counts = MIN_CLASS_ROWS + (totals * n_rows / totals.sum()).astype(np.int64)
    return ClassTree(
        slots,
        np.float32(child_masses / totals[:, None]),
        np.cumsum(row_counts) - row_counts,
        row_counts,
    )


def build_contexts(tokens: np.ndarray) -> np.ndarray:
    """Pack the two ids before each token of complete texts, nearest in the low bits, padding with ``END``."""
    prev_ids = np.zeros((len(tokens), 2), "<u4")
    prev_ids[1:, 0], prev_ids[2:, 1] = tokens[:-1], tokens[:-2]
    prev_ids[prev_ids[:, 0] == END, 1] = END
    return prev_ids.view("<u8").ravel()


def context_gains(
    tree: ClassTree, weights: np.ndarray, leaves: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return the natural log of the ratio of model probability to unigram probability for each example."""
    gains = np.zeros(len(leaves), np.float32)
    for start in range(0, len(leaves), _TOKENS_PER_BATCH):
        chunk = slice(start, start + _TOKENS_PER_BATCH)
        for batch in _iter_softmax_batches(
            tree, weights, leaves[chunk], contexts[chunk]
        ):
            np.add.at(gains[chunk], batch.tokens, np.log(batch.boosts / batch.totals))
    return gains


def train_epoch(
    tree: ClassTree,
    weights: np.ndarray,
    visits: np.ndarray,
    leaves: np.ndarray,
    contexts: np.ndarray,
) -> None:
    """Run one epoch of mini-batch gradient descent, updating ``weights`` and ``visits`` in place."""
    # Viewing weight pairs as complex numbers lets NumPy scatter-add two weights per operation.
    pair_columns = list(weights.view(np.complex64).T)
    # Strided slicing gives each chunk examples from across all the texts.
    n = -(-len(leaves) // _TOKENS_PER_BATCH)
    chunks = (
        _iter_softmax_batches(
            tree, weights, leaves[start::n], contexts[start::n].copy()
        )
        for start in range(n)
    )
    for batch in chain.from_iterable(chunks):
        unnormalized_grads = batch.odds
        unnormalized_grads.ravel()[batch.taken] -= batch.totals
        for rows in batch.rows:
            prev_visits = visits.take(rows)
            np.add.at(visits, rows, np.float32(1))
            curr_visits = visits.take(rows)
            damping = np.sqrt(
                PRIOR_VISITS + curr_visits
            ) / LEARNING_RATE + CURVATURE * (curr_visits - prev_visits)
            deltas = (
                (-1 / (damping * batch.totals))
                .repeat(BRANCHES)
                .reshape(unnormalized_grads.shape)
            )
            deltas *= unnormalized_grads
            for column, column_deltas in zip(
                pair_columns, deltas.view(np.complex64).T, strict=True
            ):
                np.add.at(column, rows, column_deltas)


class _SoftmaxBatch(NamedTuple):
    """A batch of softmaxes. ``boosts`` is the exp(logit) factor on the prior of each target (``taken``) branch."""

    tokens: np.ndarray
    rows: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    taken: np.ndarray
    boosts: np.ndarray


def _iter_softmax_batches(
    tree: ClassTree, weights: np.ndarray, leaves: np.ndarray, contexts: np.ndarray
) -> Iterator[_SoftmaxBatch]:
    """Yield the softmaxes along the paths to ``leaves``. Each batch is computed lazily from the current weights."""
    for positions, slots in _steps_by_class(tree, leaves):
        classes = slots // BRANCHES
        hashes = contexts.take(positions) | ~_FEATURE_MASKS
        hashes *= _MULTIPLIER
        hashes >>= 32
        rows = hashes.view(np.int64)
        rows *= tree.n_rows.take(classes)
        rows >>= 32
        rows += tree.first_rows.take(classes)
        targets = (np.arange(len(slots)) - classes) * BRANCHES + slots
        logits = reduce(
            iadd, (weights.take(feature_rows, axis=0) for feature_rows in rows)
        )
        odds = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
        boosts = odds.take(targets)
        odds *= tree.priors.take(classes, axis=0)
        yield _SoftmaxBatch(
            positions, rows, odds, odds @ np.ones(BRANCHES, np.float32), targets, boosts
        )


def _steps_by_class(
    tree: ClassTree, leaves: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (position in ``leaves``, slot) for the nodes on each leaf's path, sorted by class."""
    n_leaves = len(tree.slots) + 1 - len(tree.priors)
    positions = np.arange(len(leaves))
    nodes = leaves
    levels = []
    while len(nodes):
        slots = tree.slots.take(nodes).astype(np.int64)
        # Pack slot and position into one integer so that a single sort orders by both.
        levels.append(slots << 32 | positions)
        nodes = slots // BRANCHES + n_leaves
        below_root = np.flatnonzero(nodes < len(tree.slots))
        positions = positions.take(below_root)
        nodes = nodes.take(below_root)
    packed_steps = np.concatenate(levels)
    packed_steps.sort()
    for batch in np.split(
        packed_steps, range(BATCH_CHOICES, len(packed_steps), BATCH_CHOICES)
    ):
        yield batch & 0xFFFFFFFF, batch >> 32
