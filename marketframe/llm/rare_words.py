"""The lower level of the language model, which predicts a rare word within its class.

The likelihood of a class-factored model is a product over its classes, so each class can be trained and
scored independently. Rare words are hash-partitioned into classes, and their occurrences are
co-partitioned with them. Each class has a tree with one leaf per word, and a number of weights
proportional to its token count. Neither is collected or broadcast, so the vocabulary size is unbounded.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.arrays import flat_bytes, release_memory
from marketframe.llm.frames import materialize_step
from marketframe.llm.maxent import (
    BRANCHES,
    ClassTree,
    build_class_tree,
    context_gains,
    train_epoch,
)

# Additive smoothing applied to every token count, including the unknown token's.
SMOOTHING = 0.5
# Mask for the bits of a word's hash that determine its class.
CLASS_BITS = 2**31 - 1
TOKENS_PER_ROW = 2

_CLASS = "class_no int, keys binary, counts binary, weights binary"
_SCORES = "row_no long, n_rare long, log_rare double, rare_gain double"


def assign_class(hash_col: str, n_classes: int) -> Column:
    """Return the ``class_no`` for the word hash in ``hash_col``."""
    return (
        (F.col(hash_col).bitwiseAND(CLASS_BITS) % n_classes)
        .cast("int")
        .alias("class_no")
    )


def fit_classes(words: DataFrame, examples: DataFrame, n_classes: int) -> DataFrame:
    """Train a model per class from ``words`` (``key``, ``count``, ``ending``) and their ``examples``.

    An example is a word's ``key`` and the ``context`` it occurred in. The result is materialized, with
    one row per class.
    """

    def fit_class(class_words: pa.Table, class_examples: pa.Table) -> pa.Table:
        release_memory()
        class_words = class_words.sort_by(
            [("ending", "ascending"), ("key", "ascending")]
        )
        keys = class_words["key"].to_numpy()
        counts = class_words["count"].to_numpy()
        tree = _build_word_tree(counts)
        weights = np.zeros((tree.size, BRANCHES), np.float32)
        visit_counts = np.zeros(tree.size, np.float32)
        # Use a deterministic pseudorandom order so that task reruns are reproducible.
        order = np.argsort(
            class_examples["key"].to_numpy() ^ class_examples["context"].to_numpy()
        )
        _, leaves, contexts = _filter_known_examples(class_examples.take(order), keys)
        train_epoch(tree, weights, visit_counts, leaves, contexts)
        packed = (
            [array.tobytes()] for array in (keys, counts, weights.astype(np.float16))
        )
        return pa.table(
            [class_words["class_no"][:1], *packed],
            ["class_no", "keys", "counts", "weights"],
        )

    def group_by_class(df: DataFrame):
        with_class = df.select("*", assign_class("key", n_classes))
        return with_class.repartitionById(n_classes, "class_no").groupBy("class_no")

    return materialize_step(
        group_by_class(words)
        .cogroup(group_by_class(examples))
        .applyInArrow(fit_class, _CLASS),
        "word-classes",
    )


def score_in_classes(
    classes: DataFrame, examples: DataFrame, n_classes: int, tokens_per_task: int
) -> DataFrame:
    """Score known rare words relative to unknown words, for each ``row_no`` in ``examples`` that has any.

    ``n_rare`` counts these words. ``log_rare`` is their log10 gain from word counts and ``rare_gain`` their
    log10 gain from context. A class with more than ``tokens_per_task`` examples is salted across tasks.
    """

    def score_group(model: pa.Table, class_examples: pa.Table) -> pa.Table:
        def unpack(column: str, dtype: type) -> np.ndarray:
            return flat_bytes(model[column].combine_chunks()).view(dtype)

        release_memory()
        counts = unpack("counts", np.int64)
        known_examples, leaves, contexts = _filter_known_examples(
            class_examples, unpack("keys", np.int64)
        )
        weights = unpack("weights", np.float16).astype(np.float32).reshape(-1, BRANCHES)
        gains = (
            context_gains(_build_word_tree(counts), weights, leaves, contexts)
            if len(leaves)
            else np.empty(0)
        )
        metrics = {
            "n_rare": np.ones(len(leaves), np.int64),
            "log_rare": np.log10(counts[leaves] / SMOOTHING + 1),
            "rare_gain": gains.astype(np.float64) / math.log(10),
        }
        by_row = pa.table({"row_no": known_examples["row_no"], **metrics}).group_by(
            "row_no", use_threads=False
        )
        sums = by_row.aggregate([(name, "sum") for name in metrics])
        return sums.rename_columns({f"{name}_sum": name for name in metrics})

    examples = examples.select("*", assign_class("key", n_classes))
    salt_counts = examples.groupBy("class_no").agg(
        F.ceil(F.count("*") / tokens_per_task).alias("n_parts")
    )
    salt_counts = materialize_step(salt_counts, "class-sizes")
    n_tasks = salt_counts.agg(F.sum("n_parts")).first()[0] or 1

    def group_by_salted_class(df: DataFrame, salt_expr: str):
        # Safe to broadcast: there is one row per class, and the number of classes is bounded.
        salted = df.join(F.broadcast(salt_counts), "class_no").selectExpr(
            "* EXCEPT (n_parts)", f"{salt_expr} AS part"
        )
        return salted.repartition(n_tasks, "class_no", "part").groupBy(
            "class_no", "part"
        )

    models = group_by_salted_class(classes, "explode(sequence(0L, n_parts - 1))")
    scored = models.cogroup(
        group_by_salted_class(examples, "pmod(xxhash64(row_no), n_parts)")
    ).applyInArrow(score_group, _SCORES)
    return scored.groupBy("row_no").agg(
        *(F.sum(name).alias(name) for name in scored.columns[1:])
    )


def _build_word_tree(counts: np.ndarray) -> ClassTree:
    return build_class_tree(counts + SMOOTHING, int(counts.sum()) // TOKENS_PER_ROW)


def _filter_known_examples(
    examples: pa.Table, keys: np.ndarray
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the examples whose word is in ``keys``, along with their leaf indices and contexts."""
    leaves = pc.index_in(examples["key"], pa.array(keys))
    known_examples = examples.filter(leaves.is_valid())
    return (
        known_examples,
        leaves.drop_null().to_numpy(),
        known_examples["context"].to_numpy().view(np.uint64),
    )
