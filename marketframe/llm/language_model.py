"""Score documents by their likelihood under a hashed maximum-entropy language model.

Tokens are ASCII-lowercased words, plus one end token per text. Exact token counts are kept in a table
that is never collected, and each token has a path of classes predicted from its context. The upper tree
is broadcast to all tasks. Its leaves are the frequent words and the rare-word classes, within which
``rare_words`` predicts the word. Each such class reserves some probability mass for unknown words.

The upper tree is trained for one epoch, split into a few steps. In each step, tasks run gradient descent
on their own shards from the same initial weights, and their updates are averaged by tree aggregation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from marketframe.llm.arrays import (
    flat_bytes,
    list_lengths,
    release_memory,
    segment_sums,
    split_text_batches,
    to_binaries,
    to_lists,
)
from marketframe.llm.frames import (
    doc_key,
    prepare_for_python,
    passing_step,
    text_or_empty,
    materialize_step,
)
from marketframe.llm.maxent import (
    BRANCHES,
    ClassTree,
    build_class_tree,
    context_gains,
    build_contexts,
    train_epoch,
)
from marketframe.llm.rare_words import (
    CLASS_BITS,
    SMOOTHING,
    assign_class,
    fit_classes,
    score_in_classes,
)
from marketframe.session import ARROW_BATCH_BYTES

# Cap the number of rare-word classes to bound the upper tree. Past this limit, classes get larger instead.
MAX_CLASSES = 2**20
# Each update is shuffled as this many blocks, and one task averages a block from up to FAN_IN updates.
UPDATE_BLOCKS = 64
FAN_IN = 64

_END_WORD = ""
# Bytes of text per scoring batch. Scoring needs about 40 times the text's size in memory.
_SCORED_BYTES = 3 * 2**19
# Matches the seed of Spark's xxhash64, so that Python and Spark compute the same word keys.
_KEY_SEED = 42
# Flag bit set on every hashed id so that it cannot collide with a frequent word's leaf index.
_HASHED = np.uint32(CLASS_BITS + 1)
_UPDATE = "shard long, block_no long, steps binary, visits binary"
_RARE = "rare array<struct<key long, context long>>"
_ENCODED = f"draw long, ids binary, {_RARE}"
_SCORES = f"n_tokens long, n_known long, log_counts double, gain double, {_RARE}"


@dataclass(frozen=True)
class Vocabulary:
    """Keys and counts of the end token and frequent words, which precede the rare-word classes in ``tree``."""

    keys: pa.Array
    counts: np.ndarray
    n_classes: int
    tree: ClassTree

    def leaves(self, ids: np.ndarray) -> np.ndarray:
        """Map token ids to leaf indices. A rare word maps to the leaf of its class."""
        leaves, is_rare = ids.copy(), ids >= _HASHED
        leaves[is_rare] = len(self.keys) + (ids[is_rare] - _HASHED) % self.n_classes
        return leaves


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` (``word``, ``count``) has ``n_distinct`` rows that sum to ``n_tokens``."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    vocabulary: Vocabulary
    weights: np.ndarray
    classes: DataFrame
    class_tokens: int


def fit_language_model(
    docs: DataFrame,
    n_frequent: int = 2**17,
    hash_bits: int = 20,
    n_steps: int | None = None,
    shard_tokens: int = 3_000_000,
    class_tokens: int = 2**19,
) -> LanguageModel:
    """Train a model on the ``text`` column of ``docs``, without truncation. Null text is treated as empty.

    The upper tree holds at most ``n_frequent`` words and about ``2 ** hash_bits`` weight rows. Each task
    trains on up to roughly ``shard_tokens`` tokens, and the default ``n_steps`` grows by one whenever the
    corpus quadruples. Each rare-word class has about ``class_tokens`` tokens. Sharding and ordering are
    hash-based, so the model does not depend on how ``docs`` is partitioned. Rows with the same id and text
    all contribute to the counts, but are deduplicated when training the upper tree.
    """
    texts = prepare_for_python(
        docs.select(F.xxhash64(*doc_key()).alias("draw"), text_or_empty())
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "word string, count long"
    )
    counts = materialize_step(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    n_tokens, n_distinct = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    vocabulary, rare_words = _split_vocabulary(
        counts, n_tokens, n_frequent, 2**hash_bits, class_tokens
    )

    n_steps = n_steps or max(3, math.ceil(math.log(n_tokens / shard_tokens + 1, 4)))
    n_shards = max(1, math.ceil(n_tokens / n_steps / shard_tokens))
    with passing_step(
        texts.mapInArrow(partial(_encode, vocabulary), _ENCODED), "token-ids"
    ) as encoded:
        weights = _fit_upper_tree(encoded, vocabulary, n_steps, n_shards)
        classes = fit_classes(
            rare_words, encoded.select(F.inline("rare")), vocabulary.n_classes
        )
    return LanguageModel(
        counts, n_tokens, n_distinct, vocabulary, weights, classes, class_tokens
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and three likelihood metrics for each row of ``docs``.

    ``score`` is the model's log10 probability, ``base_score`` is the smoothed unigram baseline, and
    ``perplexity`` is the model's per-token perplexity. A null or empty text is just the end token. A model
    trained on an empty corpus has only the unknown token, and scores 0. Other columns are ignored.
    """
    texts = prepare_for_python(docs.select("doc_id", text_or_empty()))
    n_classes = model.vocabulary.n_classes
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_SCORES)])
    upper_tree = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.weights)
    )
    scored = texts.mapInArrow(partial(_score_batches, upper_tree), schema)
    scored = materialize_step(
        scored.withColumn("row_no", F.monotonically_increasing_id()), "model-scores"
    )
    upper_tree.destroy()
    # Each rare word was scored as its class's unknown token. Compute the correction for known words.
    examples = scored.select("row_no", F.inline("rare"))
    rare_scores = score_in_classes(
        model.classes, examples, n_classes, 2 * model.class_tokens
    )

    def unigram_log_prob(n_unknown: int) -> Column:
        log_total = math.log10(
            model.n_tokens + SMOOTHING * (model.n_distinct + n_unknown)
        )
        return (
            F.expr("log_counts + coalesce(log_rare, 0)") - F.col("n_tokens") * log_total
        )

    gain = F.expr("gain + coalesce(rare_gain, 0)")
    return (
        scored.join(rare_scores, "row_no", "left")
        .select(
            "doc_id",
            "n_tokens",
            F.expr("n_known + coalesce(n_rare, 0) AS n_known"),
            unigram_log_prob(1).alias("base_score"),
            F.least(unigram_log_prob(n_classes) + gain, F.lit(0.0)).alias("score"),
        )
        .withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
    )


def _split_vocabulary(
    counts: DataFrame, n_tokens: int, n_frequent: int, n_rows: int, class_tokens: int
) -> tuple[Vocabulary, DataFrame]:
    """Return the upper tree's vocabulary, ordered by word suffix, and the remaining rare words."""
    words = counts.selectExpr(
        "xxhash64(word) AS key", "count", "binary(reverse(right(word, 6))) AS ending"
    )
    is_end = F.length("ending") == 0
    # Few words can meet this frequency threshold, which bounds the input to the final top-k sort.
    candidates = words.filter(
        is_end | (F.col("count") >= n_tokens / (128 * n_frequent))
    )
    top_words = materialize_step(
        candidates.orderBy(~is_end, F.desc("count"), "key").limit(n_frequent),
        "vocabulary",
    )
    table = top_words.toArrow().sort_by([("ending", "ascending"), ("key", "ascending")])
    keys = (
        table["key"].combine_chunks()
        if table.num_rows
        else pa.array(_hash_words(pa.array([_END_WORD])))
    )
    top_counts = np.resize(table["count"].to_numpy(), len(keys))

    rare_words = words.join(F.broadcast(top_words.select("key")), "key", "left_anti")
    n_classes = min(
        max(1, math.ceil((n_tokens - top_counts.sum()) / class_tokens)), MAX_CLASSES
    )
    class_totals = (
        rare_words.groupBy(assign_class("key", n_classes))
        .agg(F.sum(F.col("count") + SMOOTHING))
        .toArrow()
    )
    class_masses = np.bincount(
        class_totals[0].to_numpy(), class_totals[1].to_numpy(), n_classes
    )
    tree = build_class_tree(np.append(top_counts, class_masses) + SMOOTHING, n_rows)
    return Vocabulary(keys, top_counts, n_classes, tree), rare_words


def _fit_upper_tree(
    encoded: DataFrame, vocabulary: Vocabulary, n_steps: int, n_shards: int
) -> np.ndarray:
    """Train the upper tree and return its weights, which are transferred in half precision."""
    n_rows = UPDATE_BLOCKS * math.ceil(vocabulary.tree.size / UPDATE_BLOCKS)
    weights = np.zeros((n_rows, BRANCHES), np.float16)
    visits = np.zeros(n_rows, np.float32)
    for step in range(n_steps):
        shards = (
            encoded.filter(F.pmod("draw", n_steps) == step)
            .groupBy(F.pmod(F.xxhash64("draw"), n_shards).alias("shard"))
            .agg(F.expr("sort_array(collect_set(struct(draw, ids))).ids AS texts"))
            .repartitionById(n_shards, F.col("shard").cast("int"))
        )
        initial_state = encoded.sparkSession.sparkContext.broadcast(
            (vocabulary, weights, visits)
        )
        updates = shards.mapInArrow(partial(_train_shards, initial_state), _UPDATE)
        with passing_step(_average_updates(updates, n_shards), "update") as averaged:
            mean_update = averaged.toArrow().sort_by("block_no")
        initial_state.destroy()
        if mean_update.num_rows:
            weights = weights + _column_to_numpy(
                mean_update, "steps", np.float16
            ).reshape(weights.shape)
            visits = (
                visits + _column_to_numpy(mean_update, "visits", np.float32) / n_shards
            )
    return weights


def _average_updates(updates: DataFrame, n_shards: int) -> DataFrame:
    """Average the shard updates into one, weighting each row's delta by the shard's visit count for it."""

    def average_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("shard")
        visits = _column_to_numpy(block, "visits", np.float32).reshape(
            block.num_rows, -1, 1
        )
        deltas = _column_to_numpy(block, "steps", np.float16).reshape(
            block.num_rows, -1, BRANCHES
        )
        mean_delta = (deltas * visits).sum(axis=0) / np.maximum(visits.sum(axis=0), 1)
        shard = block["shard"][0].as_py() // FAN_IN
        block_no = block["block_no"][0].as_py()
        return pa.Table.from_batches(
            [_build_update_batch(shard, block_no, mean_delta, visits.sum(axis=0))]
        )

    while n_shards > 1:
        keys = ["branch", "block_no"]
        n_tasks = math.ceil(n_shards * UPDATE_BLOCKS / FAN_IN)
        partitioned = updates.withColumn(
            "branch", F.expr(f"shard div {FAN_IN}")
        ).repartition(n_tasks, *keys)
        updates = partitioned.groupBy(*keys).applyInArrow(average_block, _UPDATE)
        n_shards = math.ceil(n_shards / FAN_IN)
    return updates


def _build_update_batch(
    shard: int, block_no: int, steps: np.ndarray, visits: np.ndarray
) -> pa.RecordBatch:
    row = [shard, block_no, steps.astype(np.float16).tobytes(), visits.tobytes()]
    return pa.record_batch(
        [[value] for value in row], ["shard", "block_no", "steps", "visits"]
    )


def _column_to_numpy(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return flat_bytes(table[column].combine_chunks()).view(kind)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercase words. An appended space yields an empty last word, which is the end token."""
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), _END_WORD, " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, word_bytes, repeat(_KEY_SEED)), np.uint64, len(word_bytes)
    ).view(np.int64)


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the id and context of each token, and the token count and rare-word examples of each text.

    A frequent word's id is its leaf index. A rare word's id comes from its key, so it forms its own context.
    """
    tokens = _tokenize(texts)
    lengths = list_lengths(tokens)
    words = tokens.flatten().dictionary_encode()
    keys = _hash_words(words.dictionary)
    word_indices = words.indices.to_numpy()
    frequent_leaves = pc.index_in(keys, vocabulary.keys).cast(pa.uint32())
    ids = (
        pc.coalesce(frequent_leaves, keys.astype(np.uint32) | _HASHED)
        .to_numpy()
        .take(word_indices)
    )
    contexts = build_contexts(ids)
    is_rare = ids >= _HASHED
    example_fields = [keys[word_indices[is_rare]], contexts[is_rare].view(np.int64)]
    rare_examples = pa.StructArray.from_arrays(example_fields, ["key", "context"])
    return (
        ids,
        contexts,
        lengths,
        to_lists(rare_examples, segment_sums(is_rare, lengths)),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, ARROW_BATCH_BYTES):
        yield pa.record_batch(
            _tokenize(batch["text"]).flatten().value_counts().flatten(),
            ["word", "count"],
        )


def _encode(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, ARROW_BATCH_BYTES):
        ids, _, lengths, rare_examples = _encode_texts(batch["text"], vocabulary)
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "ids": to_binaries(ids, lengths),
                "rare": rare_examples,
            }
        )


def _train_shards(
    start: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    release_memory()
    vocabulary, weights, visits = start.value
    for batch in batches:
        for shard, texts in zip(
            batch["shard"].to_pylist(), batch["texts"], strict=True
        ):
            ids = flat_bytes(texts.values).view(np.uint32)
            # A plain copy would keep the unpickled dtype object, which makes NumPy's scatter-add 30x slower.
            local_weights, local_visits = weights.astype(np.float32), visits.astype(
                np.float32
            )
            train_epoch(
                vocabulary.tree,
                local_weights,
                local_visits,
                vocabulary.leaves(ids),
                build_contexts(ids),
            )
            blocks = (
                np.split(array, UPDATE_BLOCKS)
                for array in (local_weights, weights, local_visits - visits)
            )
            for block_no, (new_weights, old_weights, new_visits) in enumerate(
                zip(*blocks, strict=True)
            ):
                yield _build_update_batch(
                    shard, block_no, new_weights - old_weights, new_visits
                )


def _score_batches(
    upper_tree: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    release_memory()
    vocabulary, weights = upper_tree.value
    counts = np.pad(vocabulary.counts, (0, vocabulary.n_classes))
    weights = weights.astype(np.float32)
    log_counts = np.log10(counts + SMOOTHING)
    for batch in split_text_batches(batches, _SCORED_BYTES):
        ids, contexts, lengths, rare_examples = _encode_texts(batch["text"], vocabulary)
        leaves = vocabulary.leaves(ids)
        gains = context_gains(vocabulary.tree, weights, leaves, contexts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "n_known": segment_sums(counts[leaves] > 0, lengths),
                "log_counts": segment_sums(log_counts[leaves], lengths),
                "gain": segment_sums(gains, lengths) / math.log(10),
                "rare": rare_examples,
            }
        )
