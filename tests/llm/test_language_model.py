"""Tests for the unigram baseline against reference counts, and for the language model on held-out text."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marketframe.llm import language_model, maxent, queries, rare_words
from marketframe.llm.language_model import fit_language_model, score_documents
from marketframe.llm.maxent import (
    BRANCHES,
    END,
    build_class_tree,
    context_gains,
    build_contexts,
    train_epoch,
)
from tests.llm.support import (
    documents,
    read_fixture_docs,
    lower_words,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_data_dir


def reference_unigram_scores(training_rows, rows):
    counts = Counter(
        token for _, text in training_rows for token in [*lower_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*lower_words(text), None]]
        score = sum(math.log10((count + 0.5) / total) for count in token_counts)
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


def assert_unigram_scores_match(scored, training_rows, rows):
    actual = sorted(
        ((row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored),
        key=repr,
    )
    expected = sorted(reference_unigram_scores(training_rows, rows), key=repr)
    assert actual == [
        (*counts, pytest.approx(score, rel=1e-10)) for *counts, score in expected
    ]


def generate_patterned_text(seed, gap):
    """Generate text where each word is determined by the word ``gap`` positions earlier with probability 0.8."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(40) for _ in range(gap)]
    while len(word_ids) < 200:
        word_ids.append(
            (word_ids[-gap] * 7 + 3) % 40 if rng.random() < 0.8 else rng.randrange(40)
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


def reference_probability(tree, weights, leaf, second_last_id, last_id):
    """Return the hierarchical softmax probability: the product of branch probabilities from leaf to root."""
    sentinel, probability, node = 2**32 - 1, 1.0, leaf
    features = [
        sentinel << 32 | last_id,
        second_last_id << 32 | sentinel,
        second_last_id << 32 | last_id,
    ]
    while node < len(tree.slots):
        class_no, branch = divmod(int(tree.slots[node]), BRANCHES)
        hashes = [feature * 0x9E3779B9_6A09E667 % 2**64 >> 32 for feature in features]
        rows = [
            tree.first_rows[class_no]
            + (feature_hash * int(tree.n_rows[class_no]) >> 32)
            for feature_hash in hashes
        ]
        odds = tree.priors[class_no] * np.exp(weights[rows].astype(float).sum(axis=0))
        probability *= odds[branch] / odds.sum()
        node = len(tree.slots) + 1 - len(tree.priors) + class_no
    return probability


def reference_score(model, classes, text):
    frequent_keys = model.vocabulary.keys.to_numpy().view(np.uint64).tolist()
    ids = [END, END]
    score = 0
    for word in [*lower_words(text), ""]:
        key = xxh64_intdigest(word.encode(), 42)
        class_no = key % 2**31 % model.vocabulary.n_classes
        leaf = (
            frequent_keys.index(key)
            if key in frequent_keys
            else len(frequent_keys) + class_no
        )
        probability = reference_probability(
            model.vocabulary.tree, model.weights, leaf, *ids[-2:]
        )
        if key not in frequent_keys:
            _, keys, counts, weights = classes[class_no]
            keys = np.frombuffer(keys, np.uint64).tolist()
            counts = np.frombuffer(counts, np.int64)
            tree = build_class_tree(
                counts + 0.5, counts.sum() // rare_words.TOKENS_PER_ROW
            )
            weights = np.frombuffer(weights, np.float16).reshape(-1, BRANCHES)
            oov_probability = 0.5 / sum(counts + 0.5, 0.5)
            if key in keys:
                probability *= (1 - oov_probability) * reference_probability(
                    tree, weights, keys.index(key), *ids[-2:]
                )
            else:
                probability *= oov_probability
        score += math.log10(probability)
        ids.append(leaf if key in frequent_keys else key % 2**31 + 2**31)
    return score


@pytest.mark.parametrize("n_tokens", [2, 16, 17, 300])
def test_probabilities_sum_to_one_in_any_context(n_tokens):
    rng = np.random.default_rng(n_tokens)
    masses = rng.pareto(1, n_tokens) + 0.5
    tree = build_class_tree(masses, 64)
    weights = rng.normal(size=(tree.size, BRANCHES)).astype(np.float32)
    sequences = np.array([[1, 1, token, END] for token in range(n_tokens)], np.uint16)
    gains = context_gains(
        tree, weights, sequences.ravel(), build_contexts(sequences.ravel())
    ).reshape(sequences.shape)
    assert masses @ np.exp(gains[:, 2]) / masses.sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(gains[:, :2], axis=0) == pytest.approx(0, abs=1e-6)


def test_training_step_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    second_last_id = 5
    last_id = 9
    tree = build_class_tree(rng.random(30) + 0.5, 300)
    initial_weights = rng.normal(size=(tree.size, BRANCHES)).astype(np.float32)
    visits = np.zeros(tree.size, np.float32)
    updated_weights = initial_weights.copy()
    train_epoch(
        tree,
        updated_weights,
        visits,
        np.array([17]),
        np.uint64([second_last_id << 32 | last_id]),
    )

    gradient = np.zeros(initial_weights.shape)
    for index in np.ndindex(initial_weights.shape):
        perturbed = initial_weights.astype(float)
        perturbed[index] += 1e-6
        probabilities = [
            reference_probability(tree, weights, 17, second_last_id, last_id)
            for weights in (perturbed, initial_weights)
        ]
        gradient[index] = math.log(probabilities[0] / probabilities[1]) / 1e-6
    step_size = 1 / (
        math.sqrt(maxent.PRIOR_VISITS + 1) / maxent.LEARNING_RATE + maxent.CURVATURE
    )
    assert visits.max() == 1 and updated_weights - initial_weights == pytest.approx(
        step_size * gradient, abs=1e-5
    )


def test_scores_match_reference_traversal_of_both_trees(spark):
    training_df = documents(
        spark, [(seed, generate_text(seed, 200, n_distinct=600)) for seed in range(50)]
    )
    model = fit_language_model(
        training_df, n_frequent=100, hash_bits=12, n_steps=1, class_tokens=2000
    )
    classes = {row.class_no: row for row in model.classes.collect()}
    assert len(classes) == model.vocabulary.n_classes > 2
    # The last text repeats one out-of-vocabulary word often enough to split its class across tasks.
    rows = list(
        enumerate(
            [
                generate_text(0, 200, 600),
                generate_text(99, 300, 900),
                None,
                "new " * 4100,
            ]
        )
    )
    scored = score_documents(documents(spark, rows), model).orderBy("doc_id").collect()
    expected = [reference_score(model, classes, text) for _, text in rows]
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-5)


def test_context_predicts_rare_words_outside_top_level_tree(spark):
    filler_rows = [
        (n, " ".join(f"w{word_id}" for word_id in range(2**17))) for n in range(7)
    ]
    bigram_rows = [(10 + n, f"w{n % 100} rare{n % 100}") for n in range(600)]
    model = fit_language_model(documents(spark, filler_rows + bigram_rows), n_steps=1)
    assert (
        model.counts.filter("count > 6").count() > len(model.vocabulary.keys) == 2**17
    )
    eval_rows = [
        (100 * shift + n, f"w{n} rare{(n + shift) % 100}")
        for shift in (0, 1)
        for n in range(100)
    ]
    # Zero the top-level tree's weights so that only the rare-word classes can distinguish the texts.
    rare_word_model = replace(model, weights=np.zeros_like(model.weights))
    scored = (
        score_documents(documents(spark, eval_rows), rare_word_model)
        .orderBy("doc_id")
        .collect()
    )
    matched_scores, mismatched_scores = np.reshape(
        [row.score for row in scored], (2, 100)
    )
    assert np.mean(matched_scores > mismatched_scores) > 0.85


def test_scores_fixture_docs_and_beats_unigram_baseline(spark):
    rows = read_fixture_docs()
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    scored = queries.language_model_scores(spark, get_data_dir("sf0.01")).collect()
    assert_unigram_scores_match(scored, training_rows, rows)
    assert {row.doc_id for row in scored if not row.held_out} == {
        doc_id for doc_id, _ in training_rows
    }
    assert {row.train_tokens for row in scored} == {
        sum(row.n_tokens for row in scored if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.8


@pytest.mark.parametrize("gap", [1, 2])
def test_sharded_training_learns_bigrams_and_skip_grams(spark, gap):
    docs_df = documents(
        spark, [(seed, generate_patterned_text(seed, gap)) for seed in range(1500)]
    )
    with patch.object(language_model, "FAN_IN", 2):
        model = fit_language_model(
            docs_df, hash_bits=14, n_steps=2, shard_tokens=60_000
        )
    words = generate_patterned_text(-9999, gap).split()
    eval_rows = [
        (0, " ".join(words)),
        (1, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    ordered, shuffled = (
        score_documents(documents(spark, eval_rows), model).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 8 and shuffled.perplexity > 40


def test_distinguishes_rare_context_words(spark):
    docs_df = documents(spark, [(n, f"cue{n % 40} answer{n % 4}") for n in range(4000)])
    model = fit_language_model(docs_df, n_frequent=5, hash_bits=14, n_steps=1)
    eval_rows = [
        (40 * shift + n, f"cue{(n + shift) % 40} answer{n % 4}")
        for shift in (0, 1)
        for n in range(40)
    ]
    scored = (
        score_documents(documents(spark, eval_rows), model).orderBy("doc_id").collect()
    )
    matched_scores, mismatched_scores = np.reshape(
        [row.score for row in scored], (2, 40)
    )
    assert min(matched_scores - mismatched_scores) > 0.5


def test_handles_edge_case_rows_and_out_of_vocabulary_words(spark):
    training_rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 400_000)),
        (2, "x" * 100_000),
    ]
    rows = [*training_rows, (3, generate_text(2, 500, n_distinct=50_000))]
    docs_df = with_clashing_columns(documents(spark, training_rows))
    model = fit_language_model(docs_df, n_frequent=50, hash_bits=10, n_steps=1)
    scored = score_documents(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert_unigram_scores_match(scored, training_rows, rows)
    assert all(-math.inf < row.score < 0 for row in scored)
    refit_model = fit_language_model(
        docs_df.repartition(5), n_frequent=50, hash_bits=10, n_steps=1
    )
    assert (
        np.array_equal(model.weights, refit_model.weights)
        and model.classes.collect() == refit_model.classes.collect()
    )


def test_handles_empty_training_set(spark):
    model = fit_language_model(documents(spark, []), hash_bits=8)
    (row,) = score_documents(documents(spark, [(1, "some words")]), model).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0, 1), abs=1e-6)
    assert score_documents(documents(spark, []), model).count() == 0
