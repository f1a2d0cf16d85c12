"""Test the byte CNN's gradients, chunking and accuracy on held-out documents."""

import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from marketframe.llm import byte_cnn, quality_classifier, queries
from marketframe.llm.byte_cnn import ByteCnn
from marketframe.llm.quality_classifier import fit_classifier, score_quality
from tests.llm.support import (
    documents,
    read_fixture_table,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_data_dir, values


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def reference_probability(model, text):
    """Run the model's forward pass one chunk and one window at a time."""
    tokens, chunk_size, width = (
        list((text or "").encode()),
        byte_cnn.CHUNK_BYTES,
        byte_cnn.FILTER_BYTES,
    )
    tokens += [byte_cnn.PADDING] * (chunk_size - len(tokens))
    n_extra_chunks = -(-(len(tokens) - chunk_size) // (chunk_size - width))
    activations = []
    for chunk_index in range(n_extra_chunks + 1):
        start = chunk_index * (len(tokens) - chunk_size) // max(n_extra_chunks, 1)
        windows = (
            tokens[offset : offset + width]
            for offset in range(start, start + chunk_size - width + 1)
        )
        max_pooled = np.max(
            [model.filters @ model.embedding[window].ravel() for window in windows],
            axis=0,
        )
        activations.append(np.maximum(max_pooled + model.filter_bias, 0))
    pooled = model.output[0] @ np.mean(activations, axis=0) + model.output[1] @ np.max(
        activations, axis=0
    )
    return 1 / (1 + np.exp(-pooled - model.output_bias[0]))


def test_scores_match_reference_forward_pass(spark):
    data_dir = get_data_dir("sf0.001")
    model = queries.fit_quality_model(spark, data_dir)
    docs = read_fixture_table("documents", "sf0.001").to_pylist()
    scores = dict(values(queries.quality_scores(spark, data_dir), "doc_id", "score"))
    expected = {
        doc["doc_id"]: reference_probability(model, doc["text"]) for doc in docs
    }
    assert scores == pytest.approx(expected, abs=1e-4)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (weight.shape for weight in vars(ByteCnn.untrained(0.5, rng)).values())
    model = ByteCnn(*(rng.normal(0, 0.2, shape) for shape in shapes))
    texts = pa.array([generate_text(1, 200), "", "short", "ab" * 400])
    labels = np.array([1, 0, 1, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    for weight, gradient in zip(
        vars(model).values(), vars(model.gradients(texts, labels)).values()
    ):
        perturbation = 1e-8 * rng.normal(size=weight.shape)
        base_loss = compute_loss()
        weight += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize("length", [8, 255, 256, 257, 504, 505, 3000])
def test_chunks_cover_every_filter_window(length):
    data = np.random.default_rng(length).bytes(length)
    width = byte_cnn.FILTER_BYTES
    chunks = np.concatenate(list(byte_cnn._Chunks(pa.array([data])))).tolist()
    windows = {
        tuple(chunk[start : start + width])
        for chunk in chunks
        for start in range(len(chunk))
    }
    assert all(
        tuple(data[start : start + width]) in windows
        for start in range(length - width + 1)
    )


def test_detects_noise_at_end_of_long_text():
    # Inject synthetic noise into every second text.
    noise = " ###$$$&&&*** "
    texts = [
        generate_text(seed, 20 + seed) + noise * (seed % 2) + generate_text(-seed, 60)
        for seed in range(200)
    ]
    model = byte_cnn.train(pa.array(texts), 1 - np.arange(200) % 2, steps=80, seed=0)
    clean_score, noisy_score = model.probabilities(
        pa.array([generate_text(500, 50_000), generate_text(500, 50_000) + noise])
    )
    assert clean_score > 0.9 and 1 - noisy_score > 10 * (1 - clean_score)


def test_held_out_accuracy_on_fixture_documents(spark):
    quality_by_id = {
        row["doc_id"]: row["quality"]
        for row in read_fixture_table("labels", "sf0.1").to_pylist()
    }
    scored = queries.quality_scores(spark, get_data_dir("sf0.1")).collect()
    assert len(scored) == read_fixture_table("documents", "sf0.1").num_rows
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    for label, min_recall in ((0, 0.95), (1, 0.99)):
        held_out_rows = [
            row
            for row in scored
            if row.held_out and quality_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(
        spark,
        [(0, "x" * 5000), *((doc_id, f"{doc_id:100}") for doc_id in range(1, 60))],
    )
    labels = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(60)])
    with patch.object(quality_classifier, "train", lambda texts, *_: texts.to_pylist()):
        byte_limited_sample = fit_classifier(docs, labels, max_example_bytes=2050)
        row_limited_sample = fit_classifier(
            docs.filter("doc_id > 0").repartition(5), labels, max_examples=20
        )
    assert len(byte_limited_sample) == 20 and byte_limited_sample == row_limited_sample


def test_handles_edge_case_rows_and_labels(spark):
    rows = [*make_edge_case_rows(), (1, generate_text(1, 300_000))]
    docs = with_clashing_columns(documents(spark, rows))
    invalid_labels = [(1004, 0), (1004, 1), (1005, None), (1006, 7), (None, 1)]
    labels = make_labels_df(
        spark, [(1000, 0), (1000, 0), (1003, 0), (1050, 1), *invalid_labels]
    )
    scored = score_quality(
        docs, fit_classifier(docs, with_clashing_columns(labels), steps=20)
    )
    assert scored.columns == docs.columns
    scores = [(row.text or "", row.score) for row in scored.collect()]
    assert len(scores) == len(rows) and len(set(scores)) == len(dict(scores))
    assert all(0 <= score <= 1 for _, score in scores) and dict(scores)[""] < 0.5


def test_rejects_no_documents_without_labels(spark):
    model = fit_classifier(documents(spark, []), make_labels_df(spark, []))
    assert values(score_quality(documents(spark, [(1, "text")]), model), "score") == [
        (pytest.approx(0.75),)
    ]
    assert score_quality(documents(spark, []), model).collect() == []
