"""Score documents for quality with a byte-level convolutional network.

The model is trained on a bounded sample of the labelled documents. It has a few thousand weights
and is serialized in the task closure, so every text is scored in full without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.arrays import byte_lengths, slice_by_size
from marketframe.llm.byte_cnn import ByteCnn, train
from marketframe.llm.frames import (
    DOC_KEY,
    doc_key,
    prepare_for_python,
    text_or_empty,
    materialize_step,
)

_BYTES_AT_ONCE = 2**21


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_example_bytes: int = 32 * 2**20,
    steps: int = 250,
    seed: int = 0,
) -> ByteCnn:
    """Train a classifier on ``labels`` (``doc_id``, ``label`` 0 or 1), using only the full text of ``docs``.

    The sample is the first ``max_examples`` labelled documents in hash order, skipping any that would
    push its size over ``max_example_bytes``. It does not depend on how the inputs are partitioned.
    Null ids, other label values and ids with conflicting labels are ignored. Duplicate rows count once.
    Unless both classes are present, the model gives every text the same score (0.75 with no labels).
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    doc_sizes = docs.select(
        "doc_id", *doc_key(), F.octet_length(text_or_empty()).alias("n_bytes")
    ).distinct()
    candidates = doc_sizes.join(valid_labels, "doc_id").withColumn(
        "draw", F.xxhash64(F.lit(seed), *DOC_KEY)
    )
    sort_cols = ["draw", *DOC_KEY]
    candidates = materialize_step(
        candidates.orderBy(*sort_cols).limit(max_examples), "classifier-sample"
    )

    sample, remaining_bytes = [], max_example_bytes
    for row in candidates.orderBy(*sort_cols).collect():
        if row.n_bytes <= remaining_bytes:
            sample.append(row.asDict())
            remaining_bytes -= row.n_bytes
    schema = pa.schema(dict.fromkeys([*sort_cols, "label"], pa.int64()))
    sample_df = docs.sparkSession.createDataFrame(pa.Table.from_pylist(sample, schema))
    examples = (
        docs.select(*doc_key(), text_or_empty())
        .join(F.broadcast(sample_df), DOC_KEY)
        .distinct()
    )
    examples = examples.toArrow().sort_by([(name, "ascending") for name in sort_cols])
    return train(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), steps, seed
    )


def score_quality(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """Add ``score``, the probability of label 1, to ``docs``, replacing any existing column of that name.

    Only ``text`` is read, so identical texts get identical scores. Null text is scored as an empty string.
    """

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        batch_scores = [
            model.probabilities(texts[rows])
            for rows in slice_by_size(byte_lengths(texts), _BYTES_AT_ONCE)
        ]
        return pa.array(np.concatenate([np.empty(0), *batch_scores]))

    # Mark the UDF nondeterministic to prevent pushdown of filters on the score, which would score every text twice.
    return prepare_for_python(docs).withColumn(
        "score", predict_proba.asNondeterministic()(text_or_empty())
    )
