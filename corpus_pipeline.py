"""Convert raw documents to token ids: filter, deduplicate, mix sources, and encode.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Each stage consumes the previous
stage's output, and all but the last return the ``documents`` schema. Stages never truncate long
texts, ignore extra columns, and return an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import bpe, line_dedup, mixing, quality_classifier, simhash
from marketframe.llm.frames import materialize_step
from marketframe.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    TOKENIZER,
    fit_quality_model,
)
from marketframe.llm.tables import read_table
from marketframe.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on ``sf_dir``. Null text is scored as empty."""
    scored = quality_classifier.score_quality(
        docs.select(*COLUMNS), fit_quality_model(spark, sf_dir)
    )
    return scored.filter(F.col("score") >= MIN_QUALITY).select(*COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate blocks of lines and recompute ``n_chars``.

    A document is dropped if all its lines are removed. Null text passes through unchanged.
    """
    deduped = line_dedup.remove_repeated_chunks(docs.select(*COLUMNS))
    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    remaining = deduped.filter("n_removed_lines = 0 OR n_removed_lines < n_lines")
    return remaining.withColumn("n_chars", n_chars).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts that are null or have no words form one cluster.

    Line dedup reduces a near duplicate to only its differing lines, so the original documents in
    ``sf_dir`` are compared as well.
    """
    originals = read_table(spark, sf_dir, "documents")
    return simhash.drop_near_duplicates(
        docs.select(*COLUMNS), shingle_words=3, max_distance=2, originals=originals
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Copies keep their id."""
    return mixing.mix(docs.select(*COLUMNS), mixing.cyclic_weights(SOURCE_WEIGHTS))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` (the round-tripped text).

    Null text is encoded as an empty string.
    """
    return bpe.encode(docs, bpe.tokenizer_file(TOKENIZER), and_decode=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents`` in ``sf_dir``, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
