"""Queries that apply each corpus operator to its full table, as functions of ``(spark, data_dir)``."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import (
    bpe,
    exact_search,
    host_rules,
    language_model,
    line_dedup,
    mixing,
    neighbours,
    quality_classifier,
    simhash,
    suffix_dedup,
    url_filter,
)
from marketframe.llm.byte_cnn import ByteCnn
from marketframe.llm.frames import in_fold
from marketframe.llm.tables import read_table

MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "word_bpe_49k.json"
# Each rule is (verdict, host, path).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# Holdout split for each model, as (number of folds, held-out fold).
QUALITY_FOLD = (4, 2)
LANGUAGE_FOLD = (5, 1)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and whether it is kept, using ``source`` as the host."""
    return host_rules.apply_quality_rules(
        read_table(spark, data_dir, "documents"), host="source"
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host", "host_rate"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents and return every document's log10 probability and unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_FOLD)
    model = language_model.fit_language_model(docs.filter(~is_held_out))
    return language_model.score_documents(docs, model).select(
        *("doc_id", is_held_out.alias("held_out"), "n_tokens", "n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling through 1, 2 and 3."""
    plan = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = bpe.tokenizer_file(TOKENIZER, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, tokenizer, as_bytes=True, and_decode=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by ``URL_RULES`` or by similarity to URLs that match a rule."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES, strict=True)), ["verdict", "host", "path"])
    )
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules).drop(
        "url"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 50-byte substrings that occur in earlier documents and return per-document statistics."""
    deduplicated = suffix_dedup.remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduplicated.selectExpr(
        *("doc_id", "n_bytes", "n_removed"),
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated blocks of lines within each document and return its text and removed line count."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_chunks(docs)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is at least ``MIN_QUALITY``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_classifier.score_quality(
        docs, fit_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        in_fold(*QUALITY_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors at scale 256 and find the exact top 5 inner products for each id divisible by 50."""
    vectors = exact_search.quantize(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    pivot_table = exact_search.build_pivot_table(vectors)
    return exact_search.top_inner_products(
        pivot_table, vectors.filter("vec_id % 50 = 0"), k=5
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> ByteCnn:
    """Train the quality classifier on the labels in ``data_dir``, holding out ``QUALITY_FOLD``."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_FOLD))
    docs = read_table(spark, data_dir, "documents")
    return quality_classifier.fit_classifier(
        docs, labels.selectExpr("doc_id", "quality AS label")
    )
