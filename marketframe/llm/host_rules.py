"""Document-level quality rules and host-level quality filtering.

A host whose documents mostly fail probably has problems the rules miss, so all its documents are dropped.
Raw failure rates would reject a small host for one bad page, so they are shrunk toward a beta prior
fitted across all hosts (empirical Bayes). Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.frames import (
    WORD,
    repartition_single_file,
    text_or_empty,
    words,
    materialize_step,
)
from marketframe.operators.skew import lookup_join

SYMBOLS = r"[#*$%&|<>]"

# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1e6


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, given by its ``mean`` and effective sample size ``strength``."""

    mean: float
    strength: float


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return ``rule_statistics`` plus ``base_failed``, ``host_rate`` and ``kept`` for each row of ``docs``.

    A document fails if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    are in repeated trigrams. It is kept unless it fails or its host's smoothed failure rate exceeds
    ``max_host_rate``. Null and empty texts fail. Documents with a null host have a null ``host_rate``
    and are subject only to the document-level rules. Duplicate rows are counted separately, and other
    columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    n_words = F.col("n_words")
    fails_rules = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    doc_stats = materialize_step(
        rule_statistics(docs, host).withColumn("base_failed", fails_rules),
        "rule-statistics",
    )
    rates = host_failure_rates(doc_stats).select("host", "host_rate")
    should_keep = ~F.col("base_failed") & (
        F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate
    )
    return lookup_join(
        doc_stats, rates, ["host"], ["doc_id", "word_chars"], "left"
    ).select(*doc_stats.columns, "host_rate", should_keep.alias("kept"))


def rule_statistics(docs: DataFrame, host: str = "source") -> DataFrame:
    """Return each document's ``doc_id``, ``host`` and counts (0 for null text) without a shuffle.

    ``n_words`` and ``word_chars`` count words and their code points, and ``n_symbols`` counts ``SYMBOLS``
    matches. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a trigram that occurs more than once in the text.
    """
    text = text_or_empty()
    # Sorting makes duplicate trigrams adjacent, which keeps the cost near linear in the text length.
    trigrams_sql = """sort_array(transform(
        slice(words, 3, size(words)),
        (word, i) -> struct(concat_ws(' ', words[i], words[i + 1], word) AS phrase, i AS start)))"""
    duplicates_sql = """filter(windows, (window, i) ->
        window.phrase = get(windows, i - 1).phrase OR window.phrase = get(windows, i + 1).phrase)"""
    repeat_positions_sql = f"array_distinct(flatten(transform({duplicates_sql}, w -> sequence(w.start, w.start + 2))))"
    return (
        repartition_single_file(
            docs.select("doc_id", F.col(host).alias("host"), "text")
        )
        .select(
            "doc_id",
            "host",
            words(text).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
            F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        )
        .selectExpr("*", f"{trigrams_sql} AS windows")
        .selectExpr(
            "doc_id",
            "host",
            "bigint(size(words)) AS n_words",
            "bigint(length(concat_ws('', words))) AS word_chars",
            "bigint(n_symbols) AS n_symbols",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"bigint(size({repeat_positions_sql})) AS n_repeat_words",
        )
    )


def host_failure_rates(doc_stats: DataFrame) -> DataFrame:
    """Return ``n_docs``, ``n_failed`` and the posterior mean ``host_rate`` for each non-null ``host``."""
    counts = materialize_step(
        doc_stats.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count_if("base_failed").alias("n_failed")),
        "host-counts",
    )
    prior = fit_prior(counts)
    posterior_mean = (F.col("n_failed") + prior.strength * prior.mean) / (
        F.col("n_docs") + prior.strength
    )
    return counts.withColumn("host_rate", posterior_mean)


def fit_prior(counts: DataFrame) -> BetaPrior:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    Hosts are weighted equally so that one large host cannot dominate the prior. The variance of the
    observed rates is ``mean * (1 - mean) * (noise + (1 - noise) / (strength + 1))``, where ``noise``
    is the average of ``1 / n_docs`` (Kleinman, "Proportions with Extraneous Variance", 1973).
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, noise = counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    overdispersion = variance / (mean * (1 - mean)) - noise if variance else 0.0
    strength = (
        (1 - noise) / overdispersion - 1 if overdispersion > 0 else MAX_PRIOR_STRENGTH
    )
    return BetaPrior(
        mean or 0.0, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)
    )
