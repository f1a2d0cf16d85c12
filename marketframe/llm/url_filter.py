"""Allow or block pages by URL rules, falling back to a classifier trained on the rule-labeled URLs.

One character-level Markov model is trained on the allowed URLs and another on the blocked URLs, both
with interpolated Witten-Bell smoothing. A URL's ``log_ratio`` is the difference between its two
per-character log-likelihoods. Held-out labeled URLs are used to calibrate it into a probability.
Only built-in Spark functions are used, and the models are stored as DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.frames import ascii_lower, materialize_step
from marketframe.operators.skew import lookup_join, salted_join

ALLOW, BLOCK = "allow", "block"
# Labeled URLs are hashed into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 5
# The start/end-of-URL marker, and the alphabet size used to smooth unseen characters.
_BOUNDARY_CHAR = "\x02"
_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class Calibration:
    """Linear calibration that gives the log odds of ``allow`` as ``slope * log_ratio + intercept``."""

    slope: float = 1.0
    intercept: float = 0.0


def classify_urls(
    pages: DataFrame, rules: DataFrame, order: int = 4, min_probability: float = 0.5
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and scores.

    See ``apply_rules`` for the format of ``rules``. A page that matches no rule is allowed if its
    ``allow_probability`` is at least ``min_probability``. Each character is predicted from up to
    ``order - 1`` preceding characters.

    A null URL is treated as an empty string. Unless both models have training data, every
    ``log_ratio`` is 0 and every probability is 0.5. Duplicate rows are each counted and get identical
    results, and extra columns are ignored. URLs are never truncated. Empty input returns no rows.
    """
    labeled = apply_rules(pages, rules).withColumn(
        "calibrates", F.pmod(F.xxhash64("url"), CALIBRATION_FOLDS) == 0
    )
    labeled = materialize_step(labeled, "url-rules")
    ngrams = _char_ngrams(
        labeled.withColumn("verdict", F.expr("if(calibrates, NULL, verdict)")), order
    )
    ratios = gram_log_ratios(ngrams, order)
    # Sum as decimals so that scores, and therefore ties, do not depend on row order.
    url_scores = (
        lookup_join(ngrams, ratios, ["gram"], ["row_no"])
        .groupBy("row_no")
        .agg(
            F.expr(
                "double(sum(CAST(log_ratio AS DECIMAL(18, 12)))) / count(*) AS log_ratio"
            )
        )
    )
    scored = materialize_step(labeled.join(url_scores, "row_no"), "url-scores")
    calibration = calibrate(scored.filter("calibrates AND verdict IS NOT NULL"))
    probability = 1 / (
        1 + F.exp(-(calibration.slope * F.col("log_ratio") + calibration.intercept))
    )
    predicted_verdict = F.when(probability >= min_probability, ALLOW).otherwise(BLOCK)
    return scored.select(
        *("page_id", "url", "host", "path", "rule"),
        F.coalesce("verdict", predicted_verdict).alias("verdict"),
        "log_ratio",
        probability.alias("allow_probability"),
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each page's ``host``, ``path``, ``row_no`` and matching ``rule`` and ``verdict`` (or nulls).

    The host is parsed after the first ``://`` and lowercased. Without ``://``, host and path are empty.
    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains by path prefix. The
    longest rule takes precedence, with ties going to ``block``, then to the lexicographically last rule.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", "url", ascii_lower(host).alias("host"), path.alias("path")
    )
    parsed = materialize_step(
        parsed.withColumn("row_no", F.monotonically_increasing_id()), "urls"
    )

    rules = rules.select(
        ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    ).filter(F.col("domain").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
    max_labels = rules.select(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains_sql = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    candidates = parsed.selectExpr(
        "row_no", "path", f"explode({domains_sql}) AS domain"
    )
    best_matches = (
        lookup_join(candidates, rules, ["domain"], ["row_no"])
        .filter(F.startswith("path", "prefix"))
        .selectExpr("row_no", "concat(domain, prefix) AS rule", "verdict")
        .groupBy("row_no")
        .agg(F.expr("max(struct(length(rule), verdict, rule)) AS winner"))
        .select("row_no", "winner.rule", "winner.verdict")
    )
    return parsed.join(best_matches, "row_no", "left")


def _char_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode URLs into character n-grams, one ending at each character and one at the end marker."""
    padded = F.concat(
        F.lit(_BOUNDARY_CHAR * (order - 1)),
        F.coalesce("url", F.lit("")),
        F.lit(_BOUNDARY_CHAR),
    )
    ngrams_sql = f"transform(sequence(1, size(chars) - {order - 1}), i -> concat_ws('', slice(chars, i, {order})))"
    return urls.select(
        "row_no", "verdict", F.split(padded, "").alias("chars")
    ).selectExpr("row_no", "verdict", f"explode({ngrams_sql}) AS gram")


def gram_log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the allow-to-block ``log_ratio`` of the last character of each distinct ``gram``.

    Rows with a ``verdict`` train the corresponding model. From the empty context up to the longest
    observed one, the probability ``p`` is updated to ``(count + kinds * p) / (total + kinds)``. Here
    ``total`` is the context's frequency, ``kinds`` is the number of distinct characters that follow it,
    and ``count`` is how often this character follows it.
    """
    verdicts = (ALLOW, BLOCK)
    count_exprs = [
        F.count_if(F.col("verdict") == verdict).alias(verdict) for verdict in verdicts
    ]
    ngram_counts = materialize_step(
        ngrams.groupBy("gram").agg(*count_exprs), "url-grams"
    )
    if not all(ngram_counts.agg(*map(F.sum, verdicts)).first()):
        return ngram_counts.selectExpr("gram", "0D AS log_ratio")

    suffixes_sql = f"transform(sequence(1, {order}), n -> right(gram, n))"
    suffixes = ngram_counts.selectExpr("*", f"explode({suffixes_sql}) AS ending")
    suffix_counts = (
        suffixes.groupBy("ending")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in verdicts))
        .selectExpr("*", "left(ending, length(ending) - 1) AS context")
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in verdicts),
        *(
            F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
            for verdict in verdicts
        ),
    )
    suffix_stats = suffix_counts.join(context_counts, "context").selectExpr(
        "ending", "struct(length(ending) AS depth, * EXCEPT (ending, context)) AS level"
    )

    def build_probability_sql(verdict: str) -> str:
        count, total, kinds = (
            f"l.{verdict}{col_suffix}" for col_suffix in ("", "_total", "_kinds")
        )
        smoothed_sql = (
            f"if({total} = 0, p, ({count} + {kinds} * p) / ({total} + {kinds}))"
        )
        return f"aggregate(levels, 1D / {_ALPHABET_SIZE}, (p, l) -> {smoothed_sql})"

    ratios = (
        salted_join(
            suffixes.select("gram", "ending"), suffix_stats, ["ending"], ["gram"]
        )
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list("level")).alias("levels"))
        .selectExpr(
            "gram",
            f"ln({build_probability_sql(ALLOW)} / {build_probability_sql(BLOCK)}) AS log_ratio",
        )
    )
    return materialize_step(ratios, "url-gram-ratios")


def calibrate(scored: DataFrame) -> Calibration:
    """Fit the log odds by linear discriminant analysis of ``log_ratio`` against ``verdict``.

    Class priors are equal, since the size of a rule list says nothing about unmatched pages.
    Falls back to the uncalibrated likelihood ratio if the scores do not separate the classes.
    """
    class_stats = (
        scored.groupBy("verdict")
        .agg(F.avg("log_ratio"), F.var_pop("log_ratio"))
        .collect()
    )
    means = {verdict: mean for verdict, mean, _ in class_stats}
    if len(means) < 2 or means[ALLOW] <= means[BLOCK]:
        return Calibration()
    variance = max(sum(variance for _, _, variance in class_stats) / 2, 1e-6)
    slope = (means[ALLOW] - means[BLOCK]) / variance
    return Calibration(slope, -slope * (means[ALLOW] + means[BLOCK]) / 2)
