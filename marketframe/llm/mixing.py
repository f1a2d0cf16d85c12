"""Upsample or downsample each source to match the target mixture weights.

Sizes are measured in words. Texts are never shuffled as long as the source table is small enough to
broadcast, and only built-in Spark functions are used.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.frames import (
    DOC_KEY,
    doc_key,
    pack_rows,
    text_or_empty,
    unpack_rows,
    words,
    materialize_step,
)
from marketframe.operators.skew import lookup_join, number_rows

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

SEEDS = (0,)


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Return a function that looks up each source in ``weights``. Unlisted and null sources get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        entries = [
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
        mapped_weight = F.try_element_at(
            F.create_map(*entries).cast("map<string, double>"), "source"
        )
        return sources.withColumn(
            "weight", F.coalesce(mapped_weight, F.lit(float(default)))
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``cycle`` weights round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
        weight = F.get(
            F.array(*(F.lit(float(weight)) for weight in cycle)), cycle_index
        )
        numbered = number_rows(sources, [], [F.col("source").asc_nulls_last()])
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_rate: float = 3.0,
    seeds: Sequence[int] = SEEDS,
) -> DataFrame:
    """Return the resampled corpus, with as many unchanged copies of each row as ``plan_mix`` assigns."""
    plan = _with_copies(docs, weight_fn, share, max_rate, seeds)
    return unpack_rows(
        plan.select("row", F.explode(F.array_repeat(F.lit(True), "copies")))
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_rate: float = 3.0,
    seeds: Sequence[int] = SEEDS,
) -> DataFrame:
    """Add each document's ``size`` and ``copies``, and its source's ``source_size``, ``target`` and ``rate``.

    ``copies`` is the integer part of the sampling rate, plus one with probability equal to the fractional
    part. Sampling hashes the seed, id and text, so reruns and duplicate rows get the same result.

    Independent sampling can leave a small source far from its target. Given several ``seeds``, each source
    uses the one that minimizes that error. This biases the sample: a single-document source is then always
    rounded to the nearest whole number of copies.

    A null text has size 0, texts are never truncated, and a null source is treated like any other source.
    Empty input returns no rows. Output columns overwrite input columns of the same name.
    """
    plan = _with_copies(docs, weight_fn, share, max_rate, seeds)
    return unpack_rows(plan, "size", "source_size", "target", "rate", "copies")


def source_rates(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Return ``source_size``, ``weight``, ``target`` size and ``rate`` (target / size) for each ``source``.

    A budget of ``share`` times the corpus size is allocated by weight. Each source is capped at ``max_rate``
    times its own size, and the excess is redistributed to the others. A source with no words has rate 0.
    """
    return _compute_rates(
        docs.select("source", _word_count()), weight_fn, share, max_rate
    )


def _compute_rates(
    doc_sizes: DataFrame, weight_fn: WeightFunction, share: float, max_rate: float
) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize_step(
        weight_fn(materialize_step(source_sizes, "source-sizes")), "source-weights"
    )
    max_size = F.col("source_size") * float(max_rate)
    target = F.least(
        F.col("weight") * _words_per_weight(sources, max_size, share), max_size
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def _words_per_weight(sources: DataFrame, max_size: Column, share: float) -> float:
    """Find the words per unit weight by water-filling, until uncapped sources absorb the remaining budget."""
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * scale >= max_size
        n_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(share)
            - F.sum(F.when(is_capped, max_size).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not remaining_weight:
            return scale
        scale = remaining_words / remaining_weight
        prev_n_capped = n_capped


def _word_count() -> Column:
    return F.size(words(text_or_empty())).cast("long").alias("size")


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").alias("name")).alias("source_key")


def _copy_count(seed: Column) -> Column:
    """Stochastically round ``rate`` to a copy count, using a hash of ``seed`` and the document key."""
    uniform = F.shiftrightunsigned(F.xxhash64(seed.cast("long"), *DOC_KEY), 11) / float(
        2**53
    )
    base_copies = F.floor("rate").cast("int")
    return base_copies + (uniform < F.col("rate") - base_copies).cast("int")


def _with_nearest_seed(
    doc_sizes: DataFrame, rates: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    """Add to ``rates`` the ``seed`` that brings each source closest to its target. Ties go to the smaller seed."""

    def evaluate_seed(seed: Column) -> Column:
        abs_error = F.abs(F.sum(F.col("size") * _copy_count(seed)) - F.col("target"))
        return F.struct(abs_error.alias("miss"), seed.alias("seed"))

    best_result = F.array_min(F.array(*(evaluate_seed(F.lit(seed)) for seed in seeds)))
    doc_rates = lookup_join(
        doc_sizes.select(_source_key(), "size", *DOC_KEY),
        rates,
        ["source_key"],
        DOC_KEY,
    )
    return materialize_step(
        doc_rates.groupBy(*rates.columns).agg(best_result["seed"].alias("seed")),
        "source-seeds",
    )


def _with_copies(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float,
    max_rate: float,
    seeds: Sequence[int],
) -> DataFrame:
    if not seeds:
        raise ValueError("a mix needs at least one seed")
    doc_sizes = docs.select("source", _word_count(), *doc_key())
    rates = _compute_rates(doc_sizes, weight_fn, share, max_rate).select(
        _source_key(), "source_size", "target", "rate"
    )
    if len(seeds) > 1:
        seeded_rates = _with_nearest_seed(doc_sizes, rates, seeds)
    else:
        seeded_rates = rates.withColumn("seed", F.lit(seeds[0]))
    packed = pack_rows(docs, _source_key(), _word_count(), *doc_key())
    return lookup_join(packed, seeded_rates, ["source_key"], DOC_KEY).withColumn(
        "copies", _copy_count(F.col("seed"))
    )
