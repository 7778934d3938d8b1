"""Mix sources to target weights by upsampling or downsampling whole documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.llm.corpus import lookup_join, wrap_rows
from touchloom.llm.prefix_sums import with_prefix_sums
from touchloom.llm.text import words
from touchloom.operators.joins import skew_join
from touchloom.sources.scratch import materialize


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, with all its columns, repeated as many times as ``plan_mix`` specifies."""
    mix_plan = plan_mix(docs, weights, budget, max_repeats, seed)
    return mix_plan.select(
        "row", F.explode(F.array_repeat(F.lit(True), "copies"))
    ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` to include in the mix.

    ``weights`` has a ``weight`` per ``source``. A total of ``budget`` times the corpus word count is allocated in
    proportion to these weights, with each source capped at ``max_repeats`` times its own word count. The sampling
    rate is a source's target divided by its size. Each document gets ``floor(rate)`` copies, plus one if a hash of
    its id, text and ``seed`` is below the fractional part, so sampling is deterministic across reruns and task retries.

    Returns ``row`` (a struct of all columns), ``size`` (word count), ``source_size``, ``target``, ``rate`` and
    ``copies``. A null text has no words, and null is treated as a regular source. A source with no words or no
    positive weight has target 0 and is excluded from the mix. Duplicate rows are all counted and get the same number
    of copies. Empty input gives an empty result.
    """
    if budget < 0 or max_repeats < 0:
        raise ValueError("The budget and the most repeats cannot be negative")
    word_count = F.size(words("text")).cast("long").alias("size")
    source_sizes = docs.groupBy("source").agg(F.sum(word_count).alias("source_size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        skew_join(source_sizes, source_weights, ["source"], "left", nulls_match=True)
    )

    target = F.when(
        F.isnotnull("weight"), _allocate_capped_budget(sources, budget, max_repeats)
    ).otherwise(0.0)
    rate = F.least(
        F.zeroifnull(F.try_divide(target, "source_size")), F.lit(float(max_repeats))
    )
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )

    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2**53
    ).alias("draw")
    docs_with_rates = lookup_join(
        wrap_rows(docs, "source", word_count, uniform_hash), rates, ["source"]
    )
    copies = F.floor("rate").cast("int") + (F.col("draw") < F.col("rate") % 1).cast(
        "int"
    )
    return docs_with_rates.select(
        "row", "size", "source_size", "target", "rate", copies.alias("copies")
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = with_prefix_sums(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    return ranked.select(
        "source",
        F.lit(list(weights))[F.col("rows_before") % len(weights)].alias("weight"),
    )


def _allocate_capped_budget(
    sources: DataFrame, budget: float, max_repeats: float
) -> Column:
    """Compute each source's target, redistributing the excess from capped sources until no more reach their cap."""
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    prev_capped_count = None
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        totals = sources.agg(
            F.count_if(is_capped).alias("capped"),
            (
                F.sum("source_size") * budget
                - F.zeroifnull(F.sum(F.when(is_capped, cap)))
            ).alias("open_words"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.capped == prev_capped_count or not totals.open_weight:
            return F.least(F.col("weight") * words_per_weight, cap)
        prev_capped_count = totals.capped
        words_per_weight = max(words_per_weight, totals.open_words / totals.open_weight)
