"""Quality rules whose thresholds adapt to each language and source.

Typical word lengths and symbol ratios differ between, say, German news and English forums, so no fixed cutoff suits
both. Each metric is summarised per group in a quantile sketch with logarithmic bins (DDSketch: Masson, Rim and Lee,
2019). Sketches are merged by adding counts, so their quantiles do not depend on how rows are partitioned. Only
documents far outside their group's quartiles are rejected as outliers, so nothing is dropped from a clean group.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchloom.llm.corpus import DOCUMENT_KEY, document_key, lookup_join, wrap_rows
from touchloom.llm.text_statistics import compute_text_counts, text_ratio_columns
from touchloom.sources.scratch import materialize, scratch_scope

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
IQR_MULTIPLIER = 4.0
MIN_GROUP_DOCUMENTS = 50

_GROUP_COLUMNS = ("lang", "source")
# Adjacent sketch bins differ by this factor, and values far below the floor all fall into the first bin.
_BIN_GROWTH = 1.02
_BIN_FLOOR = 0.001


class QualityRule(NamedTuple):
    """Outlier detection settings for one metric from ``text_ratio_columns``.

    ``least_spread`` is a lower bound on the interquartile range, which would otherwise be 0 for a homogeneous group.
    """

    least_spread: float
    low_is_bad: bool = False


RULES = {
    "word_length": QualityRule(0.6, low_is_bad=True),
    "symbols": QualityRule(0.005),
    "signs": QualityRule(0.02),
    "capitals": QualityRule(0.04),
    "digits": QualityRule(0.05),
    "repeated_words": QualityRule(0.1),
    "repeated_lines": QualityRule(0.125),
}


def filter_by_rules(
    docs: DataFrame,
    fence_spreads: float = IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality_rules``, with all their columns."""
    join_keys = [*DOCUMENT_KEY, *_GROUP_COLUMNS]
    with scratch_scope(docs.sparkSession) as persist_result:
        rejected = persist_result(
            evaluate_quality_rules(docs, fence_spreads, min_group_documents)
            .filter("NOT kept")
            .select(join_keys)
        )
    return lookup_join(
        wrap_rows(docs, *document_key(), *_GROUP_COLUMNS),
        rejected,
        join_keys,
        "left_anti",
    ).select("row.*")


def evaluate_quality_rules(
    docs: DataFrame,
    fence_spreads: float = IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Evaluate every row against the thresholds for its ``lang`` and ``source``.

    Returns ``doc_id``, ``text_hash``, ``lang``, ``source``, the columns from ``compute_text_counts``, and:

    - ``base_failed``: the text has fewer than ``MIN_WORDS`` words or is mostly repetition, regardless of its group.
    - ``broken_rules``: the metrics more than ``fence_spreads`` interquartile ranges outside the quartiles.
    - ``kept``: the row passes the base check and violates no rule.

    Null and empty texts fail the base check and are excluded from the sketches. A null language or source is treated
    as a regular group. Duplicate rows are all counted and get the same result, and a value equal to a threshold
    passes. Other columns are ignored, and empty input gives an empty result.
    """
    counts = compute_text_counts(docs, *document_key(), *_GROUP_COLUMNS)
    with_limits = lookup_join(
        counts,
        compute_adaptive_thresholds(counts, fence_spreads, min_group_documents),
        _GROUP_COLUMNS,
        "left",
    )
    ratios = text_ratio_columns()
    violations = (
        F.when(
            ~ratios[name].between(
                F.col(f"limits.{name}.low"), F.col(f"limits.{name}.high")
            ),
            name,
        )
        for name in RULES
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    return with_limits.select(
        *counts.columns,
        base_failed.alias("base_failed"),
        F.array_compact(F.array(*violations)).alias("broken_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def compute_adaptive_thresholds(
    counts: DataFrame, fence_spreads: float, min_group_documents: int
) -> DataFrame:
    """Compute ``limits``, a ``low`` and a ``high`` bound per rule, for each ``lang`` and ``source`` in ``counts``.

    A group with fewer than ``min_group_documents`` falls back to the merged sketches of its language or, if that is
    also too small, of the whole corpus.
    """
    sketches = build_quantile_sketches(counts)
    grouping_sets = [
        [*_GROUP_COLUMNS[:num_keys], "measure", "bin"] for num_keys in (2, 1, 0)
    ]
    merged = sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        (F.grouping("lang") + F.grouping("source")).alias("widened"),
        F.sum("count").alias("count"),
    )
    bounds = materialize(
        _compute_outlier_bounds(merged, ["widened", *_GROUP_COLUMNS], fence_spreads)
    )
    eligible_bounds = bounds.filter(
        (F.col("documents") >= min_group_documents)
        | (F.col("widened") == len(_GROUP_COLUMNS))
    )

    groups = bounds.filter("widened = 0").select(
        F.struct(*_GROUP_COLUMNS).alias("group")
    )
    rollup_levels = "stack(3, 0, group.lang, group.source, 1, group.lang, NULL, 2) AS (widened, lang, source)"
    candidates = lookup_join(
        groups.selectExpr("group", rollup_levels),
        eligible_bounds,
        ["widened", *_GROUP_COLUMNS],
    )
    most_specific = candidates.groupBy("group").agg(
        F.min_by("limits", "widened").alias("limits")
    )
    return materialize(most_specific.select("group.*", "limits"))


def build_quantile_sketches(counts: DataFrame) -> DataFrame:
    """Count documents per ``lang``, ``source``, ``measure`` and ``bin``. To merge sketches, sum ``count``."""
    ratios = text_ratio_columns()
    metrics = counts.select(
        *_GROUP_COLUMNS, *(ratios[name].alias(name) for name in RULES)
    )
    unpivoted = metrics.unpivot(
        list(_GROUP_COLUMNS), list(RULES), "measure", "value"
    ).filter("value IS NOT NULL")
    value_bin = F.round(
        F.log1p(F.col("value") / _BIN_FLOOR) / math.log(_BIN_GROWTH)
    ).cast("int")
    return unpivoted.groupBy(*_GROUP_COLUMNS, "measure", value_bin.alias("bin")).count()


def _compute_outlier_bounds(
    sketches: DataFrame, group_cols: list[str], fence_spreads: float
) -> DataFrame:
    # Each window partition holds the bins of one sketch, about a thousand rows at most.
    sketch_window = Window.partitionBy(*group_cols, "measure")
    cdf = F.sum("count").over(sketch_window.orderBy("bin")) / F.sum("count").over(
        sketch_window
    )

    def build_limits(name: str, rule: QualityRule) -> Column:
        q1, q3 = (
            _BIN_FLOOR
            * F.expm1(
                F.min(F.when(reaches_quantile, F.col("bin"))) * math.log(_BIN_GROWTH)
            )
            for reaches_quantile in (
                (F.col("measure") == name) & (F.col("reached") >= quantile)
                for quantile in (0.25, 0.75)
            )
        )
        margin = fence_spreads * F.greatest(q3 - q1, F.lit(rule.least_spread))
        low = q1 - margin if rule.low_is_bad else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(name)

    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*group_cols)
        .agg(
            (F.sum("count") / len(RULES)).alias("documents"),
            F.struct(*(build_limits(name, rule) for name, rule in RULES.items())).alias(
                "limits"
            ),
        )
    )
