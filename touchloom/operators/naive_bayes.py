"""A naive Bayes classifier whose model is a DataFrame, so neither features nor labels need to fit in memory.

Input rows must have a ``features`` column containing an array of distinct, non-empty strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchloom.operators.joins import skew_join
from touchloom.sources.scratch import materialize

# Pseudo-count added to each feature, distributed according to the label priors. Reduces the impact of rare features.
SMOOTHING = 5.0

# Scores are log-probabilities scaled to integers, so their sums do not depend on row order.
_SCALE = 1_000_000

# Append an empty-string bias feature to every row to carry the label priors.
_EXPLODE_FEATURES_EXPR = "explode(array_append(features, '')) AS feature"


def fit(examples: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Learn a ``score`` per ``feature`` and ``label`` from rows with ``features``, ``label`` and ``weight``.

    Only observed pairs are stored, because unobserved pairs score zero under this smoothing.
    """
    counts = materialize(
        examples.selectExpr("label", "weight", _EXPLODE_FEATURES_EXPR)
        .groupBy("feature", "label")
        .agg(F.sum("weight").alias("seen"))
    )
    label_counts = counts.filter("feature = ''")
    total_weight = label_counts.select(F.sum("seen")).scalar()
    priors = label_counts.select("label", (F.col("seen") / total_weight).alias("prior"))
    log_lift = F.log1p(F.col("seen") / (F.col("prior") * smoothing))
    score = F.when(F.col("feature") == "", F.log("prior")).otherwise(log_lift) * _SCALE
    return skew_join(counts, priors, ["label"]).select(
        "feature", "label", score.cast("bigint").alias("score")
    )


def predict(
    examples: DataFrame, model: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return each example's most likely label as ``prediction`` and its probability as ``confidence``.

    ``key_columns`` identify an example. Ties resolve to the smallest label, and an empty model yields nulls.
    """
    # Repartition by example before summing; otherwise a common feature's task would hold a partial sum per example.
    return (
        skew_join(
            examples.selectExpr(*key_columns, _EXPLODE_FEATURES_EXPR),
            model,
            ["feature"],
            "left",
        )
        .repartition(*key_columns)
        .groupBy(*key_columns, "label")
        .agg(F.sum("score").alias("score"))
        .withColumn(
            "lag",
            F.max("score").over(Window.partitionBy(*key_columns)) - F.col("score"),
        )
        .groupBy(*key_columns)
        .agg(
            F.expr("min(if(lag = 0, label, NULL))").alias("prediction"),
            F.expr(f"1 / sum(exp(-lag / {_SCALE}))").alias("confidence"),
        )
    )
