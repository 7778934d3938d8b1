"""Predict the objectives and channel groups that the rules leave unclassified.

Labelled rows are split by load time: rows before the cut-off form the training set and the rest form the test
set, which mirrors how the model encounters new campaigns in production.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.functions.dates import timestamp_literal
from touchloom.functions.taxonomy import UNCLASSIFIED_GROUP, canonical_channel_group
from touchloom.functions.text import weighted_mode
from touchloom.operators import naive_bayes
from touchloom.operators.ad_metadata import filter_named_ads
from touchloom.operators.joins import skew_join, union_by_name
from touchloom.operators.touches import (
    filter_in_house_model,
    drop_empty_campaign_names,
    tracked_name,
)
from touchloom.sources.scratch import materialize

# The only input columns of the channel group model. Together they form a row's profile.
_PROFILE_COLUMNS = ("sub_channel", "channel", "has_campaign")


def predict_objectives(
    touches: DataFrame, ads: DataFrame, test_from: datetime
) -> DataFrame:
    """Return each campaign name with its ``split``, its most frequent ad objective as ``label``, and a prediction.

    The words in the name are the only features.
    """
    objective = F.nullif(F.upper(F.trim("objective_name")), F.lit("")).alias(
        "objective"
    )
    name_occurrences = union_by_name(
        [
            filter_named_ads(ads).select("campaign_name", objective, "loaded_ts"),
            drop_empty_campaign_names(touches).selectExpr(
                "cleaned_campaign AS campaign_name"
            ),
        ]
    )
    tokens = F.regexp_extract_all(F.lower("campaign_name"), F.lit(r"[\p{L}\p{M}]+"), 0)
    examples = materialize(
        name_occurrences.groupBy("campaign_name", "objective")
        .agg(F.count("objective").alias("votes"), F.min("loaded_ts").alias("loaded_ts"))
        .groupBy("campaign_name")
        .agg(
            weighted_mode("objective", "votes").alias("label"),
            F.min("loaded_ts").alias("loaded_ts"),
        )
        .select(
            "campaign_name",
            _train_test_split_column(test_from),
            "label",
            F.array_distinct(tokens).alias("features"),
        )
        .withColumns({"weight": F.lit(1), "number": F.monotonically_increasing_id()})
    )
    predictions = naive_bayes.predict(
        examples, naive_bayes.fit(examples.filter("split = 'train'")), ["number"]
    )
    return examples.join(predictions, "number", "left").drop("number", "features")


def build_channel_group_dataset(
    attribution: DataFrame, test_from: datetime
) -> DataFrame:
    """Return in-house attribution rows with their profile, rule-based channel group as ``label``, and ``split``."""
    label = F.nullif(canonical_channel_group(), F.lit(UNCLASSIFIED_GROUP))
    return (
        filter_in_house_model(attribution)
        .withColumns(
            {"label": label, "has_campaign": F.ifnull(tracked_name(), F.lit("")) != ""}
        )
        .select(
            "event_uuid",
            *_PROFILE_COLUMNS,
            _train_test_split_column(test_from),
            "label",
        )
    )


def predict_channel_groups(examples: DataFrame) -> DataFrame:
    """Return a prediction for each distinct profile, split and label, with its row count as ``weight``.

    Profiles have low cardinality regardless of input size, so training and scoring are cheap.
    """
    column_subsets = [*((column,) for column in _PROFILE_COLUMNS), _PROFILE_COLUMNS]
    features = F.array(
        *(
            F.to_json(F.struct(*subset), {"ignoreNullFields": "false"})
            for subset in column_subsets
        )
    )
    profile_counts = materialize(
        examples.groupBy(*_PROFILE_COLUMNS, "split", "label").agg(
            F.count("*").alias("weight")
        )
    )
    model = naive_bayes.fit(
        profile_counts.filter("split = 'train'").withColumn("features", features)
    )
    profiles = (
        profile_counts.select(*_PROFILE_COLUMNS)
        .distinct()
        .withColumn("features", features)
    )
    return skew_join(
        profile_counts,
        naive_bayes.predict(profiles, model, _PROFILE_COLUMNS),
        _PROFILE_COLUMNS,
        "left",
        nulls_match=True,
    )


def with_profile_predictions(
    examples: DataFrame, profile_predictions: DataFrame
) -> DataFrame:
    """Add the ``prediction`` and ``confidence`` of each example's profile."""
    predictions = profile_predictions.select(
        *_PROFILE_COLUMNS, "prediction", "confidence"
    ).dropDuplicates(_PROFILE_COLUMNS)
    return skew_join(examples, predictions, _PROFILE_COLUMNS, "left", nulls_match=True)


def build_accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return a single row comparing test accuracy with a baseline that always predicts the majority training label."""
    label_metrics = predictions.groupBy("label").agg(
        F.expr("sum(if(split = 'train', weight, 0))").alias("trained"),
        F.expr("sum(if(split = 'test', weight, 0))").alias("tested"),
        F.expr("sum(if(split = 'test' AND prediction = label, weight, 0))").alias(
            "hits"
        ),
    )
    majority_class_expr = (
        "min(struct(-trained, label, tested)) FILTER (WHERE trained > 0)"
    )
    return label_metrics.selectExpr(
        "zeroifnull(sum(trained)) AS train_rows",
        "zeroifnull(sum(tested)) AS test_rows",
        "try_divide(sum(hits), sum(tested)) AS test_accuracy",
        f"({majority_class_expr}).label AS baseline_label",
        f"try_divide(({majority_class_expr}).tested, sum(tested)) AS baseline_accuracy",
    )


def _train_test_split_column(test_from: datetime) -> Column:
    return (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.col("loaded_ts") < timestamp_literal(test_from), "train")
        .otherwise("test")
        .alias("split")
    )
