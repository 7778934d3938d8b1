"""Jobs that train on labelled rows to predict missing labels."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from touchloom.operators import predictions
from touchloom.operators.convention_discovery import (
    NamingEvidence,
    apply_decoders,
    build_naming_evidence,
    propose_decoders,
)
from touchloom.plans.campaigns import read_touches
from touchloom.sources.inputs import Inputs, Source
from touchloom.sources.scratch import materialize

# Train/test cutoff: labelled rows loaded at or after this timestamp are held out as the test set.
TEST_FROM = datetime(2024, 6, 1, tzinfo=UTC)

log = logging.getLogger(__name__)


def predict_campaign_objective(
    spark: SparkSession, source: Source, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Predict each campaign's objective from the tokens in its name, and log the test accuracy."""
    scored_df = materialize(_run_objective_prediction(spark, source, test_from))
    _log_accuracy("Campaign objective", scored_df)
    return scored_df.selectExpr(
        "campaign_name",
        "split",
        "label",
        "prediction AS predicted_objective",
        "confidence",
    )


def campaign_objective_accuracy(
    spark: SparkSession, source: Source, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Report objective prediction accuracy on held-out campaigns against the majority-class baseline."""
    return predictions.build_accuracy_report(
        _run_objective_prediction(spark, source, test_from)
    )


def predict_channel_group(
    spark: SparkSession, source: Source, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Predict each attributed row's channel group from its lower-level labels, and log the test accuracy."""
    dataset = predictions.build_channel_group_dataset(
        Inputs.of(spark, source).read("attribution"), test_from
    )
    scored_df = materialize(predictions.predict_channel_groups(dataset))
    _log_accuracy("Channel group", scored_df)
    return predictions.with_profile_predictions(dataset, scored_df).selectExpr(
        "event_uuid",
        "sub_channel",
        "channel",
        "split",
        "label",
        "prediction AS predicted_group",
        "confidence",
    )


def channel_group_accuracy(
    spark: SparkSession, source: Source, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Report channel group prediction accuracy on held-out rows against the majority-class baseline."""
    dataset = predictions.build_channel_group_dataset(
        Inputs.of(spark, source).read("attribution"), test_from
    )
    return predictions.build_accuracy_report(
        predictions.predict_channel_groups(dataset)
    )


def discover_naming_conventions(spark: SparkSession, source: Source) -> DataFrame:
    """Propose decoders for unknown naming conventions by mapping each layout's fields to attributes."""
    return propose_decoders(_load_naming_evidence(spark, source))


def decode_discovered_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the proposed decoders to extract attributes from names that no existing decoder can parse."""
    evidence = _load_naming_evidence(spark, source)
    return apply_decoders(materialize(propose_decoders(evidence)), evidence)


def _run_objective_prediction(
    spark: SparkSession, source: Source, test_from: datetime
) -> DataFrame:
    inputs = Inputs.of(spark, source)
    return predictions.predict_objectives(
        read_touches(inputs), inputs.read("ads"), test_from
    )


def _load_naming_evidence(spark: SparkSession, source: Source) -> NamingEvidence:
    inputs = Inputs.of(spark, source)
    return build_naming_evidence(
        read_touches(inputs), inputs.read("ads"), inputs.read("managed_campaigns")
    )


def _log_accuracy(model_name: str, scored_df: DataFrame) -> None:
    log.info(
        "%s model: %s",
        model_name,
        predictions.build_accuracy_report(scored_df).first().asDict(),
    )
