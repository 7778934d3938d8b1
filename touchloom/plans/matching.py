"""Jobs for fuzzy matching and clustering of campaign names."""

from pyspark.sql import DataFrame, SparkSession

from touchloom.operators import name_matching
from touchloom.plans.campaigns import read_touches
from touchloom.sources.inputs import Inputs, Source


def suggest_ad_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the best-matching ad campaign for each tracked name with typos, case differences or padding."""
    inputs = Inputs.of(spark, source)
    return name_matching.suggest_campaigns(read_touches(inputs), inputs.read("ads"))


def campaign_spelling_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster spelling variants of campaign names and select a canonical spelling for each cluster."""
    inputs = Inputs.of(spark, source)
    return name_matching.cluster_by_spelling(read_touches(inputs), inputs.read("ads"))


def campaign_overlap_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster campaigns that share conversions, so cluster totals can be summed without double counting."""
    return name_matching.cluster_by_shared_conversions(
        read_touches(Inputs.of(spark, source))
    )
