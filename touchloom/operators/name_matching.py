"""Match and cluster campaign names by edit distance or by shared conversions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.functions.text import normalise_text, weighted_mode
from touchloom.operators.claims import CONVERSION_KEY
from touchloom.operators.components import with_connected_components
from touchloom.operators.joins import skew_join, union_by_name
from touchloom.operators.nearest_text import find_nearest_matches
from touchloom.operators.single_edits import find_single_edit_pairs
from touchloom.operators.touches import (
    TOUCH_COLUMNS,
    drop_empty_campaign_names,
    count_touches,
)
from touchloom.sources.scratch import materialize


def suggest_campaigns(
    touches: DataFrame, ads: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest ad campaign for each tracked name that has no exact match in ``ads``.

    Distances ignore case and padding. The suggestion is null if no campaign is within ``max_distance``.
    """
    ad_names = materialize(
        ads.selectExpr("campaign_name AS cleaned_campaign").dropna().distinct()
    )
    normalised_name = normalise_text("cleaned_campaign").alias("text")
    unmatched = count_touches(drop_empty_campaign_names(touches)).join(
        ad_names, "cleaned_campaign", "left_anti"
    )
    unmatched = materialize(unmatched.select("*", normalised_name))
    known_texts = ad_names.groupBy(normalised_name).agg(
        F.min("cleaned_campaign").alias("label")
    )
    query_texts = unmatched.select("text").distinct()
    nearest_matches = find_nearest_matches(
        query_texts.filter("text != ''"), known_texts.filter("text != ''"), max_distance
    )
    return skew_join(unmatched, nearest_matches, ["text"], "left").selectExpr(
        "cleaned_campaign", "touches", "label AS suggested_campaign", "distance"
    )


def cluster_by_spelling(touches: DataFrame, ads: DataFrame) -> DataFrame:
    """Cluster touch and ad names transitively by single edits. Each cluster's most frequent name is canonical."""
    names = materialize(
        union_by_name(
            [
                touches.selectExpr("cleaned_campaign AS campaign_name"),
                ads.select("campaign_name"),
            ]
        )
        .groupBy("campaign_name")
        .agg(F.count("*").alias("uses"))
        .withColumn("text", normalise_text("campaign_name"))
        .filter("text != ''")
        .withColumn("id", F.unhex(F.md5("text")))
    )
    clustered = with_connected_components(
        names, "id", find_single_edit_pairs(names.select("id", "text").distinct())
    )
    clusters = clustered.groupBy("component").agg(
        weighted_mode("campaign_name", "uses").alias("canonical_name"),
        F.count("*").alias("cluster_size"),
    )
    return skew_join(clustered, clusters, ["component"]).select(
        "campaign_name", "uses", "canonical_name", "cluster_size"
    )


def cluster_by_shared_conversions(touches: DataFrame) -> DataFrame:
    """Cluster names transitively by shared conversions, so that no conversion is counted in two clusters.

    A conversion's names are linked only to its smallest name, and the conversion is counted under that name.
    """
    claims = (
        drop_empty_campaign_names(touches)
        .select(*TOUCH_COLUMNS)
        .filter("row_uuid IS NOT NULL")
        .distinct()
    )
    anchors = claims.groupBy(*CONVERSION_KEY).agg(
        F.min("cleaned_campaign").alias("anchor")
    )
    edges = materialize(
        skew_join(claims, anchors, CONVERSION_KEY)
        .groupBy("cleaned_campaign", "anchor")
        .count()
    )
    names = edges.groupBy("cleaned_campaign").agg(
        F.expr("sum(if(cleaned_campaign = anchor, count, 0)) AS conversions")
    )
    clustered = with_connected_components(
        names, "cleaned_campaign", edges.drop("count")
    )
    clusters = clustered.groupBy("component").agg(
        F.min("cleaned_campaign").alias("cluster_name"),
        F.count("*").alias("cluster_size"),
        F.sum("conversions").alias("cluster_conversions"),
    )
    return skew_join(clustered, clusters, ["component"]).drop(
        "component", "conversions"
    )
