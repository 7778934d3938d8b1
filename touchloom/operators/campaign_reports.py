"""Campaign performance reports: conversions per campaign, per attribute and per region."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchloom.functions.dates import utc_date
from touchloom.functions.text import extract_integer, concat_matching_names
from touchloom.operators import decoding
from touchloom.operators.claims import split_claims
from touchloom.operators.joins import skew_join, union_by_name
from touchloom.operators.touches import DRIVER, ORDER, RIDER, drop_empty_campaign_names

_COUNT_COLUMNS = {RIDER: "rider_count", DRIVER: "driver_count", ORDER: "order_count"}
_DIMENSIONS = ("publisher", "country", "objective")


def build_campaign_scorecard(touches: DataFrame, rollup: DataFrame) -> DataFrame:
    """Return distinct rider, driver and order counts, active dates and ad metadata per campaign with touches or ads."""
    per_conversion = (
        drop_empty_campaign_names(touches)
        .groupBy(F.col("cleaned_campaign").alias("campaign_name"), "origin", "row_uuid")
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    )
    origin_with_id = F.when(F.col("row_uuid").isNotNull(), F.col("origin"))
    per_campaign = per_conversion.groupBy("campaign_name").agg(
        *(
            F.count_if(origin_with_id == origin).alias(column)
            for origin, column in _COUNT_COLUMNS.items()
        ),
        utc_date(F.min("first_ts")).alias("first_date"),
        utc_date(F.max("last_ts")).alias("last_date"),
    )
    metadata = rollup.selectExpr(
        "dma_campaign AS campaign_name",
        "dma_publisher_name",
        "dma_product",
        "dma_objective",
    )
    return per_campaign.join(metadata, "campaign_name", "full").fillna(
        0, list(_COUNT_COLUMNS.values())
    )


def compute_attribute_subtotals(
    touches: DataFrame, managed_campaigns: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Count distinct conversions and campaigns per origin, for every subset of publisher, country and objective.

    A plain cube with two distinct counts would shuffle each conversion sixteen times. Most conversions have one
    campaign name and most names have one set of attributes, so their counts are additive. Only the rest could be
    double-counted in a cell, so only they keep their keys through the cube for deduplication.
    """
    claims = split_claims(drop_empty_campaign_names(touches).dropna(subset="row_uuid"))
    campaign_counts = (
        union_by_name([claims.sole.withColumn("is_sole", F.lit(True)), claims.shared()])
        .groupBy("origin", "cleaned_campaign")
        .agg(F.count("is_sole").alias("conversions"), F.lit(1).alias("campaigns"))
    )
    attributes = (
        decoding.decode_name_attributes(touches, managed_campaigns, vocabulary)
        .selectExpr(
            "cleaned_campaign",
            "lower(publisher) AS publisher",
            "country",
            "upper(objective) AS objective",
        )
        .withColumn(
            "versions", F.count("*").over(Window.partitionBy("cleaned_campaign"))
        )
    )
    partial_counts = union_by_name(
        [
            campaign_counts,
            claims.shared().selectExpr("*", "1 AS conversions", "0 AS campaigns"),
        ]
    )

    dedup_key = ("origin", "row_uuid", "ambiguous_name")
    measures = ("conversions", "campaigns")
    subsets = [
        subset
        for size in range(len(_DIMENSIONS) + 1)
        for subset in combinations(_DIMENSIONS, size)
    ]
    is_additive = F.isnull("row_uuid") & F.isnull("ambiguous_name")
    return (
        skew_join(partial_counts, attributes, ["cleaned_campaign"])
        .withColumn(
            "ambiguous_name",
            F.expr("if(versions > 1 AND row_uuid IS NULL, cleaned_campaign, NULL)"),
        )
        .groupingSets(
            [[*dedup_key, *subset] for subset in subsets], *dedup_key, *_DIMENSIONS
        )
        .agg(
            concat_matching_names(
                {name: F.grouping(name) == 0 for name in _DIMENSIONS}
            ).alias("grouped_by"),
            *(
                F.when(is_additive, F.sum(name)).otherwise(F.max(name)).alias(name)
                for name in measures
            ),
        )
        .groupBy("origin", "grouped_by", *_DIMENSIONS)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .replace("", "total", "grouped_by")
    )


def rank_top_campaigns(
    signup_touches: DataFrame, located_accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` campaigns per origin and region by known-account signups, breaking ties by name."""
    signups = (
        drop_empty_campaign_names(signup_touches)
        .select("entity_id", "origin", "cleaned_campaign")
        .distinct()
    )
    rank_window = Window.partitionBy("origin", "mega_region").orderBy(
        F.desc("signups"), "cleaned_campaign"
    )
    return (
        skew_join(signups, located_accounts, ["entity_id", "origin"])
        .groupBy("origin", "mega_region", "cleaned_campaign")
        .agg(F.count("*").alias("signups"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("origin", "mega_region", "place", "cleaned_campaign", "signups")
    )


def compute_geo_accuracy(
    signup_touches: DataFrame, managed_campaigns: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the count and share of each city-targeted campaign's signups that occurred in a target city.

    Accounts are joined twice, by user and by user and city, to avoid a Cartesian product for users with many
    campaign names and many cities.
    """
    signup_key = ("origin", "cleaned_campaign", "entity_id")
    signups = signup_touches.select(*signup_key)
    target_city = extract_integer(F.col("city"), r"^([0-9]{1,9})\z", "bigint").alias(
        "signup_city_id"
    )
    decoded = decoding.coalesce_parse_results(
        decoding.parse_distinct_names(signups, managed_campaigns)
    )
    targets = decoded.select("cleaned_campaign", target_city).distinct().dropna()
    user_cities = accounts.dropna(subset="signup_city_id")
    users = user_cities.select("entity_id", "origin")

    targeted_signups = skew_join(signups, targets, ["cleaned_campaign"])
    known_signups = skew_join(
        targeted_signups, users.distinct(), users.columns, "left_semi"
    )
    flagged = skew_join(
        known_signups,
        user_cities.distinct().withColumn("at_home", F.lit(True)),
        user_cities.columns,
        "left",
    )
    return (
        flagged.groupBy(*signup_key)
        .agg(F.bool_or("at_home").alias("at_home"))
        .groupBy("origin", "cleaned_campaign")
        .agg(F.count("*").alias("signups"), F.count("at_home").alias("on_target"))
        .withColumn("on_target_rate", F.expr("on_target / signups"))
    )
