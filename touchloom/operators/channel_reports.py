"""Channel performance reports: signups, post-signup orders and attribution model comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchloom.functions.dates import MICROS_PER_HOUR, micros_between, utc_month
from touchloom.functions.taxonomy import REPORTING_GROUPS, canonical_channel_group
from touchloom.operators.joins import skew_join
from touchloom.operators.touches import (
    IN_HOUSE_ATTRIBUTION_MODEL,
    ORDER,
    RIDER,
    select_conversions,
    filter_in_house_model,
)
from touchloom.sources.scratch import materialize


def count_weekly_signups(labelled_signups: DataFrame) -> DataFrame:
    """Count distinct users per audience, week, region and channel, with the channel's share of that market."""
    market_key = ("audience", "week_start", "mega_region")
    return (
        labelled_signups.withColumn("week_start", F.trunc("signup_date", "week"))
        .groupBy(*market_key, "channel_group", "channel", "subchannel")
        .agg(F.count_distinct("entity_id").alias("signups"))
        .withColumn(
            "share",
            F.col("signups") / F.sum("signups").over(Window.partitionBy(*market_key)),
        )
    )


def compare_attribution_models(attribution: DataFrame) -> DataFrame:
    """Count events by the channel group credited by the in-house model and the one credited by each other model.

    The channel groups for each event and model are encoded as a bitmask. The join therefore sees one row per
    event and model regardless of duplicates, and the bitmasks are decoded only after counting.
    """
    events = select_conversions(attribution).dropna(subset="event_uuid")
    bit_index = (
        F.array_position(F.lit(list(REPORTING_GROUPS)), canonical_channel_group()).cast(
            "int"
        )
        - 1
    )
    group_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    )
    event_key = ("event_uuid", "origin")
    in_house_events = (
        filter_in_house_model(events)
        .groupBy(*event_key)
        .agg(group_bitmask.alias("house_groups"))
    )
    other_model_events = (
        events.filter(F.col("attribution_type") != IN_HOUSE_ATTRIBUTION_MODEL)
        .groupBy(*event_key, F.col("attribution_type").alias("other_type"))
        .agg(group_bitmask.alias("other_groups"))
    )
    return (
        skew_join(other_model_events, in_house_events, event_key)
        .groupBy("origin", "other_type", "house_groups", "other_groups")
        .count()
        .withColumn("lca_group", F.explode(_decode_group_bitmask("house_groups")))
        .withColumn("other_group", F.explode(_decode_group_bitmask("other_groups")))
        .groupBy("origin", "other_type", "lca_group", "other_group")
        .agg(F.sum("count").alias("event_count"))
    )


def count_early_orders(attribution: DataFrame, hours: int = 720) -> DataFrame:
    """Count new riders and their orders within ``hours`` of signup, per signup month and channel group."""
    events = filter_in_house_model(attribution).filter(
        "entity_id IS NOT NULL AND event_ts IS NOT NULL"
    )
    cohort_key = ("signup_month", "channel_group")
    riders = materialize(
        select_conversions(events, [RIDER])
        .groupBy("entity_id")
        .agg(
            F.min(
                F.struct("event_ts", canonical_channel_group().alias("channel_group"))
            ).alias("first")
        )
        .selectExpr("entity_id", "first.event_ts AS signup_ts", "first.channel_group")
        .withColumn("signup_month", utc_month("signup_ts"))
    )
    orders = (
        select_conversions(events, [ORDER])
        .select("entity_id", "event_uuid", "event_ts")
        .dropna()
    )
    order_counts = (
        skew_join(orders, riders, ["entity_id"])
        .filter(
            micros_between("signup_ts", "event_ts").between(
                0, hours * MICROS_PER_HOUR - 1
            )
        )
        .groupBy(*cohort_key, "entity_id")
        .agg(F.count_distinct("event_uuid").alias("orders"))
        .groupBy(*cohort_key)
        .agg(
            F.count("*").alias("ordering_riders"), F.sum("orders").alias("order_count")
        )
    )
    cohort_sizes = riders.groupBy(*cohort_key).agg(F.count("*").alias("rider_count"))
    return cohort_sizes.join(order_counts, list(cohort_key), "left").fillna(
        0, ["ordering_riders", "order_count"]
    )


def _decode_group_bitmask(column: str) -> Column:
    return F.filter(
        F.lit(list(REPORTING_GROUPS)),
        lambda _, bit_index: F.bit_get(column, bit_index) == 1,
    )
