"""Approximate aggregations using mergeable, bounded-size sketches. Each takes one pass and shuffles only sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchloom.functions.dates import MICROS_PER_SECOND, micros_between, utc_month
from touchloom.functions.taxonomy import canonical_channel_group
from touchloom.operators.touches import filter_in_house_model, drop_empty_campaign_names

# HyperLogLog precision (log2 of the bucket count). The standard errors are 1.6% and 0.8%, respectively.
CAMPAIGN_SKETCH_SIZE = 12
CHANNEL_SKETCH_SIZE = 14

# Delay quantiles and the percentile_approx accuracy (the inverse of the relative rank error).
DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
DELAY_ACCURACY = 2000


def estimate_campaign_reach(touches: DataFrame) -> DataFrame:
    """Return the touch count and approximate distinct user count for each campaign."""
    approx_reach = F.hll_sketch_estimate(_entity_hll_sketch(CAMPAIGN_SKETCH_SIZE))
    return (
        drop_empty_campaign_names(touches)
        .groupBy("cleaned_campaign")
        .agg(F.count("*").alias("touches"), approx_reach.alias("people"))
    )


def build_monthly_reach_sketches(attribution: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of attributed users per channel group and month. Each is at most 17 KB."""
    return (
        filter_in_house_model(attribution)
        .dropna(subset=["entity_id", "event_ts"])
        .groupBy(
            canonical_channel_group().alias("channel_group"),
            utc_month("event_ts").alias("event_month"),
        )
        .agg(_entity_hll_sketch(CHANNEL_SKETCH_SIZE).alias("sketch"))
    )


def estimate_cumulative_reach(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct users per channel group from the monthly sketches."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("channel_group").orderBy("event_month")
    )
    return sketches.select(
        "channel_group",
        "event_month",
        F.hll_sketch_estimate("sketch").alias("people"),
        F.hll_sketch_estimate(cumulative_sketch).alias("people_to_date"),
    )


def estimate_reach_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Merge monthly sketches to estimate distinct users per channel group over an inclusive month range."""
    return (
        sketches.filter(
            F.col("event_month").between(first_month.replace(day=1), last_month)
        )
        .groupBy("channel_group")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"))
    )


def find_frequent_campaigns(
    touches: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all campaigns with at least ``min_share`` of an origin's touches, and none below ``min_share - tolerance``.

    A frequent-items sketch tracking ``m`` names has a count error of at most ``3.5 / m`` of the rows. The sketch
    is sized for half the tolerance, and the threshold is the midpoint of the tolerance interval.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("tolerance must lie between 0 and share")
    top_k = int(1 / (min_share - tolerance)) + 1
    max_items_tracked = max(int(7 / tolerance) + 1, top_k)
    top_campaigns = F.call_function(
        "approx_top_k",
        F.col("cleaned_campaign"),
        F.lit(top_k),
        F.lit(max_items_tracked),
    )
    return (
        drop_empty_campaign_names(touches)
        .groupBy("origin")
        .agg(top_campaigns.alias("leaders"), F.count("*").alias("origin_touches"))
        .select(
            "origin",
            F.inline("leaders").alias("cleaned_campaign", "touches"),
            "origin_touches",
        )
        .filter(
            F.col("touches") >= F.col("origin_touches") * (min_share - tolerance / 2)
        )
    )


def estimate_arrival_delays(touches: DataFrame) -> DataFrame:
    """Estimate event-to-load delay quantiles, in whole seconds, per origin and channel group."""
    delay_seconds = F.floor(micros_between("event_ts", "loaded_ts") / MICROS_PER_SECOND)
    quantiles = F.percentile_approx(
        delay_seconds, list(DELAY_QUANTILES.values()), DELAY_ACCURACY
    )
    return (
        touches.dropna(subset="event_ts")
        .groupBy("origin", canonical_channel_group().alias("channel_group"))
        .agg(
            F.count("*").alias("touches"),
            *(
                quantiles[index].alias(column)
                for index, column in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def _entity_hll_sketch(lg_config_k: int) -> Column:
    # HLL sketches skip empty strings, which are valid IDs here. The prefix ensures they count; nulls stay null.
    return F.hll_sketch_agg(
        F.concat(F.lit("#"), "entity_id").cast("binary"), lg_config_k
    )
