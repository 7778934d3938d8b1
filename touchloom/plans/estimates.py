"""Approximate reports that shuffle only sketches, never raw rows."""

from pyspark.sql import DataFrame, SparkSession

from touchloom.operators import sketches
from touchloom.plans.campaigns import read_touches
from touchloom.sources.inputs import Inputs, Source
from touchloom.sources.tables import overwrite_table, resolve_target_database

REACH_SUMMARIES_TABLE = "monthly_reach_summaries"


def approx_campaign_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct converted users per campaign, across signups and orders."""
    return sketches.estimate_campaign_reach(read_touches(Inputs.of(spark, source)))


def approx_channel_reach(
    spark: SparkSession, source: Source, database: str | None = None
) -> DataFrame:
    """Write one sketch per channel group and month, then use them to estimate monthly and cumulative reach."""
    inputs = Inputs.of(spark, source)
    monthly_sketches = sketches.build_monthly_reach_sketches(inputs.read("attribution"))
    table = f"{resolve_target_database(inputs, 'estimates', database)}.{REACH_SUMMARIES_TABLE}"
    return sketches.estimate_cumulative_reach(overwrite_table(monthly_sketches, table))


def approx_heavy_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters: campaigns with at least 0.5% of rider, driver or order touches."""
    return sketches.find_frequent_campaigns(read_touches(Inputs.of(spark, source)))


def approx_arrival_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the ingestion latency of touches, which indicates when a day's data is complete."""
    return sketches.estimate_arrival_delays(read_touches(Inputs.of(spark, source)))
