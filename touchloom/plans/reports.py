"""Performance reports on campaigns and channels."""

from pyspark.sql import DataFrame, SparkSession

from touchloom.operators import campaign_reports, channel_reports
from touchloom.operators.acquisitions import get_first_signups
from touchloom.operators.ad_metadata import build_campaign_rollup
from touchloom.operators.touches import SIGNUP_ORIGINS
from touchloom.plans.campaigns import load_decoding_tables, read_touches
from touchloom.plans.channel_refresh import read_accounts, read_accounts_with_regions
from touchloom.plans.channels import label_signups
from touchloom.sources.inputs import Inputs, Source
from touchloom.sources.scratch import scratch_scope
from touchloom.sources.tables import publish, resolve_target_database

ACQUISITIONS_TABLE = "signup_acquisitions"


def signup_acquisitions(
    spark: SparkSession, source: Source, database: str | None = None
) -> DataFrame:
    """Publish one row per acquired rider and driver, with the attributed campaign and channel."""
    inputs = Inputs.of(spark, source)
    attribution = inputs.read("attribution", complete=True)
    accounts = read_accounts_with_regions(inputs)
    with scratch_scope(spark):
        first_signups = get_first_signups(
            attribution, accounts, *load_decoding_tables(inputs)
        )
        return publish(
            first_signups,
            f"{resolve_target_database(inputs, 'reports', database)}.{ACQUISITIONS_TABLE}",
        )


def campaign_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Build a scorecard per campaign with rider, driver and order counts, active date range and ad metadata."""
    inputs = Inputs.of(spark, source)
    return campaign_reports.build_campaign_scorecard(
        read_touches(inputs), build_campaign_rollup(inputs.read("ads"))
    )


def conversions_by_attribute(spark: SparkSession, source: Source) -> DataFrame:
    """Count signups and orders by decoded publisher, country and objective, with all subtotals."""
    inputs = Inputs.of(spark, source)
    return campaign_reports.compute_attribute_subtotals(
        read_touches(inputs), *load_decoding_tables(inputs)
    )


def top_campaigns_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten campaigns by signup count in each signup region, separately for riders and drivers."""
    inputs = Inputs.of(spark, source)
    return campaign_reports.rank_top_campaigns(
        read_touches(inputs, SIGNUP_ORIGINS), read_accounts_with_regions(inputs)
    )


def campaign_geo_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute geo-targeting accuracy: the share of each city campaign's signups that occurred in its target city."""
    inputs = Inputs.of(spark, source)
    touches = read_touches(inputs, SIGNUP_ORIGINS)
    return campaign_reports.compute_geo_accuracy(
        touches, inputs.read("managed_campaigns"), read_accounts(inputs)
    )


def signups_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Count weekly signups per region and normalised channel, with each channel's share."""
    return channel_reports.count_weekly_signups(label_signups(spark, source))


def attribution_type_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Report how conversion credit would shift between channel groups under each alternative attribution model."""
    return channel_reports.compare_attribution_models(
        Inputs.of(spark, source).read("attribution")
    )


def orders_by_signup_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orders riders place within 30 days of signup, by signup month and channel group."""
    return channel_reports.count_early_orders(
        Inputs.of(spark, source).read("attribution")
    )
