"""Every job with an exact result matches its DuckDB reference query on sample and edge-case data."""

import pytest

from tests.support import assert_matches_sql, override_spark_conf
from touchloom.plans import (
    audits,
    audits_sql,
    campaigns,
    campaigns_sql,
    channels,
    channels_sql,
    reports,
    reports_sql,
)
from touchloom.streaming import catch_up, catch_up_sql

REFERENCE_QUERIES = {
    campaigns.objective_vocabulary: campaigns_sql.OBJECTIVE_VOCABULARY_SQL,
    campaigns.ad_campaign_rollup: campaigns_sql.AD_CAMPAIGN_ROLLUP_SQL,
    campaigns.campaign_touches: campaigns_sql.CAMPAIGN_TOUCHES_SQL,
    campaigns.clean_campaign_names: campaigns_sql.CLEAN_CAMPAIGN_NAMES_SQL,
    campaigns.decode_managed_campaigns: campaigns_sql.DECODE_MANAGED_CAMPAIGNS_SQL,
    campaigns.decode_underscore_campaigns: campaigns_sql.DECODE_UNDERSCORE_CAMPAIGNS_SQL,
    campaigns.decode_caret_campaigns: campaigns_sql.DECODE_CARET_CAMPAIGNS_SQL,
    campaigns.resolve_campaign_attributes: campaigns_sql.RESOLVE_CAMPAIGN_ATTRIBUTES_SQL,
    campaigns.resolve_campaigns_by_name: campaigns_sql.RESOLVE_CAMPAIGNS_BY_NAME_SQL,
    campaigns.rider_campaigns: campaigns_sql.RIDER_CAMPAIGNS_SQL,
    campaigns.driver_campaigns: campaigns_sql.DRIVER_CAMPAIGNS_SQL,
    campaigns.order_campaigns: campaigns_sql.ORDER_CAMPAIGNS_SQL,
    campaigns.campaign_dictionary: campaigns_sql.CAMPAIGN_DICTIONARY_SQL,
    campaigns.campaign_refresh: campaigns_sql.CAMPAIGN_REFRESH_SQL,
    channels.country_regions: channels_sql.COUNTRY_REGIONS_SQL,
    channels.ad_regions: channels_sql.AD_REGIONS_SQL,
    channels.ad_key_sets: channels_sql.AD_KEY_SETS_SQL,
    channels.ad_subchannels: channels_sql.AD_SUBCHANNELS_SQL,
    channels.ad_channels: channels_sql.AD_CHANNELS_SQL,
    channels.ad_channel_keys: channels_sql.AD_CHANNEL_KEYS_SQL,
    channels.rider_channel_keys: channels_sql.RIDER_CHANNEL_KEYS_SQL,
    channels.driver_channel_keys: channels_sql.DRIVER_CHANNEL_KEYS_SQL,
    channels.flag_channel_sources: channels_sql.FLAG_CHANNEL_SOURCES_SQL,
    channels.canonical_subchannels: channels_sql.CANONICAL_SUBCHANNELS_SQL,
    channels.canonical_channels: channels_sql.CANONICAL_CHANNELS_SQL,
    channels.canonical_channel_groups: channels_sql.CANONICAL_CHANNEL_GROUPS_SQL,
    channels.merge_audience_flags: channels_sql.MERGE_AUDIENCE_FLAGS_SQL,
    channels.job_board_rows: channels_sql.JOB_BOARD_ROWS_SQL,
    channels.channel_dictionary: channels_sql.CHANNEL_DICTIONARY_SQL,
    channels.label_ads: channels_sql.LABEL_ADS_SQL,
    channels.label_signups: channels_sql.LABEL_SIGNUPS_SQL,
    reports.campaign_conversions: reports_sql.CAMPAIGN_CONVERSIONS_SQL,
    reports.conversions_by_attribute: reports_sql.CONVERSIONS_BY_ATTRIBUTE_SQL,
    reports.top_campaigns_by_region: reports_sql.TOP_CAMPAIGNS_BY_REGION_SQL,
    reports.campaign_geo_accuracy: reports_sql.CAMPAIGN_GEO_ACCURACY_SQL,
    reports.signups_by_channel: reports_sql.SIGNUPS_BY_CHANNEL_SQL,
    reports.attribution_type_comparison: reports_sql.ATTRIBUTION_TYPE_COMPARISON_SQL,
    reports.orders_by_signup_channel: reports_sql.ORDERS_BY_SIGNUP_CHANNEL_SQL,
    audits.validate_inputs: audits_sql.VALIDATE_INPUTS_SQL,
    audits.validate_objectives: audits_sql.VALIDATE_OBJECTIVES_SQL,
    audits.naming_convention_coverage: audits_sql.NAMING_CONVENTION_COVERAGE_SQL,
    audits.undecoded_name_shapes: audits_sql.UNDECODED_NAME_SHAPES_SQL,
    audits.managed_id_audit: audits_sql.MANAGED_ID_AUDIT_SQL,
    audits.entity_fanout_audit: audits_sql.ENTITY_FANOUT_AUDIT_SQL,
    audits.campaign_match_gaps: audits_sql.CAMPAIGN_MATCH_GAPS_SQL,
    audits.campaign_metadata_mismatches: audits_sql.CAMPAIGN_METADATA_MISMATCHES_SQL,
    audits.ad_campaign_conflicts: audits_sql.AD_CAMPAIGN_CONFLICTS_SQL,
    audits.unmapped_channel_labels: audits_sql.UNMAPPED_CHANNEL_LABELS_SQL,
    audits.signup_user_reconciliation: audits_sql.SIGNUP_USER_RECONCILIATION_SQL,
    audits.unplaced_ad_targets: audits_sql.UNPLACED_AD_TARGETS_SQL,
    audits.ambiguous_channel_keys: audits_sql.AMBIGUOUS_CHANNEL_KEYS_SQL,
    catch_up.stream_decoded_touches: catch_up_sql.DECODED_TOUCHES_SQL,
    catch_up.stream_order_campaigns: campaigns_sql.ORDER_CAMPAIGNS_SQL,
    catch_up.stream_ad_campaign_rollup: campaigns_sql.AD_CAMPAIGN_ROLLUP_SQL,
    catch_up.stream_signup_channel_labels: catch_up_sql.SIGNUP_CHANNEL_LABELS_SQL,
    catch_up.stream_daily_conversions: catch_up_sql.DAILY_CONVERSIONS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_sql(spark, folder, job):
    assert_matches_sql(job(spark, folder), folder, REFERENCE_QUERIES[job])


@pytest.mark.parametrize(
    "job",
    [
        campaigns.campaign_refresh,
        channels.channel_dictionary,
        audits.validate_inputs,
        catch_up.stream_daily_conversions,
    ],
)
def test_empty_inputs(spark, empty_folder, job):
    assert_matches_sql(job(spark, empty_folder), empty_folder, REFERENCE_QUERIES[job])


@pytest.mark.parametrize(
    "job", [campaigns.campaign_refresh, channels.channel_dictionary]
)
def test_same_result_without_ansi_mode_or_broadcasts(spark, awkward_folder, job):
    with override_spark_conf(
        spark,
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert_matches_sql(
            job(spark, awkward_folder), awkward_folder, REFERENCE_QUERIES[job]
        )
