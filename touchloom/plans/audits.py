"""Data-quality reports for diagnosing dropped, duplicated and unclassified rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom.functions import ad_labels, taxonomy
from touchloom.operators import campaign_audits, channel_audits
from touchloom.operators.ad_metadata import build_campaign_rollup
from touchloom.operators.channels import label_ads, label_signups
from touchloom.operators.decoding import decode_name_attributes
from touchloom.operators.input_quality import (
    count_daily_statuses,
    get_invalid_rows,
    compute_key_metrics,
)
from touchloom.operators.joins import union_by_name
from touchloom.plans import channels
from touchloom.plans.campaigns import load_decoding_tables, read_touches
from touchloom.plans.channel_refresh import read_accounts, read_accounts_with_regions
from touchloom.sources.inputs import Inputs, Source
from touchloom.sources.schemas import EXPECTED_UNIQUE_KEYS
from touchloom.sources.tables import publish, resolve_target_database

QUARANTINE_TABLE = "attribution_quarantine"


def check_input_quality(inputs: Inputs) -> DataFrame:
    """Count duplicates and null or conflicting keys in all seven inputs. Raise ``InputError`` on a schema mismatch.

    Redelivered rows count as duplicates regardless of ``loaded_ts``.
    """
    tables = {
        table: inputs.read(table, complete=True).drop("loaded_ts")
        for table in EXPECTED_UNIQUE_KEYS
    }
    return union_by_name(
        compute_key_metrics(df, EXPECTED_UNIQUE_KEYS[table]).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, df in tables.items()
    )


def validate_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Check the inputs for schema mismatches, duplicate rows and key violations before a refresh."""
    return check_input_quality(Inputs.of(spark, source))


def validate_objectives(spark: SparkSession, source: Source) -> DataFrame:
    """Report the objective decoded from each campaign name and whether it is valid."""
    inputs = Inputs.of(spark, source)
    return campaign_audits.audit_objectives(
        read_touches(inputs), *load_decoding_tables(inputs)
    )


def naming_convention_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the touches that match each naming convention, multiple conventions, or none."""
    inputs = Inputs.of(spark, source)
    return campaign_audits.compute_convention_coverage(
        read_touches(inputs), inputs.read("managed_campaigns")
    )


def undecoded_name_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize patterns in undecoded campaign names to reveal malformed names or unknown conventions."""
    inputs = Inputs.of(spark, source)
    return campaign_audits.summarize_undecoded_patterns(
        read_touches(inputs), inputs.read("managed_campaigns")
    )


def managed_id_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report managed-campaign IDs that are unknown, unused or ambiguous."""
    inputs = Inputs.of(spark, source)
    return campaign_audits.audit_managed_ids(
        read_touches(inputs), inputs.read("managed_campaigns")
    )


def entity_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report riders, drivers and orders whose multiple campaign names cause join fan-out and mixed attributes."""
    inputs = Inputs.of(spark, source)
    return campaign_audits.audit_conversion_fanout(
        read_touches(inputs), *load_decoding_tables(inputs)
    )


def campaign_match_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Report campaign names that appear on ads or signups but not both, or only on orders."""
    inputs = Inputs.of(spark, source)
    return campaign_audits.find_unmatched_campaigns(
        read_touches(inputs), inputs.read("ads")
    )


def campaign_metadata_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Report mismatches between a campaign's decoded attributes and its ad metadata."""
    inputs = Inputs.of(spark, source)
    decoded = decode_name_attributes(
        read_touches(inputs), *load_decoding_tables(inputs)
    )
    return campaign_audits.find_metadata_mismatches(
        decoded, build_campaign_rollup(inputs.read("ads"))
    )


def ad_campaign_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report campaigns with conflicting ad metadata and whether their rollup matches any single ad."""
    return campaign_audits.find_ad_conflicts(Inputs.of(spark, source).read("ads"))


def unmapped_channel_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Report labels that the taxonomy leaves blank or unclassified, as candidates for new rules."""
    inputs = Inputs.of(spark, source)
    signups = label_signups(
        inputs.read("attribution"), read_accounts_with_regions(inputs)
    )
    return channel_audits.find_unmapped_labels(
        signups, label_ads(inputs.read("ads"), inputs.read("cities"))
    )


def signup_user_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count users that the channel job drops for a missing account or signup, or cannot map to a region."""
    inputs = Inputs.of(spark, source)
    attribution = inputs.read("attribution")
    cities = inputs.read("cities")
    return channel_audits.reconcile_accounts(attribution, read_accounts(inputs), cities)


def unplaced_ad_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Report city and country IDs that do not resolve to a region, and why, so the ad feeds can be fixed."""
    inputs = Inputs.of(spark, source)
    return channel_audits.find_unresolved_geo_targets(
        inputs.read("ads"), inputs.read("cities")
    )


def ambiguous_channel_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate keys in the channel dictionary, which cause join fan-out."""
    channel_dictionary = union_by_name(
        [
            channels.merge_audience_flags(spark, source),
            channels.job_board_rows(spark, source),
        ]
    )
    return channel_audits.find_ambiguous_keys(channel_dictionary)


def attribution_quarantine(
    spark: SparkSession, source: Source, database: str | None = None
) -> DataFrame:
    """Publish invalid attribution rows and return daily counts of the rows the campaign job uses or drops."""
    inputs = Inputs.of(spark, source)
    attribution = inputs.read("attribution", complete=True)
    publish(
        get_invalid_rows(attribution),
        f"{resolve_target_database(inputs, 'audits', database)}.{QUARANTINE_TABLE}",
    )
    return count_daily_statuses(attribution)


def taxonomy_rule_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows each channel rule matches and the rows it classifies, to find unused or shadowed rules."""
    ad_rules = {
        "ad_subchannels": ad_labels.subchannel_rules(),
        "ad_channels": ad_labels.channel_rules(),
    }
    shared_rules = {
        "canonical_subchannels": taxonomy.subchannel_rules(),
        "canonical_channels": taxonomy.channel_rules(),
        "canonical_channel_groups": taxonomy.channel_group_rules(),
    }
    ad_coverage = channel_audits.compute_rule_coverage(
        Inputs.of(spark, source).read("ads"), ad_rules
    )
    return union_by_name(
        [
            ad_coverage,
            channel_audits.compute_rule_coverage(
                channels.flag_channel_sources(spark, source), shared_rules
            ),
        ]
    )
