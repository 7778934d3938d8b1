"""Entry points for the channel job and its individual steps.

Steps that write a table accept a target ``database``, which defaults to a sandbox in the scratch directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchloom.functions import ad_labels, taxonomy
from touchloom.functions.channel_keys import ad_key
from touchloom.operators import channels, geography
from touchloom.operators.touches import DRIVER, RIDER, select_conversions
from touchloom.plans import channel_refresh as job
from touchloom.sources.inputs import Inputs, Source
from touchloom.sources.tables import overwrite_table, resolve_target_database


def country_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Return one fallback region per country, used when a city has no region."""
    return geography.build_country_regions(Inputs.of(spark, source).read("cities"))


def ad_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each ad's region from its free-text city and country IDs."""
    return _read_ads_with_regions(spark, source).select(
        "ad_id", "city_id", "country_id", "mega_region"
    )


def ad_key_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Build each ad's lookup key for the channel dictionary."""
    return _read_ads_with_regions(spark, source).select(
        "ad_id", "mega_region", ad_key().alias("key_set")
    )


def ad_subchannels(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each ad's raw subchannel from its network, publisher, feed and campaign name."""
    ads = Inputs.of(spark, source).read("ads")
    return ads.select(
        "ad_id", "channel_name", ad_labels.ad_subchannel().alias("subchannel")
    )


def ad_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each ad's raw channel from its network, group and sub-group."""
    ads = Inputs.of(spark, source).read("ads")
    channel = ad_labels.ad_channel().alias("channel")
    return ads.select(
        "ad_id", "channel_name", "channel_group", "channel_sub_group", channel
    )


def ad_channel_keys(
    spark: SparkSession, source: Source, database: str | None = None
) -> DataFrame:
    """Write the distinct paid channel labels per region and product."""
    inputs = Inputs.of(spark, source)
    keys = channels.ad_channel_keys(inputs.read("ads"), inputs.read("cities"))
    return overwrite_table(
        keys, _qualified_table_name(inputs, database, job.AD_KEYS_TABLE)
    )


def rider_channel_keys(
    spark: SparkSession, source: Source, database: str | None = None
) -> DataFrame:
    """Write the distinct raw signup labels for known riders, per signup region."""
    return _store_signup_keys(Inputs.of(spark, source), RIDER, database)


def driver_channel_keys(
    spark: SparkSession, source: Source, database: str | None = None
) -> DataFrame:
    """Write the distinct raw signup labels for known drivers, per signup region."""
    return _store_signup_keys(Inputs.of(spark, source), DRIVER, database)


def flag_channel_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Union the raw labels from ads, rider signups and driver signups, and add audience flags."""
    inputs = Inputs.of(spark, source)
    return channels.union_with_audience_flags(
        channels.ad_channel_keys(inputs.read("ads"), inputs.read("cities")),
        channels.build_signup_channel_keys(
            inputs.read("attribution"), job.read_accounts_with_regions(inputs)
        ),
    )


def canonical_subchannels(spark: SparkSession, source: Source) -> DataFrame:
    """Add the canonical subchannel to each raw label combination."""
    return flag_channel_sources(spark, source).withColumn(
        "final_subchannel", taxonomy.canonical_subchannel()
    )


def canonical_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Add the canonical channel to each raw label combination."""
    return flag_channel_sources(spark, source).withColumn(
        "final_channel", taxonomy.canonical_channel()
    )


def canonical_channel_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Add the canonical channel group to each raw label combination."""
    raw_labels = flag_channel_sources(spark, source)
    return raw_labels.withColumn(
        "final_channel_group", taxonomy.canonical_channel_group()
    )


def merge_audience_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the rider and driver flags for each normalised label combination."""
    return channels.merge_audiences(flag_channel_sources(spark, source))


def job_board_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Build the channel dictionary's two static job-board rows for each region."""
    return channels.build_job_board_rows(
        Inputs.of(spark, source).read("warehouse_cities")
    )


def channel_dictionary(
    spark: SparkSession,
    source: Source,
    load_ts: datetime | None = None,
    working_db: str | None = None,
    publishing_db: str | None = None,
) -> DataFrame:
    """Run the full channel job and publish the dictionary that maps raw keys to canonical labels."""
    inputs = Inputs.of(spark, source)
    working_db = resolve_target_database(inputs, "channel_job_working", working_db)
    publishing_db = resolve_target_database(
        inputs, "channel_job_publishing", publishing_db
    )
    return job.refresh_channels(inputs, working_db, publishing_db, load_ts)


def label_ads(spark: SparkSession, source: Source) -> DataFrame:
    """Map each ad to the shared taxonomy so that ads and signups can be reported together."""
    inputs = Inputs.of(spark, source)
    return channels.label_ads(inputs.read("ads"), inputs.read("cities")).distinct()


def label_signups(spark: SparkSession, source: Source) -> DataFrame:
    """Map each signup of a known rider or driver to the shared taxonomy."""
    inputs = Inputs.of(spark, source)
    return channels.label_signups(
        inputs.read("attribution"), job.read_accounts_with_regions(inputs)
    ).distinct()


def _read_ads_with_regions(spark: SparkSession, source: Source) -> DataFrame:
    inputs = Inputs.of(spark, source)
    return geography.with_ad_region(inputs.read("ads"), inputs.read("cities"))


def _store_signup_keys(inputs: Inputs, origin: str, database: str | None) -> DataFrame:
    attribution = select_conversions(inputs.read("attribution"), [origin])
    keys = channels.build_signup_channel_keys(
        attribution, job.read_accounts_with_regions(inputs, [origin])
    )
    return overwrite_table(
        keys.drop("origin"),
        _qualified_table_name(inputs, database, job.SIGNUP_KEYS_TABLES[origin]),
    )


def _qualified_table_name(inputs: Inputs, database: str | None, table: str) -> str:
    return (
        f"{resolve_target_database(inputs, 'channel_steps_working', database)}.{table}"
    )
