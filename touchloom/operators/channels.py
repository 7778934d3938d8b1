"""Extract channel labels from ads and signups and normalise them into the channel dictionary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.functions import taxonomy
from touchloom.functions.ad_labels import ad_channel, ad_subchannel
from touchloom.functions.channel_keys import ad_key, signup_key
from touchloom.functions.dates import utc_date
from touchloom.operators.geography import with_ad_region
from touchloom.operators.joins import skew_join
from touchloom.operators.touches import DRIVER, RIDER, select_signups

LABEL_COLUMNS = ("mega_region", "key_set", "subchannel", "channel", "channel_group")
ACCOUNT_KEY = ("entity_id", "origin")
AUDIENCE_FLAGS = {"is_rider": RIDER, "is_driver": DRIVER}

# Job-board postings are not in any ad feed. Their key takes a region and a period; each period maps to a subchannel.
JOB_BOARD_KEY_TEMPLATE = (
    "%s-missing_publisher-craigslist-craigslist-adposter-JobBoards-%s-missing_sub_group"
)
JOB_BOARD_PERIODS = {
    "before_20170425": "craigslist_adposter",
    "on_after_20170425": "craigslist",
}


def build_raw_ad_labels(ads: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per ad and region, with ``LABEL_COLUMNS`` before normalisation."""
    return with_ad_region(ads, cities).withColumns(
        {
            "key_set": ad_key(),
            "subchannel": ad_subchannel(),
            "channel": ad_channel(),
            "channel_group": F.lit(taxonomy.PAID),
        }
    )


def build_raw_signup_labels(
    attribution: DataFrame, located_accounts: DataFrame
) -> DataFrame:
    """Return one row per known-account signup and region, with ``LABEL_COLUMNS`` before normalisation."""
    return with_signup_labels(
        skew_join(select_signups(attribution), located_accounts, ACCOUNT_KEY)
    )


def with_signup_labels(located_signups: DataFrame) -> DataFrame:
    """Add the remaining raw ``LABEL_COLUMNS`` to signups that already have ``mega_region``."""
    return located_signups.withColumn("subchannel", F.lower("sub_channel")).withColumn(
        "key_set", signup_key()
    )


def ad_channel_keys(ads: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the distinct raw ad labels per lower-cased ``product_name``."""
    product = F.lower("product_name").alias("product_name")
    return build_raw_ad_labels(ads, cities).select(*LABEL_COLUMNS, product).distinct()


def build_signup_channel_keys(
    attribution: DataFrame, located_accounts: DataFrame
) -> DataFrame:
    """Return the distinct raw signup labels per ``origin``."""
    return (
        build_raw_signup_labels(attribution, located_accounts)
        .select(*LABEL_COLUMNS, "origin")
        .distinct()
    )


def audience_flags(audience_column: str) -> list[Column]:
    """Derive ``is_rider`` and ``is_driver`` from ``audience_column``; both are false for any other value."""
    return [
        F.col(audience_column).eqNullSafe(value).alias(flag)
        for flag, value in AUDIENCE_FLAGS.items()
    ]


def union_with_audience_flags(ad_keys: DataFrame, signup_keys: DataFrame) -> DataFrame:
    """Union ad and signup labels, deriving audience flags from the ad's product or the signup's origin."""
    ad_labels = ad_keys.select(*LABEL_COLUMNS, *audience_flags("product_name"))
    return ad_labels.unionByName(
        signup_keys.select(*LABEL_COLUMNS, *audience_flags("origin"))
    )


def normalise_labels(df: DataFrame) -> DataFrame:
    """Map the three raw labels to their canonical taxonomy values, leaving the key unchanged."""
    return df.withColumns(taxonomy.canonical_labels())


def merge_audiences(flagged_labels: DataFrame) -> DataFrame:
    """Return one row per normalised label combination, flagged for every audience that uses it."""
    merged_flags = (F.bool_or(flag).alias(flag) for flag in AUDIENCE_FLAGS)
    return normalise_labels(flagged_labels).groupBy(*LABEL_COLUMNS).agg(*merged_flags)


def build_job_board_rows(warehouse_cities: DataFrame) -> DataFrame:
    """Build two static dictionary rows per region for job-board postings, which recruit drivers."""
    periods = F.create_map(
        *(F.lit(part) for entry in JOB_BOARD_PERIODS.items() for part in entry)
    )
    regions = warehouse_cities.select("mega_region").dropna().distinct()
    return regions.select(
        "mega_region", F.explode(periods).alias("period", "subchannel")
    ).select(
        "mega_region",
        F.format_string(JOB_BOARD_KEY_TEMPLATE, "mega_region", "period").alias(
            "key_set"
        ),
        "subchannel",
        F.lit(taxonomy.JOB_BOARDS).alias("channel"),
        F.lit(taxonomy.PAID_OTHER).alias("channel_group"),
        F.lit(False).alias("is_rider"),
        F.lit(True).alias("is_driver"),
    )


def channel_dictionary(
    flagged_labels: DataFrame, warehouse_cities: DataFrame, run_timestamp: Column
) -> DataFrame:
    """Build the published channel table from the normalised label combinations and the job-board rows."""
    entries = merge_audiences(flagged_labels).unionByName(
        build_job_board_rows(warehouse_cities)
    )
    return entries.select(*LABEL_COLUMNS, run_timestamp, *AUDIENCE_FLAGS)


def label_ads(ads: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per ad and region, with normalised labels.

    The rules are applied to each row rather than looked up in the dictionary, whose keys are not unique.
    """
    return normalise_labels(build_raw_ad_labels(ads, cities)).select(
        "ad_id", "campaign_name", *LABEL_COLUMNS
    )


def label_signups(attribution: DataFrame, located_accounts: DataFrame) -> DataFrame:
    """Return one row per known-account signup and region, with the signup date and normalised labels."""
    return (
        normalise_labels(build_raw_signup_labels(attribution, located_accounts))
        .withColumns({"audience": F.col("origin"), "signup_date": utc_date("event_ts")})
        .select("audience", "entity_id", "event_uuid", "signup_date", *LABEL_COLUMNS)
    )
