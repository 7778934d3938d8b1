"""Attribute each rider and driver to a single signup, campaign and channel to avoid double counting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.functions.campaign_names import ATTRIBUTES, strip_tracking_markers
from touchloom.operators.channels import normalise_labels, build_raw_signup_labels
from touchloom.operators.decoding import decode_name_attributes
from touchloom.operators.joins import skew_join, union_by_name
from touchloom.operators.touches import (
    SIGNUP_ORIGINS,
    drop_empty_campaign_names,
    tracked_name,
)
from touchloom.sources.scratch import materialize

_PERSON_KEY = ("audience", "entity_id")
_LABEL_COLUMNS = ("mega_region", "subchannel", "channel", "channel_group")
_DETAIL_COLUMNS = ("event_uuid", "campaign_name", *_LABEL_COLUMNS, *ATTRIBUTES)


def get_first_signups(
    attribution: DataFrame,
    located_accounts: DataFrame,
    managed_campaigns: DataFrame,
    vocabulary: DataFrame,
) -> DataFrame:
    """Return the first signup of each known rider and driver who has one, with the number of ``candidates``.

    A candidate combines a signup with one of the person's regions and one parse result for its campaign name.
    Candidates are ranked by earliest signup time, then latest load time, then the detail columns in ascending
    order. All fields come from the top-ranked candidate, so values from different rows are never mixed.
    """
    campaign_name = F.nullif(
        strip_tracking_markers(tracked_name(SIGNUP_ORIGINS)), F.lit("")
    ).alias("cleaned_campaign")
    labelled_signups = normalise_labels(
        build_raw_signup_labels(attribution, located_accounts)
    ).withColumnsRenamed({"origin": "audience", "event_ts": "signup_ts"})
    grouped_signups = labelled_signups.groupBy(
        *_PERSON_KEY, "signup_ts", "event_uuid", campaign_name, *_LABEL_COLUMNS
    )
    signups = materialize(grouped_signups.agg(F.max("loaded_ts").alias("loaded_ts")))
    attributes = decode_name_attributes(
        drop_empty_campaign_names(signups), managed_campaigns, vocabulary
    )
    # Null campaign names bypass the join: they cannot match and would all be shuffled to one task, causing skew.
    unnamed_signups = signups.filter("cleaned_campaign IS NULL")
    candidates = union_by_name(
        [
            skew_join(
                drop_empty_campaign_names(signups),
                attributes,
                ["cleaned_campaign"],
                "left",
            ),
            unnamed_signups,
        ]
    )

    sort_key = F.struct(
        *_nulls_last_sort_keys("signup_ts"),
        -F.unix_micros("loaded_ts"),
        *_nulls_last_sort_keys(*_DETAIL_COLUMNS),
    )
    return (
        candidates.withColumnRenamed("cleaned_campaign", "campaign_name")
        .groupBy(*_PERSON_KEY)
        .agg(F.min(sort_key).alias("winner"), F.count("*").alias("candidates"))
        .select(
            *_PERSON_KEY,
            *(f"winner.{column}" for column in ("signup_ts", *_DETAIL_COLUMNS)),
            "candidates",
        )
    )


def _nulls_last_sort_keys(*columns: str) -> list[Column]:
    return [key for column in columns for key in (F.isnull(column), F.col(column))]
