"""Build ``key_set``, the channel dictionary's lookup key for the raw labels of an ad or a signup.

Components are joined with hyphens without escaping, so different labels can produce the same key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchloom.functions.ad_labels import facebook_placement, is_facebook_ad

# Placeholders for null key components. Empty strings are not replaced.
MISSING_REGION = "missing_mega_region"
MISSING_PUBLISHER = "missing_publisher"
MISSING_SOURCE = "missing_source"
MISSING_SUBCHANNEL = "missing_subchannel"
MISSING_CHANNEL = "missing_channel"
MISSING_GROUP = "missing_group"
MISSING_SUB_GROUP = "missing_sub_group"


def ad_key() -> Column:
    """Build the lookup key for an ``ads`` row enriched with ``mega_region``."""
    return F.concat_ws(
        "-",
        _fill_null("mega_region", MISSING_REGION),
        _fill_null("publisher_name", MISSING_PUBLISHER),
        _fill_null("source", MISSING_SOURCE),
        _fill_null("channel_name", MISSING_CHANNEL),
        _fill_null("channel_group", MISSING_GROUP),
        F.when(is_facebook_ad(), _fill_null(facebook_placement(), MISSING_PUBLISHER)),
        _fill_null("channel_sub_group", MISSING_SUB_GROUP),
    )


def signup_key() -> Column:
    """Build the lookup key for a signup from its region and its three raw labels."""
    return F.concat_ws(
        "-",
        _fill_null("mega_region", MISSING_REGION),
        _fill_null("subchannel", MISSING_SUBCHANNEL),
        _fill_null("channel", MISSING_CHANNEL),
        _fill_null("channel_group", MISSING_GROUP),
    )


def _fill_null(value: Column | str, placeholder: str) -> Column:
    return F.ifnull(value, F.lit(placeholder))
