"""The shared channel taxonomy: subchannel, channel and channel group, from most to least granular.

The expressions read the raw ``mega_region``, ``subchannel``, ``channel`` and ``channel_group`` of an ad or a
signup. They must not read each other's output, so apply them in a single projection, as with ``canonical_labels``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchloom.functions.rules import Rule, first_matching_label, build_lookup_rule

# The raw channel group of every ad, and the channel of job boards.
PAID = "Paid"
JOB_BOARDS = "JobBoards"

# Subchannel aliases (case-insensitive and exact), and broadcast media whose outlets roll up to one subchannel.
SUBCHANNEL_ALIASES_CASE_INSENSITIVE = {"yahoo ad manager": "ynative"}
SUBCHANNEL_ALIASES = {"ironsource-global": "ironsource", "tsp": "twitter"}
BROADCAST_MEDIA = ("radio", "tv")

# Fallback labels for a null subchannel or channel, keyed by raw channel group.
FALLBACK_LABELS = {
    "Organic": "Organic",
    "Partner_account": "Organic",
    "Polymorph": "Polymorph",
    "Other_Promo": "Promo",
    "HQ_Marketing_Promo": "Promo",
    "Promo": "Promo",
    "DSR": "Promo",
    "Referral": "Referral",
}

# Subchannels that determine the channel: region-specific, global case-insensitive, and global case-sensitive.
REGIONAL_CHANNELS = {
    ("APACX", "Programmatic Display"): ("ynative", "jampp", "yahoo ad manager"),
    ("APACX", "Social"): ("smartly.io",),
}
SUBCHANNEL_CHANNELS_CASE_INSENSITIVE = {
    "jampp": "Programmatic Display",
    "liftoff": "Programmatic Display",
}
SUBCHANNEL_CHANNELS = {"tv": "TV", "radio": "Radio", "youtube": "Video"}

# Canonical spellings for channels that arrive with inconsistent casing.
CHANNEL_ALIASES = {"mass-media": "Mass-Media"}

# Reporting groups: paid brand search, then by raw channel group, then by raw channel, then the fallback.
PAID_BRAND = "Paid_Brand"
PAID_OTHER = "Paid_Other"
BRAND_CHANNELS = ("Search-Brand", "Search-Driver")
GROUPS_BY_RAW_GROUP = {
    "Referral": "Referral",
    "Other_Promo": "Promo",
    "HQ_Marketing_Promo": "Promo",
    "DSR": "Promo",
    "Promo": "Promo",
    "R2D": "Polymorph",
    "Organic": "Organic",
    "Offline": "Organic",
    "Partner_account": "Organic",
    "Dost": "Dost",
}
GROUPS_BY_CHANNEL = {
    "Dost": "Dost",
    "R2D": "Polymorph",
    "Organic": "Organic",
    "Referral": "Referral",
    "Offline": "Organic",
}
UNCLASSIFIED_GROUP = "Others"

REPORTING_GROUPS = tuple(
    sorted(
        {
            PAID_BRAND,
            PAID_OTHER,
            UNCLASSIFIED_GROUP,
            *GROUPS_BY_RAW_GROUP.values(),
            *GROUPS_BY_CHANNEL.values(),
        }
    )
)


def subchannel_rules() -> list[Rule]:
    """Return the subchannel rules in priority order: aliases, broadcast media, null fallback."""
    subchannel = F.col("subchannel")
    return [
        build_lookup_rule(F.lower(subchannel), SUBCHANNEL_ALIASES_CASE_INSENSITIVE),
        *(
            Rule(subchannel == alias, label)
            for alias, label in SUBCHANNEL_ALIASES.items()
        ),
        *(Rule(subchannel.contains(medium), medium) for medium in BROADCAST_MEDIA),
        _build_fill_null_rule("subchannel"),
    ]


def channel_rules() -> list[Rule]:
    """Return the channel rules in priority order: regional then global subchannel mappings, aliases, null fallback."""
    subchannel_lower = F.lower("subchannel")
    return [
        *(
            Rule(
                (F.col("mega_region") == region) & subchannel_lower.isin(*subchannels),
                channel,
            )
            for (region, channel), subchannels in REGIONAL_CHANNELS.items()
        ),
        build_lookup_rule(subchannel_lower, SUBCHANNEL_CHANNELS_CASE_INSENSITIVE),
        build_lookup_rule(F.col("subchannel"), SUBCHANNEL_CHANNELS),
        build_lookup_rule(F.lower("channel"), CHANNEL_ALIASES),
        _build_fill_null_rule("channel"),
    ]


def channel_group_rules() -> list[Rule]:
    """Return the group rules in priority order: job boards (any raw group), paid channels, raw group, raw channel."""
    channel = F.col("channel")
    group = F.col("channel_group")
    return [
        Rule(channel == JOB_BOARDS, PAID_OTHER),
        Rule(
            group == PAID,
            F.when(channel.isin(*BRAND_CHANNELS), PAID_BRAND).otherwise(PAID_OTHER),
        ),
        build_lookup_rule(group, GROUPS_BY_RAW_GROUP),
        build_lookup_rule(channel, GROUPS_BY_CHANNEL),
    ]


def canonical_subchannel() -> Column:
    """Return the canonical lowercase subchannel, filling nulls from the channel group where possible."""
    return F.lower(first_matching_label(subchannel_rules(), F.col("subchannel")))


def canonical_channel() -> Column:
    """Derive the channel from the subchannel, falling back to the raw channel, then the channel group's default."""
    return first_matching_label(channel_rules(), F.col("channel"))


def canonical_channel_group() -> Column:
    """Return the canonical channel group: one of ``REPORTING_GROUPS``, never null."""
    return first_matching_label(channel_group_rules(), UNCLASSIFIED_GROUP)


def canonical_labels() -> dict[str, Column]:
    """Return all three normalised labels keyed by raw column name, for a single ``withColumns`` call."""
    return {
        "subchannel": canonical_subchannel(),
        "channel": canonical_channel(),
        "channel_group": canonical_channel_group(),
    }


def _build_fill_null_rule(label_col: str) -> Rule:
    return build_lookup_rule(
        F.col("channel_group"), FALLBACK_LABELS, only_if=F.isnull(label_col)
    )
