"""Map an ad's network, feed and publisher to channel labels.

The expressions read the columns of ``ads``, where ``channel_name`` is the ad network and ``source`` its data
feed. To support a new network, add it to the mappings below or define a rule for it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchloom.functions.rules import Rule, first_matching_label, build_coalesce_rule

# Lowercase names of networks whose subchannel is the ad's publisher, an offline medium, or the ad's data feed.
PUBLISHER_NETWORKS = ("adwords", "bing")
OFFLINE_SUBCHANNELS = {
    "initiativeradio": "radio",
    "initiativetv": "tv",
    "initiativeooh": "ooh",
}
FEED_NETWORKS = (
    "yandex",
    "twitter",
    "jobcasedigital",
    "mailru",
    "latamoffline",
    "omddigital",
    "apple",
    "impactradius",
    "yahoojp",
    "the_trade_desk",
)

# Job boards bought through clickcast, identified by the prefix of the feed name.
CLICKCAST_BOARDS = ("ziprecruiter", "jobs2careers")

# Networks that sell Naver inventory, and Naver subchannels keyed by (feed, channel group).
NAVER_NETWORKS = ("naver", "forward3d")
NAVER_SUBCHANNELS = {
    ("forward3d-brand", "search"): "naver-brand",
    ("forward3d-nonbrand", "search"): "naver-nonbrand",
    ("forward3d-display", "display"): "naver-display",
}

# Search networks, whose channel includes the sub-group, and networks with a fixed channel.
SEARCH_NETWORKS = ("adwords", "bing", "admarketplace", "yandex", "apple")
CHANNEL_NETWORKS = {
    "Mass-Media": (
        "initiativeooh",
        "initiativeradio",
        "initiativetv",
        "omdcinema",
        "omdprint",
        "press",
        "latamoffline",
    ),
    "Programmatic Display": ("mediamath",),
}

# Facebook campaigns whose name contains this keyword are reported under it instead of their publisher.
FACEBOOK_PROGRAMME = "nara"


def is_facebook_ad() -> Column:
    """Return whether the ad ran on Facebook, whose keys have one more component than those of other networks."""
    return F.lower("channel_name") == "facebook"


def facebook_placement() -> Column:
    """Return a Facebook ad's programme if the campaign name contains it, otherwise its publisher."""
    in_programme = F.lower("campaign_name").contains(FACEBOOK_PROGRAMME)
    return F.when(in_programme, FACEBOOK_PROGRAMME).otherwise(F.col("publisher_name"))


def subchannel_rules() -> list[Rule]:
    """Return one rule per network or network family. They are mutually exclusive, so order only affects numbering."""
    network = F.lower("channel_name")
    feed = F.lower("source")
    group = F.lower("channel_group")
    publisher = F.col("publisher_name")
    fetchme_subchannel = F.when(F.lower(publisher) == "twitter", "twitter").otherwise(
        "fetch"
    )
    job_board_cases = (
        F.when((network == "clickcast") & feed.startswith(board), board)
        for board in CLICKCAST_BOARDS
    )
    naver_cases = (
        F.when(
            network.isin(*NAVER_NETWORKS)
            & (feed == naver_feed)
            & (group == naver_group),
            subchannel,
        )
        for (naver_feed, naver_group), subchannel in NAVER_SUBCHANNELS.items()
    )
    return [
        Rule(network.isin(*PUBLISHER_NETWORKS), publisher),
        Rule(is_facebook_ad(), facebook_placement()),
        Rule((network == "fetchme") & publisher.isNotNull(), fetchme_subchannel),
        *(
            Rule(network == name, medium)
            for name, medium in OFFLINE_SUBCHANNELS.items()
        ),
        Rule(network.isin("inmobi", "inmobi-additional"), "inmobi"),
        Rule(network == "mytarget", "mytarget-ok"),
        Rule(network == "yahoogemini", F.ifnull(publisher, F.lit("ynative"))),
        Rule(network == "doubleclickbidmanager", "doubleclick"),
        Rule(network.isin(*FEED_NETWORKS), F.col("source")),
        build_coalesce_rule(*job_board_cases),
        build_coalesce_rule(*naver_cases),
    ]


def channel_rules() -> list[Rule]:
    """Return the channel rules in priority order: search sub-groups, then network overrides of the channel group."""
    network = F.lower("channel_name")
    group = F.col("channel_group")
    sub_group = F.col("channel_sub_group")
    hyphen = F.lit("-")
    return [
        Rule(
            (group == "Search") & (sub_group != ""),
            F.concat(group, hyphen, F.initcap(sub_group)),
        ),
        Rule(
            network.isin(*SEARCH_NETWORKS),
            F.ifnull(F.concat(group, hyphen, sub_group), group),
        ),
        Rule((network == "fetchme") & (F.col("publisher_name") == "twitter"), "Social"),
        *(
            Rule(network.isin(*networks), channel)
            for channel, networks in CHANNEL_NETWORKS.items()
        ),
    ]


def ad_subchannel() -> Column:
    """Derive an ad's subchannel from its network's rule, falling back to the lowercase network name."""
    return first_matching_label(subchannel_rules(), F.lower("channel_name"))


def ad_channel() -> Column:
    """Derive an ad's channel from its channel group, refined for search and overridden for some networks."""
    return first_matching_label(channel_rules(), F.col("channel_group"))
