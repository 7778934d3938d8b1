"""DuckDB reference queries for the channel steps, run on the input tables to validate the Spark jobs independently.

Mapping rules are expressed as inline rule lists and lookup tables. The dictionary query omits the load timestamp.
"""

from touchloom.plans.campaigns_sql import CONVERSIONS_SQL

LABELS = "mega_region, key_set, subchannel, channel, channel_group"
FINAL_LABELS = """
mega_region, key_set, final_subchannel AS subchannel, final_channel AS channel, final_channel_group AS channel_group
"""

COUNTRY_REGIONS_SQL = """
SELECT DISTINCT ON (country_id) country_id, mega_region FROM cities ORDER BY mega_region DESC NULLS LAST
"""


def as_integer(column: str) -> str:
    """Return a SQL expression that casts the string ID in ``column`` to a 32-bit integer, or null if invalid."""
    return rf"""
    if(regexp_full_match({column}, ' *[+-]?[0-9]+(\.[0-9]*)? *'), try_cast(split_part({column}, '.', 1) AS INT), NULL)
    """


def _ads_with_regions_sql(ads_relation: str) -> str:
    return f"""
    SELECT ad.*, ifnull(town.mega_region, land.mega_region) AS mega_region
    FROM {ads_relation} AS ad
    LEFT JOIN cities AS town ON town.city_id = {as_integer("ad.city_id")}
    LEFT JOIN ({COUNTRY_REGIONS_SQL}) AS land ON land.country_id = {as_integer("ad.country_id")}
    """


# Each rule is (networks, condition, result); an empty list matches any network. The first matching rule applies.
_CLASSIFIED_ADS = """
SELECT *,
       lower(channel_name) AS network,
       lower(source) AS feed,
       if(contains(lower(campaign_name), 'nara'), 'nara', publisher_name) AS placement,
       [rule[3] FOR rule IN [
           (['adwords', 'bing'], true, publisher_name),
           (['facebook'], true, placement),
           (['fetchme'], publisher_name NOTNULL, if(lower(publisher_name) = 'twitter', 'twitter', 'fetch')),
           (['initiativeradio'], true, 'radio'),
           (['initiativetv'], true, 'tv'),
           (['initiativeooh'], true, 'ooh'),
           (['inmobi', 'inmobi-additional'], true, 'inmobi'),
           (['mytarget'], true, 'mytarget-ok'),
           (['yahoogemini'], true, ifnull(publisher_name, 'ynative')),
           (['doubleclickbidmanager'], true, 'doubleclick'),
           (['yandex', 'twitter', 'jobcasedigital', 'mailru', 'latamoffline', 'omddigital', 'apple', 'impactradius',
             'yahoojp', 'the_trade_desk'], true, source),
           (['clickcast'], starts_with(feed, 'ziprecruiter'), 'ziprecruiter'),
           (['clickcast'], starts_with(feed, 'jobs2careers'), 'jobs2careers'),
           (['naver', 'forward3d'], feed = 'forward3d-brand' AND channel_group ILIKE 'search', 'naver-brand'),
           (['naver', 'forward3d'], feed = 'forward3d-nonbrand' AND channel_group ILIKE 'search', 'naver-nonbrand'),
           (['naver', 'forward3d'], feed = 'forward3d-display' AND channel_group ILIKE 'display', 'naver-display'),
           ([], true, network)
       ] IF (rule[1] = [] OR list_contains(rule[1], network)) AND rule[2]][1] AS subchannel,
       [rule[3] FOR rule IN [
           ([], channel_group = 'Search' AND length(channel_sub_group) > 0,
            'Search-' || list_aggr([upper(word[1]) || lower(word[2:]) FOR word IN string_split(channel_sub_group, ' ')],
                                   'string_agg', ' ')),
           (['adwords', 'bing', 'admarketplace', 'yandex', 'apple'], channel_group NOTNULL,
            concat_ws('-', channel_group, channel_sub_group)),
           (['fetchme'], publisher_name = 'twitter', 'Social'),
           (['initiativeooh', 'initiativeradio', 'initiativetv', 'omdcinema', 'omdprint', 'press', 'latamoffline'],
            true, 'Mass-Media'),
           (['mediamath'], true, 'Programmatic Display'),
           ([], true, channel_group)
       ] IF (rule[1] = [] OR list_contains(rule[1], network)) AND rule[2]][1] AS channel
FROM ads
"""

_RAW_AD_LABELS = f"""
SELECT * REPLACE ('Paid' AS channel_group),
       printf('%s-%s-%s-%s-%s-%s%s',
              ifnull(mega_region, 'missing_mega_region'), ifnull(publisher_name, 'missing_publisher'),
              ifnull(source, 'missing_source'), ifnull(channel_name, 'missing_channel'),
              ifnull(ad.channel_group, 'missing_group'),
              if(network = 'facebook', ifnull(placement, 'missing_publisher') || '-', ''),
              ifnull(channel_sub_group, 'missing_sub_group')) AS key_set
FROM ({_ads_with_regions_sql(f"({_CLASSIFIED_ADS})")}) AS ad
"""

AD_REGIONS_SQL = f"SELECT ad_id, city_id, country_id, mega_region FROM ({_ads_with_regions_sql('ads')})"
AD_KEY_SETS_SQL = f"SELECT ad_id, mega_region, key_set FROM ({_RAW_AD_LABELS})"
AD_SUBCHANNELS_SQL = f"SELECT ad_id, channel_name, subchannel FROM ({_CLASSIFIED_ADS})"
AD_CHANNELS_SQL = f"SELECT ad_id, channel_name, channel_group, channel_sub_group, channel FROM ({_CLASSIFIED_ADS})"
AD_CHANNEL_KEYS_SQL = f"SELECT DISTINCT {LABELS}, lower(product_name) AS product_name FROM ({_RAW_AD_LABELS})"

ACCOUNTS_SQL = f"""
SELECT account.*, town.mega_region AS city_region, land.mega_region AS country_region,
       coalesce(city_region, country_region, 'missing_mega_region') AS mega_region
FROM (SELECT 'rider' AS origin, user_uuid AS entity_id, signup_city_id FROM riders
      UNION ALL SELECT 'driver', driver_uuid, signup_city_id FROM drivers) AS account
LEFT JOIN cities AS town ON town.city_id = signup_city_id
LEFT JOIN ({COUNTRY_REGIONS_SQL}) AS land USING (country_id)
"""

RAW_SIGNUP_LABELS_SQL = f"""
SELECT *, lower(sub_channel) AS subchannel,
       printf('%s-%s-%s-%s', mega_region, ifnull(subchannel, 'missing_subchannel'),
              ifnull(channel, 'missing_channel'), ifnull(channel_group, 'missing_group')) AS key_set
FROM ({CONVERSIONS_SQL}) JOIN ({ACCOUNTS_SQL}) USING (origin, entity_id)
WHERE attribution_type = 'lca'
"""

RIDER_CHANNEL_KEYS_SQL = (
    f"SELECT DISTINCT {LABELS} FROM ({RAW_SIGNUP_LABELS_SQL}) WHERE origin = 'rider'"
)
DRIVER_CHANNEL_KEYS_SQL = (
    f"SELECT DISTINCT {LABELS} FROM ({RAW_SIGNUP_LABELS_SQL}) WHERE origin = 'driver'"
)

FLAG_CHANNEL_SOURCES_SQL = f"""
SELECT {LABELS}, (product_name = 'rider') IS TRUE AS is_rider, (product_name = 'driver') IS TRUE AS is_driver
FROM ({AD_CHANNEL_KEYS_SQL} UNION ALL SELECT DISTINCT {LABELS}, origin FROM ({RAW_SIGNUP_LABELS_SQL}))
"""

# Each rule below is (condition, result). The first matching rule applies.
FINAL_CHANNEL_GROUP = """
[rule[2] FOR rule IN [
    (channel = 'JobBoards', 'Paid_Other'),
    (channel_group = 'Paid', if(list_contains(['Search-Brand', 'Search-Driver'], channel), 'Paid_Brand', 'Paid_Other')),
    (list_contains(['Referral', 'Dost'], channel_group), channel_group),
    (list_contains(['Other_Promo', 'HQ_Marketing_Promo', 'DSR', 'Promo'], channel_group), 'Promo'),
    (channel_group = 'R2D', 'Polymorph'),
    (list_contains(['Organic', 'Offline', 'Partner_account'], channel_group), 'Organic'),
    (list_contains(['Dost', 'Organic', 'Referral'], channel), channel),
    (channel = 'R2D', 'Polymorph'),
    (channel = 'Offline', 'Organic'),
    (true, 'Others')
] IF rule[1]][1]
"""


def with_final_labels(query: str) -> str:
    """Return SQL that adds ``final_subchannel``, ``final_channel`` and ``final_channel_group`` to ``query``."""
    return f"""
    SELECT raw.*,
           [lower(rule[2]) FOR rule IN [
               (lower(subchannel) = 'yahoo ad manager', 'ynative'),
               (subchannel = 'ironsource-global', 'ironsource'),
               (subchannel = 'tsp', 'twitter'),
               (contains(subchannel, 'radio'), 'radio'),
               (contains(subchannel, 'tv'), 'tv'),
               (true, ifnull(subchannel, fill))
           ] IF rule[1]][1] AS final_subchannel,
           [rule[2] FOR rule IN [
               (mega_region = 'APACX' AND list_contains(['ynative', 'yahoo ad manager'], lower(subchannel))
                OR list_contains(['jampp', 'liftoff'], lower(subchannel)), 'Programmatic Display'),
               ((mega_region, lower(subchannel)) = ('APACX', 'smartly.io'), 'Social'),
               (medium NOTNULL, medium),
               (lower(channel) = 'mass-media', 'Mass-Media'),
               (true, ifnull(channel, fill))
           ] IF rule[1]][1] AS final_channel,
           {FINAL_CHANNEL_GROUP} AS final_channel_group
    FROM ({query}) AS raw
    LEFT JOIN (VALUES ('tv', 'TV'), ('radio', 'Radio'), ('youtube', 'Video')) AS media(subchannel, medium)
        USING (subchannel)
    LEFT JOIN (VALUES ('Organic', 'Organic'), ('Partner_account', 'Organic'), ('Polymorph', 'Polymorph'),
                      ('Other_Promo', 'Promo'), ('HQ_Marketing_Promo', 'Promo'), ('Promo', 'Promo'),
                      ('DSR', 'Promo'), ('Referral', 'Referral')) AS fills(channel_group, fill)
        USING (channel_group)
    """


_NORMALISED = with_final_labels(FLAG_CHANNEL_SOURCES_SQL)

CANONICAL_SUBCHANNELS_SQL = (
    f"SELECT {LABELS}, is_rider, is_driver, final_subchannel FROM ({_NORMALISED})"
)
CANONICAL_CHANNELS_SQL = (
    f"SELECT {LABELS}, is_rider, is_driver, final_channel FROM ({_NORMALISED})"
)
CANONICAL_CHANNEL_GROUPS_SQL = (
    f"SELECT {LABELS}, is_rider, is_driver, final_channel_group FROM ({_NORMALISED})"
)

MERGE_AUDIENCE_FLAGS_SQL = f"""
SELECT {FINAL_LABELS}, bool_or(is_rider) AS is_rider, bool_or(is_driver) AS is_driver
FROM ({_NORMALISED}) GROUP BY ALL
"""

JOB_BOARD_ROWS_SQL = """
SELECT DISTINCT mega_region,
       mega_region || '-missing_publisher-craigslist-craigslist-adposter-JobBoards-'
           || unnest(['before_20170425', 'on_after_20170425']) || '-missing_sub_group' AS key_set,
       unnest(['craigslist_adposter', 'craigslist']) AS subchannel,
       unnest({channel: 'JobBoards', channel_group: 'Paid_Other', is_rider: false, is_driver: true})
FROM warehouse_cities WHERE mega_region NOTNULL
"""

CHANNEL_DICTIONARY_SQL = (
    f"FROM ({MERGE_AUDIENCE_FLAGS_SQL}) UNION ALL FROM ({JOB_BOARD_ROWS_SQL})"
)

LABEL_ADS_SQL = f"SELECT DISTINCT ad_id, campaign_name, {FINAL_LABELS} FROM ({with_final_labels(_RAW_AD_LABELS)})"

LABEL_SIGNUPS_SQL = f"""
SELECT DISTINCT origin AS audience, entity_id, event_uuid, make_timestamp(epoch_us(event_ts))::DATE AS signup_date,
       {FINAL_LABELS}
FROM ({with_final_labels(RAW_SIGNUP_LABELS_SQL)})
"""
