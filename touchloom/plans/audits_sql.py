"""DuckDB reference queries over the input tables, used to independently verify the data-quality reports."""

from touchloom.plans.campaigns_sql import (
    ACCEPTED_OBJECTIVE,
    AD_CAMPAIGN_ROLLUP_SQL,
    CONVERSIONS_SQL,
    DECODER_CTES,
    PER_NAME_DECODER_JOINS,
    RESOLVE_CAMPAIGN_ATTRIBUTES_SQL,
    RESOLVE_CAMPAIGNS_BY_NAME_SQL,
    TOUCHES_SQL,
)
from touchloom.plans.channels_sql import (
    ACCOUNTS_SQL,
    AD_REGIONS_SQL,
    CHANNEL_DICTIONARY_SQL,
    LABEL_ADS_SQL,
    LABEL_SIGNUPS_SQL,
    LABELS,
    as_integer,
)


def _key_metrics_sql(table: str, *key_columns: str) -> str:
    distinct_rows_sql = (
        f"(SELECT DISTINCT COLUMNS(lambda name: name <> 'loaded_ts') FROM {table})"
    )
    has_null_key = " OR ".join(f"{column} ISNULL" for column in key_columns)
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM {distinct_rows_sql}) AS repeated_rows,
           count(*) FILTER ({has_null_key}) AS null_key_rows,
           (SELECT count(*) FROM (SELECT 1 FROM {distinct_rows_sql} WHERE NOT ({has_null_key})
                                  GROUP BY {", ".join(key_columns)} HAVING count(*) > 1)) AS conflicting_keys
    FROM {table}
    """


VALIDATE_INPUTS_SQL = "UNION ALL".join(
    [
        _key_metrics_sql("ads", "ad_id"),
        _key_metrics_sql("attribution", "event_uuid", "attribution_type"),
        _key_metrics_sql("managed_campaigns", "id"),
        _key_metrics_sql("riders", "user_uuid"),
        _key_metrics_sql("drivers", "driver_uuid"),
        _key_metrics_sql("cities", "city_id"),
        _key_metrics_sql("warehouse_cities", "city_id"),
    ]
)

VALIDATE_OBJECTIVES_SQL = f"""
WITH {DECODER_CTES}
SELECT DISTINCT cleaned_campaign, m[7] AS managed_objective, u[7] AS underscore_objective,
       {ACCEPTED_OBJECTIVE} AS objective, counted.touches
FROM (SELECT cleaned_campaign, count(*) AS touches FROM touches GROUP BY ALL) AS counted {PER_NAME_DECODER_JOINS}
"""

_FLAGGED_TOUCHES = f"""
WITH {DECODER_CTES}
SELECT origin, cleaned_campaign,
       cleaned_campaign IN (SELECT cleaned_campaign FROM by_id) AS is_managed,
       cleaned_campaign IN (SELECT cleaned_campaign FROM by_underscores) AS is_underscore,
       cleaned_campaign IN (SELECT cleaned_campaign FROM by_carets) AS is_caret
FROM touches
"""

NAMING_CONVENTION_COVERAGE_SQL = f"""
SELECT *, touches / sum(touches) OVER (PARTITION BY origin) AS share
FROM (SELECT origin, is_managed, is_underscore, is_caret, count(*) AS touches,
             count(DISTINCT cleaned_campaign) AS names
      FROM ({_FLAGGED_TOUCHES}) GROUP BY ALL)
"""

UNDECODED_NAME_SHAPES_SQL = rf"""
SELECT cleaned_campaign.regexp_replace('[0-9]+', '9', 'g')
                       .regexp_replace('([A-Za-z]|[^\x00-\x7F])+', 'a', 'g') AS shape,
       sum(uses)::BIGINT AS touches, count(*) AS names,
       first(cleaned_campaign ORDER BY uses DESC, cleaned_campaign) AS example
FROM (SELECT cleaned_campaign, count(*) AS uses FROM ({_FLAGGED_TOUCHES})
      WHERE cleaned_campaign <> '' AND NOT (is_managed OR is_underscore OR is_caret) GROUP BY ALL)
GROUP BY ALL
"""

MANAGED_ID_AUDIT_SQL = f"""
SELECT managed_id, if(listings ISNULL, 'unknown', if(uses ISNULL, 'unused', 'ambiguous')) AS status,
       ifnull(uses, 0) AS touches, ifnull(listings, 0) AS versions
FROM (SELECT regexp_extract(cleaned_campaign, '^[cC][mM]0*([0-9]+)-', 1) AS managed_id, count(*) AS uses
      FROM ({TOUCHES_SQL}) GROUP BY ALL)
FULL JOIN (SELECT id::TEXT AS managed_id, count(*) AS listings
           FROM (SELECT DISTINCT * FROM managed_campaigns) GROUP BY ALL) USING (managed_id)
WHERE managed_id <> '' AND (uses ISNULL OR listings IS DISTINCT FROM 1)
"""

ENTITY_FANOUT_AUDIT_SQL = f"""
WITH pooled AS ({RESOLVE_CAMPAIGN_ATTRIBUTES_SQL}), own AS ({RESOLVE_CAMPAIGNS_BY_NAME_SQL})
SELECT origin, row_uuid, count(DISTINCT cleaned_campaign) AS names,
       count(*) FILTER (kind = 'pooled') AS resolved_rows,
       count(*) FILTER (kind = 'own') AS own_rows,
       count(*) FILTER (kind = 'mixed') AS mixed_rows
FROM (SELECT 'pooled' AS kind, * FROM pooled
      UNION ALL SELECT 'own', * FROM own
      UNION ALL SELECT 'mixed', * FROM (FROM pooled EXCEPT FROM own))
WHERE row_uuid NOTNULL
GROUP BY ALL HAVING names > 1
"""

CAMPAIGN_MATCH_GAPS_SQL = f"""
SELECT campaign_name,
       if(signups > 0, 'signups_without_ads',
          if(ad_count ISNULL, 'orders_without_ads',
             if(placed > 0, 'ads_with_orders_only', 'ads_without_touches'))) AS status,
       ifnull(signups, 0) AS signup_touches, ifnull(placed, 0) AS order_touches, ifnull(ad_count, 0) AS ad_rows
FROM (SELECT cleaned_campaign AS campaign_name, count(*) FILTER (origin <> 'eats_order') AS signups,
             count(*) FILTER (origin = 'eats_order') AS placed
      FROM ({TOUCHES_SQL}) GROUP BY ALL)
FULL JOIN (SELECT campaign_name, count(*) AS ad_count FROM ads GROUP BY ALL) USING (campaign_name)
WHERE campaign_name <> '' AND least(signup_touches, ad_rows) = 0
"""

CAMPAIGN_METADATA_MISMATCHES_SQL = f"""
SELECT DISTINCT *
FROM (SELECT cleaned_campaign AS campaign_name,
             unnest(['publisher', 'country', 'city', 'product', 'objective', 'billing_type']) AS attribute,
             unnest([publisher, country, city, product, objective, billing_type]) AS parsed_value,
             unnest([dma_publisher_name, dma_country_id, dma_city_id, dma_product, dma_objective, dma_billing])
                 AS ad_value
      FROM ({RESOLVE_CAMPAIGNS_BY_NAME_SQL}) JOIN ({AD_CAMPAIGN_ROLLUP_SQL}) ON dma_campaign = cleaned_campaign)
WHERE trim(parsed_value, ' ') <> '' AND trim(ad_value, ' ') <> ''
  AND lower(trim(parsed_value, ' ')) <> lower(trim(ad_value, ' '))
  AND (attribute, parsed_value) <> ('objective', 'OTHERS')
"""

_AD_FIELDS = "country_id city_id product_name billing_type os_targeted objective_name publisher_name".split()
_CONFLICT_EXPRS = ", ".join(
    f"if(count(DISTINCT {field}) > 1, '{field}', NULL)" for field in _AD_FIELDS
)

AD_CAMPAIGN_CONFLICTS_SQL = f"""
SELECT campaign_name, concat_ws(',', {_CONFLICT_EXPRS}) AS conflicting_fields, count(DISTINCT variant) AS variants,
       bool_and(variant IS DISTINCT FROM [dma_country_id, dma_city_id, dma_product, dma_billing, dma_os_targeted,
                                          dma_objective, dma_publisher_name]) AS rollup_is_mixed
FROM (SELECT *, [{", ".join(_AD_FIELDS)}] AS variant FROM ads)
JOIN ({AD_CAMPAIGN_ROLLUP_SQL}) ON dma_campaign = campaign_name
GROUP BY campaign_name HAVING conflicting_fields <> ''
"""

UNMAPPED_CHANNEL_LABELS_SQL = f"""
SELECT *, count(*) AS row_count
FROM (SELECT *, concat_ws(',', if(subchannel <> '', NULL, 'subchannel'), if(channel <> '', NULL, 'channel'),
                          if(channel_group = 'Others', 'channel_group', NULL)) AS gaps
      FROM (SELECT audience AS label_source, {LABELS} FROM ({LABEL_SIGNUPS_SQL})
            UNION ALL SELECT 'ad', {LABELS} FROM ({LABEL_ADS_SQL})))
WHERE gaps <> '' GROUP BY ALL
"""

SIGNUP_USER_RECONCILIATION_SQL = f"""
WITH people AS (
    SELECT origin AS audience,
           ['no_user', 'no_signup', 'city_region', 'country_region', 'no_region'][min(list_position(
               [mega_region ISNULL, event_type ISNULL, city_region NOTNULL, country_region NOTNULL, true], true
           ))] AS status
    FROM (FROM ({CONVERSIONS_SQL}) WHERE attribution_type = 'lca' AND origin <> 'eats_order')
    FULL JOIN ({ACCOUNTS_SQL}) USING (origin, entity_id)
    WHERE entity_id NOTNULL GROUP BY origin, entity_id
)
SELECT audience, status, count(*) AS id_count, count(*) / sum(count(*)) OVER (PARTITION BY audience) AS share
FROM people GROUP BY audience, status
"""

_ID_PROBLEM_EXPRS = ", ".join(
    f"""if(regexp_matches({geo_level}_id, '[^ ]'), if({as_integer(f"{geo_level}_id")} ISNULL, 'unreadable', 'unmapped'),
           'missing') AS {geo_level}_problem"""
    for geo_level in ("city", "country")
)

UNPLACED_AD_TARGETS_SQL = f"""
SELECT city_id, country_id, count(*) AS ad_rows, {_ID_PROBLEM_EXPRS}
FROM ads ANTI JOIN (SELECT DISTINCT [city_id, country_id] AS placed FROM ({AD_REGIONS_SQL}) WHERE mega_region NOTNULL)
  ON [city_id, country_id] IS NOT DISTINCT FROM placed
GROUP BY city_id, country_id
"""

_DIFFERING_COLUMN_EXPRS = ", ".join(
    f"if(count(DISTINCT [{column}]) > 1, '{column}', NULL)"
    for column in ("mega_region", "subchannel", "channel", "channel_group")
)

AMBIGUOUS_CHANNEL_KEYS_SQL = f"""
SELECT key_set, count(*) AS entries, concat_ws(',', {_DIFFERING_COLUMN_EXPRS}) AS differing_columns
FROM ({CHANNEL_DICTIONARY_SQL}) GROUP BY key_set HAVING entries > 1
"""
