"""DuckDB reference queries, run on the input tables to validate the performance reports independently."""

from touchloom.plans.campaigns_sql import (
    AD_CAMPAIGN_ROLLUP_SQL,
    CONVERSIONS_SQL,
    RESOLVE_CAMPAIGNS_BY_NAME_SQL,
    TOUCHES_SQL,
)
from touchloom.plans.channels_sql import (
    ACCOUNTS_SQL,
    FINAL_CHANNEL_GROUP,
    LABEL_SIGNUPS_SQL,
)

CAMPAIGN_CONVERSIONS_SQL = f"""
SELECT ifnull(cleaned_campaign, dma_campaign) AS campaign_name,
       count(DISTINCT row_uuid) FILTER (touch.origin = 'rider') AS rider_count,
       count(DISTINCT row_uuid) FILTER (touch.origin = 'driver') AS driver_count,
       count(DISTINCT row_uuid) FILTER (touch.origin = 'eats_order') AS order_count,
       min(event_date) AS first_date, max(event_date) AS last_date,
       dma_publisher_name, dma_product, dma_objective
FROM (FROM ({TOUCHES_SQL}) WHERE cleaned_campaign <> '') AS touch
FULL JOIN ({AD_CAMPAIGN_ROLLUP_SQL}) ON dma_campaign = cleaned_campaign
GROUP BY ALL
"""

CONVERSIONS_BY_ATTRIBUTE_SQL = f"""
SELECT origin,
       ifnull(nullif(concat_ws(',', if(grouping(publisher) = 0, 'publisher', NULL),
                                    if(grouping(country) = 0, 'country', NULL),
                                    if(grouping(objective) = 0, 'objective', NULL)), ''), 'total') AS grouped_by,
       publisher, country, objective,
       count(DISTINCT row_uuid) AS conversions, count(DISTINCT cleaned_campaign) AS campaigns
FROM (SELECT * REPLACE (lower(publisher) AS publisher, upper(objective) AS objective)
      FROM ({RESOLVE_CAMPAIGNS_BY_NAME_SQL}) WHERE row_uuid NOTNULL AND cleaned_campaign <> '')
GROUP BY origin, CUBE (publisher, country, objective)
"""

TOP_CAMPAIGNS_BY_REGION_SQL = f"""
SELECT origin, mega_region,
       row_number() OVER (PARTITION BY origin, mega_region ORDER BY signups DESC, cleaned_campaign)::INT AS place,
       cleaned_campaign, signups
FROM (SELECT origin, mega_region, cleaned_campaign, count(DISTINCT entity_id) AS signups
      FROM ({TOUCHES_SQL}) JOIN ({ACCOUNTS_SQL}) USING (origin, entity_id)
      WHERE cleaned_campaign <> '' GROUP BY ALL)
QUALIFY place <= 10
"""

CAMPAIGN_GEO_ACCURACY_SQL = f"""
SELECT decoded.origin, cleaned_campaign,
       count(DISTINCT row_uuid) AS signups,
       count(DISTINCT row_uuid) FILTER (try_cast(city AS BIGINT) = signup_city_id) AS on_target,
       on_target / signups AS on_target_rate
FROM ({RESOLVE_CAMPAIGNS_BY_NAME_SQL}) AS decoded
JOIN ({ACCOUNTS_SQL}) AS account ON account.origin = decoded.origin AND entity_id = row_uuid
WHERE regexp_full_match(city, '[0-9]{{1,9}}') AND signup_city_id NOTNULL
GROUP BY decoded.origin, cleaned_campaign
"""

SIGNUPS_BY_CHANNEL_SQL = f"""
SELECT *, signups / sum(signups) OVER (PARTITION BY audience, week_start, mega_region) AS share
FROM (SELECT audience, date_trunc('week', signup_date)::DATE AS week_start, mega_region,
             channel_group, channel, subchannel, count(DISTINCT entity_id) AS signups
      FROM ({LABEL_SIGNUPS_SQL}) GROUP BY ALL)
"""

ATTRIBUTION_TYPE_COMPARISON_SQL = f"""
WITH grouped AS (SELECT *, {FINAL_CHANNEL_GROUP} AS final_group FROM ({CONVERSIONS_SQL}))
SELECT origin, other.attribution_type AS other_type, house.final_group AS lca_group,
       other.final_group AS other_group, count(DISTINCT event_uuid) AS event_count
FROM grouped AS house JOIN grouped AS other USING (origin, event_uuid)
WHERE house.attribution_type = 'lca' AND other.attribution_type <> 'lca'
GROUP BY ALL
"""

ORDERS_BY_SIGNUP_CHANNEL_SQL = f"""
WITH timed AS (
    SELECT origin, entity_id, event_uuid, epoch_us(event_ts) AS micros, {FINAL_CHANNEL_GROUP} AS final_group
    FROM ({CONVERSIONS_SQL}) WHERE attribution_type = 'lca' AND entity_id NOTNULL AND event_ts NOTNULL
),
signup AS (SELECT DISTINCT ON (entity_id) * FROM timed WHERE origin = 'rider' ORDER BY micros, final_group)
SELECT date_trunc('month', make_timestamp(signup.micros))::DATE AS signup_month, signup.final_group AS channel_group,
       count(DISTINCT signup.entity_id) AS rider_count,
       count(DISTINCT placed.entity_id) AS ordering_riders,
       count(DISTINCT (placed.entity_id, placed.event_uuid)) FILTER (placed.entity_id NOTNULL) AS order_count
FROM signup
LEFT JOIN (FROM timed WHERE origin = 'eats_order' AND event_uuid NOTNULL) AS placed
  ON placed.entity_id = signup.entity_id
 AND placed.micros >= signup.micros AND placed.micros < signup.micros + 720 * 3600000000
GROUP BY ALL
"""
