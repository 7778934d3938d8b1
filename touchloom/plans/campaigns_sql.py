"""DuckDB reference queries for the campaign steps, run on the input tables to validate the Spark jobs independently.

The queries favour readability over performance. Queries for published tables omit the load timestamp.
"""

OBJECTIVE_VOCABULARY_SQL = """
SELECT upper(objective_name) AS spend_type FROM ads GROUP BY ALL HAVING count(objective_name) > 0
"""

AD_CAMPAIGN_ROLLUP_SQL = """
SELECT 'dma' AS origin, *
FROM (
    SELECT campaign_name,
           min(COLUMNS(['country_id', 'city_id'])),
           max(COLUMNS(['product_name', 'billing_type', 'os_targeted', 'objective_name', 'publisher_name']))
    FROM ads WHERE length(campaign_name) > 0 GROUP BY campaign_name
) AS chosen(dma_campaign, dma_country_id, dma_city_id, dma_product, dma_billing, dma_os_targeted, dma_objective,
            dma_publisher_name)
"""

CONVERSIONS_SQL = """
SELECT attribution.*, origin
FROM attribution
JOIN (VALUES ('rider', 'Signup', 'rider'), ('driver', 'Signup', 'driver'),
             ('eater', 'Order', 'eats_order'), ('eater', 'FirstOrder', 'eats_order')) AS kinds(who, what, origin)
  ON (lower(entity_type), event_type) = (who, what)
"""

TOUCHES_SQL = rf"""
SELECT *,
       if(origin = 'eats_order', event_uuid, entity_id) AS row_uuid,
       if(origin = 'driver', campaign_tag, campaign_name) AS raw_campaign,
       raw_campaign.regexp_replace('(?s)^.*?\|\|(.*?)(\|\|.*)?$', '\1')
                   .regexp_replace('(?s)^.*?campaign_(.*?)(campaign_.*)?$', '\1') AS cleaned_campaign,
       make_timestamp(epoch_us(event_ts))::DATE AS event_date
FROM ({CONVERSIONS_SQL})
WHERE attribution_type = 'lca' AND length(raw_campaign) > 0
"""

CAMPAIGN_TOUCHES_SQL = f"SELECT origin, row_uuid, raw_campaign FROM ({TOUCHES_SQL})"

CLEAN_CAMPAIGN_NAMES_SQL = (
    f"SELECT origin, row_uuid, raw_campaign, cleaned_campaign FROM ({TOUCHES_SQL})"
)

# CTEs shared by the decoding queries: the touches and the fields parsed from each name under each naming convention.
DECODER_CTES = f"""
touches AS MATERIALIZED ({TOUCHES_SQL}),
names AS (SELECT DISTINCT cleaned_campaign FROM touches),
valid AS ({OBJECTIVE_VOCABULARY_SQL}),
by_id AS (
    SELECT cleaned_campaign,
           [sub_channel, country_id::TEXT, city_id::TEXT, NULL, product, platform, objective, bid_type, language] AS m
    FROM names JOIN managed_campaigns
      ON id::TEXT = regexp_extract(cleaned_campaign, '^[cC][mM]0*([0-9]+)-', 1)
),
by_underscores AS (
    SELECT cleaned_campaign, string_split(cleaned_campaign, '_') AS u
    FROM names WHERE regexp_full_match(u[2], '[0-9]+') AND regexp_matches(u[3], '^-?[0-9]')
),
by_carets AS (
    SELECT cleaned_campaign, [NULL, string_split(s[6], '-')[2], string_split(s[7], '-')[2], NULL, s[3], s[4]] AS c
    FROM (SELECT *, string_split(cleaned_campaign, '>') AS s FROM names)
    WHERE regexp_matches(cleaned_campaign, '>[cC][iI][tT][yY]-')
)
"""

_FIELDS = "publisher country city geo product ad_type objective billing_type language targeting_group".split()

ACCEPTED_OBJECTIVE = """
coalesce(if(upper(m[7]) IN (FROM valid), m[7], NULL), if(upper(u[7]) IN (FROM valid), u[7], NULL), 'OTHERS')
"""

MERGED_FIELDS = ", ".join(
    f"{ACCEPTED_OBJECTIVE if field == 'objective' else f'coalesce(m[{pos}], u[{pos}], c[{pos}])'} AS {field}"
    for pos, field in enumerate(_FIELDS, 1)
)

PER_NAME_DECODER_JOINS = """
LEFT JOIN by_id USING (cleaned_campaign)
LEFT JOIN by_underscores USING (cleaned_campaign)
LEFT JOIN by_carets USING (cleaned_campaign)
"""


def _decoded_touches_sql(decoder_cte: str, array_col: str) -> str:
    fields = ", ".join(
        f"{array_col}[{pos}] AS {field}" for pos, field in enumerate(_FIELDS, 1)
    )
    return f"""
    WITH {DECODER_CTES}
    SELECT origin, row_uuid, cleaned_campaign, {fields} FROM touches JOIN {decoder_cte} USING (cleaned_campaign)
    """


DECODE_MANAGED_CAMPAIGNS_SQL = _decoded_touches_sql("by_id", "m")
DECODE_UNDERSCORE_CAMPAIGNS_SQL = _decoded_touches_sql("by_underscores", "u")
DECODE_CARET_CAMPAIGNS_SQL = _decoded_touches_sql("by_carets", "c")

RESOLVE_CAMPAIGNS_BY_NAME_SQL = f"""
WITH {DECODER_CTES}
SELECT DISTINCT origin, row_uuid, cleaned_campaign, {MERGED_FIELDS} FROM touches {PER_NAME_DECODER_JOINS}
"""

_POOLED_DECODER_JOINS = "\n".join(
    f"""LEFT JOIN (SELECT DISTINCT origin, row_uuid, {array_col} FROM touches JOIN {cte} USING (cleaned_campaign))
        USING (origin, row_uuid)"""
    for cte, array_col in {
        "by_id": "m",
        "by_underscores": "u",
        "by_carets": "c",
    }.items()
)

RESOLVE_CAMPAIGN_ATTRIBUTES_SQL = f"""
WITH {DECODER_CTES}
SELECT DISTINCT origin, row_uuid, cleaned_campaign, {MERGED_FIELDS}
FROM (SELECT DISTINCT origin, row_uuid, cleaned_campaign FROM touches) {_POOLED_DECODER_JOINS}
"""

_PUBLISHED_FIELDS = ", ".join(
    f"{field} AS parsed_{field}" + ("_id" if field in ("country", "city") else "")
    for field in ["cleaned_campaign", *_FIELDS]
)


def _published(origin: str, id_col: str) -> str:
    return f"""
    SELECT row_uuid AS {id_col}, cleaned_campaign AS campaign_name, {_PUBLISHED_FIELDS}, COLUMNS('^dma_')
    FROM (FROM ({RESOLVE_CAMPAIGN_ATTRIBUTES_SQL}) WHERE origin = '{origin}' AND cleaned_campaign <> '')
    LEFT JOIN ({AD_CAMPAIGN_ROLLUP_SQL}) ON dma_campaign = cleaned_campaign
    """


RIDER_CAMPAIGNS_SQL = _published("rider", "user_uuid")
DRIVER_CAMPAIGNS_SQL = _published("driver", "driver_uuid")
ORDER_CAMPAIGNS_SQL = _published("eats_order", "workflow_uuid")

SIGNUP_CAMPAIGNS_SQL = f"""
SELECT 'rider' AS origin, * RENAME (user_uuid AS row_uuid) FROM ({RIDER_CAMPAIGNS_SQL})
UNION ALL SELECT 'driver', * FROM ({DRIVER_CAMPAIGNS_SQL})
"""

CAMPAIGN_DICTIONARY_SQL = f"""
WITH won AS (SELECT DISTINCT * EXCLUDE (origin, row_uuid), origin FROM ({SIGNUP_CAMPAIGNS_SQL}))
FROM won
UNION ALL BY NAME
SELECT dma_campaign AS campaign_name, * FROM ({AD_CAMPAIGN_ROLLUP_SQL}) ANTI JOIN won USING (dma_campaign)
"""

CAMPAIGN_REFRESH_SQL = f"""
SELECT origin || '_campaigns' AS table_name, * EXCLUDE (origin) FROM ({SIGNUP_CAMPAIGNS_SQL})
UNION ALL BY NAME
SELECT 'order_campaigns' AS table_name, * RENAME (workflow_uuid AS row_uuid) FROM ({ORDER_CAMPAIGNS_SQL})
UNION ALL BY NAME
SELECT 'campaign_dictionary' AS table_name, * FROM ({CAMPAIGN_DICTIONARY_SQL})
"""
