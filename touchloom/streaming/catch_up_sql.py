"""DuckDB reference queries that independently verify each stream's table after all input is processed.

The order table and the ad rollup match their batch versions in ``touchloom.plans.campaigns_sql``.
"""

from touchloom.plans.campaigns_sql import (
    DECODER_CTES,
    MERGED_FIELDS,
    PER_NAME_DECODER_JOINS,
    TOUCHES_SQL,
)
from touchloom.plans.channels_sql import (
    FINAL_LABELS,
    RAW_SIGNUP_LABELS_SQL,
    with_final_labels,
)

DECODED_TOUCHES_SQL = f"""
WITH {DECODER_CTES}
SELECT origin, row_uuid, cleaned_campaign, {MERGED_FIELDS}, event_date FROM touches {PER_NAME_DECODER_JOINS}
"""

SIGNUP_CHANNEL_LABELS_SQL = f"""
SELECT {FINAL_LABELS}, bool_or(origin = 'rider') AS is_rider, bool_or(origin = 'driver') AS is_driver,
       make_timestamp(epoch_us(min(loaded_ts))) AS first_loaded_ts,
       make_timestamp(epoch_us(max(loaded_ts))) AS last_loaded_ts
FROM ({with_final_labels(RAW_SIGNUP_LABELS_SQL)}) GROUP BY ALL
"""

DAILY_CONVERSIONS_SQL = f"""
SELECT event_date, origin, cleaned_campaign, count(DISTINCT row_uuid) AS conversions,
       conversions - count(DISTINCT row_uuid) FILTER (
           event_ts ISNULL OR epoch_us(loaded_ts) - epoch_us(event_ts) <= 24 * 3600000000
       ) AS late_conversions
FROM ({TOUCHES_SQL}) WHERE row_uuid NOTNULL AND cleaned_campaign <> ''
GROUP BY event_date, origin, cleaned_campaign
"""
