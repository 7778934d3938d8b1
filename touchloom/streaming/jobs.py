"""The five streaming jobs. Each takes its inputs, target table and settings, and returns the running query.

Rows can arrive months late and none may be dropped, so no watermark could ever evict state. The queries are
therefore stateless, with all state held in the target tables. Every merge uses only min, max and set
operations, so the result is unaffected by duplicate rows, arrival order and replayed batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchloom.functions.campaign_names import ATTRIBUTES
from touchloom.functions.dates import MICROS_PER_HOUR, micros_between, utc_date
from touchloom.operators import channels
from touchloom.operators.ad_metadata import (
    build_campaign_rollup,
    combine_rollups,
    objective_vocabulary,
)
from touchloom.operators.campaign_tables import conversion_campaigns
from touchloom.operators.decoding import decode
from touchloom.operators.joins import skew_join
from touchloom.operators.touches import (
    ORDER,
    TOUCH_COLUMNS,
    drop_empty_campaign_names,
    select_touches,
    select_signups,
)
from touchloom.plans.campaign_upsert import (
    as_table_keys,
    as_touches,
    get_conversion_table,
    resolve_batch,
)
from touchloom.plans.channel_refresh import read_accounts_with_regions
from touchloom.sources.inputs import Inputs
from touchloom.sources.merged_table import MergedTable
from touchloom.sources.scratch import materialize
from touchloom.streaming.runner import StreamSettings

LATE_AFTER_HOURS = 24

_NULL_DATE_PARTITION = 0


def log_decoded_touches(
    inputs: Inputs, table: str, settings: StreamSettings
) -> StreamingQuery:
    """Decode each touch from its own campaign name and append it to ``table``. The file sink is exactly-once."""
    vocabulary = settings.lookup(objective_vocabulary(inputs.read("ads")), "objectives")
    touches = select_touches(settings.read(inputs, "attribution")).select(
        *TOUCH_COLUMNS, "event_ts"
    )
    decoded_df = decode(touches, inputs.read("managed_campaigns"), vocabulary)
    output_df = decoded_df.select(
        *TOUCH_COLUMNS, *ATTRIBUTES, utc_date("event_ts").alias("event_date")
    )
    return settings.writer(output_df).toTable(table, format="orc")


def maintain_order_campaigns(
    inputs: Inputs, table: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert into the order campaign table. When an order is attributed again, all of its rows are rebuilt."""
    ads = inputs.read("ads")
    managed_campaigns = inputs.read("managed_campaigns")
    vocabulary = settings.lookup(objective_vocabulary(ads), "objectives")
    rollup = settings.lookup(build_campaign_rollup(ads), "campaigns")
    orders_table = get_conversion_table(inputs.spark, table, ORDER)

    def rebuild_orders(df: DataFrame) -> DataFrame:
        return conversion_campaigns(
            *resolve_batch(
                as_touches(df, ORDER), managed_campaigns, vocabulary, rollup
            ),
            ORDER,
        )

    incoming_df = as_table_keys(
        select_touches(settings.read(inputs, "attribution"), [ORDER]), ORDER
    )
    return settings.merge_batches(
        incoming_df, lambda batch_df: orders_table.merge(batch_df, rebuild_orders)
    )


def maintain_ad_rollup(
    inputs: Inputs, table: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert one row of ad metadata per campaign. An edited ad is aggregated together with its earlier version."""
    rollup_table = MergedTable(inputs.spark, table, ["dma_campaign"])
    return settings.merge_batches(
        settings.read(inputs, "ads"),
        lambda batch_df: rollup_table.merge(
            build_campaign_rollup(batch_df), combine_rollups
        ),
    )


def maintain_signup_labels(
    inputs: Inputs, table: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert normalised signup label combinations, with their audience flags and first and last load timestamps."""
    accounts = settings.lookup(
        read_accounts_with_regions(inputs), "accounts", bucket_by=channels.ACCOUNT_KEY
    )
    labels_table = MergedTable(inputs.spark, table, channels.LABEL_COLUMNS)

    def aggregate_labels(labels_df: DataFrame) -> DataFrame:
        return labels_df.groupBy(*channels.LABEL_COLUMNS).agg(
            *(F.bool_or(flag).alias(flag) for flag in channels.AUDIENCE_FLAGS),
            F.min("first_loaded_ts").alias("first_loaded_ts"),
            F.max("last_loaded_ts").alias("last_loaded_ts"),
        )

    def merge_batch(batch_df: DataFrame) -> None:
        labels_df = channels.normalise_labels(
            aggregate_raw_signup_labels(batch_df, accounts)
        ).select("*", *channels.audience_flags("origin"))
        labels_table.merge(aggregate_labels(labels_df), aggregate_labels)

    return settings.merge_batches(settings.read(inputs, "attribution"), merge_batch)


def aggregate_raw_signup_labels(
    attribution: DataFrame, bucketed_accounts: DataFrame
) -> DataFrame:
    """Return the raw signup labels for each known account, with their first and last load timestamps.

    The accounts are bucketed, so only the signups are shuffled. A bucketed join cannot split a skewed key, so each
    account's signups are pre-aggregated to its few distinct labels.
    """
    grouped_signups = select_signups(attribution).groupBy(
        *channels.ACCOUNT_KEY, "sub_channel", "channel", "channel_group"
    )
    labels_df = grouped_signups.agg(
        F.min("loaded_ts").alias("first_loaded_ts"),
        F.max("loaded_ts").alias("last_loaded_ts"),
    )
    return channels.with_signup_labels(
        labels_df.join(bucketed_accounts, list(channels.ACCOUNT_KEY))
    )


def maintain_daily_conversions(
    inputs: Inputs, table: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert distinct conversion counts per day, origin and campaign, including how many had only late rows.

    Distinct counts are not additive, so ``<table>_ledger`` stores each counted conversion. The groups affected by
    a batch are recounted from it, which also corrects earlier days. Both tables are partitioned by day, and
    only the days present in the batch are read.
    """
    group_cols = ("event_date", "origin", "cleaned_campaign")
    day_partition = F.ifnull(F.unix_date("event_date"), F.lit(_NULL_DATE_PARTITION))
    ledger_table = MergedTable(
        inputs.spark, f"{table}_ledger", [*group_cols, "row_uuid"], part=day_partition
    )
    counts_table = MergedTable(inputs.spark, table, group_cols, part=day_partition)

    def deduplicate_conversions(conversions: DataFrame) -> DataFrame:
        return conversions.groupBy(*group_cols, "row_uuid").agg(
            F.bool_and("is_late").alias("is_late")
        )

    def recount_conversions(groups: DataFrame) -> DataFrame:
        conversions = skew_join(
            ledger_table.read_parts(groups),
            groups.select(*group_cols),
            group_cols,
            "left_semi",
            nulls_match=True,
        )
        return conversions.groupBy(*group_cols).agg(
            F.count("*").alias("conversions"),
            F.count_if("is_late").alias("late_conversions"),
        )

    def merge_batch(batch_df: DataFrame) -> None:
        conversions = materialize(deduplicate_conversions(batch_df))
        ledger_table.merge(conversions, deduplicate_conversions)
        counts_table.merge(
            conversions.select(*group_cols).distinct(), recount_conversions
        )

    is_late = (
        micros_between("event_ts", "loaded_ts") > LATE_AFTER_HOURS * MICROS_PER_HOUR
    )
    touches = drop_empty_campaign_names(
        select_touches(settings.read(inputs, "attribution"))
    ).dropna(subset="row_uuid")
    conversions = touches.select(
        *TOUCH_COLUMNS,
        utc_date("event_ts").alias("event_date"),
        is_late.eqNullSafe(True).alias("is_late"),
    )
    return settings.merge_batches(conversions, merge_batch)
