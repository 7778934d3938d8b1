"""Run each stream as a one-off backfill over all available input.

Every call starts with an empty checkpoint and a new sandbox table, and returns that table. To update a table
incrementally across runs, call the functions in ``touchloom.streaming.jobs`` with your own checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchloom.sources.inputs import Inputs, Source
from touchloom.sources.scratch import new_scratch_path, scratch_scope
from touchloom.sources.tables import read_table, get_or_create_sandbox_database
from touchloom.streaming import jobs
from touchloom.streaming.runner import StreamSettings


def stream_decoded_touches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the log of all touches, each decoded from its own campaign name at ingestion time."""
    return _run_stream_to_completion(
        spark, source, jobs.log_decoded_touches, "decoded_touches"
    )


def stream_order_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Build the order campaign table from the stream of attributed orders."""
    return _run_stream_to_completion(
        spark, source, jobs.maintain_order_campaigns, "order_campaigns"
    )


def stream_ad_campaign_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Build the per-campaign ad metadata rollup from the ads stream."""
    return _run_stream_to_completion(
        spark, source, jobs.maintain_ad_rollup, "ad_campaign_rollup"
    )


def stream_signup_channel_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the channel labels in the signup stream, with their first and last load timestamps."""
    return _run_stream_to_completion(
        spark, source, jobs.maintain_signup_labels, "signup_channel_labels"
    )


def stream_daily_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily signup and order counts per campaign, accounting for duplicate and late-arriving rows."""
    return _run_stream_to_completion(
        spark, source, jobs.maintain_daily_conversions, "daily_conversions"
    )


def _run_stream_to_completion(
    spark: SparkSession,
    source: Source,
    start_query: Callable[[Inputs, str, StreamSettings], StreamingQuery],
    name: str,
) -> DataFrame:
    checkpoint = new_scratch_path(spark)
    table = f"{get_or_create_sandbox_database(spark, 'stream', checkpoint)}.{name}"
    with scratch_scope(spark):
        start_query(
            Inputs.of(spark, source), table, StreamSettings(checkpoint)
        ).awaitTermination()
    return read_table(spark, table)
