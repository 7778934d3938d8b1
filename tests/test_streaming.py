"""Streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    BASE_TIMESTAMP,
    make_arrow_table,
    assert_matches_sql,
    as_multiset,
    make_input_df,
    order,
    rows,
    count_rows_read,
    write_tables,
)
from touchloom.plans import campaigns_sql
from touchloom.sources.inputs import Inputs
from touchloom.sources.tables import read_table
from touchloom.streaming import catch_up_sql, jobs
from touchloom.streaming.runner import StreamSettings

STREAMS = {
    jobs.log_decoded_touches: ("attribution", catch_up_sql.DECODED_TOUCHES_SQL),
    jobs.maintain_order_campaigns: ("attribution", campaigns_sql.ORDER_CAMPAIGNS_SQL),
    jobs.maintain_ad_rollup: ("ads", campaigns_sql.AD_CAMPAIGN_ROLLUP_SQL),
    jobs.maintain_signup_labels: (
        "attribution",
        catch_up_sql.SIGNUP_CHANNEL_LABELS_SQL,
    ),
    jobs.maintain_daily_conversions: (
        "attribution",
        catch_up_sql.DAILY_CONVERSIONS_SQL,
    ),
}


def delete_checkpoint_commit(checkpoint_dir, batch_id):
    """Simulate a crash after batch ``batch_id`` was written but before it was committed to the checkpoint."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink()


@pytest.mark.parametrize("start", STREAMS)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, database, tmp_path, start
):
    stream_input, expected_sql = STREAMS[start]
    records = generate_edge_case_tables(seed=3)
    full_input_dir = write_tables(tmp_path / "whole", **records)
    landing_dir = tmp_path / "arriving"
    checkpoint_dir = tmp_path / "checkpoint"
    table = f"{database}.result"
    landing_dir.mkdir()
    random.Random(0).shuffle(records[stream_input])

    def ingest_batch(index):
        pq.write_table(
            make_arrow_table(stream_input, records[stream_input][index::2]),
            landing_dir / f"{index}.parquet",
        )
        inputs = Inputs.in_folder(spark, full_input_dir).replace(
            **{stream_input: str(landing_dir)}
        )
        query = start(
            inputs, table, StreamSettings(str(checkpoint_dir), max_files_per_batch=1)
        )
        query.awaitTermination()
        return [progress.batchId for progress in query.recentProgress]

    assert ingest_batch(0) == [0]
    delete_checkpoint_commit(checkpoint_dir, 0)
    assert ingest_batch(1) == [0, 1]
    assert_matches_sql(read_table(spark, table), full_input_dir, expected_sql)


def test_stream_starts_on_empty_folder_and_picks_up_new_files(
    spark, database, tmp_path
):
    landing_dir = tmp_path / "arriving"
    table = f"{database}.rollup"
    landing_dir.mkdir()
    settings = StreamSettings(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    query = jobs.maintain_ad_rollup(
        Inputs(spark, {"ads": str(landing_dir)}), table, settings
    )
    try:
        for city_id, expected_min in (("5", "5"), ("3", "3"), ("4", "3")):
            make_input_df(
                spark, "ads", [{"campaign_name": "c", "city_id": city_id}]
            ).write.parquet(str(landing_dir), "append")
            query.processAllAvailable()
            assert rows(read_table(spark, table), "dma_city_id") == as_multiset(
                (expected_min,)
            )
    finally:
        query.stop()


def test_streams_from_catalog_table(spark, database, tmp_path):
    make_input_df(spark, "ads", [{"campaign_name": "c"}]).write.saveAsTable(
        f"{database}.ads", "orc"
    )
    inputs = Inputs(spark, {"ads": f"{database}.ads"})
    table = f"{database}.rollup"
    jobs.maintain_ad_rollup(
        inputs, table, StreamSettings(str(tmp_path))
    ).awaitTermination()
    assert rows(read_table(spark, table), "dma_campaign") == as_multiset(("c",))


def test_stream_reads_partition_columns(spark, database, tmp_path):
    ads = make_input_df(spark, "ads", [{"campaign_name": "c", "country_id": "north"}])
    ads.write.partitionBy("country_id").parquet(str(tmp_path / "ads.parquet"))
    settings = StreamSettings(str(tmp_path / "checkpoint"))
    table = f"{database}.rollup"
    jobs.maintain_ad_rollup(
        Inputs.in_folder(spark, tmp_path), table, settings
    ).awaitTermination()
    assert rows(read_table(spark, table), "dma_country_id") == as_multiset(("north",))


def test_lookups_are_stored_under_checkpoint_and_replaced_on_restart(
    spark, database, tmp_path
):
    inputs = Inputs.in_folder(
        spark, write_tables(tmp_path / "input", riders=[{"user_uuid": "r"}])
    )
    lookup_files = []
    for _ in range(2):
        settings = StreamSettings(str(tmp_path / "checkpoint"))
        jobs.maintain_signup_labels(
            inputs, f"{database}.labels", settings
        ).awaitTermination()
        lookup_files.append(set((tmp_path / "checkpoint" / "lookups").rglob("*.orc")))
    assert len(lookup_files[0]) == len(lookup_files[1]) > 0 and lookup_files[
        0
    ].isdisjoint(lookup_files[1])


def test_daily_conversions_read_only_days_affected_by_late_rows(
    spark, database, tmp_path
):
    landing_dir = tmp_path / "arriving"
    table = f"{database}.daily"
    landing_dir.mkdir()

    def ingest_batch(name, days, orders_per_day):
        timestamps = [BASE_TIMESTAMP + timedelta(days=day) for day in days]
        orders = [
            order(f"{name}{i}", "c", event_ts=ts)
            for ts in timestamps
            for i in range(orders_per_day)
        ]
        pq.write_table(
            make_arrow_table("attribution", orders), landing_dir / f"{name}.parquet"
        )
        inputs = Inputs(spark, {"attribution": str(landing_dir)})
        settings = StreamSettings(str(tmp_path / "checkpoint"))
        jobs.maintain_daily_conversions(inputs, table, settings).awaitTermination()

    ingest_batch("history", range(61), 100)
    assert count_rows_read(spark, lambda: ingest_batch("late", [0, 60], 1)) < 5 * 100
    assert rows(read_table(spark, table).groupBy("conversions").count()) == as_multiset(
        (100, 59), (101, 2)
    )
