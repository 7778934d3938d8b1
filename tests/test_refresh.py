"""Tests for the campaign and channel refresh jobs and the incremental merge, including reruns and failure recovery."""

from datetime import UTC, datetime

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    as_multiset,
    make_input_df,
    order,
    rows,
    count_rows_read,
    make_signup,
    list_table_names,
    write_tables,
)
from touchloom.plans import campaign_upsert
from touchloom.plans.campaign_refresh import (
    get_published_table_names,
    refresh_campaigns,
)
from touchloom.plans.campaign_upsert import SignupCampaignTables
from touchloom.plans.campaigns_sql import SIGNUP_CAMPAIGNS_SQL
from touchloom.plans.channel_refresh import refresh_channels
from touchloom.plans.channels_sql import CHANNEL_DICTIONARY_SQL, DRIVER_CHANNEL_KEYS_SQL
from touchloom.sources.inputs import Inputs
from touchloom.sources.schemas import METADATA_COLUMNS
from touchloom.sources.tables import PublishError, read_table


def make_input_batch(spark, attribution=(), ads=()):
    tables = {
        "attribution": attribution,
        "ads": ads,
        "managed_campaigns": [{"id": 1, "objective": "Upsell"}],
    }
    return drop_metadata_columns(
        Inputs(
            spark,
            {
                name: make_input_df(spark, name, records)
                for name, records in tables.items()
            },
        )
    )


def drop_metadata_columns(inputs):
    without_metadata = {
        table: inputs.read(table).drop(*METADATA_COLUMNS[table])
        for table in ("ads", "attribution")
    }
    return inputs.replace(**without_metadata)


def test_interrupted_campaign_refresh_keeps_tables_readable_and_can_be_rerun(
    spark, database
):
    databases = (database, f"{database}_published")
    load_time = datetime(2024, 7, 1, 12, 30)

    def refresh(name, **kwargs):
        attribution = [
            make_signup("r", name),
            make_signup("d", name, "driver"),
            order("o", name),
        ]
        return refresh_campaigns(
            make_input_batch(spark, attribution), *databases, load_time, **kwargs
        )

    def read_published_campaign_names():
        tables = get_published_table_names(*databases).values()
        return [
            sorted(rows(read_table(spark, table), "campaign_name").elements())
            for table in tables
        ]

    def interrupt_on_driver_table(table, staged_df):
        if table.endswith("driver_campaigns") and staged_df.count() == 1:
            raise InterruptedError

    old, new = [("old",)], [("new",)]
    refresh("old")
    with pytest.raises(InterruptedError):
        refresh("new", audit=interrupt_on_driver_table)
    assert read_published_campaign_names() == [new, old, old, old * 2]
    assert "driver_campaigns__staging" in list_table_names(spark, database)

    published = refresh("new")
    assert read_published_campaign_names() == [new, new, new, new * 2]
    assert all(
        set(rows(table, "_etl_load_timestamp")) == {(load_time,)}
        for table in published.values()
    )
    assert list_table_names(spark, databases[1]) == {
        "order_campaigns",
        "campaign_dictionary",
    }
    assert list_table_names(spark, database) == {
        "objective_vocabulary",
        "ad_campaign_rollup",
        "resolve_campaign_attributes",
        "rider_campaigns",
        "driver_campaigns",
    }


def test_refresh_by_name_resolves_each_campaign_independently(spark, database):
    inputs = make_input_batch(
        spark, [make_signup("p", "a_1_1"), make_signup("p", "b_2_2")]
    )
    riders = refresh_campaigns(inputs, database, database, by_name=True)[
        "rider_campaigns"
    ]
    assert rows(riders, "campaign_name", "parsed_publisher") == as_multiset(
        ("a_1_1", "a"), ("b_2_2", "b")
    )


def test_channel_refresh_writes_intermediate_and_published_tables_to_separate_databases(
    spark, database, awkward_folder
):
    inputs = drop_metadata_columns(Inputs.in_folder(spark, awkward_folder))
    refresh_channels(inputs, database, f"{database}_published")
    assert list_table_names(spark, database) == {
        "ad_channel_keys",
        "rider_channel_keys",
        "driver_channel_keys",
    }
    assert_matches_sql(
        spark.table(f"{database}.driver_channel_keys"),
        awkward_folder,
        DRIVER_CHANNEL_KEYS_SQL,
    )
    assert_matches_sql(
        spark.table(f"{database}_published.channel_dictionary"),
        awkward_folder,
        CHANNEL_DICTIONARY_SQL,
    )


def test_late_arriving_names_and_ads_update_existing_signups(spark, database):
    tables = SignupCampaignTables(spark, database)
    campaign_by_user = {
        "same": "s",
        "twice": "a_1_1",
        "gets ad": "x",
        "managed": "cm1-",
        "stated": "g_1_1____upsell",
        None: "x",
    }
    tables.merge(
        0,
        make_input_batch(
            spark,
            [make_signup(*pair) for pair in campaign_by_user.items()],
            [{"campaign_name": "s"}],
        ),
    )
    late_batch = make_input_batch(
        spark,
        [
            make_signup("twice", "plain"),
            make_signup("same", "s"),
            make_signup(None, "y"),
        ],
        [{"campaign_name": "x"}, {"campaign_name": "s"}, {"objective_name": "UPSELL"}],
    )
    columns = (
        "row_uuid",
        "campaign_name",
        "parsed_publisher",
        "parsed_objective",
        "dma_campaign",
        "since_batch",
    )
    for _ in range(2):
        tables.merge(1, late_batch)
        assert rows(tables.read(), *columns) == as_multiset(
            ("same", "s", None, "OTHERS", "s", 0),
            ("twice", "a_1_1", "a", "OTHERS", None, 0),
            ("twice", "plain", "a", "OTHERS", None, 1),
            ("gets ad", "x", None, "OTHERS", "x", 1),
            ("managed", "cm1-", None, "Upsell", None, 1),
            ("stated", "g_1_1____upsell", "g", "upsell", None, 1),
            (None, "x", None, "OTHERS", "x", 1),
            (None, "y", None, "OTHERS", None, 1),
        )


def test_incremental_merge_matches_full_rebuild_after_retry(
    spark, database, tmp_path, monkeypatch
):
    folder = write_tables(tmp_path, **generate_edge_case_tables(seed=11))
    inputs = Inputs.in_folder(spark, folder)
    cutoff = datetime(2024, 6, 18, tzinfo=UTC)
    tables = SignupCampaignTables(spark, database)
    tables.merge(0, inputs.loaded_between(None, cutoff))
    initial_rows = rows(tables.read())

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(campaign_upsert, "conversion_campaigns", lambda *_: 1 / 0)
        tables.merge(1, inputs.loaded_between(cutoff, None))
    assert rows(tables.read()) == initial_rows

    tables.merge(1, inputs.loaded_between(cutoff, None))
    assert_matches_sql(tables.read().drop("since_batch"), folder, SIGNUP_CAMPAIGNS_SQL)
    assert {
        (row[-1], (*row[:-1], 0) in initial_rows) for row in rows(tables.read())
    } == {(0, True), (1, False)}


def test_failed_driver_write_changes_neither_table_and_blocks_later_batches(
    spark, database, monkeypatch
):
    def make_batch(batch_id, ads=()):
        return batch_id, make_input_batch(
            spark,
            [
                make_signup(f"r{batch_id}", f"c{batch_id}"),
                make_signup(f"d{batch_id}", "c0", "driver"),
            ],
            ads,
        )

    def fail_on_driver_origin(resolved, rollup, origin):
        if origin == "driver":
            raise OSError("disk full")
        return original_conversion_campaigns(resolved, rollup, origin)

    tables = SignupCampaignTables(spark, database)
    original_conversion_campaigns = campaign_upsert.conversion_campaigns
    tables.merge(*make_batch(0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(campaign_upsert, "conversion_campaigns", fail_on_driver_origin)
        tables.merge(*make_batch(1))
    assert rows(tables.read(), "row_uuid", "since_batch") == as_multiset(
        ("r0", 0), ("d0", 0)
    )
    assert rows(
        read_table(spark, f"{database}.rider_campaigns"), "user_uuid"
    ) == as_multiset(("r0",))

    restarted = SignupCampaignTables(spark, database)
    with pytest.raises(PublishError, match="Batch 1 did not finish"):
        restarted.merge(*make_batch(2))
    restarted.merge(*make_batch(1))
    restarted.merge(*make_batch(2, ads=[{"campaign_name": "c1"}]))
    expected = as_multiset(
        ("r0", 0), ("d0", 0), ("r1", 2), ("d1", 1), ("r2", 2), ("d2", 2)
    )
    assert rows(restarted.read(), "row_uuid", "since_batch") == expected


def test_campaign_refresh_scans_attribution_once(spark, database, tmp_path):
    # Filter pushdown cannot skip these rows because entity types are lowercased before comparison.
    couriers = [make_signup(str(user_id), "c", "courier") for user_id in range(10_000)]
    inputs = Inputs.in_folder(
        spark, write_tables(tmp_path, attribution=[*couriers, make_signup("r", "c")])
    )
    assert (
        10_000
        < count_rows_read(spark, lambda: refresh_campaigns(inputs, database, database))
        < 11_000
    )
