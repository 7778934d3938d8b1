"""Tests for running each job type through the CLI."""

from datetime import datetime

import pytest

from tests.support import as_multiset, rows, make_signup, write_tables
from touchloom import cli


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    folder = write_tables(
        tmp_path / "inputs",
        ads=[{"campaign_name": "c"}],
        attribution=[make_signup("p", "c")],
    )
    return lambda command: cli.main([*command.split(), "--input", folder])


def test_refresh(spark, run, database):
    run(
        f"refresh channels --working-db {database} --publishing-db {database}_out --load-time 2024-07-01T02:00+02:00"
    )
    dictionary_df = spark.table(f"{database}_out.channel_dictionary")
    assert rows(dictionary_df, "_etl_load_timestamp") == as_multiset(
        (datetime(2024, 7, 1),)
    )


def test_upsert(spark, run, database):
    run(
        f"upsert --database {database} --batch 4 --loaded-from 2024-01-01 --loaded-before 2024-01-02"
    )
    assert rows(
        spark.table(f"{database}.rider_campaigns"), "user_uuid", "since_batch"
    ) == as_multiset(("p", 4))


def test_stream(spark, run, database, tmp_path):
    run(
        f"stream ad-rollup --target {database}_new.rollup --checkpoint {tmp_path}/progress"
    )
    assert rows(spark.table(f"{database}_new.rollup"), "dma_campaign") == as_multiset(
        ("c",)
    )


def test_report_is_printed_or_written_to_table(spark, run, database, capsys):
    run("report campaign_touches")
    assert "|rider |p       |c" in capsys.readouterr().out
    run(f"report campaign_touches --target {database}.touches")
    assert rows(spark.table(f"{database}.touches")) == as_multiset(("rider", "p", "c"))


def test_invalid_input_schema_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="riders: column user_uuid is missing"):
        run(f"report validate_inputs --table riders={tmp_path}/inputs/drivers.parquet")


def test_max_shrink_rejects_percentage_value(run, capsys):
    with pytest.raises(SystemExit):
        run("refresh channels --working-db a --publishing-db b --max-shrink 10")
    assert "between 0 and 1" in capsys.readouterr().err


def test_orphaned_table_directory_is_reported_and_preserved(spark, run, database):
    orphaned_path = f"{spark.catalog.getDatabase(database).locationUri}/touches"
    spark.range(1).write.orc(orphaned_path)
    with pytest.raises(SystemExit, match="persistent catalog"):
        run(f"report campaign_touches --target {database}.touches")
    assert rows(spark.read.orc(orphaned_path)) == as_multiset((0,))


def test_list_describes_every_report(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.REPORT_JOBS) > 60
