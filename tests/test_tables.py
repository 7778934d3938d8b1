"""Tests for writing, publishing and merging tables, including recovery from partial failures."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyarrow import orc
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    as_multiset,
    make_input_df,
    rows,
    count_rows_read,
    list_table_names,
    write_tables,
)
from touchloom.plans import campaigns
from touchloom.sources import merged_table, tables
from touchloom.sources.inputs import Inputs
from touchloom.sources.merged_table import MergedTable
from touchloom.sources.tables import (
    PublishError,
    WriteOptions,
    publish,
    read_table,
    make_row_loss_audit,
    overwrite_table,
)


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def inject_failure(df, column):
    return df.withColumn(
        column,
        F.when(F.col(column) >= 0, F.raise_error("broken build")).otherwise(
            F.col(column)
        ),
    )


def make_scores_df(spark, *entries):
    return spark.createDataFrame(list(entries), "name string, score bigint")


def get_max_scores(entries):
    return entries.groupBy("name").agg(F.max("score").alias("score"))


@pytest.mark.parametrize("write", [overwrite_table, publish])
def test_rerun_overwrites_compressed_orc_table(spark, database, write):
    write(spark.range(5), f"{database}.t")
    written_df = write(spark.range(2).selectExpr("id AS renamed"), f"{database}.t")
    assert rows(written_df, "renamed") == as_multiset((0,), (1,))
    assert {orc.ORCFile(path).compression for path in list_input_files(written_df)} == {
        "ZSTD"
    }
    assert list_table_names(spark, database) == {"t"}


@pytest.mark.parametrize("write", [overwrite_table, publish])
def test_does_not_overwrite_table_not_owned_by_touchloom(spark, database, write):
    spark.range(1).write.saveAsTable(f"{database}.t")
    with pytest.raises(PublishError, match="not written by touchloom"):
        write(spark.range(9), f"{database}.t")
    assert rows(read_table(spark, f"{database}.t")) == as_multiset((0,))


def test_excessive_row_loss_blocks_publish(spark, database):
    table = f"{database}.t"
    audit = make_row_loss_audit(0.5)
    for row_count in (10, 5):
        publish(spark.range(row_count), table, audit=audit)
    with pytest.raises(PublishError, match="from 5 to 2 rows"):
        publish(spark.range(2), table, audit=audit)
    assert read_table(spark, table).count() == 5


def test_write_options(spark, database):
    options = WriteOptions("snappy", merge_small_files=True, gather_statistics=True)
    published_df = publish(spark.range(0, 80, 1, 8), f"{database}.t", options)
    assert [
        orc.ORCFile(path).compression for path in list_input_files(published_df)
    ] == ["SNAPPY"]
    details = dict(
        rows(
            spark.sql(f"DESCRIBE EXTENDED {database}.t"), "col_name", "data_type"
        ).keys()
    )
    assert details["Statistics"].endswith("80 rows")


def test_failed_build_preserves_live_table_and_next_run_cleans_up(spark, database):
    table = f"{database}.t"
    publish(spark.range(1), table)
    with pytest.raises(PySparkException, match="broken build"):
        publish(inject_failure(spark.range(9), "id"), table)
    assert rows(read_table(spark, table)) == as_multiset((0,))
    assert rows(publish(spark.range(5, 6), table)) == as_multiset((5,))
    assert list_table_names(spark, database) == {"t"}


def test_failed_swap_restores_live_table(spark, database, monkeypatch):
    table = f"{database}.t"
    original_rename = tables._rename

    def fail_staging_rename(session, source, target):
        if source.endswith(tables.STAGING_SUFFIX):
            raise OSError("catalog unavailable")
        original_rename(session, source, target)

    publish(spark.range(1), table)
    monkeypatch.setattr(tables, "_rename", fail_staging_rename)
    with pytest.raises(OSError):
        publish(spark.range(9), table)
    assert rows(read_table(spark, table)) == as_multiset((0,))


def test_interrupted_swap_is_rolled_back_before_next_build(spark, database):
    table = f"{database}.t"
    overwrite_table(spark.range(1), table + tables.BACKUP_SUFFIX)
    with pytest.raises(PySparkException):
        publish(inject_failure(spark.range(9), "id"), table)
    assert rows(read_table(spark, table)) == as_multiset((0,))


def test_merge_upserts_batch_keys_without_rewriting_other_keys(spark, database):
    table = MergedTable(spark, f"{database}.t", ["name"])
    table.merge(
        make_scores_df(spark, ("a", 1), ("b", 5), ("c", 1), (None, 1)), get_max_scores
    )
    initial_files = list_input_files(spark.table(f"{database}.t_revisions"))
    table.merge(
        make_scores_df(spark, ("a", 2), ("b", 3), ("d", 4), (None, 7)), get_max_scores
    )
    table.merge(make_scores_df(spark), get_max_scores)
    table.merge(make_scores_df(spark, ("a", 3)), get_max_scores)
    assert rows(table.read()) == as_multiset(
        ("a", 3), ("b", 5), ("c", 1), ("d", 4), (None, 7)
    )
    assert all(path.exists() for path in initial_files)


def test_rejects_merge_into_published_table(spark, database):
    publish(make_scores_df(spark, ("a", 1)), f"{database}.t")
    with pytest.raises(PublishError, match="not built by merges"):
        MergedTable(spark, f"{database}.t", ["name"])


def test_reads_ignore_failed_merge_and_its_orphan_files(spark, database):
    table = MergedTable(spark, f"{database}.t", ["name"])
    table.merge(make_scores_df(spark, ("a", 1)), get_max_scores)
    with pytest.raises(PySparkException, match="broken build"):
        table.merge(
            make_scores_df(spark, ("a", 2)),
            lambda entries: inject_failure(entries, "score"),
        )
    first_file = list_input_files(spark.table(f"{database}.t_revisions"))[0]
    make_scores_df(spark, ("left over", 9)).write.orc(
        str(first_file.parent).replace("revision=0", "revision=1")
    )
    assert rows(table.read()) == as_multiset(("a", 1))
    table.merge(make_scores_df(spark, ("a", 2)), get_max_scores)
    assert rows(table.read()) == as_multiset(("a", 2))


def test_merges_continue_after_revision_compaction(spark, database):
    table = MergedTable(
        spark, f"{database}.t", ["name"], part=F.lit(7), max_revisions=3
    )
    for score in range(4):
        table.merge(
            make_scores_df(spark, ("a", score), (f"only {score}", score)),
            get_max_scores,
        )
    assert rows(table.read()) == as_multiset(
        ("a", 3), *((f"only {score}", score) for score in range(4))
    )
    assert set(rows(spark.table(f"{database}.t_revisions"), "revision")) == {(3,), (4,)}
    assert list_table_names(spark, database) == {"t", "t_revisions", "t_head"}


def test_compacts_one_partition_at_a_time(spark, database):
    table = MergedTable(
        spark, f"{database}.t", ["name"], part=F.length("name"), max_revisions=2
    )
    for score in range(2):
        table.merge(make_scores_df(spark, ("a", score), ("bb", score)), get_max_scores)
    assert rows(table.read()) == as_multiset(("a", 1), ("bb", 1))
    assert sorted(rows(spark.table(f"{database}.t_revisions"), "part").values()) == [
        1,
        3,
    ]


@pytest.mark.parametrize("pushed_hashes", [0, merged_table.MAX_PUSHED_HASHES])
def test_single_key_merge_scans_small_fraction_of_table(
    spark, database, monkeypatch, pushed_hashes
):
    monkeypatch.setattr(merged_table, "MAX_PUSHED_HASHES", pushed_hashes)
    table = MergedTable(spark, f"{database}.t", ["name"])
    table.merge(
        spark.range(20_000).selectExpr("string(id) AS name", "0L AS score"),
        get_max_scores,
    )
    assert (
        count_rows_read(
            spark, lambda: table.merge(make_scores_df(spark, ("77", 5)), get_max_scores)
        )
        < 20_000 / 6
    )
    assert rows(table.read().groupBy("score").count()) == as_multiset(
        (0, 19_999), (5, 1)
    )


def test_short_lived_inputs_never_share_a_sandbox(spark, tmp_path):
    folders = {
        name: write_tables(tmp_path / name, ads=[{"objective_name": name}])
        for name in "AB"
    }
    results = {
        name: campaigns.objective_vocabulary(spark, Inputs.in_folder(spark, path))
        for name, path in folders.items()
    }
    for name in "CD":
        ads = make_input_df(spark, "ads", [{"objective_name": name}])
        results[name] = campaigns.objective_vocabulary(
            spark, Inputs(spark, {"ads": ads})
        )
    assert {name: rows(result) for name, result in results.items()} == {
        name: as_multiset((name,)) for name in "ABCD"
    }
    assert (
        Inputs.in_folder(spark, folders["A"]).identity
        == Inputs.of(spark, folders["A"]).identity
    )


def test_step_publishes_to_specified_database(spark, database, empty_folder):
    campaigns.rider_campaigns(spark, empty_folder, database=f"{database}_own")
    assert list_table_names(spark, f"{database}_own") == {"rider_campaigns"}
