"""Tests for reading inputs from files and tables and validating their schemas."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, make_input_df, rows
from touchloom.plans.audits import validate_inputs
from touchloom.sources.inputs import Inputs
from touchloom.sources.schemas import InputError
from touchloom.sources.scratch import materialize, new_scratch_path, scratch_scope


def test_orc_files_and_catalog_tables_yield_same_schema_and_rows(
    spark, tmp_path, database
):
    riders = spark.sql("SELECT 'extra' AS note, 7 AS Signup_City_Id, 'p' AS user_uuid")
    riders.write.orc(str(tmp_path / "riders.orc"))
    riders.write.saveAsTable(f"{database}.people")
    for inputs in (
        Inputs.in_folder(spark, tmp_path, "orc"),
        Inputs(spark, {"riders": f"{database}.people"}),
    ):
        assert inputs.read("riders").dtypes == [
            ("user_uuid", "string"),
            ("signup_city_id", "bigint"),
        ]
        assert rows(inputs.read("riders")) == as_multiset(("p", 7))


def test_timestamp_ntz_is_read_as_utc(spark):
    ads = make_input_df(spark, "ads", [{}]).withColumn(
        "loaded_ts", F.expr("TIMESTAMP_NTZ '2024-09-29 02:30:00.000001'")
    )
    assert rows(Inputs(spark, {"ads": ads}).read("ads"), "loaded_ts") == as_multiset(
        (datetime(2024, 9, 29, 2, 30, 0, 1),)
    )


@pytest.mark.parametrize(
    ("table", "damage", "message"),
    [
        ("ads", lambda ads: ads.drop("source"), "ads: column source is missing"),
        ("ads", lambda ads: ads.drop("loaded_ts"), "ads: column loaded_ts is missing"),
        (
            "cities",
            lambda cities: cities.withColumn("city_id", F.lit("x")),
            "cities: column city_id has type string",
        ),
    ],
)
def test_validation_error_includes_table_and_column(
    spark, empty_folder, table, damage, message
):
    inputs = Inputs.in_folder(spark, empty_folder)
    with pytest.raises(InputError, match=message):
        validate_inputs(spark, inputs.replace(**{table: damage(inputs.read(table))}))


def test_unknown_and_missing_inputs_raise_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="ads cannot be read"):
        Inputs.in_folder(spark, tmp_path).read("ads")
    with pytest.raises(InputError, match="adds"):
        Inputs(spark, {"adds": "some/path"})
    with pytest.raises(InputError, match="input table ads"):
        Inputs(spark, {}).read("ads")


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = get_first_input_file(materialize(outer_df))
        assert inner_path.exists()
    assert not inner_path.parent.exists()
    assert get_first_input_file(outer_df).exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    ).startswith("hdfs:///shared/t")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}))
