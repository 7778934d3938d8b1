"""Physical plans use scans, shuffles and join strategies that scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_multiset,
    make_input_df,
    rows,
    count_rows_read,
    override_spark_conf,
    make_signup,
)
from touchloom.operators.campaign_tables import (
    campaign_dictionary,
    get_signup_campaigns,
)
from touchloom.operators.channels import ACCOUNT_KEY
from touchloom.operators.joins import salted_join, skew_join
from touchloom.plans import audits, campaigns, channels, estimates, reports
from touchloom.plans.channel_refresh import read_accounts_with_regions
from touchloom.sources.inputs import Inputs
from touchloom.streaming.jobs import aggregate_raw_signup_labels
from touchloom.streaming.runner import StreamSettings

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"(?m)^\(\d+\) {node_name}\b", plan_text))


def test_touches_use_single_scan_with_column_pruning_and_filter_pushdown(
    spark, sample_folder, plan
):
    plan_text = plan(campaigns.clean_campaign_names(spark, sample_folder))
    assert (
        count_plan_nodes(plan_text, "Scan"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 0)
    assert (
        "EqualTo(attribution_type,lca)" in plan_text
        and "In(event_type, [FirstOrder,Order,Signup])" in plan_text
    )
    assert "channel" not in re.search("ReadSchema: .*", plan_text)[0]


def test_single_origin_scan_prunes_columns_of_other_origins(spark, sample_folder, plan):
    touches = campaigns.read_touches(Inputs.in_folder(spark, sample_folder), ["driver"])
    plan_text = plan(touches.select("origin", "row_uuid", "cleaned_campaign"))
    assert (
        "EqualTo(event_type,Signup)" in plan_text
        and "Not(EqualTo(campaign_tag,))" in plan_text
    )
    assert "event_uuid" not in plan_text and "campaign_name" not in plan_text


def test_label_ads_uses_broadcast_joins_and_single_shuffle(spark, sample_folder, plan):
    plan_text = plan(channels.label_ads(spark, sample_folder))
    assert count_plan_nodes(plan_text, "BroadcastHashJoin") == 2
    assert len(re.findall(r"hashpartitioning\((?!country_id)", plan_text)) == 1


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_campaign_reach,
        estimates.approx_heavy_campaigns,
        audits.campaign_match_gaps,
    ],
)
def test_partial_aggregation_precedes_single_shuffle(spark, sample_folder, plan, job):
    plan_text = plan(job(spark, sample_folder))
    assert count_plan_nodes(plan_text, "Exchange") == 1 and "partial_" in plan_text


def test_top_campaigns_apply_partial_limit_before_shuffle_by_region(
    spark, sample_folder, plan
):
    assert "row_number(), 10, Partial" in plan(
        reports.top_campaigns_by_region(spark, sample_folder)
    )


@pytest.mark.parametrize(
    "job",
    [
        campaigns.resolve_campaigns_by_name,
        audits.ambiguous_channel_keys,
        reports.campaign_geo_accuracy,
        reports.attribution_type_comparison,
        reports.orders_by_signup_channel,
    ],
)
def test_no_python_udf_cross_join_or_forced_broadcast(spark, sample_folder, plan, job):
    with override_spark_conf(spark, SKEW_JOIN_CONF):
        assert not re.search(
            "Python|Cartesian|Broadcast", plan(job(spark, sample_folder))
        )


def test_skew_join_splits_hot_key_that_plain_join_does_not(spark, plan):
    facts = spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup = spark.range(120_000).groupBy(F.expr("id DIV 2 AS key")).count()
    with override_spark_conf(spark, SKEW_JOIN_CONF):
        plain_join_df = facts.join(lookup, "key", "left")
        skew_join_df = skew_join(facts, lookup, ["key"], "left")
        assert rows(skew_join_df) == rows(plain_join_df)
    assert "skew=true" in plan(skew_join_df)
    assert "skew=true" not in plan(plain_join_df)


@pytest.mark.parametrize(
    "tuning",
    [{"spark.sql.shuffle.partitions": "32"}, SKEW_JOIN_CONF],
    ids=["usual", "split_early"],
)
def test_salted_join_distributes_hot_key_output_across_partitions(spark, tuning):
    # Derive the join key from row data, like a real key. The optimizer would remove a constant key from the join.
    left, right = (
        spark.range(300).selectExpr("id DIV 300 AS key", "20 AS salts", f"id AS {side}")
        for side in "ab"
    )
    with override_spark_conf(spark, tuning):
        pairs = salted_join(left, right, ["key"])
        assert set(rows(pairs, "a", "b").values()) == {1}
        rows_per_partition = rows(pairs, F.spark_partition_id())
    assert (
        rows_per_partition.total() == 90_000
        and max(rows_per_partition.values()) < 90_000 / 3
    )


def test_names_without_managed_id_are_filtered_before_shuffle(
    spark, sample_folder, plan
):
    with override_spark_conf(spark, SKEW_JOIN_CONF):
        plan_text = plan(campaigns.decode_managed_campaigns(spark, sample_folder))
    assert re.search(
        r"\(\d+\) Filter.*\n.*campaign_tag.*\nCondition : .*isnotnull\(.*regexp_extract",
        plan_text,
    )


def test_names_are_not_shuffled_by_objective_when_ads_exceed_broadcast_threshold(
    spark, sample_folder, plan
):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        plan_text = plan(campaigns.resolve_campaigns_by_name(spark, sample_folder))
    assert not re.search(r"hashpartitioning\(.*spend_type", plan_text)


def test_signup_batch_join_does_not_shuffle_bucketed_accounts(
    spark, sample_folder, tmp_path, plan
):
    inputs = Inputs.in_folder(spark, sample_folder)
    accounts = StreamSettings(str(tmp_path)).lookup(
        read_accounts_with_regions(inputs), "accounts", ACCOUNT_KEY
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(
            aggregate_raw_signup_labels(inputs.read("attribution"), accounts)
        )
    assert "Bucketed: true" in plan_text and not re.search(
        r"Exchange\nInput.*mega_region", plan_text
    )


def test_campaign_dictionary_scans_each_intermediate_table_once(spark, database):
    signups = [make_signup(str(user_id), "both") for user_id in range(100)]
    signups += [
        make_signup(None, "no ads"),
        make_signup("p", "||"),
        make_signup("q", None),
    ]
    ads = [
        {"campaign_name": name} for name in ("both", "ads only", "ads only", "", None)
    ]
    tables = {"attribution": signups * 2, "ads": ads, "managed_campaigns": []}
    inputs = Inputs(
        spark,
        {
            table: make_input_df(spark, table, records)
            for table, records in tables.items()
        },
    )
    resolved = campaigns.resolve_campaign_attributes(spark, inputs, database)
    rollup = campaigns.ad_campaign_rollup(spark, inputs, database)
    dictionary = campaign_dictionary(
        get_signup_campaigns(resolved), rollup, F.current_timestamp()
    )
    with override_spark_conf(spark, SKEW_JOIN_CONF):
        assert (
            count_rows_read(spark, dictionary.collect)
            == resolved.count() + rollup.count()
        )
    assert rows(dictionary, "campaign_name", "dma_campaign", "origin") == as_multiset(
        ("both", "both", "rider"),
        ("no ads", None, "rider"),
        ("ads only", "ads only", "dma"),
    )
