"""Estimates stay within their documented error bounds, even on inputs far larger than the sketches."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import rows, run_sql, write_tables
from touchloom.operators import sketches
from touchloom.plans import estimates
from touchloom.plans.campaigns_sql import TOUCHES_SQL
from touchloom.plans.channels_sql import FINAL_CHANNEL_GROUP
from touchloom.sources.inputs import Inputs

# One campaign has a third of the orders, 80 are near the reporting threshold, and 50,000 have two orders each.
HIGH_CARDINALITY_SQL = """
SELECT 'p' || hash(n) % 90000 AS entity_id, 'eater' AS entity_type, 'e' || n AS event_uuid, 'Order' AS event_type,
       'lca' AS attribution_type,
       ['hot', 'warm ' || floor(sqrt(hash(n) % 6400)), 'cold ' || n // 6][n % 3 + 1] AS campaign_name,
       NULL::TEXT AS campaign_tag, NULL::TEXT AS sub_channel, NULL::TEXT AS channel,
       ['Paid', 'Organic'][n % 2 + 1] AS channel_group,
       to_timestamp(1704067200 + n * 40) AS event_ts, event_ts + to_seconds(hash(n) % 100000) AS loaded_ts
FROM range(300000) AS numbers(n)
"""


@pytest.fixture(scope="module")
def crowd_folder(tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("crowd"))
    run_sql(
        folder,
        f"COPY ({HIGH_CARDINALITY_SQL}) TO '{folder}/attribution.parquet' (ROW_GROUP_SIZE 20000)",
    )
    return folder


@pytest.fixture(params=["sample", "awkward", "crowd", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def read_named_touches(folder, columns):
    return run_sql(
        folder, f"SELECT {columns} FROM ({TOUCHES_SQL}) WHERE cleaned_campaign <> ''"
    ).fetchall()


def read_monthly_entities(folder):
    query = f"""
    SELECT {FINAL_CHANNEL_GROUP}, date_trunc('month', make_timestamp(epoch_us(event_ts)))::DATE, list(entity_id)
    FROM attribution WHERE attribution_type = 'lca' AND entity_id NOTNULL AND event_ts NOTNULL GROUP BY ALL
    """
    return {
        (group, month): set(entity_ids)
        for group, month, entity_ids in run_sql(folder, query).fetchall()
    }


def count_distinct_entities(monthly_entities, group, start_month, end_month):
    return len(
        set().union(
            *(
                ids
                for key, ids in monthly_entities.items()
                if key[0] == group and start_month <= key[1] <= end_month
            )
        )
    )


def test_campaign_reach(spark, folder):
    entities_by_campaign = defaultdict(list)
    for name, entity_id in read_named_touches(folder, "cleaned_campaign, entity_id"):
        entities_by_campaign[name].append(entity_id)
    actual = list(rows(estimates.approx_campaign_reach(spark, folder)).elements())
    assert sorted(row[:2] for row in actual) == sorted(
        (name, len(ids)) for name, ids in entities_by_campaign.items()
    )
    for name, _, estimate in actual:
        exact = len(set(entities_by_campaign[name]) - {None})
        assert abs(estimate - exact) <= 0.05 * exact


def test_channel_reach(spark, folder):
    monthly_entities = read_monthly_entities(folder)
    actual = list(rows(estimates.approx_channel_reach(spark, folder)).elements())
    assert sorted(row[:2] for row in actual) == sorted(monthly_entities)
    for group, month, monthly_reach, cumulative_reach in actual:
        assert monthly_reach == pytest.approx(
            len(monthly_entities[group, month]), rel=0.03
        )
        assert cumulative_reach == pytest.approx(
            count_distinct_entities(monthly_entities, group, date.min, month), rel=0.03
        )


def test_monthly_sketches_have_bounded_size_and_merge_over_date_range(
    spark, crowd_folder
):
    sketches_df = sketches.build_monthly_reach_sketches(
        Inputs.in_folder(spark, crowd_folder).read("attribution")
    )
    assert max(rows(sketches_df, F.length("sketch"))) < (17_000,)
    date_range = (date(2024, 2, 1), date(2024, 4, 1))
    monthly_entities = read_monthly_entities(crowd_folder)
    expected = {
        group: count_distinct_entities(monthly_entities, group, *date_range)
        for group in ("Paid_Other", "Organic")
    }
    assert dict(
        rows(sketches.estimate_reach_between(sketches_df, *date_range)).keys()
    ) == pytest.approx(expected, rel=0.03)


def test_heavy_hitter_campaigns(spark, folder):
    counts = Counter(read_named_touches(folder, "origin, cleaned_campaign"))
    totals = Counter(origin for origin, _ in counts.elements())
    actual = list(rows(estimates.approx_heavy_campaigns(spark, folder)).elements())
    reported = Counter(row[:2] for row in actual)
    assert all(
        reported[key] == 1
        for key, count in counts.items()
        if count >= 0.005 * totals[key[0]]
    )
    for origin, name, estimate, total in actual:
        assert total == totals[origin]
        assert counts[origin, name] >= 0.004 * total
        assert abs(estimate - counts[origin, name]) <= 0.001 * total


def test_arrival_delays(spark, folder):
    query = f"""
    SELECT origin, {FINAL_CHANNEL_GROUP}, list(epoch_us(loaded_ts) - epoch_us(event_ts))
    FROM ({TOUCHES_SQL}) WHERE event_ts NOTNULL GROUP BY ALL
    """
    delays = {
        row[:2]: sorted(micros // 10**6 for micros in row[2])
        for row in run_sql(folder, query).fetchall()
    }
    actual = list(rows(estimates.approx_arrival_delays(spark, folder)).elements())
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(values)) for key, values in delays.items()
    )
    for origin, group, touch_count, *quantiles in actual:
        values = delays[origin, group]
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert value in values
            assert bisect_left(values, value) / touch_count <= probability + 0.005
            assert bisect_right(values, value) / touch_count >= probability - 0.005
