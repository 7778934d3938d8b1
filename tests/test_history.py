"""The history table reconstructs the campaign dictionary as of any date."""

from datetime import date, timedelta

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    BASE_TIMESTAMP,
    assert_matches_sql,
    as_multiset,
    make_input_df,
    rows,
    make_signup,
    write_tables,
)
from touchloom.operators.history import build_dictionary_history
from touchloom.operators.touches import select_touches
from touchloom.plans.campaigns import campaign_history
from touchloom.plans.campaigns_sql import CAMPAIGN_DICTIONARY_SQL


def with_load_day(day, record):
    return record | {"loaded_ts": BASE_TIMESTAMP + timedelta(days=day - 1, hours=23)}


def january_date(day):
    return date(2024, 1, day)


def test_validity_intervals_track_new_signups_and_ads(spark, tmp_path):
    name_with_objective = "g_1_1____acq"
    ad = {"campaign_name": "x"}
    folder = write_tables(
        tmp_path,
        attribution=[
            with_load_day(3, make_signup("p", "x")),
            with_load_day(5, make_signup("p", name_with_objective)),
            with_load_day(9, make_signup("q", "x")),
        ],
        ads=[
            with_load_day(1, ad),
            with_load_day(4, ad),
            with_load_day(7, {"objective_name": "ACQ"}),
        ],
    )
    columns = (
        "campaign_name",
        "parsed_publisher",
        "parsed_objective",
        "valid_from",
        "valid_to",
    )
    assert rows(campaign_history(spark, folder), *columns) == as_multiset(
        ("x", None, None, january_date(1), january_date(3)),
        ("x", None, "OTHERS", january_date(3), january_date(5)),
        ("x", "g", "OTHERS", january_date(5), january_date(7)),
        ("x", "g", "acq", january_date(7), None),
        ("x", None, "OTHERS", january_date(9), None),
        (name_with_objective, "g", "OTHERS", january_date(5), january_date(7)),
        (name_with_objective, "g", "acq", january_date(7), None),
    )


def test_snapshot_matches_full_refresh_for_each_load_date(spark, tmp_path):
    tables = generate_edge_case_tables(seed=5)
    history = campaign_history(spark, write_tables(tmp_path / "whole", **tables))
    for day in sorted(
        {row["loaded_ts"].date() for row in tables["ads"] + tables["attribution"]}
    ):
        loaded_tables = {
            name: [row for row in tables[name] if row["loaded_ts"].date() <= day]
            for name in ("ads", "attribution")
        }
        snapshot = history.filter(
            f"valid_from <= '{day}' AND (valid_to IS NULL OR valid_to > '{day}')"
        )
        folder = write_tables(tmp_path / str(day), **(tables | loaded_tables))
        assert_matches_sql(
            snapshot.drop("valid_from", "valid_to"), folder, CAMPAIGN_DICTIONARY_SQL
        )


def test_consecutive_unchanged_days_form_one_version_without_window(spark, capsys):
    ads = [
        with_load_day(
            day, {"campaign_name": "x", "billing_type": {4: "cpc", 8: "cpm"}.get(day)}
        )
        for day in range(1, 12)
    ]
    touches = select_touches(
        make_input_df(spark, "attribution", [with_load_day(6, make_signup("p", "x"))])
    )
    history = build_dictionary_history(
        touches,
        make_input_df(spark, "ads", ads),
        make_input_df(spark, "managed_campaigns"),
    )
    history.explain()
    assert "Window" not in capsys.readouterr().out
    assert rows(
        history, "origin", "dma_billing", "valid_from", "valid_to"
    ) == as_multiset(
        ("dma", None, january_date(1), january_date(4)),
        ("dma", "cpc", january_date(4), january_date(6)),
        ("rider", "cpc", january_date(6), january_date(8)),
        ("rider", "cpm", january_date(8), None),
    )
