"""Edge-case tests for the reports, with hand-computed expected results."""

from datetime import date, timedelta

from tests.support import (
    BASE_TIMESTAMP,
    as_multiset,
    order,
    rows,
    make_signup,
    write_tables,
)
from touchloom.operators import acquisitions
from touchloom.plans import audits, reports


def test_subtotals_deduplicate_conversions_across_names_and_managed_campaign_rows(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        attribution=[
            make_signup("two names", "cm1-a"),
            make_signup("two names", "x_1_1"),
            make_signup("one name", "cm1-a"),
        ]
        * 2,
        managed_campaigns=[
            {"id": 1, "sub_channel": publisher} for publisher in ("x", "X", "y")
        ],
    )
    subtotals = reports.conversions_by_attribute(spark, folder).filter(
        "grouped_by IN ('total', 'publisher')"
    )
    assert rows(subtotals, "publisher", "conversions", "campaigns") == as_multiset(
        (None, 2, 2), ("x", 2, 2), ("y", 2, 1)
    )


def test_orders_count_within_half_open_thirty_day_window_from_first_signup(
    spark, tmp_path
):
    microsecond = timedelta(microseconds=1)
    window = timedelta(days=30)
    delays = [-microsecond, timedelta(0), timedelta(0), window - microsecond, window]
    attribution = [
        make_signup("p", None, event_ts=BASE_TIMESTAMP, channel_group="Referral"),
        make_signup(
            "p", None, event_ts=BASE_TIMESTAMP + microsecond, channel_group="Organic"
        ),
        *(
            order(str(delay), None, entity_id="p", event_ts=BASE_TIMESTAMP + delay)
            for delay in delays
        ),
    ]
    cohorts = reports.orders_by_signup_channel(
        spark, write_tables(tmp_path, attribution=attribution)
    )
    assert rows(cohorts) == as_multiset((date(2024, 1, 1), "Referral", 1, 1, 2))


def test_detects_channel_key_collisions_from_hyphenated_labels(spark, tmp_path):
    ads = [
        {"channel_name": "bing", "publisher_name": "a-b", "source": "c"},
        {"channel_name": "bing", "publisher_name": "a", "source": "b-c"},
    ]
    assert rows(
        audits.ambiguous_channel_keys(spark, write_tables(tmp_path, ads=ads))
    ) == as_multiset(
        (
            "missing_mega_region-a-b-c-bing-missing_group-missing_sub_group",
            2,
            "subchannel",
        )
    )


def test_campaign_conversions_count_distinct_ids_and_take_date_range_from_all_touches(
    spark, tmp_path
):
    attribution = [
        *[
            make_signup("p", "c", event_ts=BASE_TIMESTAMP),
            make_signup("p", "c", "driver"),
            make_signup("p", "other"),
            order("e", "x||"),
        ]
        * 2,
        order(None, "x||c", event_ts=BASE_TIMESTAMP + timedelta(days=2, hours=23)),
    ]
    ads = [
        {"campaign_name": "c", "product_name": "rider"},
        {"campaign_name": "idle", "publisher_name": "bing"},
    ]
    assert rows(
        reports.campaign_conversions(
            spark, write_tables(tmp_path, attribution=attribution, ads=ads)
        )
    ) == as_multiset(
        ("c", 1, 1, 0, date(2024, 1, 1), date(2024, 1, 3), None, "rider", None),
        ("other", 1, 0, 0, None, None, None, None, None),
        ("idle", 0, 0, 0, None, None, "bing", None, None),
    )


def test_tie_at_rank_ten_is_broken_by_lower_code_point(spark, tmp_path):
    attribution = [
        *(make_signup("p", name) for name in "ABCDEFGHZaz"),
        make_signup("q", "z"),
        make_signup("unknown", "a"),
    ] * 2
    folder = write_tables(
        tmp_path,
        attribution=attribution,
        riders=[{"user_uuid": "p"}, {"user_uuid": "q"}],
    )
    rankings = rows(
        reports.top_campaigns_by_region(spark, folder),
        "place",
        "cleaned_campaign",
        "signups",
    )
    assert rankings == as_multiset(
        (1, "z", 2), *((rank, name, 1) for rank, name in enumerate("ABCDEFGHZ", 2))
    )


def test_signup_is_on_target_if_any_account_city_matches(spark, tmp_path):
    accounts = [("moved", 7), ("moved", 8), ("away", 8), ("unplaced", None)]
    folder = write_tables(
        tmp_path,
        attribution=[
            make_signup(user_id, name)
            for user_id, _ in accounts
            for name in ("a_1_007", "a_1_-1", "a_1_7x")
        ],
        riders=[
            {"user_uuid": user_id, "signup_city_id": city_id}
            for user_id, city_id in accounts
        ],
    )
    assert rows(reports.campaign_geo_accuracy(spark, folder)) == as_multiset(
        ("rider", "a_1_007", 2, 1, 0.5)
    )


def test_weeks_start_on_monday_in_utc(spark, tmp_path):
    sunday = BASE_TIMESTAMP - timedelta(microseconds=1)
    signups = [
        ("p", "Organic", sunday),
        ("p", "DSR", None),
        *((user_id, "DSR", BASE_TIMESTAMP) for user_id in "ppqr"),
    ]
    folder = write_tables(
        tmp_path,
        attribution=[
            make_signup(user_id, None, channel_group=group, event_ts=ts)
            for user_id, group, ts in [
                *signups,
                ("p", "Organic", sunday + timedelta(days=7)),
            ]
        ],
        riders=[{"user_uuid": user_id} for user_id in "pqr"],
    )
    assert rows(
        reports.signups_by_channel(spark, folder),
        "week_start",
        "channel_group",
        "signups",
        "share",
    ) == as_multiset(
        (date(2023, 12, 25), "Organic", 1, 1.0),
        (date(2024, 1, 1), "Organic", 1, 0.25),
        (date(2024, 1, 1), "Promo", 3, 0.75),
        (None, "Promo", 1, 1.0),
    )


def test_attribution_type_comparison_is_case_sensitive(spark, tmp_path):
    orders = [
        ("e", "lca", "Paid"),
        ("e", "lca", "DSR"),
        ("e", "LCA", "Organic"),
        ("f", "fca", "Paid"),
    ] * 2
    attribution = [
        order(event_id, None, attribution_type=model, channel_group=group)
        for event_id, model, group in orders
    ]
    assert rows(
        reports.attribution_type_comparison(
            spark, write_tables(tmp_path, attribution=attribution)
        )
    ) == as_multiset(
        ("eats_order", "LCA", "Paid_Other", "Organic", 1),
        ("eats_order", "LCA", "Promo", "Organic", 1),
    )


def test_selects_one_signup_per_user_by_earliest_event_then_latest_load_then_lowest_values(
    spark, database, tmp_path
):
    later_ts = BASE_TIMESTAMP + timedelta(hours=1)
    attribution = [
        *(
            make_signup("early", name, event_ts=ts)
            for name, ts in (("z_1_2", BASE_TIMESTAMP), ("a", later_ts), ("b", None))
        ),
        *(
            make_signup("fresh", name, loaded_ts=ts)
            for name, ts in (
                ("a", BASE_TIMESTAMP),
                ("x||", BASE_TIMESTAMP),
                (None, later_ts),
            )
        ),
        *(make_signup("tied", name, channel_group="DSR") for name in ("cm1-", None)),
        make_signup("unknown", "a"),
    ]
    folder = write_tables(
        tmp_path,
        attribution=attribution * 2,
        riders=[{"user_uuid": user_id} for user_id in ("early", "fresh", "tied")],
        managed_campaigns=[
            {"id": 1, "objective": "acq"},
            {"id": 1, "sub_channel": "fb", "objective": "bogus"},
        ],
        ads=[{"objective_name": "ACQ"}],
    )
    columns = (
        "entity_id",
        "campaign_name",
        "channel_group",
        "publisher",
        "objective",
        "candidates",
    )
    assert rows(
        reports.signup_acquisitions(spark, folder, database), *columns
    ) == as_multiset(
        ("early", "z_1_2", "Others", "z", "OTHERS", 3),
        ("fresh", None, "Others", None, None, 2),
        ("tied", "cm1-", "Promo", "fb", "OTHERS", 3),
    )


def test_signups_with_null_or_empty_campaign_name_bypass_name_join(
    spark, database, tmp_path, monkeypatch
):
    campaign_by_user = {"named": "z_1_2", "null": None, "empty": ""}
    folder = write_tables(
        tmp_path,
        attribution=[
            make_signup(user_id, name) for user_id, name in campaign_by_user.items()
        ],
        riders=[{"user_uuid": user_id} for user_id in campaign_by_user],
    )
    join_inputs = []
    original_skew_join = acquisitions.skew_join

    def skew_join_spy(signups, *args):
        join_inputs.append(rows(signups, "entity_id"))
        return original_skew_join(signups, *args)

    monkeypatch.setattr(acquisitions, "skew_join", skew_join_spy)
    actual = rows(
        reports.signup_acquisitions(spark, folder, database),
        "entity_id",
        "objective",
        "candidates",
    )
    assert actual == as_multiset(
        ("named", "OTHERS", 1), ("null", None, 1), ("empty", None, 1)
    )
    assert join_inputs == [as_multiset(("named",))]
