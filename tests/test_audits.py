"""Tests for the audit jobs, using small tables and hand-computed expected rows."""

from datetime import date, timedelta

import pytest

from tests.support import (
    BASE_TIMESTAMP,
    as_multiset,
    order,
    rows,
    count_rows_shuffled,
    make_signup,
    write_tables,
)
from touchloom.plans import audits


@pytest.fixture
def audit(spark, tmp_path):
    return lambda job, **tables: rows(job(spark, write_tables(tmp_path, **tables)))


def make_orders(*names):
    return [order(f"e{index}", name) for index, name in enumerate(names)]


def test_invalid_managed_objective_falls_back_to_parsed_objective(audit):
    mixed_name = "cm1-x_1_1____Brand"
    assert audit(
        audits.validate_objectives,
        attribution=make_orders(mixed_name, mixed_name, "a_1_1____brand ", "x||"),
        managed_campaigns=[
            {"id": 1, "objective": "bogus"},
            {"id": 1, "objective": "acq"},
        ],
        ads=[{"objective_name": "BRAND"}, {"objective_name": "Acq"}],
    ) == as_multiset(
        (mixed_name, "bogus", "Brand", "Brand", 2),
        (mixed_name, "acq", "Brand", "acq", 2),
        ("a_1_1____brand ", None, "brand ", "OTHERS", 1),
        ("", None, None, "OTHERS", 1),
    )


def test_name_counts_as_managed_only_if_id_exists(audit):
    assert audit(
        audits.naming_convention_coverage,
        attribution=[
            *make_orders("cm1-a_1_2", "cm2-a", "cm2-a", "plain"),
            make_signup(None, "a>CITY-1"),
        ],
        managed_campaigns=[{"id": 1}, {"id": 1, "product": "rider"}],
    ) == as_multiset(
        ("eats_order", True, True, False, 1, 1, 0.25),
        ("eats_order", False, False, False, 3, 2, 0.75),
        ("rider", False, False, True, 1, 1, 1.0),
    )


def test_undecoded_names_are_grouped_by_shape(audit):
    attribution = make_orders(
        "Net_US_204", "é春_x_7", "é春_x_7", "b 1", "a 22", "a_1_2", "x||"
    )
    shapes = audit(audits.undecoded_name_shapes, attribution=attribution)
    assert shapes == as_multiset(("a_a_9", 3, 2, "é春_x_7"), ("a 9", 2, 2, "a 22"))


def test_reports_unknown_unused_and_ambiguous_managed_ids(audit):
    assert audit(
        audits.managed_id_audit,
        attribution=make_orders("cm1-", "CM002-a", "cm2-b", "cm000-", f"cm{'9' * 25}-"),
        managed_campaigns=[
            {"id": 1},
            {"id": 1},
            {"id": 2},
            {"id": 2, "language": ""},
            {"id": -3},
            {"id": None},
        ],
    ) == as_multiset(
        ("2", "ambiguous", 2, 2),
        ("0", "unknown", 1, 0),
        ("9" * 25, "unknown", 1, 0),
        ("-3", "unused", 0, 1),
    )


def test_fanout_counts_rows_with_attributes_from_another_campaign(audit):
    names_by_entity = {
        "both": ("a_1_1", "b_2_2"),
        "one": ("a_1_1", "x"),
        "neither": ("x", "y||"),
        None: ("a_1_1", "b_2_2"),
    }
    attribution = [
        make_signup(entity_id, name)
        for entity_id, names in names_by_entity.items()
        for name in names
    ] * 2
    assert audit(audits.entity_fanout_audit, attribution=attribution) == as_multiset(
        ("rider", "both", 2, 4, 2, 2),
        ("rider", "one", 2, 2, 2, 1),
        ("rider", "neither", 2, 2, 2, 0),
    )


@pytest.mark.parametrize("names", [60, 200], ids=["contested", "hot"])
def test_published_rows_are_counted_without_being_shuffled(spark, audit, names):
    attribution = [make_signup("p", f"publisher{index}_1_1") for index in range(names)]

    def check_fanout_counts():
        actual = audit(audits.entity_fanout_audit, attribution=attribution)
        assert actual == as_multiset(
            ("rider", "p", names, names**2, names, names**2 - names)
        )

    assert count_rows_shuffled(spark, check_fanout_counts) < names**2


@pytest.mark.parametrize("repeats", [1, 70], ids=["contested", "hot"])
def test_fanout_with_conflicting_managed_campaigns_duplicates_and_nulls(audit, repeats):
    names_by_entity = {
        "p": ("cm1-a", "cm1-b", "x||", None),
        "alone": ("cm1-a", ""),
        None: ("cm1-a", "b_2_2"),
    }
    assert audit(
        audits.entity_fanout_audit,
        attribution=[
            make_signup(entity_id, name)
            for entity_id, names in names_by_entity.items()
            for name in names
        ]
        * repeats,
        managed_campaigns=[
            {"id": 1, "sub_channel": "one"},
            {"id": 1, "sub_channel": "two"},
            {"id": None},
        ]
        * 2,
    ) == as_multiset(("rider", "p", 3, 6, 5, 2))


def test_reports_campaigns_without_ads_or_signups(audit):
    assert audit(
        audits.campaign_match_gaps,
        attribution=[
            make_signup("p", "fine"),
            make_signup("p", "Fine"),
            make_signup(None, "Fine"),
            *make_orders("Fine", "o", "ao"),
        ],
        ads=[
            {"campaign_name": name} for name in ("fine", "ao", "idle", "idle", "", None)
        ],
    ) == as_multiset(
        ("Fine", "signups_without_ads", 2, 1, 0),
        ("o", "orders_without_ads", 0, 1, 0),
        ("ao", "ads_with_orders_only", 0, 1, 1),
        ("idle", "ads_without_touches", 0, 0, 2),
    )


def test_metadata_is_compared_as_normalised_strings(audit):
    name = "Bing_012_7_geo_rider_banner_bogus_"
    ad = {
        "publisher_name": " bing",
        "country_id": "12",
        "product_name": "driver",
        "objective_name": "acq",
    }
    actual = audit(
        audits.campaign_metadata_mismatches,
        attribution=make_orders(name),
        ads=[ad | {"campaign_name": name}],
    )
    assert actual == as_multiset(
        (name, "country", "012", "12"), (name, "product", "rider", "driver")
    )


def test_rollup_is_flagged_as_mixed_when_no_single_ad_matches(audit):
    ads = [
        ("mixed", "10", "a"),
        ("mixed", "9", "b"),
        ("real", "1", ""),
        ("real", "2", None),
        ("calm", "1", None),
    ] * 2
    assert audit(
        audits.ad_campaign_conflicts,
        ads=[
            {"campaign_name": name, "city_id": city, "publisher_name": publisher}
            for name, city, publisher in ads
        ],
    ) == as_multiset(
        ("mixed", "city_id,publisher_name", 2, True), ("real", "city_id", 2, False)
    )


def test_reports_blank_and_unclassified_labels_as_unmapped(audit):
    missing_region = "missing_mega_region"
    ad_key = f"{missing_region}-missing_publisher-missing_source-net-missing_group-missing_sub_group"
    assert audit(
        audits.unmapped_channel_labels,
        attribution=[
            make_signup("p", None, sub_channel="", channel=" "),
            make_signup("p", None, channel_group="Organic"),
        ]
        * 2,
        riders=[{"user_uuid": "p"}],
        ads=[{"ad_id": ad_id, "channel_name": "net"} for ad_id in (1, 1, 2)],
    ) == as_multiset(
        (
            "rider",
            missing_region,
            f"{missing_region}-- -missing_group",
            "",
            " ",
            "Others",
            "subchannel,channel_group",
            1,
        ),
        ("ad", None, ad_key, "net", None, "Paid_Other", "channel", 2),
    )


def test_reconciliation_assigns_first_matching_status_per_user(audit):
    accounts = [
        ("city", 1),
        ("city", 9),
        ("country", 2),
        ("nowhere", 9),
        ("idle", 1),
        (None, 1),
    ]
    statuses = ("city_region", "country_region", "no_region", "no_signup", "no_user")
    assert audit(
        audits.signup_user_reconciliation,
        attribution=[
            make_signup(user_id, None)
            for user_id in ("city", "country", "nowhere", "ghost", None)
        ],
        riders=[
            {"user_uuid": user_id, "signup_city_id": city} for user_id, city in accounts
        ],
        drivers=[{"driver_uuid": "ghost"}],
        cities=[
            {"city_id": 1, "country_id": 5, "mega_region": ""},
            {"city_id": 2, "country_id": 5},
        ],
    ) == as_multiset(
        *(("rider", status, 1, 0.2) for status in statuses),
        ("driver", "no_signup", 1, 1.0),
    )


def test_ads_without_region_are_reported_with_reason(audit):
    targets = [(" 1 ", None), ("n/a", "5.0"), ("n/a", " "), ("n/a", " "), ("7", "8")]
    assert audit(
        audits.unplaced_ad_targets,
        ads=[{"city_id": city, "country_id": country} for city, country in targets],
        cities=[{"city_id": 1, "country_id": 5, "mega_region": "EMEA"}],
    ) == as_multiset(
        ("n/a", " ", 2, "unreadable", "missing"), ("7", "8", 1, "unmapped", "unmapped")
    )


def test_classifies_all_attribution_rows_and_quarantines_invalid_rows(
    spark, database, tmp_path
):
    rows_by_status = {
        "used": [make_signup("p", " ", "RIDER"), order("e", "c", entity_id=None)],
        "no_name": [make_signup("p", "")],
        "out_of_scope": [
            make_signup("p", "c", attribution_type="fca"),
            make_signup("p", "c", event_type="Signup\t"),
        ],
        "name_in_other_column": [
            make_signup("p", None, "driver", campaign_name="c"),
            order("e", "", campaign_tag=" "),
        ],
        "cleaned_to_empty": [make_signup(None, "x||")] * 2,
        "no_id": [order(None, "c", entity_id="p")],
        "missing_type": [
            make_signup("p", "c", attribution_type="fca", event_type=None)
        ],
        "misspelt_type": [
            order("e", "c", attribution_type="LCA", event_type=" firstorder ")
        ],
    }
    quarantine_statuses = list(rows_by_status)[3:]
    tagged_rows = [
        row | {"channel": status}
        for status, records in rows_by_status.items()
        for row in records
    ]
    previous_day_signup = make_signup(
        "p", "c", loaded_ts=BASE_TIMESTAMP - timedelta(microseconds=1)
    )
    folder = write_tables(tmp_path, attribution=[*tagged_rows, previous_day_signup])
    for _ in range(2):
        counts_df = audits.attribution_quarantine(spark, folder, database)
    expected = [
        (date(2024, 1, 1), status, status in quarantine_statuses, len(records))
        for status, records in rows_by_status.items()
    ]
    assert rows(counts_df) == as_multiset(
        (date(2023, 12, 31), "used", False, 1), *expected
    )
    quarantined_rows = rows(
        spark.table(f"{database}.attribution_quarantine"), "channel", "status"
    )
    assert quarantined_rows == as_multiset(
        *(
            (status, status)
            for status in quarantine_statuses
            for _ in rows_by_status[status]
        )
    )


def test_rule_coverage_counts_matches_before_and_after_precedence(audit):
    bing_ad = {
        "channel_name": "Bing",
        "publisher_name": "radiotv",
        "channel_group": "Search",
        "channel_sub_group": "x",
    }
    ads = [bing_ad, bing_ad, {"channel_name": "fetchme"}, {"channel_name": "apple"}]
    actual = audit(audits.taxonomy_rule_coverage, ads=ads)
    assert actual.total() == 39
    assert {row for row in actual if row[2]} == {
        *(("ad_subchannels", *counts) for counts in [(0, 1, 1), (1, 2, 2), (11, 1, 1)]),
        *(("ad_channels", *counts) for counts in [(0, 1, 1), (1, 2, 2), (2, 3, 1)]),
        *(
            ("canonical_subchannels", *counts)
            for counts in [(0, 2, 2), (4, 1, 1), (5, 1, 0)]
        ),
        ("canonical_channels", 0, 3, 3),
        ("canonical_channel_groups", 2, 3, 3),
    }
