"""Tests for cleaning, decoding and resolving campaign names, with hand-computed expected results."""

from pyspark.sql import functions as F

from tests.support import as_multiset, make_input_df, order, rows, make_signup
from touchloom.functions.campaign_names import ATTRIBUTES
from touchloom.operators.ad_metadata import build_campaign_rollup, objective_vocabulary
from touchloom.operators.campaign_tables import (
    campaign_dictionary,
    conversion_campaigns,
    get_signup_campaigns,
)
from touchloom.operators.decoding import resolve_by_name
from touchloom.operators.resolution import resolve_attributes
from touchloom.operators.touches import select_touches
from touchloom.sources.schemas import INPUT_COLUMNS

MANAGED_CAMPAIGNS = [
    dict(zip(INPUT_COLUMNS["managed_campaigns"], values, strict=True))
    for values in [
        (7, "fb", 1, 5, "rider", "ios", "Acq", "cpi", "en"),
        (8, None, 2, None, None, "web", "bogus", None, ""),
        (9, "x", None, None, None, None, "bogus", None, None),
        (9, "x", None, None, None, None, "also bogus", None, None),
    ]
]


def resolve_attribution(
    spark, attribution, resolver=resolve_attributes, objectives=("acq", "RET")
):
    vocabulary_df = objective_vocabulary(
        make_input_df(spark, "ads", [{"objective_name": name} for name in objectives])
    )
    touches_df = select_touches(make_input_df(spark, "attribution", attribution))
    return resolver(
        touches_df,
        make_input_df(spark, "managed_campaigns", MANAGED_CAMPAIGNS),
        vocabulary_df,
    )


def expected_attributes(**overrides):
    return tuple(({"objective": "OTHERS"} | overrides).get(name) for name in ATTRIBUTES)


def test_touches_include_only_attributed_conversions_with_campaign_name(spark):
    attribution = [
        make_signup("r", "a", entity_type="RIDER", campaign_tag="ignored"),
        make_signup("d", "b", entity_type="driver", campaign_name="ignored"),
        order("o", "c", entity_id="person", event_type="FirstOrder"),
        make_signup(None, " "),
        make_signup("no name", ""),
        make_signup("tag missing", None, entity_type="driver", campaign_name="x"),
        make_signup("other model", "x", attribution_type="LCA"),
        make_signup("miscased event", "x", event_type="signup"),
        order("rider orders", "x", entity_type="rider"),
    ]
    touches_df = select_touches(make_input_df(spark, "attribution", attribution))
    assert rows(touches_df, "origin", "row_uuid", "raw_campaign") == as_multiset(
        ("rider", "r", "a"),
        ("driver", "d", "b"),
        ("eats_order", "o", "c"),
        ("rider", None, " "),
    )


def test_tracking_text_is_stripped(spark):
    cases = {
        "plain": "plain",
        "a||b||c": "b",
        "a|||b": "|b",
        "a||||b": "",
        "a||": "",
        "campaign_x": "x",
        "a||utm_campaign_x": "x",
        "campaign_x||y": "y",
        "campaign_a_campaign_b": "a_",
        "Campaign_x": "Campaign_x",
    }
    touches_df = select_touches(
        make_input_df(
            spark, "attribution", [make_signup("p", raw_name) for raw_name in cases]
        )
    )
    assert rows(touches_df, "raw_campaign", "cleaned_campaign") == as_multiset(
        *cases.items()
    )


def test_attributes_are_coalesced_across_naming_conventions(spark):
    caret_name = "g>b>meals>nat>x>country-8>city-9"
    cases = {
        "CM007-x": ("fb", "1", "5", None, "rider", "ios", "Acq", "cpi", "en", None),
        "cm6-unlisted": expected_attributes(),
        "cm9-listings that agree once validated": expected_attributes(publisher="x"),
        "g_1_20_US-X_rider_vid_ret_cpc_en_t1_more": tuple(
            "g 1 20 US-X rider vid ret cpc en t1".split()
        ),
        "g_1_-1": expected_attributes(publisher="g", country="1", city="-1"),
        "g_1_2x": expected_attributes(publisher="g", country="1", city="2x"),
        "g_US_2": expected_attributes(),
        "a>b>driver>ban>x>country-3>city-44": expected_attributes(
            country="3", city="44", product="driver", ad_type="ban"
        ),
        "a>b>c>d>e>country>city--1": expected_attributes(
            city="", product="c", ad_type="d"
        ),
        "a>CITY-44": expected_attributes(),
        "cm8-z_9_30_G_meals_vid_Ret_cpm_fr_t": (
            "cm8-z",
            "2",
            "30",
            "G",
            "meals",
            "web",
            "Ret",
            "cpm",
            "",
            "t",
        ),
        f"p_3_4_{caret_name}": expected_attributes(
            publisher="p",
            country="3",
            city="4",
            geo=caret_name,
            product="meals",
            ad_type="nat",
        ),
    }
    attribution = [make_signup(name, name) for name in cases]
    expected = as_multiset(*((name, *values) for name, values in cases.items()))
    for resolver in (resolve_attributes, resolve_by_name):
        assert (
            rows(
                resolve_attribution(spark, attribution, resolver),
                "cleaned_campaign",
                *ATTRIBUTES,
            )
            == expected
        )


def test_empty_objective_is_valid_when_present_in_ads(spark):
    resolved_df = resolve_attribution(
        spark, [make_signup("p", "g_1_2____")], resolve_by_name, objectives=[""]
    )
    assert rows(resolved_df, "objective") == as_multiset(("",))


def test_attributes_are_shared_within_conversion_and_null_for_null_ids(spark):
    attribution = [
        make_signup("p", "a_1_1"),
        make_signup("p", "b_2_2"),
        order("p", "c_3_3"),
        make_signup(None, "a_1_1"),
    ] * 2
    columns = ("row_uuid", "cleaned_campaign", "publisher")
    same_name_rows = as_multiset(
        ("p", "a_1_1", "a"), ("p", "b_2_2", "b"), ("p", "c_3_3", "c")
    )
    cross_name_rows = as_multiset(("p", "a_1_1", "b"), ("p", "b_2_2", "a"))
    assert rows(
        resolve_attribution(spark, attribution), *columns
    ) == same_name_rows + cross_name_rows + as_multiset((None, "a_1_1", None))
    assert rows(
        resolve_attribution(spark, attribution, resolve_by_name), *columns
    ) == same_name_rows + as_multiset((None, "a_1_1", "a"))


def test_hot_key_conversion_produces_full_cross_product(spark):
    names = (
        [f"p{index}_1_1" for index in range(70)]
        + [f">>c{index}>city-" for index in range(3)]
        + ["plain"]
    )
    resolved_df = resolve_attribution(
        spark, [make_signup("hot", name) for name in names]
    )
    expected = [
        (name, f"p{i}", f"c{j}") for name in names for i in range(70) for j in range(3)
    ]
    assert rows(resolved_df, "cleaned_campaign", "publisher", "product") == as_multiset(
        *expected
    )


def test_rollup_compares_ids_as_strings_and_aggregates_columns_independently(spark):
    ads = [
        {"campaign_name": "c", "city_id": "9", "product_name": "rider"},
        {"campaign_name": "c", "city_id": "10", "product_name": "driver"},
        {"campaign_name": " "},
        {"campaign_name": ""},
        {"campaign_name": None},
    ]
    rollup_df = build_campaign_rollup(make_input_df(spark, "ads", ads))
    assert rows(rollup_df, "dma_campaign", "dma_city_id", "dma_product") == as_multiset(
        ("c", "10", "rider"), (" ", None, None)
    )


def test_outputs_drop_empty_names_and_dictionary_excludes_orders(spark):
    attribution = [
        *(make_signup(name, name) for name in ("A", "C", "tracking only||")),
        make_signup("d", "A", entity_type="driver"),
        *(order(name, name) for name in "BD"),
    ]
    resolved_df = resolve_attribution(spark, attribution)
    rollup_df = build_campaign_rollup(
        make_input_df(spark, "ads", [{"campaign_name": name} for name in "AB"])
    )
    assert ("",) in rows(resolved_df, "cleaned_campaign")
    riders_df = conversion_campaigns(resolved_df, rollup_df, "rider")
    assert rows(riders_df, "campaign_name", "dma_campaign") == as_multiset(
        ("A", "A"), ("C", None)
    )
    dictionary_df = campaign_dictionary(
        get_signup_campaigns(resolved_df), rollup_df, F.current_timestamp()
    )
    assert rows(
        dictionary_df, "campaign_name", "origin", "parsed_objective"
    ) == as_multiset(
        ("A", "rider", "OTHERS"),
        ("A", "driver", "OTHERS"),
        ("C", "rider", "OTHERS"),
        ("B", "dma", None),
    )
