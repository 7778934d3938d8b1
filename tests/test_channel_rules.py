"""Tests for region resolution, channel keys and the channel taxonomy, with hand-computed expected results."""

from pyspark.sql import functions as F

from tests.support import as_multiset, make_input_df, rows, make_signup
from touchloom.functions.text import try_parse_int
from touchloom.operators import channels
from touchloom.operators.geography import (
    as_accounts,
    resolve_account_regions,
    with_ad_region,
)

CITIES = [
    {"city_id": 1, "country_id": 10, "mega_region": "EMEA"},
    {"city_id": 2, "country_id": 10},
    {"city_id": 3, "country_id": 10, "mega_region": "LATAM"},
    {"city_id": 4, "country_id": 20, "mega_region": "APACX"},
]
LABEL_COLUMNS = ("subchannel", "channel", "channel_group")


def make_ad(
    network,
    publisher=None,
    source=None,
    group=None,
    sub_group=None,
    campaign="x",
    city="1",
):
    columns = "channel_name publisher_name source channel_group channel_sub_group campaign_name city_id".split()
    return dict(
        zip(
            columns,
            (network, publisher, source, group, sub_group, campaign, city),
            strict=True,
        )
    )


def make_riders_with_location(spark, city_by_user):
    riders = [
        {"user_uuid": user_id, "signup_city_id": city}
        for user_id, city in city_by_user.items()
    ]
    return resolve_account_regions(
        as_accounts(make_input_df(spark, "riders", riders), "rider"),
        make_input_df(spark, "cities", CITIES),
    )


def test_try_parse_int_parses_dirty_ids_or_returns_null(spark):
    valid_cases = {
        " 012 ": 12,
        "+12": 12,
        "12.7": 12,
        "12.": 12,
        "-1": -1,
        "2147483647": 2147483647,
        "0" * 30 + "5": 5,
    }
    invalid_cases = dict.fromkeys(
        ["", " ", "1e2", "12,15", ".5", "n/a", "2147483648", "12\n", "\t12", "١٢", None]
    )
    cases = valid_cases | invalid_cases
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert rows(df, "text", try_parse_int(F.col("text"))) == as_multiset(*cases.items())


def test_ad_region_falls_back_to_ad_country(spark):
    cases = [
        (" 1 ", "20", "EMEA"),
        ("2", "10", "LATAM"),
        ("2", "20", "APACX"),
        ("x", "10", "LATAM"),
        ("2", None, None),
    ]
    ads_df = make_input_df(
        spark,
        "ads",
        [{"city_id": city, "country_id": country} for city, country, _ in cases],
    )
    ad_regions_df = with_ad_region(ads_df, make_input_df(spark, "cities", CITIES))
    assert rows(ad_regions_df, "city_id", "country_id", "mega_region") == as_multiset(
        *cases
    )


def test_account_region_falls_back_to_country_of_signup_city(spark):
    riders_df = make_riders_with_location(spark, {"a": 1, "b": 2, "c": 99, "d": None})
    assert rows(riders_df, "entity_id", "mega_region") == as_multiset(
        ("a", "EMEA"),
        ("b", "LATAM"),
        ("c", "missing_mega_region"),
        ("d", "missing_mega_region"),
    )


def test_ad_labels(spark):
    cases = [
        (
            make_ad("AdWords", "Google", None, "Search", "BRAND"),
            "google",
            "Search-Brand",
            "Paid_Brand",
        ),
        (
            make_ad("adwords", "Google", None, "search", "brand"),
            "google",
            "search-brand",
            "Paid_Other",
        ),
        (
            make_ad("other", None, None, "Search", "NON-BRAND terms"),
            "other",
            "Search-Non-brand Terms",
            "Paid_Other",
        ),
        (make_ad("bing", "b", None, "Search", ""), "b", "Search-", "Paid_Other"),
        (make_ad("bing", None, None, None, "brand"), None, None, "Paid_Other"),
        (make_ad("bing", "LocalTV"), "localtv", None, "Paid_Other"),
        (make_ad("bing", "localtv"), "tv", None, "Paid_Other"),
        (
            make_ad("Facebook", "ig", "s", "Social", campaign="xNARAx"),
            "nara",
            "Social",
            "Paid_Other",
        ),
        (
            make_ad("fetchme", "twitter", None, "Display"),
            "twitter",
            "Social",
            "Paid_Other",
        ),
        (
            make_ad("fetchme", "Twitter", None, "Display"),
            "twitter",
            "Display",
            "Paid_Other",
        ),
        (
            make_ad("fetchme", "other", None, "Display"),
            "fetch",
            "Display",
            "Paid_Other",
        ),
        (make_ad("fetchme", None, None, "Display"), "fetchme", "Display", "Paid_Other"),
        (make_ad("initiativetv"), "tv", "TV", "Paid_Other"),
        (
            make_ad("latamoffline", None, "Posters"),
            "posters",
            "Mass-Media",
            "Paid_Other",
        ),
        (
            make_ad("ClickCast", None, "ZipRecruiter-7"),
            "ziprecruiter",
            None,
            "Paid_Other",
        ),
        (
            make_ad("naver", None, "Forward3D-Brand", "SEARCH"),
            "naver-brand",
            "SEARCH",
            "Paid_Other",
        ),
        (
            make_ad("forward3d", None, "forward3d-nonbrand", "search"),
            "naver-nonbrand",
            "search",
            "Paid_Other",
        ),
        (
            make_ad("naver", None, "forward3d-display", "display"),
            "naver-display",
            "display",
            "Paid_Other",
        ),
        (
            make_ad("naver", None, "forward3d-display", "search"),
            "naver",
            "search",
            "Paid_Other",
        ),
        (
            make_ad("yahoogemini", None, None, "Native"),
            "ynative",
            "Native",
            "Paid_Other",
        ),
        (
            make_ad("yahoogemini", None, None, "Native", city="4"),
            "ynative",
            "Programmatic Display",
            "Paid_Other",
        ),
    ]
    ads_df = make_input_df(
        spark, "ads", [case[0] | {"ad_id": ad_id} for ad_id, case in enumerate(cases)]
    )
    labelled_df = channels.label_ads(ads_df, make_input_df(spark, "cities", CITIES))
    assert rows(labelled_df, "ad_id", *LABEL_COLUMNS) == as_multiset(
        *((ad_id, *case[1:]) for ad_id, case in enumerate(cases))
    )


def test_ad_keys_use_null_placeholders_and_add_seventh_segment_for_facebook(spark):
    ads = [
        make_ad("AdWords", "Google", None, "Search", ""),
        make_ad("Facebook", "ig", "s", "Social", campaign="xNARAx"),
        make_ad("facebook", campaign=None, city=None),
    ]
    keys_df = channels.ad_channel_keys(
        make_input_df(spark, "ads", ads), make_input_df(spark, "cities", CITIES)
    )
    placeholder_prefix = "missing_mega_region-missing_publisher-missing_source-facebook-missing_group-missing_publisher"
    assert rows(keys_df, "mega_region", "key_set") == as_multiset(
        ("EMEA", "EMEA-Google-missing_source-AdWords-Search-"),
        ("EMEA", "EMEA-ig-s-Facebook-Social-nara-missing_sub_group"),
        (None, f"{placeholder_prefix}-missing_sub_group"),
    )


def test_signup_labels(spark):
    cases = {
        (None, None, "Partner_account"): ("organic", "Organic", "Organic"),
        (None, None, "Polymorph"): ("polymorph", "Polymorph", "Others"),
        (None, None, "R2D"): (None, None, "Polymorph"),
        (None, None, "DSR"): ("promo", "Promo", "Promo"),
        ("", "", "DSR"): ("", "", "Promo"),
        ("LocalTV", "mass-media", "Paid"): ("tv", "Mass-Media", "Paid_Other"),
        ("YouTube", "Search-Brand", "Paid"): ("youtube", "Video", "Paid_Brand"),
        ("x", "JobBoards", "Organic"): ("x", "JobBoards", "Paid_Other"),
        ("x", "Offline", "Unknown"): ("x", "Offline", "Organic"),
        (None, None, None): (None, None, "Others"),
    }
    attribution = [
        make_signup(
            "known",
            None,
            event_uuid=str(raw),
            sub_channel=raw[0],
            channel=raw[1],
            channel_group=raw[2],
        )
        for raw in cases
    ]
    signups_df = make_input_df(
        spark, "attribution", [*attribution, make_signup("no account", "x")]
    )
    labelled_df = channels.label_signups(
        signups_df, make_riders_with_location(spark, {"known": 1, "no signup": 1})
    )
    assert rows(labelled_df, "event_uuid", *LABEL_COLUMNS) == as_multiset(
        *((str(raw), *expected) for raw, expected in cases.items())
    )


def test_dictionary_merges_audiences_and_adds_job_boards(spark):
    products_by_network = {"both": ["Rider", "DRIVER"], "neither": ["meals", None]}
    ads = [
        make_ad(network) | {"product_name": name}
        for network, names in products_by_network.items()
        for name in names
    ]
    flagged_df = channels.union_with_audience_flags(
        channels.ad_channel_keys(
            make_input_df(spark, "ads", ads), make_input_df(spark, "cities", CITIES)
        ),
        channels.build_signup_channel_keys(
            make_input_df(spark, "attribution"), make_riders_with_location(spark, {})
        ),
    )
    regions_df = make_input_df(
        spark,
        "warehouse_cities",
        [{"mega_region": region} for region in ("X", "X", None)],
    )
    dictionary_df = channels.channel_dictionary(
        flagged_df, regions_df, F.current_timestamp()
    )
    assert rows(
        dictionary_df, "mega_region", "subchannel", "is_rider", "is_driver"
    ) == as_multiset(
        ("EMEA", "both", True, True),
        ("EMEA", "neither", False, False),
        ("X", "craigslist_adposter", False, True),
        ("X", "craigslist", False, True),
    )
