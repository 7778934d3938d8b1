"""Property-based tests: column expressions match a Python reference on arbitrary text and timestamps without raising."""

from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import as_multiset, make_input_df, rows
from touchloom.functions import campaign_names
from touchloom.functions.dates import utc_date, utc_month

NAME_FRAGMENTS = [
    "|",
    "||",
    "campaign_",
    "_",
    "_1_",
    "_1_-2",
    ">",
    ">>>",
    ">CiTy-",
    "-",
    "cm",
    "CM00",
    "7",
    "9" * 18,
    "\n",
]
NAME_STRATEGY = st.lists(
    st.sampled_from(NAME_FRAGMENTS) | st.text(max_size=2), max_size=14
).map("".join)

property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def split_part(text, delimiter, index):
    return next(iter(text.split(delimiter)[index:]), None) if text is not None else None


def expected_decoding(name):
    for marker in ("||", "campaign_"):
        name = name.split(marker)[:2][-1]
    country, city = (split_part(name, "_", index) or "" for index in (1, 2))
    first_digit = city.removeprefix("-")[:1]
    is_underscore_name = (
        (country + first_digit).isascii()
        and country.isdigit()
        and first_digit.isdigit()
    )
    digits = name[2:].partition("-")[0]
    is_managed_name = (
        name[:2].lower() == "cm"
        and "-" in name
        and digits.isascii()
        and digits.isdigit()
    )
    return (
        name,
        int(digits) if is_managed_name and int(digits) < 2**63 else None,
        city if is_underscore_name else None,
        (
            split_part(split_part(name, ">", 6), "-", 1)
            if ">city-" in name.lower()
            else None
        ),
    )


@property_test_settings
@given(names=st.lists(NAME_STRATEGY, min_size=40, max_size=60, unique=True))
def test_name_cleaning_and_decoding_match_python_reference(spark, names):
    names = [prefix + name for name in names for prefix in ("", "cM0", "_7_", "a>>>>>")]
    cleaned = campaign_names.strip_tracking_markers(F.col("campaign_name"))
    decoded = make_input_df(
        spark, "ads", [{"campaign_name": name} for name in names]
    ).select(
        cleaned,
        campaign_names.managed_id(cleaned),
        campaign_names.parse_underscore_name(cleaned)["city"],
        campaign_names.parse_caret_name(cleaned)["city"],
    )
    assert rows(decoded) == as_multiset(*map(expected_decoding, names))


@property_test_settings
@given(
    moments=st.lists(
        st.datetimes(datetime(1900, 1, 1), timezones=st.just(UTC)),
        min_size=30,
        unique=True,
    )
)
def test_dates_are_utc_regardless_of_session_time_zone(spark, moments):
    events = make_input_df(spark, "attribution", [{"event_ts": ts} for ts in moments])
    expected = ((ts.date(), ts.date().replace(day=1)) for ts in moments)
    assert rows(events, utc_date("event_ts"), utc_month("event_ts")) == as_multiset(
        *expected
    )
