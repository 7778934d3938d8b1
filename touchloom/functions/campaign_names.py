"""Parse campaign attributes from the three campaign naming conventions.

managed     ``cm1001-anything``: the number is the id of a row in ``managed_campaigns``
underscore  ``publisher_44_92_geo_product_adtype_objective_billing_language_audience``
caret       ``network>theme>product>adtype>language>country-44>city-92``

A name may match several conventions. Each one produces an *attribute struct* with an ``applies`` flag and the
ten ``ATTRIBUTES``, which are null where the convention provides no value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchloom.functions.text import extract_integer, null_string

# Attributes a campaign name can encode, in the field order of the underscore convention.
ATTRIBUTES = (
    "publisher",
    "country",
    "city",
    "geo",
    "product",
    "ad_type",
    "objective",
    "billing_type",
    "language",
    "targeting_group",
)

# Fallback for campaign names that do not specify an objective found in the ads.
UNKNOWN_OBJECTIVE = "OTHERS"

# Delimiters that trackers add around a campaign name, outermost first.
TRACKING_MARKERS = ("||", "campaign_")

# Patterns that identify each convention.
MANAGED_PREFIX = r"(?i)^cm([0-9]+)-"
UNDERSCORE_PREFIX = r"^[^_]*_[0-9]+_-?[0-9]"
CARET_MARKER = ">city-"


def strip_tracking_markers(name: Column) -> Column:
    """For each tracking marker in a name, keep the text after its first occurrence, up to the second if any."""
    for marker in map(F.lit, TRACKING_MARKERS):
        name = F.when(
            name.contains(marker), F.split_part(name, marker, F.lit(2))
        ).otherwise(name)
    return name


def managed_id(name: Column) -> Column:
    """Extract the managed campaign id from a name's prefix; null if it is missing or overflows 64 bits."""
    return extract_integer(name, MANAGED_PREFIX, "bigint")


def extract_managed_id_text(name: Column) -> Column:
    """Extract the managed campaign id as a string of any length without leading zeros; null if it is missing."""
    digits = F.nullif(F.regexp_extract(name, MANAGED_PREFIX, 1), F.lit(""))
    return F.regexp_replace(digits, "^0+(?=[0-9])", "")


def is_underscore_name(name: Column) -> Column:
    """Return whether the second field is numeric and the third starts with a number, possibly negative."""
    return name.rlike(UNDERSCORE_PREFIX)


def is_caret_name(name: Column) -> Column:
    """Return whether a name contains a city segment (case-insensitive)."""
    return F.lower(name).contains(CARET_MARKER)


def build_managed_attributes() -> Column:
    """Build the attribute struct of a ``managed_campaigns`` row, used for names that reference its id."""
    return _build_attribute_struct(
        F.lit(True),
        publisher=F.col("sub_channel"),
        country=F.col("country_id").cast("string"),
        city=F.col("city_id").cast("string"),
        product=F.col("product"),
        ad_type=F.col("platform"),
        objective=F.col("objective"),
        billing_type=F.col("bid_type"),
        language=F.col("language"),
    )


def parse_underscore_name(name: Column) -> Column:
    """Parse all ten attributes by position. Missing fields are null and empty fields stay empty."""
    applies = is_underscore_name(name)
    fields = F.when(applies, F.split(name, "_", len(ATTRIBUTES) + 1))
    return _build_attribute_struct(
        applies,
        **{field: F.get(fields, index) for index, field in enumerate(ATTRIBUTES)},
    )


def parse_caret_name(name: Column) -> Column:
    """Parse product, ad type, country and city by position. The last two use the format ``label-value``."""
    applies = is_caret_name(name)
    segments = F.when(applies, F.split(name, ">"))
    return _build_attribute_struct(
        applies,
        product=F.get(segments, 2),
        ad_type=F.get(segments, 3),
        country=_extract_segment_value(F.get(segments, 5)),
        city=_extract_segment_value(F.get(segments, 6)),
    )


def coalesce_attributes(*struct_cols: str) -> list[Column]:
    """Coalesce each attribute across the named struct columns, in order. Empty strings are not treated as null."""
    candidates = {
        field: ", ".join(f"{struct_col}.{field}" for struct_col in struct_cols)
        for field in ATTRIBUTES
    }
    return [
        F.expr(f"coalesce({values}) AS {field}") for field, values in candidates.items()
    ]


def _extract_segment_value(segment: Column) -> Column:
    return F.get(F.split(segment, "-"), 1)


def _build_attribute_struct(applies: Column, **stated: Column) -> Column:
    null_value = null_string()
    return F.struct(
        applies.alias("applies"),
        *(stated.get(name, null_value).alias(name) for name in ATTRIBUTES),
    )
