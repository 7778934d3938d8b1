"""Select conversions and campaign touches from the attribution table.

A *conversion* is a rider signup, a driver signup or an order, as indicated by ``origin``. A *touch* is a
conversion that the in-house model attributes to a named campaign. These functions preserve the ``attribution``
columns for downstream steps and rely on Spark's column pruning. Requesting fewer origins narrows the scan.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.functions.campaign_names import strip_tracking_markers


class TrackingSpec(NamedTuple):
    """How an origin's conversions are recorded in the attribution table. Only the entity type is case-insensitive."""

    entity_type: str
    event_types: tuple[str, ...]
    id_column: str
    name_column: str


RIDER, DRIVER, ORDER = ORIGINS = ("rider", "driver", "eats_order")
SIGNUP_ORIGINS = (RIDER, DRIVER)

# The attribution model used to credit conversions, and the tracking spec for each origin.
IN_HOUSE_ATTRIBUTION_MODEL = "lca"
TRACKING_SPECS = {
    RIDER: TrackingSpec("rider", ("Signup",), "entity_id", "campaign_name"),
    DRIVER: TrackingSpec("driver", ("Signup",), "entity_id", "campaign_tag"),
    ORDER: TrackingSpec(
        "eater", ("Order", "FirstOrder"), "event_uuid", "campaign_name"
    ),
}

# ID column for each origin in the account tables and published tables.
ID_COLUMNS = {RIDER: "user_uuid", DRIVER: "driver_uuid", ORDER: "workflow_uuid"}

TOUCH_COLUMNS = ("origin", "row_uuid", "cleaned_campaign")


def filter_in_house_model(attribution: DataFrame) -> DataFrame:
    """Filter to rows from the in-house attribution model."""
    return attribution.filter(F.col("attribution_type") == IN_HOUSE_ATTRIBUTION_MODEL)


def select_conversions(
    attribution: DataFrame, origins: Sequence[str] = ORIGINS
) -> DataFrame:
    """Select signups and orders from all attribution models and add an ``origin`` column."""
    conversion_filter = is_conversion(
        F.lower("entity_type"), F.col("event_type"), origins
    )
    # Case-insensitive predicates cannot be pushed down to the scan, so add a separate filter on event type.
    pushdown_filter = F.col("event_type").isin(
        *sorted(
            {name for origin in origins for name in TRACKING_SPECS[origin].event_types}
        )
    )
    origin = _case_by_origin({origin: origin for origin in origins}, F.lit)
    return attribution.filter(pushdown_filter & conversion_filter).withColumn(
        "origin", origin
    )


def is_conversion(
    entity_type: Column,
    event_type: Column,
    origins: Sequence[str] = ORIGINS,
    spelling: Callable[[str], str] = str,
) -> Column:
    """Build a conversion predicate. ``entity_type`` must be lowercase; ``spelling`` formats the expected event types."""
    specs = (TRACKING_SPECS[origin] for origin in origins)
    return reduce(
        or_,
        (
            event_type.isin(*map(spelling, spec.event_types))
            & (entity_type == spec.entity_type)
            for spec in specs
        ),
    )


def select_signups(attribution: DataFrame) -> DataFrame:
    """Select rider and driver signups attributed by the in-house model, with or without a campaign."""
    return select_conversions(filter_in_house_model(attribution), SIGNUP_ORIGINS)


def tracked_name(origins: Sequence[str] = ORIGINS) -> Column:
    """Return the campaign name from the column that is reliable for the row's entity type."""
    return _case_by_origin(
        {origin: TRACKING_SPECS[origin].name_column for origin in origins}, F.col
    )


def tracked_id(origins: Sequence[str] = ORIGINS) -> Column:
    """Return the conversion ID from the column configured for the row's entity type."""
    return _case_by_origin(
        {origin: TRACKING_SPECS[origin].id_column for origin in origins}, F.col
    )


def select_touches(
    attribution: DataFrame, origins: Sequence[str] = ORIGINS
) -> DataFrame:
    """Select touches, including duplicates, and add ``row_uuid``, ``raw_campaign`` and ``cleaned_campaign``.

    Signups are keyed by entity ID and orders by event UUID. A campaign name may be empty after cleaning.
    """
    return (
        select_conversions(filter_in_house_model(attribution), origins)
        .withColumns(
            {"row_uuid": tracked_id(origins), "raw_campaign": tracked_name(origins)}
        )
        .filter("raw_campaign != ''")
        .withColumn("cleaned_campaign", strip_tracking_markers(F.col("raw_campaign")))
    )


def drop_empty_campaign_names(df: DataFrame) -> DataFrame:
    """Drop rows whose campaign name is empty after stripping tracking markers."""
    return df.filter("cleaned_campaign != ''")


def filter_by_origin(df: DataFrame, *origins: str) -> DataFrame:
    """Filter to rows from the given origins."""
    return df.filter(F.col("origin").isin(*origins))


def count_touches(touches: DataFrame, *group_columns: str) -> DataFrame:
    """Count touches by cleaned campaign name and any additional ``group_columns``."""
    return touches.groupBy(*group_columns, "cleaned_campaign").agg(
        F.count("*").alias("touches")
    )


def _case_by_origin(
    values_by_origin: dict[str, str], to_column: Callable[[str], Column]
) -> Column:
    """Build a CASE expression mapping each entity type to its origin's value, defaulting to the last value."""
    *_, default = values_by_origin.values()
    case_expr = to_column(default)
    for origin, value in values_by_origin.items():
        if value != default:
            case_expr = F.when(
                F.lower("entity_type") == TRACKING_SPECS[origin].entity_type,
                to_column(value),
            ).otherwise(case_expr)
    return case_expr
