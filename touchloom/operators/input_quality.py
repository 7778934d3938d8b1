"""Data quality metrics for duplicate rows and invalid keys, which cause row loss or join fan-out downstream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.functions.campaign_names import strip_tracking_markers
from touchloom.functions.dates import utc_date
from touchloom.functions.text import normalise_text
from touchloom.operators.touches import (
    IN_HOUSE_ATTRIBUTION_MODEL,
    is_conversion,
    tracked_id,
    tracked_name,
)

# Statuses of valid attribution rows. Any other status indicates a tracking error.
VALID_STATUSES = ("used", "no_name", "out_of_scope")


def compute_key_metrics(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a single row with counts of total rows, duplicate rows, null-key rows and conflicting keys.

    A key is conflicting if it contains no nulls and maps to more than one distinct row.
    """
    key_counts = (
        df.groupBy(*df.columns)
        .count()
        .groupBy(*key_columns)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
        .withColumn(
            "has_null",
            F.expr(" OR ".join(f"{column} IS NULL" for column in key_columns)),
        )
    )
    return key_counts.selectExpr(
        "zeroifnull(sum(copies)) AS row_count",
        "zeroifnull(sum(copies - versions)) AS repeated_rows",
        "zeroifnull(sum(copies) FILTER (WHERE has_null)) AS null_key_rows",
        "count_if(versions > 1 AND NOT has_null) AS conflicting_keys",
    )


def attribution_status() -> Column:
    """Return a status indicating whether the campaign job uses an attribution row, or why it does not."""
    name = tracked_name()
    credited_status = (
        F.when(
            name != "",
            F.when(strip_tracking_markers(name) == "", "cleaned_to_empty").otherwise(
                _tracked_id_status()
            ),
        )
        .when(
            (F.col("campaign_name") != "") | (F.col("campaign_tag") != ""),
            "name_in_other_column",
        )
        .otherwise("no_name")
    )
    model, entity, event = (
        F.col(f"{prefix}_type") for prefix in ("attribution", "entity", "event")
    )
    matches_when_normalised = (
        normalise_text(model) == IN_HOUSE_ATTRIBUTION_MODEL
    ) & is_conversion(normalise_text(entity), normalise_text(event), spelling=str.lower)
    return (
        F.when(
            (model == IN_HOUSE_ATTRIBUTION_MODEL)
            & is_conversion(F.lower(entity), event),
            credited_status,
        )
        .when(model.isNull() | entity.isNull() | event.isNull(), "missing_type")
        .when(matches_when_normalised, "misspelt_type")
        .otherwise("out_of_scope")
    )


def get_invalid_rows(attribution: DataFrame) -> DataFrame:
    """Return rows with tracking errors, including duplicates, unchanged except for an added ``status`` column."""
    return attribution.withColumn("status", attribution_status()).filter(_is_invalid())


def count_daily_statuses(attribution: DataFrame) -> DataFrame:
    """Count rows by UTC load date and ``status``."""
    grouped = attribution.groupBy(
        utc_date("loaded_ts").alias("load_date"), attribution_status().alias("status")
    )
    daily_counts = grouped.agg(F.count("*").alias("row_count"))
    return daily_counts.select(
        "load_date", "status", _is_invalid().alias("quarantined"), "row_count"
    )


def _tracked_id_status() -> Column:
    return F.when(tracked_id().isNull(), "no_id").otherwise("used")


def _is_invalid() -> Column:
    return ~F.col("status").isin(*VALID_STATUSES)
