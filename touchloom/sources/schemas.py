"""Schema definitions and validation for the seven input tables."""

from pyspark.sql import DataFrame

INPUT_COLUMNS = {
    "ads": {
        "ad_id": "bigint",
        "campaign_name": "string",
        "country_id": "string",
        "city_id": "string",
        "product_name": "string",
        "billing_type": "string",
        "os_targeted": "string",
        "objective_name": "string",
        "publisher_name": "string",
        "channel_name": "string",
        "source": "string",
        "channel_group": "string",
        "channel_sub_group": "string",
        "loaded_ts": "timestamp",
    },
    "attribution": {
        "entity_id": "string",
        "entity_type": "string",
        "event_uuid": "string",
        "event_type": "string",
        "attribution_type": "string",
        "campaign_name": "string",
        "campaign_tag": "string",
        "sub_channel": "string",
        "channel": "string",
        "channel_group": "string",
        "event_ts": "timestamp",
        "loaded_ts": "timestamp",
    },
    "managed_campaigns": {
        "id": "bigint",
        "sub_channel": "string",
        "country_id": "bigint",
        "city_id": "bigint",
        "product": "string",
        "platform": "string",
        "objective": "string",
        "bid_type": "string",
        "language": "string",
    },
    "riders": {"user_uuid": "string", "signup_city_id": "bigint"},
    "drivers": {"driver_uuid": "string", "signup_city_id": "bigint"},
    "cities": {
        "city_id": "bigint",
        "city_name": "string",
        "country_id": "bigint",
        "mega_region": "string",
    },
    "warehouse_cities": {
        "city_id": "bigint",
        "city_name": "string",
        "mega_region": "string",
    },
}

# Identifier and timestamp columns. Required by the reports, but optional for the two refresh jobs.
METADATA_COLUMNS = {
    "ads": ("ad_id", "loaded_ts"),
    "attribution": ("event_ts", "loaded_ts"),
    "cities": ("city_name",),
    "warehouse_cities": ("city_id", "city_name"),
}

# The expected unique key of each table. The sources do not enforce these keys.
EXPECTED_UNIQUE_KEYS = {
    "ads": ("ad_id",),
    "attribution": ("event_uuid", "attribution_type"),
    "managed_campaigns": ("id",),
    "riders": ("user_uuid",),
    "drivers": ("driver_uuid",),
    "cities": ("city_id",),
    "warehouse_cities": ("city_id",),
}

_NARROW_INTEGERS = ("tinyint", "smallint", "int")


class InputError(ValueError):
    """Raised when an input or required column is missing, or a column cannot be cast losslessly."""


def get_schema_ddl(table: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in INPUT_COLUMNS[table].items())


def conform_to_schema(
    df: DataFrame, table: str, *, complete: bool = False
) -> DataFrame:
    """Select the declared columns of ``table`` and cast them to their declared types, dropping any others.

    Metadata columns are optional unless ``complete`` is set.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    optional_columns = () if complete else METADATA_COLUMNS.get(table, ())
    select_exprs, errors = [], []
    for name, expected_type in INPUT_COLUMNS[table].items():
        if name not in actual_types:
            if name not in optional_columns:
                errors.append(f"column {name} is missing")
        elif cast_expr := _build_cast_expr(name, actual_types[name], expected_type):
            select_exprs.append(cast_expr)
        else:
            errors.append(
                f"column {name} has type {actual_types[name]}, expected {expected_type}"
            )
    if errors:
        raise InputError(f"Input table {table}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)


def _build_cast_expr(name: str, actual_type: str, expected_type: str) -> str | None:
    if actual_type == expected_type:
        return name
    if actual_type == "void" or (
        expected_type == "bigint" and actual_type in _NARROW_INTEGERS
    ):
        return f"CAST({name} AS {expected_type}) AS {name}"
    if expected_type == "timestamp" and actual_type == "timestamp_ntz":
        # Interpret timezone-naive timestamps as UTC, regardless of the session time zone.
        return f"CAST(CAST({name} AS string) || 'Z' AS timestamp) AS {name}"
    return None
