"""Full campaign refresh: decode attributed signups and orders, join ad metadata, and publish four tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from touchloom.functions.dates import load_time
from touchloom.operators.ad_metadata import build_campaign_rollup, objective_vocabulary
from touchloom.operators.campaign_tables import (
    campaign_dictionary,
    conversion_campaigns,
    get_signup_campaigns,
)
from touchloom.operators.decoding import resolve_by_name
from touchloom.operators.resolution import resolve_attributes
from touchloom.operators.touches import (
    DRIVER,
    ORDER,
    ORIGINS,
    RIDER,
    TOUCH_COLUMNS,
    select_touches,
)
from touchloom.sources.inputs import Inputs
from touchloom.sources.scratch import materialize, scratch_scope
from touchloom.sources.tables import (
    DEFAULT_OPTIONS,
    Audit,
    WriteOptions,
    ensure_database,
    publish,
    overwrite_table,
)

VOCABULARY_TABLE = "objective_vocabulary"
ROLLUP_TABLE = "ad_campaign_rollup"
RESOLVED_TABLE = "resolve_campaign_attributes"
CONVERSION_TABLES = {
    RIDER: "rider_campaigns",
    DRIVER: "driver_campaigns",
    ORDER: "order_campaigns",
}
DICTIONARY_TABLE = "campaign_dictionary"


def get_published_table_names(working_db: str, publishing_db: str) -> dict[str, str]:
    """Map each of the four outputs to its qualified table name, in publish order."""
    databases = {
        CONVERSION_TABLES[RIDER]: working_db,
        CONVERSION_TABLES[DRIVER]: working_db,
        CONVERSION_TABLES[ORDER]: publishing_db,
        DICTIONARY_TABLE: publishing_db,
    }
    return {name: f"{database}.{name}" for name, database in databases.items()}


def materialize_touches(
    attribution: DataFrame, origins: Sequence[str] = ORIGINS
) -> DataFrame:
    """Materialize the three touch columns in a single scan so that every resolution pass sees the same rows."""
    return materialize(select_touches(attribution, origins).select(*TOUCH_COLUMNS))


def refresh_campaigns(
    inputs: Inputs,
    working_db: str,
    publishing_db: str,
    load_ts: datetime | None = None,
    *,
    by_name: bool = False,
    options: WriteOptions = DEFAULT_OPTIONS,
    audit: Audit | None = None,
) -> dict[str, DataFrame]:
    """Rebuild the campaign tables from ``attribution``, ``ads`` and ``managed_campaigns``.

    Three intermediate tables and the rider and driver tables are written to ``working_db``; the order table
    and the campaign dictionary are written to ``publishing_db``. The four outputs are published sequentially,
    each only once fully written, and returned keyed by name. The job is safe to rerun after a failure at any step.

    With ``by_name``, each touch is decoded from its own name only, avoiding fan-out for IDs with multiple names.
    """
    attribution, ads, managed_campaigns = map(
        inputs.read, ("attribution", "ads", "managed_campaigns")
    )
    load_ts_col = load_time(load_ts)
    for database in (working_db, publishing_db):
        ensure_database(inputs.spark, database)

    vocabulary = overwrite_table(
        objective_vocabulary(ads), f"{working_db}.{VOCABULARY_TABLE}", options
    )
    rollup = overwrite_table(
        build_campaign_rollup(ads), f"{working_db}.{ROLLUP_TABLE}", options
    )
    with scratch_scope(inputs.spark):
        resolve = resolve_by_name if by_name else resolve_attributes
        resolved = resolve(
            materialize_touches(attribution), managed_campaigns, vocabulary
        )
        resolved = overwrite_table(
            resolved, f"{working_db}.{RESOLVED_TABLE}", options, partition_by=["origin"]
        )

    outputs = {
        name: conversion_campaigns(resolved, rollup, origin).select("*", load_ts_col)
        for origin, name in CONVERSION_TABLES.items()
    }
    outputs[DICTIONARY_TABLE] = campaign_dictionary(
        get_signup_campaigns(resolved), rollup, load_ts_col
    )
    return {
        name: publish(outputs[name], table, options, audit=audit)
        for name, table in get_published_table_names(working_db, publishing_db).items()
    }
