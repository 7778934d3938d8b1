"""Channel refresh job: extract raw labels from ads and signups, map them to a shared taxonomy and publish them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from touchloom.functions.dates import load_time
from touchloom.operators import channels
from touchloom.operators.geography import as_accounts, resolve_account_regions
from touchloom.operators.joins import union_by_name
from touchloom.operators.touches import DRIVER, RIDER, SIGNUP_ORIGINS, filter_by_origin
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

ACCOUNT_INPUTS = {RIDER: "riders", DRIVER: "drivers"}

AD_KEYS_TABLE = "ad_channel_keys"
SIGNUP_KEYS_TABLES = {RIDER: "rider_channel_keys", DRIVER: "driver_channel_keys"}
DICTIONARY_TABLE = "channel_dictionary"


def read_accounts(inputs: Inputs, origins: Sequence[str] = SIGNUP_ORIGINS) -> DataFrame:
    """Read and union the account tables for the given origins."""
    return union_by_name(
        as_accounts(inputs.read(ACCOUNT_INPUTS[origin]), origin) for origin in origins
    )


def read_accounts_with_regions(
    inputs: Inputs, origins: Sequence[str] = SIGNUP_ORIGINS
) -> DataFrame:
    """Read the accounts for the given origins and resolve their signup regions."""
    return resolve_account_regions(
        read_accounts(inputs, origins), inputs.read("cities")
    )


def refresh_channels(
    inputs: Inputs,
    working_db: str,
    publishing_db: str,
    load_ts: datetime | None = None,
    *,
    options: WriteOptions = DEFAULT_OPTIONS,
    audit: Audit | None = None,
) -> DataFrame:
    """Rebuild and return the channel dictionary from ads, signups, accounts and both city tables.

    Raw ad, rider and driver labels are written to three tables in the working database. The dictionary
    becomes visible in the publishing database only once it is fully written.
    """
    ad_keys = channels.ad_channel_keys(inputs.read("ads"), inputs.read("cities"))
    signup_keys = channels.build_signup_channel_keys(
        inputs.read("attribution"), read_accounts_with_regions(inputs)
    )
    warehouse_cities = inputs.read("warehouse_cities")
    resolved_load_ts = load_time(load_ts)
    for database in (working_db, publishing_db):
        ensure_database(inputs.spark, database)

    with scratch_scope(inputs.spark):
        ad_keys = overwrite_table(ad_keys, f"{working_db}.{AD_KEYS_TABLE}", options)
        signup_keys = materialize(signup_keys)
        for origin, table in SIGNUP_KEYS_TABLES.items():
            overwrite_table(
                filter_by_origin(signup_keys, origin).drop("origin"),
                f"{working_db}.{table}",
                options,
            )
        dictionary = channels.channel_dictionary(
            channels.union_with_audience_flags(ad_keys, signup_keys),
            warehouse_cities,
            resolved_load_ts,
        )
        return publish(
            dictionary, f"{publishing_db}.{DICTIONARY_TABLE}", options, audit=audit
        )
