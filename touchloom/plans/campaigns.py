"""Entry points for the campaign job and its individual steps.

Steps that write a table accept a target ``database``, which defaults to a sandbox in the scratch directory.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchloom.functions.dates import load_time
from touchloom.operators import ad_metadata, campaign_tables, decoding
from touchloom.operators.history import build_dictionary_history
from touchloom.operators.resolution import resolve_attributes
from touchloom.operators.touches import (
    DRIVER,
    ORDER,
    ORIGINS,
    RIDER,
    SIGNUP_ORIGINS,
    TOUCH_COLUMNS,
    select_touches,
)
from touchloom.plans import campaign_refresh as job
from touchloom.sources.inputs import Inputs, Source
from touchloom.sources.scratch import materialize, scratch_scope
from touchloom.sources.tables import publish, overwrite_table, resolve_target_database

HISTORY_TABLE = "campaign_history"


def read_touches(inputs: Inputs, origins: Sequence[str] = ORIGINS) -> DataFrame:
    """Read touches from the attribution table, with cleaned campaign names."""
    return select_touches(inputs.read("attribution"), origins)


def load_decoding_tables(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Load the lookup tables for decoding campaign names: managed campaigns and valid objectives.

    The objectives are materialized so the optimizer sees their small size, regardless of the size of ``ads``.
    """
    return inputs.read("managed_campaigns"), materialize(
        ad_metadata.objective_vocabulary(inputs.read("ads"))
    )


def objective_vocabulary(
    spark: SparkSession, source: Source, database: str | None = None
) -> DataFrame:
    """Write the valid campaign objectives: all objectives found in ``ads``, uppercased."""
    inputs = Inputs.of(spark, source)
    vocabulary = ad_metadata.objective_vocabulary(inputs.read("ads"))
    return overwrite_table(
        vocabulary,
        _qualified_table_name(inputs, "working", database, job.VOCABULARY_TABLE),
    )


def ad_campaign_rollup(
    spark: SparkSession, source: Source, database: str | None = None
) -> DataFrame:
    """Write one row of aggregated ad metadata per campaign name."""
    inputs = Inputs.of(spark, source)
    return overwrite_table(
        ad_metadata.build_campaign_rollup(inputs.read("ads")),
        _qualified_table_name(inputs, "working", database, job.ROLLUP_TABLE),
    )


def campaign_touches(spark: SparkSession, source: Source) -> DataFrame:
    """Return attributed rider signups, driver signups and orders that have a campaign name."""
    return read_touches(Inputs.of(spark, source)).select(
        "origin", "row_uuid", "raw_campaign"
    )


def clean_campaign_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each touch with its campaign name before and after stripping tracking markers."""
    touches = read_touches(Inputs.of(spark, source))
    return touches.select("origin", "row_uuid", "raw_campaign", "cleaned_campaign")


def decode_managed_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Return touches whose name starts with a managed-campaign ID, joined to that campaign's settings."""
    inputs = Inputs.of(spark, source)
    touches = read_touches(inputs).select(*TOUCH_COLUMNS)
    return decoding.decode_managed(touches, inputs.read("managed_campaigns"))


def decode_underscore_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Return touches that follow the underscore naming convention, with the ten parsed fields."""
    return decoding.decode_underscore(
        read_touches(Inputs.of(spark, source)).select(*TOUCH_COLUMNS)
    )


def decode_caret_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Return touches that follow the ``>`` naming convention, with the parsed product, ad type, country and city."""
    return decoding.decode_caret(
        read_touches(Inputs.of(spark, source)).select(*TOUCH_COLUMNS)
    )


def resolve_campaign_attributes(
    spark: SparkSession, source: Source, database: str | None = None
) -> DataFrame:
    """Write the attributes of each rider, driver and order, merged across all its attributed campaign names."""
    inputs = Inputs.of(spark, source)
    with scratch_scope(spark):
        return overwrite_table(
            _load_resolved_touches(inputs, ORIGINS),
            _qualified_table_name(inputs, "working", database, job.RESOLVED_TABLE),
        )


def resolve_campaigns_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each touch from its own campaign name only, so attributes are never mixed across campaigns."""
    inputs = Inputs.of(spark, source)
    return decoding.resolve_by_name(read_touches(inputs), *load_decoding_tables(inputs))


def rider_campaigns(
    spark: SparkSession,
    source: Source,
    load_ts: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish attributed rider signups with decoded campaign attributes and ad metadata."""
    return _publish_conversions(
        Inputs.of(spark, source), RIDER, load_ts, "working", database
    )


def driver_campaigns(
    spark: SparkSession,
    source: Source,
    load_ts: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish attributed driver signups with decoded campaign attributes and ad metadata."""
    return _publish_conversions(
        Inputs.of(spark, source), DRIVER, load_ts, "working", database
    )


def order_campaigns(
    spark: SparkSession,
    source: Source,
    load_ts: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish attributed orders with decoded campaign attributes and ad metadata."""
    return _publish_conversions(
        Inputs.of(spark, source), ORDER, load_ts, "publishing", database
    )


def campaign_dictionary(
    spark: SparkSession,
    source: Source,
    load_ts: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the campaign dictionary, which combines each name's decoded attributes with its ad metadata."""
    inputs = Inputs.of(spark, source)
    rollup = ad_metadata.build_campaign_rollup(inputs.read("ads"))
    with scratch_scope(spark):
        campaigns = materialize(
            campaign_tables.get_signup_campaigns(
                _load_resolved_touches(inputs, SIGNUP_ORIGINS)
            )
        )
        dictionary = campaign_tables.campaign_dictionary(
            campaigns, rollup, load_time(load_ts)
        )
        return publish(
            dictionary,
            _qualified_table_name(inputs, "publishing", database, job.DICTIONARY_TABLE),
        )


def campaign_history(
    spark: SparkSession, source: Source, database: str | None = None
) -> DataFrame:
    """Publish all current and historical campaign dictionary rows with their effective date ranges."""
    inputs = Inputs.of(spark, source)
    attribution, ads = (
        inputs.read(table, complete=True) for table in ("attribution", "ads")
    )
    with scratch_scope(spark):
        history = build_dictionary_history(
            select_touches(attribution, SIGNUP_ORIGINS),
            ads,
            inputs.read("managed_campaigns"),
        )
        return publish(
            history,
            _qualified_table_name(inputs, "publishing", database, HISTORY_TABLE),
        )


def campaign_refresh(
    spark: SparkSession,
    source: Source,
    load_ts: datetime | None = None,
    working_db: str | None = None,
    publishing_db: str | None = None,
) -> DataFrame:
    """Run a full campaign refresh and return the union of its four published tables, tagged by ``table_name``."""
    inputs = Inputs.of(spark, source)
    working_db = resolve_target_database(inputs, "campaign_job_working", working_db)
    publishing_db = resolve_target_database(
        inputs, "campaign_job_publishing", publishing_db
    )
    return campaign_tables.union_published_tables(
        job.refresh_campaigns(inputs, working_db, publishing_db, load_ts)
    )


def _load_resolved_touches(inputs: Inputs, origins: Sequence[str]) -> DataFrame:
    return resolve_attributes(
        job.materialize_touches(inputs.read("attribution"), origins),
        *load_decoding_tables(inputs),
    )


def _publish_conversions(
    inputs: Inputs,
    origin: str,
    load_ts: datetime | None,
    db_role: str,
    database: str | None,
) -> DataFrame:
    rollup = ad_metadata.build_campaign_rollup(inputs.read("ads"))
    with scratch_scope(inputs.spark):
        conversions = campaign_tables.conversion_campaigns(
            _load_resolved_touches(inputs, [origin]), rollup, origin
        )
        table = _qualified_table_name(
            inputs, db_role, database, job.CONVERSION_TABLES[origin]
        )
        return publish(conversions.select("*", load_time(load_ts)), table)


def _qualified_table_name(
    inputs: Inputs, db_role: str, database: str | None, table_name: str
) -> str:
    return f"{resolve_target_database(inputs, f'campaign_steps_{db_role}', database)}.{table_name}"
