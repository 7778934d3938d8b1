"""Incremental upserts for the rider, driver and order campaign tables.

Each published row contains the conversion ID and campaign name, which is all that attribute resolution needs.
A conversion can therefore be rebuilt from its existing rows and new touches without rereading historical input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom.functions.campaign_names import managed_id
from touchloom.operators import decoding
from touchloom.operators.ad_metadata import (
    build_campaign_rollup,
    combine_rollups,
    objective_vocabulary,
)
from touchloom.operators.campaign_tables import conversion_campaigns
from touchloom.operators.joins import skew_join, union_by_name
from touchloom.operators.resolution import resolve_attributes
from touchloom.operators.touches import (
    ID_COLUMNS,
    SIGNUP_ORIGINS,
    TOUCH_COLUMNS,
    drop_empty_campaign_names,
    filter_by_origin,
    select_touches,
)
from touchloom.plans.campaign_refresh import (
    CONVERSION_TABLES,
    ROLLUP_TABLE,
    VOCABULARY_TABLE,
)
from touchloom.sources.inputs import Inputs
from touchloom.sources.merged_table import RevisionPointerView, MergedTable
from touchloom.sources.scratch import materialize, scratch_scope
from touchloom.sources.tables import PublishError, ensure_database

HEAD_VIEW = "signup_campaigns_head"


def get_conversion_table(
    spark: SparkSession, name: str, origin: str, head: RevisionPointerView | None = None
) -> MergedTable:
    """Return an origin's table. Rows are rebuilt in groups keyed by ID, or by campaign name when the ID is null."""
    id_col = F.col(ID_COLUMNS[origin])
    group_keys = [id_col, F.when(id_col.isNull(), F.col("campaign_name"))]
    return MergedTable(
        spark, name, [ID_COLUMNS[origin], "campaign_name"], group_keys, head=head
    )


def as_table_keys(touches: DataFrame, origin: str) -> DataFrame:
    """Project an origin's touches onto its table's key columns (ID and campaign name)."""
    origin_touches = drop_empty_campaign_names(filter_by_origin(touches, origin))
    return origin_touches.selectExpr(
        f"row_uuid AS {ID_COLUMNS[origin]}", "cleaned_campaign AS campaign_name"
    )


def as_touches(rows: DataFrame, origin: str) -> DataFrame:
    """Convert rows from an origin's table back to the touch schema."""
    return rows.selectExpr(
        f"'{origin}' AS origin",
        f"{ID_COLUMNS[origin]} AS row_uuid",
        "campaign_name AS cleaned_campaign",
    )


def resolve_batch(
    touches: DataFrame,
    managed_campaigns: DataFrame,
    vocabulary: DataFrame,
    rollup: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Resolve a batch of conversions from all their touches; return the result and the matching ``rollup`` rows.

    Lookup tables are first filtered to the batch's campaigns, so a small batch does not shuffle them in full.
    """
    distinct_touches = materialize(touches.distinct())
    campaign_names = distinct_touches.selectExpr(
        "cleaned_campaign AS dma_campaign"
    ).distinct()
    managed_ids = campaign_names.select(managed_id(F.col("dma_campaign")).alias("id"))
    matched_campaigns = skew_join(managed_campaigns, managed_ids, ["id"], "left_semi")
    return resolve_attributes(
        distinct_touches, matched_campaigns, vocabulary
    ), rollup.join(campaign_names, "dma_campaign", "left_semi")


class SignupCampaignTables:
    """Rider and driver campaign tables in ``database``, maintained incrementally from numbered input batches.

    Instead of a load timestamp, each row has ``since_batch``: the batch that inserted or last changed it.
    The database also holds the cumulative ad rollup and objective vocabulary, so it cannot be shared with a full
    refresh. Changes to managed campaigns apply only to users whose rows are rebuilt afterwards.
    """

    def __init__(self, spark: SparkSession, database: str):
        ensure_database(spark, database)
        self._spark = spark
        self._vocabulary = MergedTable(
            spark, f"{database}.{VOCABULARY_TABLE}", ["spend_type"], part=F.lit(0)
        )
        self._rollup = MergedTable(
            spark, f"{database}.{ROLLUP_TABLE}", ["dma_campaign"]
        )
        self._head = RevisionPointerView(spark, f"{database}.{HEAD_VIEW}")
        self._signups = {
            origin: get_conversion_table(
                spark, f"{database}.{CONVERSION_TABLES[origin]}", origin, self._head
            )
            for origin in SIGNUP_ORIGINS
        }

    def merge(self, batch: int, inputs: Inputs) -> None:
        """Upsert a batch. ``inputs`` holds new ``ads`` and ``attribution`` rows and a full ``managed_campaigns`` snapshot.

        Only users with a new touch or a campaign affected by the new ads are rebuilt. Both tables are staged, then
        committed atomically. Merging a batch is idempotent. A failed batch must be retried first: merging any
        other batch raises ``PublishError``, because the failed batch's rows would be lost.
        """
        ads, attribution, managed_campaigns = map(
            inputs.read, ("ads", "attribution", "managed_campaigns")
        )
        touches = select_touches(attribution, SIGNUP_ORIGINS).select(*TOUCH_COLUMNS)
        head = self._head.read()
        if head.get("unfinished_batch", batch) != batch:
            raise PublishError(
                f"Batch {head['unfinished_batch']} did not finish; repeat it before batch {batch}"
            )
        self._head.move(revision=head["revision"], unfinished_batch=batch)
        with scratch_scope(self._spark):
            self._merge_ads(batch, ads)
            affected_by_origin = self._affected_rows(batch, touches, managed_campaigns)
            combined_touches = union_by_name(
                [
                    touches,
                    *(
                        as_touches(rows, origin)
                        for origin, rows in affected_by_origin.items()
                    ),
                ]
            )
            resolved, rollup = resolve_batch(
                combined_touches,
                managed_campaigns,
                self._vocabulary.read(),
                self._rollup.read(),
            )
            resolved = materialize(resolved)
            for origin, table in self._signups.items():
                existing_rows = affected_by_origin.get(origin)
                updated_rows = _with_since_batch(
                    conversion_campaigns(resolved, rollup, origin), existing_rows, batch
                )
                table.stage(existing_rows, updated_rows, head["revision"] + 1)
            self._head.move(revision=head["revision"] + 1, finished_batch=batch)
            for table in self._signups.values():
                table.compact()

    def read(self) -> DataFrame:
        """Return the union of both tables, with an ``origin`` column and the user ID renamed to ``row_uuid``."""
        return union_by_name(
            table.read()
            .withColumnRenamed(ID_COLUMNS[origin], "row_uuid")
            .selectExpr(f"'{origin}' AS origin", "*")
            for origin, table in self._signups.items()
        )

    def _merge_ads(self, batch: int, ads: DataFrame) -> None:
        objectives = objective_vocabulary(ads)
        if self._vocabulary.exists():
            objectives = materialize(
                objectives.join(self._vocabulary.read(), "spend_type", "left_anti")
            )
        self._vocabulary.replace(None, _with_since_batch(objectives, None, batch))
        self._rollup.merge(
            build_campaign_rollup(ads),
            lambda rows: _with_since_batch(combine_rollups(rows), rows, batch),
        )

    def _affected_rows(
        self, batch: int, touches: DataFrame, managed_campaigns: DataFrame
    ) -> dict[str, DataFrame]:
        """Return all existing rows, by origin, for users with a new touch, changed ads or a newly valid objective."""
        tables = {
            origin: table for origin, table in self._signups.items() if table.exists()
        }
        if not tables:
            return {}
        existing_touches = union_by_name(
            as_touches(table.read(), origin) for origin, table in tables.items()
        )
        changed_in_batch = F.col("since_batch") == batch
        affected_names = (
            self._rollup.read()
            .filter(changed_in_batch)
            .selectExpr("dma_campaign AS cleaned_campaign")
        )
        new_objectives = self._vocabulary.read().filter(changed_in_batch)
        if not new_objectives.isEmpty():
            affected_names = union_by_name(
                [
                    affected_names,
                    decoding.find_names_with_objectives(
                        existing_touches, managed_campaigns, new_objectives
                    ),
                ]
            )
        ad_affected_touches = skew_join(
            existing_touches,
            materialize(affected_names),
            ["cleaned_campaign"],
            "left_semi",
        )
        affected_touches = materialize(union_by_name([touches, ad_affected_touches]))
        return {
            origin: table.rows_for(as_table_keys(affected_touches, origin))
            for origin, table in tables.items()
        }


def _with_since_batch(
    rows: DataFrame, existing_rows: DataFrame | None, batch: int
) -> DataFrame:
    """Add ``since_batch``, preserving the value in ``existing_rows`` for unchanged rows and using ``batch`` otherwise."""
    if existing_rows is None or "since_batch" not in existing_rows.columns:
        return rows.withColumn("since_batch", F.lit(batch))
    versioned_rows = existing_rows.dropna(subset="since_batch")
    return skew_join(
        rows, versioned_rows, rows.columns, "left", nulls_match=True
    ).fillna(batch, "since_batch")
