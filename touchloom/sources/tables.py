"""Write and publish results as compressed ORC tables in the catalog.

Tables are named ``database.table``. Each gets an ownership property on creation, and tables without it are never
replaced.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchloom.sources.file_system import qualify_path
from touchloom.sources.inputs import Inputs
from touchloom.sources.scratch import new_scratch_path

ORC_CODECS = ("zstd", "zlib", "snappy", "lz4", "none")

STAGING_SUFFIX = "__staging"
BACKUP_SUFFIX = "__retired"
OWNERSHIP_PROPERTY = "touchloom.replaceable"

# Called with the table name and its staged rows; raising an error aborts the publish.
Audit = Callable[[str, DataFrame], None]

log = logging.getLogger(__name__)


class PublishError(RuntimeError):
    """Raised when a new version of a table is rejected. The existing version is left unchanged."""


@dataclass(frozen=True)
class WriteOptions:
    """Table write options. Merging small files costs a shuffle; statistics help downstream query planning."""

    compression: str = "zstd"
    merge_small_files: bool = False
    gather_statistics: bool = False


DEFAULT_OPTIONS = WriteOptions()


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing by ``keys`` into ``count`` buckets. A join on exactly these keys does not shuffle the table."""

    keys: Sequence[str]
    count: int


def quote_identifier(name: str) -> str:
    """Quote a database or table name for safe use in a SQL statement."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` in the warehouse if it does not exist."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")


def resolve_target_database(inputs: Inputs, label: str, database: str | None) -> str:
    """Get or create a job's output database: ``database`` if given, otherwise a sandbox specific to its inputs."""
    if database is None:
        return get_or_create_sandbox_database(inputs.spark, label, inputs.identity)
    ensure_database(inputs.spark, database)
    return database


def get_or_create_sandbox_database(
    spark: SparkSession, label: str, subject: str
) -> str:
    """Return a database in the shared scratch directory, for results that need not outlive the application.

    Within an application, the same label and subject resolve to the same database, so a rerun replaces only its
    own tables.
    """
    return _ensure_database_at(
        spark,
        label,
        f"{spark.conf.get('spark.app.id')} {subject}",
        new_scratch_path(spark),
    )


def get_or_create_database_in_dir(spark: SparkSession, label: str, folder: str) -> str:
    """Return the database located at ``folder``, creating it on first use."""
    return _ensure_database_at(spark, label, folder, folder)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read ``table``, so that changes made by other sessions are visible."""
    spark.catalog.refreshTable(quote_identifier(table))
    return spark.table(quote_identifier(table))


def create_table(
    template_df: DataFrame,
    table: str,
    options: WriteOptions = DEFAULT_OPTIONS,
    partition_by: Sequence[str] = (),
    buckets: BucketSpec | None = None,
) -> None:
    """Create an empty ORC table with the schema of ``template_df``."""
    columns_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in template_df.dtypes)
    layout = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    if buckets:
        keys = ", ".join(buckets.keys)
        layout += (
            f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets.count:d} BUCKETS"
        )
    template_df.sparkSession.sql(
        f"""CREATE TABLE {quote_identifier(table)} ({columns_ddl}) USING ORC
        OPTIONS (compression :codec, partitionOverwriteMode 'static') {layout}
        TBLPROPERTIES ('{OWNERSHIP_PROPERTY}' = 'true')""",
        {"codec": options.compression},
    )


def overwrite_table(
    frame: DataFrame,
    table: str,
    options: WriteOptions = DEFAULT_OPTIONS,
    partition_by: Sequence[str] = (),
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Create or replace an intermediate table from ``frame``, and return the written rows.

    The table is registered in the catalog before the insert, so a failed write leaves a table that the next
    run drops, rather than orphaned files that would block it.
    """
    spark = frame.sparkSession
    _drop_owned_table(spark, table)
    create_table(frame, table, options, partition_by, buckets)
    output_df = (
        frame.hint("rebalance", *partition_by) if options.merge_small_files else frame
    )
    if buckets:
        output_df = frame.repartition(buckets.count, *buckets.keys)
    column_order = [
        *(name for name in frame.columns if name not in partition_by),
        *partition_by,
    ]
    output_df.selectExpr(*column_order).write.insertInto(quote_identifier(table))
    if options.gather_statistics:
        spark.sql(f"ANALYZE TABLE {quote_identifier(table)} COMPUTE STATISTICS")
    return spark.table(quote_identifier(table)).selectExpr(*frame.columns)


def publish(
    frame: DataFrame,
    table: str,
    options: WriteOptions = DEFAULT_OPTIONS,
    partition_by: Sequence[str] = (),
    audit: Audit | None = None,
) -> DataFrame:
    """Replace ``table`` using the write-audit-publish pattern, and return the published rows.

    The live table is unchanged until the staging table is complete and has passed ``audit``. Staging happens
    in the target database, so the swap is two renames; if a run fails between them, the next run starts
    by restoring the backup.
    """
    spark = frame.sparkSession
    staging_table = table + STAGING_SUFFIX
    backup_table = table + BACKUP_SUFFIX
    recover_table_swap(spark, table)
    target_exists = _owned_table_exists(spark, table)
    staged_df = overwrite_table(frame, staging_table, options, partition_by)
    if audit:
        audit(table, staged_df)
    try:
        if target_exists:
            _rename(spark, table, backup_table)
        _rename(spark, staging_table, table)
    finally:
        recover_table_swap(spark, table)
    log.info("Published %s", table)
    return spark.table(quote_identifier(table))


def make_row_loss_audit(max_loss_fraction: float) -> Audit:
    """Return an audit that catches incomplete input by rejecting a row count drop above ``max_loss_fraction``."""

    def audit(table: str, staged_df: DataFrame) -> None:
        spark = staged_df.sparkSession
        live_count = (
            read_table(spark, table).count()
            if spark.catalog.tableExists(quote_identifier(table))
            else 0
        )
        if (staged_count := staged_df.count()) < live_count * (1 - max_loss_fraction):
            raise PublishError(
                f"Table {table} would shrink from {live_count} to {staged_count} rows"
            )

    return audit


def recover_table_swap(spark: SparkSession, table: str) -> None:
    """Drop the backup of ``table`` if a newer version was published, otherwise restore it."""
    backup_table = table + BACKUP_SUFFIX
    if not _owned_table_exists(spark, backup_table):
        return
    if spark.catalog.tableExists(quote_identifier(table)):
        _drop_owned_table(spark, backup_table)
    else:
        _rename(spark, backup_table, table)


def _ensure_database_at(
    spark: SparkSession, label: str, owner: str, folder: str
) -> str:
    database = f"{label}_{hashlib.sha256(owner.encode()).hexdigest()[:12]}"
    if not spark.catalog.databaseExists(database):
        sql_args = {"path": qualify_path(spark, folder)}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION :path",
            sql_args,
        )
    return database


def _owned_table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether ``table`` exists. Raise ``PublishError`` if it exists but was not created by touchloom."""
    if not spark.catalog.tableExists(quote_identifier(table)):
        return False
    if (
        spark.sql(
            f"SHOW TBLPROPERTIES {quote_identifier(table)} ('{OWNERSHIP_PROPERTY}')"
        )
        .first()
        .value
        != "true"
    ):
        raise PublishError(
            f"Table {table} was not written by touchloom; drop it yourself or choose another name"
        )
    return True


def _drop_owned_table(spark: SparkSession, table: str) -> None:
    if _owned_table_exists(spark, table):
        spark.sql(f"DROP TABLE {quote_identifier(table)} PURGE")


def _rename(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(
        f"ALTER TABLE {quote_identifier(table)} RENAME TO {quote_identifier(new_name)}"
    )
