"""A merge-on-read table that supports upserts without a full rewrite or a full scan.

Plain ORC tables cannot update rows. Instead, each merge appends one revision to ``<table>_revisions``, containing
its new rows and tombstones (``retraction`` rows) for the keys it replaces. ``<table>`` is a view that filters out
deleted rows and any revision after the *head* revision pointer. Updating the head is a single catalog call, so a
merge that fails at any point leaves the previous state intact, even across several tables that share a head.

Rows are partitioned by ``part`` and sorted within each partition by a hash of their key. A merge looks up its keys
by scanning only that hash column in the affected partitions, and reads full rows only where there is a match.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom.operators.joins import skew_join, union_by_name
from touchloom.sources.scratch import materialize
from touchloom.sources.tables import (
    PublishError,
    create_table,
    quote_identifier,
    read_table,
)

Rebuild = Callable[[DataFrame], DataFrame]

HASH_RANGES = 16

# Maximum number of hashes to push down to the scan, which can then skip the file sections that have no match.
MAX_PUSHED_HASHES = 1000

_PARTITIONS = ("revision", "part", "retraction")


class RevisionPointerView:
    """A single-row view holding the last committed ``revision`` of its merged tables, plus any integer metadata."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self.view = quote_identifier(name)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {self.view} AS SELECT -1 AS revision")

    def read(self) -> dict[str, int]:
        """Return the current values by column name."""
        return self._spark.table(self.view).first().asDict()

    def move(self, **values: int) -> None:
        """Replace all values atomically."""
        select_list = ", ".join(
            f"{value:d} AS {name}" for name, value in values.items()
        )
        self._spark.sql(f"ALTER VIEW {self.view} AS SELECT {select_list}")


class MergedTable:
    """A table named ``name`` whose rows are upserted by ``key``. It must have a single writer.

    ``group`` is a list of expressions over the key that groups keys whose rows depend on each other; by default each
    key is its own group. ``part`` is a non-null integer partition expression over the group, by default one of
    ``HASH_RANGES`` ranges of the group hash. Neither may change once the table exists. A partition becomes eligible
    for compaction when it has ``max_revisions`` revisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        key: Sequence[str],
        group: Sequence[Column] = (),
        *,
        part: Column | None = None,
        head: RevisionPointerView | None = None,
        max_revisions: int = 32,
    ):
        self._spark = spark
        self._name = name
        self._revisions_table = f"{name}_revisions"
        self._key = key
        self._max_revisions = max_revisions
        group_hash = F.xxhash64(*(group or key))
        hash_range = F.shiftright(
            F.shiftrightunsigned(group_hash, 32) * HASH_RANGES, 32
        )
        self._address = {
            "group_hash": group_hash,
            "part": (hash_range if part is None else part).cast("int"),
        }
        if self.exists() and not spark.catalog.tableExists(
            quote_identifier(self._revisions_table)
        ):
            raise PublishError(
                f"Table {name} exists but was not built by merges; choose another name or database"
            )
        self._head = head or RevisionPointerView(spark, f"{name}_head")

    def exists(self) -> bool:
        """Return whether the table exists. It is created during the first merge, before that merge commits."""
        return self._spark.catalog.tableExists(quote_identifier(self._name))

    def read(self) -> DataFrame:
        """Return the current rows."""
        self._spark.catalog.refreshTable(quote_identifier(self._revisions_table))
        return self._spark.table(quote_identifier(self._name))

    def read_parts(self, keys: DataFrame) -> DataFrame:
        """Return the current rows of the partitions that ``keys`` map to. All other partitions are pruned."""
        return self._current(
            self._history_of_parts(keys.select(self._address["part"].alias("part")))
        )

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows of the groups containing ``keys``, plus all rows of any group whose hash collides."""
        requested_hashes = self._addresses(keys)
        matched_hashes = materialize(
            self._history_of_groups(requested_hashes).select(*self._address).distinct()
        )
        return self._current(materialize(self._history_of_groups(matched_hashes)))

    def merge(self, incoming_df: DataFrame, rebuild: Rebuild) -> None:
        """Upsert every group present in ``incoming_df``, leaving the other groups unchanged.

        ``rebuild`` receives the union of these groups' existing and incoming rows, and returns their new rows.
        """
        if not self.exists():
            self.replace(None, rebuild(incoming_df))
            return
        incoming_df = materialize(incoming_df)
        existing_df = self.rows_for(incoming_df)
        self.replace(existing_df, rebuild(union_by_name([existing_df, incoming_df])))

    def replace(self, existing_df: DataFrame | None, rows: DataFrame) -> None:
        """Atomically delete any keys in ``existing_df`` and insert ``rows``. Neither may be derived from ``read``."""
        self._commit(existing_df, rows)
        self.compact()

    def stage(
        self, existing_df: DataFrame | None, rows: DataFrame, revision: int
    ) -> None:
        """Write the same changes as ``replace`` as the next ``revision``, invisible until the head advances to it."""
        changes = rows.withColumn("retraction", F.lit(False))
        if existing_df is not None:
            changes = union_by_name(
                [
                    changes,
                    existing_df.select(*self._key)
                    .distinct()
                    .withColumn("retraction", F.lit(True)),
                ]
            )
        changes = changes.withColumns(self._address)
        if not self.exists():
            self._create(changes.withColumn("revision", F.lit(revision)))
        sorted_df = changes.hint("rebalance", "part").sortWithinPartitions(
            "part", "retraction", "group_hash"
        )
        # Overwrite to clear any partial output from a failed attempt at this revision.
        target = f"{quote_identifier(self._revisions_table)} PARTITION (revision = {revision:d}, part, retraction)"
        columns = ", ".join(changes.columns)
        changes.sparkSession.sql(
            f"INSERT OVERWRITE {target} ({columns}) TABLE {{rows}}", rows=sorted_df
        )

    def compact(self) -> None:
        """Compact the most fragmented partitions, processing just enough of them to keep up with merges."""
        partitions = self._partitions()
        revision_counts = {
            part: len({revision for _, revision in specs})
            for part, specs in partitions.items()
        }
        candidates = sorted(revision_counts, key=revision_counts.get, reverse=True)[
            : ceil(len(revision_counts) / self._max_revisions)
        ]
        if not (
            parts := [
                part
                for part in candidates
                if revision_counts[part] >= self._max_revisions
            ]
        ):
            return
        rows = materialize(
            self._current(self._history().filter(F.col("part").isin(parts)))
        )
        new_revision = self._commit(rows, rows)
        # All older rows in these partitions are now tombstoned. Drop data before tombstones so no deleted row reappears.
        partitions = self._partitions()
        obsolete = sorted(
            (*spec, part)
            for part in parts
            for spec in partitions[part] - {("false", new_revision)}
        )
        for retraction, revision, part in obsolete:
            partition_spec = (
                f"revision = {revision}, part = {part}, retraction = {retraction}"
            )
            self._spark.sql(
                f"ALTER TABLE {quote_identifier(self._revisions_table)} DROP PARTITION ({partition_spec})"
            )

    def _commit(self, existing_df: DataFrame | None, rows: DataFrame) -> int:
        head = self._head.read()
        head["revision"] += 1
        self.stage(existing_df, rows, head["revision"])
        self._head.move(**head)
        return head["revision"]

    def _create(self, template_df: DataFrame) -> None:
        quoted_table = quote_identifier(self._revisions_table)
        if not self._spark.catalog.tableExists(quoted_table):
            create_table(template_df, self._revisions_table, partition_by=_PARTITIONS)
        committed_sql = f"(SELECT * FROM {quoted_table} WHERE {self._is_finished()})"
        self._spark.sql(
            f"CREATE VIEW {quote_identifier(self._name)} AS {self._unretracted(committed_sql)}"
        )

    def _addresses(self, keys: DataFrame) -> DataFrame:
        return keys.withColumns(self._address).select(*self._address)

    def _history(self) -> DataFrame:
        return read_table(self._spark, self._revisions_table).filter(
            self._is_finished()
        )

    def _history_of_parts(self, lookup_df: DataFrame) -> DataFrame:
        return self._history().filter(
            _build_in_predicate("part", lookup_df.agg(F.collect_set("part")).first()[0])
        )

    def _history_of_groups(self, lookup_df: DataFrame) -> DataFrame:
        lookup_rows = lookup_df.take(MAX_PUSHED_HASHES + 1)
        if len(lookup_rows) > MAX_PUSHED_HASHES:
            hashes = lookup_df.select("group_hash").distinct()
            return skew_join(
                self._history_of_parts(lookup_df), hashes, ["group_hash"], "left_semi"
            )
        predicates = (
            _build_in_predicate(column, [row[column] for row in lookup_rows])
            for column in self._address
        )
        return self._history().filter(" AND ".join(predicates))

    def _current(self, history: DataFrame) -> DataFrame:
        return self._spark.sql(self._unretracted("{history}"), history=history)

    def _is_finished(self) -> str:
        return f"revision <= (SELECT head.revision FROM {self._head.view} AS head)"

    def _unretracted(self, history: str) -> str:
        key_condition = " AND ".join(
            f"added.{column} <=> retracted.{column}" for column in self._key
        )
        return f"""
            SELECT * EXCEPT (group_hash, {", ".join(_PARTITIONS)})
            FROM {history} AS added
            LEFT ANTI JOIN {history} AS retracted
                ON retracted.retraction AND {key_condition} AND retracted.revision > added.revision
            WHERE NOT added.retraction
        """

    def _partitions(self) -> dict[int, set[tuple[str, int]]]:
        """Map each ``part`` value to the ``(retraction, revision)`` pairs of its physical partitions."""
        partitions = defaultdict(set)
        for row in self._spark.sql(
            f"SHOW PARTITIONS {quote_identifier(self._revisions_table)}"
        ).collect():
            revision, part, retraction = (
                segment.partition("=")[2] for segment in row.partition.split("/")
            )
            partitions[int(part)].add((retraction, int(revision)))
        return partitions


def _build_in_predicate(column: str, values: Sequence[int]) -> str:
    return f"{column} IN ({', '.join(map(str, set(values)))})" if values else "false"
