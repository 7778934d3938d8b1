"""Exact deduplication using an extendible hash index stored in the shared folder.

A text's *key* is the hash of its normalised form. The key's leading bits select a *directory* slot, which points
to a *bucket*: a key range processed by one task. Oversized buckets split on their next bit, and the directory
doubles when a split exceeds its global depth. Distinct texts with the same key form a collision *chain* in their
bucket, and lookups compare bytes along the chain. Duplicates are never identified by hash alone.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchloom.llm.corpus import (
    DOCUMENT_KEY,
    corpus_sort_key,
    document_key,
    lookup_join,
    filter_kept_documents,
)
from touchloom.llm.text import collapse_whitespace
from touchloom.operators.joins import skew_join, union_by_name
from touchloom.sources.scratch import materialize, scratch_scope

BUCKET_BYTES = 16 << 20
KEY_BITS = 62
HOT_KEY_ROWS = 32

_ENTRY_BYTES = 128
# Extra split depth allowed beyond what uniformly filled buckets would need. Bounds the directory size.
_SPARE_DEPTH = 4


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, bucket_bytes))


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS
) -> DataFrame:
    """Group texts that are identical after collapsing each run of whitespace to a single space.

    Returns, for every row, ``doc_id``, ``text_hash``, ``keep_id`` (the smallest id in its group), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text). ``bucket_bytes`` and ``key_bits`` do not affect the result.

    Null text is treated as empty. Exactly one row per group is kept, even among identical rows; a null id is kept
    only if its group has no non-null id. Other columns are ignored, and empty input produces empty output.
    """
    normalised = docs.select(
        *document_key(), collapse_whitespace("text").alias("bytes")
    )
    keyed = normalised.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("bytes"), 64 - key_bits)
    )
    digest = F.sha2("bytes", 256).alias("text_sha256")
    with scratch_scope(docs.sparkSession) as persist_result:
        probes = materialize(keyed.select(*DOCUMENT_KEY, "key", digest))
        duplicate_keys = materialize(
            probes.groupBy("key")
            .agg(F.count("*").alias("key_rows"))
            .filter("key_rows > 1")
        )
        # Rows with a unique key need no byte comparison, so their text is not carried forward.
        unique_rows = lookup_join(
            probes, duplicate_keys, ["key"], "left_anti"
        ).withColumn("key_rows", F.lit(1))
        candidates = lookup_join(keyed, duplicate_keys, ["key"]).select("*", digest)
        rows = materialize(
            union_by_name([candidates, unique_rows]).withColumn(
                "row_no", F.monotonically_increasing_id()
            )
        )

        entries = _build_index_entries(rows)
        directory = HashDirectory.fitting(entries, bucket_bytes, key_bits)
        index = build_hash_index(directory.route(entries))
        matched = skew_join(
            directory.route(rows), index, ["bucket", "key", "bytes"], nulls_match=True
        )
        result_exprs = (
            "first.doc_id AS keep_id",
            "group_size",
            "row_no = first.row_no AS kept",
        )
        return persist_result(
            matched.selectExpr(*DOCUMENT_KEY, *result_exprs, "text_sha256")
        )


def build_hash_index(entries: DataFrame) -> DataFrame:
    """Materialize the index with one entry per distinct text, in files sorted by ``bucket`` and ``key``.

    After a single shuffle by bucket, all work is partition-local. Entries with the same key and ``bytes`` are merged,
    keeping their ``first`` row and total ``group_size``. ``link`` is an entry's position in its collision chain.
    """
    by_text = entries.repartition("bucket").groupBy("bucket", "key", "bytes")
    merged = by_text.agg(
        F.min("first").alias("first"), F.sum("group_size").alias("group_size")
    )
    chain_window = Window.partitionBy("bucket", "key").orderBy("bytes")
    return materialize(merged.withColumn("link", F.row_number().over(chain_window) - 1))


@dataclass(frozen=True)
class HashDirectory:
    """A lookup table that maps each ``slot`` (the first ``depth`` bits of a key) to its ``bucket``.

    A bucket id is a 1 bit followed by the prefix shared by all its keys. The prefix length is its local depth.
    """

    slots: DataFrame
    depth: int
    key_bits: int

    @classmethod
    def fitting(cls, entries: DataFrame, bucket_bytes: int, key_bits: int) -> Self:
        """Build a directory for ``entries`` by starting from one bucket and repeatedly splitting oversized buckets."""
        oversized = _find_oversized_buckets(entries, bucket_bytes, key_bits)
        directory = cls(
            entries.sparkSession.sql("SELECT 0L AS slot, 1L AS bucket"), 0, key_bits
        )
        for _ in range((oversized.agg(F.max("bucket")).first()[0] or 0).bit_length()):
            directory = directory.doubled(oversized)
        return cls(materialize(directory.slots), directory.depth, key_bits)

    def doubled(self, oversized: DataFrame) -> Self:
        """Return a directory one bit deeper. Sibling slots share a bucket unless it is ``oversized`` and splits."""
        flagged = lookup_join(
            self.slots, oversized.withColumn("splits", F.lit(True)), ["bucket"], "left"
        )
        child_slots = flagged.withColumn("bit", F.explode(F.lit([0, 1])))
        slots = child_slots.selectExpr(
            "2 * slot + bit AS slot", "if(splits, 2 * bucket + bit, bucket) AS bucket"
        )
        return replace(self, slots=slots, depth=self.depth + 1)

    def route(self, rows: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by looking up each row's ``key`` in the directory."""
        with_slot = rows.withColumn(
            "slot", F.shiftright("key", self.key_bits - self.depth)
        )
        return lookup_join(with_slot, self.slots, ["slot"]).drop("slot")


def _build_index_entries(rows: DataFrame) -> DataFrame:
    """Build one index entry per row, except for hot keys, whose duplicates are pre-aggregated."""
    sort_key = corpus_sort_key("text_hash", "row_no")
    is_hot = F.col("key_rows") > HOT_KEY_ROWS
    hot_entries = (
        rows.filter(is_hot).groupBy("key", "bytes").agg(F.min(sort_key), F.count("*"))
    )
    cold_entries = rows.filter(~is_hot).select("key", "bytes", sort_key, F.lit(1))
    return hot_entries.union(cold_entries).toDF("key", "bytes", "first", "group_size")


def _find_oversized_buckets(
    entries: DataFrame, bucket_bytes: int, key_bits: int
) -> DataFrame:
    """Return the buckets at each local depth that would exceed ``bucket_bytes`` and have multiple keys to split on."""
    total_bytes = F.sum(F.zeroifnull(F.octet_length("bytes")) + _ENTRY_BYTES).alias(
        "load"
    )
    uniform_depth = (
        (entries.agg(total_bytes).first().load or 0) // bucket_bytes
    ).bit_length()
    max_depth = min(uniform_depth + _SPARE_DEPTH, key_bits)
    leaf_id = (F.shiftright("key", key_bits - max_depth) + (1 << max_depth)).alias(
        "cell"
    )
    leaf_stats = entries.groupBy(leaf_id).agg(
        total_bytes, F.min("key").alias("least"), F.max("key").alias("greatest")
    )
    ancestors = leaf_stats.selectExpr(
        "*", f"explode(transform(sequence(1, {max_depth}), up -> cell >> up)) AS bucket"
    )
    is_oversized = F.expr(
        f"sum(load) > {bucket_bytes} AND min(least) < max(greatest) AS is_overfull"
    )
    return materialize(
        ancestors.groupBy("bucket")
        .agg(is_oversized)
        .filter("is_overfull")
        .select("bucket")
    )
