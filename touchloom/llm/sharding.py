"""Split a corpus into contiguous, byte-balanced shards using prefix sums of document sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.llm.corpus import corpus_sort_key, lookup_join
from touchloom.llm.prefix_sums import with_prefix_sums
from touchloom.llm.text import null_to_empty
from touchloom.sources.scratch import materialize, scratch_scope

RECORD_HEADER_BYTES = 8


def assign_shards(
    docs: DataFrame, num_shards: int, payload: Column | None = None
) -> DataFrame:
    """Assign each row to one of ``num_shards`` contiguous ``doc_id`` ranges.

    Returns ``row`` (the ``payload``, by default a struct of all columns), ``size`` (the UTF-8 byte length of the
    text plus a record header), ``shard`` and ``slot`` (a consecutive, zero-based index within the shard).

    The total size is divided into equal byte ranges. Each document goes to the shard containing its midpoint, so
    no shard deviates from its target size by more than the largest document. Some shards can be empty if a text
    is larger than a shard or there are too few rows. Null text counts as zero bytes. Null ids sort last, ties are
    broken by text hash, and each duplicate row gets its own slot. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    sized_docs = docs.select(
        (F.struct("*") if payload is None else payload).alias("row"),
        (
            F.octet_length(null_to_empty("text")).cast("long") + RECORD_HEADER_BYTES
        ).alias("size"),
        # Including the partition id lets even identical rows spread across several range partitions.
        corpus_sort_key(
            F.xxhash64("text").alias("text_hash"),
            F.spark_partition_id().alias("origin"),
        ).alias("order"),
    )
    doubled_midpoint = (2 * F.col("amount_before") + F.col("size")).cast(
        "decimal(20, 0)"
    )
    shard = F.call_function(
        "div", doubled_midpoint * num_shards, 2 * F.col("total_amount")
    ).cast("int")
    sharded = with_prefix_sums(sized_docs, ["order"], "size").select(
        "row", "size", shard.alias("shard"), "rows_before"
    )
    shard_starts = materialize(
        sharded.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    )
    return lookup_join(sharded, shard_starts, ["shard"]).selectExpr(
        "row", "size", "shard", "rows_before - first_row AS slot"
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write each shard as one Parquet file of ``slot`` and ``row``, sorted by slot, in the new directory ``path``."""
    with scratch_scope(docs.sparkSession):
        sharded = assign_shards(docs, num_shards).select("shard", "slot", "row")
        by_shard = sharded.repartitionById(num_shards, "shard").sortWithinPartitions(
            "shard", "slot"
        )
        by_shard.write.partitionBy("shard").parquet(path)
