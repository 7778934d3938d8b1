"""Read a corpus and join results computed on narrow projections back to its documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom.llm.text import null_to_empty
from touchloom.operators.joins import skew_join, union_by_name
from touchloom.sources.scratch import materialize

BROADCAST_BYTES = 8 << 20

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus from ``folder``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels for a subset of the documents in ``folder``: ``doc_id``, ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns from ``doc_id`` and ``text``."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, the latter as bytes. Null text becomes empty and invalid UTF-8 becomes U+FFFD."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(null_to_empty("text")).cast("binary").alias("text"),
    )


def corpus_sort_key(*tie_breakers: Column | str) -> Column:
    """Build a sort key that orders rows by ``doc_id``, nulls last, and then by ``tie_breakers``."""
    return F.struct(F.isnull("doc_id").alias("anonymous"), "doc_id", *tie_breakers)


def wrap_rows(docs: DataFrame, *working_columns: Column | str) -> DataFrame:
    """Wrap each row of ``docs`` in a ``row`` struct and select it alongside ``working_columns``.

    This prevents name collisions between the caller's columns and an operator's own. Select ``row.*`` to unwrap.
    """
    return docs.select(F.struct("*").alias("row"), *working_columns)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide or skewed ``rows`` to a narrow, materialised ``lookup_df`` using null-safe key equality.

    If the lookup's files total at most ``BROADCAST_BYTES``, it is broadcast to avoid shuffling ``rows``.
    Otherwise both sides are shuffled, and adaptive query execution splits the skewed partitions.
    """
    size_bytes = int(
        str(lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    strategy = "broadcast" if size_bytes <= BROADCAST_BYTES else "merge"
    return skew_join(rows, lookup_df.hint(strategy), keys, how, nulls_match=True)


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` retained by deduplication.

    ``keep_flags`` must have ``DOCUMENT_KEY`` and a ``kept`` flag for each row, with at most one row kept per key.
    """
    key_flags = keep_flags.groupBy(*DOCUMENT_KEY).agg(
        F.bool_or("kept").alias("once"), F.bool_and("kept").alias("all")
    )
    keys_with_drops = materialize(key_flags.filter(~F.col("all")).drop("all"))
    joined_df = lookup_join(
        wrap_rows(docs, *document_key()), keys_with_drops, DOCUMENT_KEY, "left"
    )
    retained_dfs = [joined_df.filter(F.isnull("once"))]
    if not keys_with_drops.filter("once").isEmpty():
        retained_dfs.append(joined_df.filter("once").dropDuplicates(list(DOCUMENT_KEY)))
    return union_by_name(df.select("row") for df in retained_dfs).select("row.*")
