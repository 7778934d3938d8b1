"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, regardless of name. Texts are never truncated, and empty input produces empty
output.

When run as a script, takes a directory containing ``documents.parquet`` and a new directory for the packed sequences.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom.llm.corpus import read_documents
from touchloom.llm.line_dedup import remove_repeated_lines
from touchloom.llm.mixing import assign_cyclic_weights, mix_sources
from touchloom.llm.packing import assemble_sequences, pack_pieces
from touchloom.llm.quality_rules import filter_by_rules
from touchloom.llm.queries import SOURCE_WEIGHT_CYCLE
from touchloom.llm.simhash import drop_near_duplicates
from touchloom.llm.tokenizing import tokenize_and_split
from touchloom.session import build_session
from touchloom.sources.scratch import scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicate rows get the same result.
    """
    return filter_by_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line. All rows are kept, even if their text becomes empty.

    Null texts and blank lines are unchanged. Null ids sort last. Rows with the same id and text count as one document.
    """
    return remove_repeated_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and blank texts form one cluster. Duplicate rows are reduced to one, and non-null ids take precedence.
    """
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights cycling through 1, 2, 3. Upsampled copies keep the original id.

    The null source sorts last, and null texts have zero words. Duplicate rows each count and get the same copy count.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, including duplicates, with its token ``ids``, ``sequence_id`` and ``offset``.

    Null or empty text yields only the EOS token. Null ids are packed normally, and length ties are broken by id.
    """
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, mix and pack the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared scratch directory, so losing an executor only reruns
    tasks from the current stage. Only the final output is retained there.
    """
    docs = read_documents(spark, sf_dir)
    *preprocessing_stages, (_, packing_stage) = STAGES
    with scratch_scope(spark) as materialize_result:
        for _, stage in preprocessing_stages:
            with scratch_scope(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_result(packing_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = ArgumentParser(description="Filter, deduplicate, mix and pack a corpus.")
    parser.add_argument("input", help="folder with documents.parquet")
    parser.add_argument(
        "output", help="folder for the sequences; it must not exist yet"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        assemble_sequences(run(spark, args.input)).write.parquet(args.output)


if __name__ == "__main__":
    main()
