"""Queries that run each operator on the full corpus in a directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom.llm.corpus import read_documents, read_labels
from touchloom.llm.exact_dedup import find_exact_duplicates
from touchloom.llm.language_id import identify_languages, train_language_model
from touchloom.llm.line_dedup import dedup_lines
from touchloom.llm.lm_scoring import score_texts, train_ngram_model
from touchloom.llm.mixing import assign_cyclic_weights, plan_mix
from touchloom.llm.packing import pack_pieces
from touchloom.llm.quality_classifier import (
    compute_document_statistics,
    score_quality,
    train_quality_model,
)
from touchloom.llm.quality_rules import evaluate_quality_rules
from touchloom.llm.sharding import assign_shards
from touchloom.llm.simhash import find_near_duplicates
from touchloom.llm.text import null_to_empty
from touchloom.llm.tokenizing import tokenize_and_split

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
SHARDS = 24


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with sources weighted 1, 2, 3 and repeated at most 3 times."""
    docs = read_documents(spark, data_dir)
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "row.source",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token training sequences and return their positions and token id checksums."""
    pieces = tokenize_and_split(read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, after whitespace normalization."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster, linked at Hamming distance <= 3."""
    clusters = find_near_duplicates(read_documents(spark, data_dir))
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its language spans, training on three quarters of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(2, folds=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines whose word similarity to an earlier line is at least 0.8."""
    deduplicated = dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return deduplicated.selectExpr(
        "row.doc_id",
        "text",
        "size(removed_lines) AS n_removed",
        "array_join(removed_lines, ',') AS removed_lines",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on two thirds of the labels."""
    doc_stats = compute_document_statistics(read_documents(spark, data_dir))
    held_out = _is_held_out(1, folds=3)
    scored = score_quality(
        doc_stats,
        train_quality_model(doc_stats, read_labels(spark, data_dir).filter(~held_out)),
    )
    return scored.select("doc_id", held_out, "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model trained on four fifths of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(1, folds=5)
    scored = score_texts(docs, train_ngram_model(docs.filter(~held_out)))
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 byte-balanced shards and return their positions and text checksums."""
    payload = F.struct("doc_id", F.crc32(null_to_empty("text")).alias("text_crc32"))
    return assign_shards(read_documents(spark, data_dir), SHARDS, payload).selectExpr(
        "row.doc_id",
        "size",
        "row.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the thresholds for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality_rules(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "array_join(broken_rules, ',') AS broken_rules"
    )


def _is_held_out(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the fold held out from training. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
