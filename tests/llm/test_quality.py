"""Test text statistics, adaptive quality rules and the quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    query_documents,
    make_corpus_df,
    make_document,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import as_multiset, rows
from touchloom.llm.quality_classifier import (
    compute_document_statistics,
    fit_isotonic_curve,
    score_quality,
    train_quality_model,
)
from touchloom.llm.quality_rules import filter_by_rules, evaluate_quality_rules
from touchloom.llm.queries import quality_scores, quality_verdicts
from touchloom.llm.queries_sql import TEXT_COUNTS_SQL

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def read_quality_labels(folder):
    return {
        doc_id: quality for doc_id, quality, _ in read_parquet_rows(folder, "labels")
    }


def make_labels_df(spark, *entries):
    return spark.createDataFrame(list(entries), "doc_id long, quality int")


def test_rules_keep_clean_and_drop_low_quality_sample_documents(spark, sample_folder):
    results = quality_verdicts(spark, sample_folder).collect()
    labels = read_quality_labels(sample_folder)
    assert as_multiset(
        *(row[: len(COUNT_COLUMNS)] for row in results)
    ) == query_documents(read_parquet_rows(sample_folder), TEXT_COUNTS_SQL)
    passed_base_rules = [row for row in results if not row.base_failed]
    low_quality_kept, clean_kept = (
        [row.kept for row in passed_base_rules if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(clean_kept) > 0.98 and np.mean(low_quality_kept) < 0.1


def test_edge_case_text_counts_match_reference_sql(spark):
    edge_cases = [
        "a b c",
        "a a a a",
        "a b c x a b c",
        "<a> | #",
        "x\nx\n \n \nx ",
        generate_text(1, 49),
        generate_text(1, 50),
    ]
    documents = make_documents(
        [*edge_cases, *(text for _, text, *_ in EDGE_CASE_DOCUMENTS)]
    )
    assert rows(
        evaluate_quality_rules(make_corpus_df(spark, documents)), *COUNT_COLUMNS
    ) == query_documents(documents, TEXT_COUNTS_SQL)


def test_thresholds_are_per_group_with_language_fallback(spark, without_broadcasts):
    def make_text(seed, with_symbols):
        return generate_text(seed, 60).replace(" ", "# " if with_symbols else " ")

    groups = [
        ("en", "news", False, 200),
        ("en", "code", True, 50),
        ("xx", "code", True, 50),
    ]
    baseline_docs = [
        make_document(0, make_text(n, with_symbols), *group)
        for *group, with_symbols, size in groups
        for n in range(size)
    ]
    probe_groups = [("en", "news"), ("en", "code"), ("en", "rare"), ("xx", "rare")]
    result_df = evaluate_quality_rules(
        make_corpus_df(
            spark,
            [
                *baseline_docs,
                *(
                    make_document(1, make_text(0, True), *group)
                    for group in probe_groups
                ),
            ],
        )
    )
    assert rows(
        result_df.filter("NOT kept"), "doc_id", "lang", "source"
    ) == as_multiset((1, "en", "news"), (1, "en", "rare"))


def test_rules_handle_edge_cases_and_empty_input(odd, empty):
    assert rows(filter_by_rules(odd, fence_spreads=10)) == as_multiset(
        *with_conflicting_columns(EDGE_CASE_DOCUMENTS[6:12])
    )
    assert not rows(filter_by_rules(empty))


def test_held_out_accuracy_and_calibration_on_sample(spark, sample_folder):
    labels = read_quality_labels(sample_folder)
    held_out = [
        row
        for row in quality_scores(spark, sample_folder).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.95
    assert np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out]) < 0.04


def test_kernel_classifier_learns_nonlinear_boundary(spark):
    lengths = [6, 10, 18] * 30
    texts = (
        generate_text(seed, 40, lengths=(size, size))
        for seed, size in enumerate(lengths)
    )
    features_df = compute_document_statistics(
        make_corpus_df(spark, make_documents(texts))
    )
    labels_df = make_labels_df(
        spark, *((doc_id, int(size == 10)) for doc_id, size in enumerate(lengths[:60]))
    )
    predictions = rows(
        score_quality(features_df, train_quality_model(features_df, labels_df)),
        "doc_id",
        "predicted",
    )
    assert predictions == as_multiset(
        *((doc_id, int(size == 10)) for doc_id, size in enumerate(lengths))
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_curve(
        [(0.0, 0, 4.5), (0.4, 3, 4), (0.6, 1, 4), (1.0, 4.5, 4.5)]
    )
    assert knots == pytest.approx([0, 0.5, 1]) and probabilities == pytest.approx(
        [0.1, 0.5, 0.9]
    )


def test_classifier_handles_edge_cases_dirty_labels_and_empty_input(spark, odd, empty):
    features_df = compute_document_statistics(odd)
    empty_features_df = compute_document_statistics(empty)
    model = train_quality_model(
        features_df,
        make_labels_df(
            spark, (1, 0), (8, 1), (8, 1), (8, 0), (4, None), (None, 1), (99, 1)
        ),
    )
    scores = [row.score for row in score_quality(features_df, model).collect()]
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 < score < 1 for score in scores
    )
    assert set(
        rows(
            score_quality(
                features_df,
                train_quality_model(empty_features_df, make_labels_df(spark)),
            ),
            "score",
        )
    ) == {(0.5,)}
    assert not rows(score_quality(empty_features_df, model))
