"""Test source mixing targets against hand-computed values, and that sampled output approximates the targets."""

from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    make_document,
    with_conflicting_columns,
    split_words,
)
from tests.support import as_multiset, rows
from touchloom.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from touchloom.llm.queries import source_mix


def test_redistributes_excess_from_capped_sources(spark):
    # "b" is capped first, and its excess pushes the null source over its own cap. "B" and "a" split the remainder.
    sizes = {"B": 500, "a": 439, "b": 10, "c": 0, "é": 0, None: 51}
    docs_df = make_corpus_df(
        spark,
        [
            make_document(0, "w " * size, source=source)
            for source, size in sizes.items()
        ],
    )
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    assert rows(weights_df) == as_multiset(
        ("B", 1), ("a", 2), ("b", 3), ("c", 1), ("é", 2), (None, 3)
    )
    custom_weights_df = spark.createDataFrame(
        [("B", 1.0), ("a", 3.0), ("b", 5.0), ("c", 1.0), (None, 1.0)],
        ["source", "weight"],
    )
    targets = rows(plan_mix(docs_df, custom_weights_df), "row.source", "target")
    assert targets == as_multiset(
        ("B", 204.25), ("a", 612.75), ("b", 30.0), ("c", 0.0), ("é", 0.0), (None, 153.0)
    )


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark, without_broadcasts):
    docs_df = make_corpus_df(
        spark,
        [
            make_document(doc_id, "two words", source="ab"[doc_id % 5 == 0])
            for doc_id in range(10_000)
        ],
    )
    weights_df = assign_cyclic_weights(docs_df, (1,))
    mixed_rows = rows(mix_sources(docs_df, weights_df), "source", "doc_id")
    assert {(source, copies) for (source, _), copies in mixed_rows.items()} == {
        ("a", 1),
        ("b", 2),
        ("b", 3),
    }
    assert Counter(source for source, _ in mixed_rows.elements()) == pytest.approx(
        {"a": 5000, "b": 5000}, rel=0.03
    )
    assert (
        rows(mix_sources(docs_df.repartition(3), weights_df), "source", "doc_id")
        == mixed_rows
    )
    assert (
        rows(mix_sources(docs_df, weights_df, seed=1), "source", "doc_id") != mixed_rows
    )


def test_budget_above_all_caps_upsamples_edge_case_rows_equally(odd):
    mixed_df = mix_sources(
        odd, assign_cyclic_weights(odd, (1, 2, 3)), budget=9, max_repeats=2
    )
    assert mixed_df.columns == odd.columns
    assert rows(mixed_df) == as_multiset(
        *with_conflicting_columns(EDGE_CASE_DOCUMENTS) * 2
    )


def test_handles_edge_case_sizes_and_empty_input(odd, empty):
    sizes = rows(plan_mix(odd, assign_cyclic_weights(odd, (1,))), "row.doc_id", "size")
    assert sizes == as_multiset(
        *((doc_id, len(split_words(text))) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS)
    )
    assert not rows(mix_sources(empty, assign_cyclic_weights(empty, (1,))))


def test_sample_mix_preserves_corpus_size(spark, sample_folder):
    mix_pdf = source_mix(spark, sample_folder).toPandas()
    assert mix_pdf.groupby("source").target.first().sum() == pytest.approx(
        mix_pdf["size"].sum()
    )
    assert mix_pdf.taken.sum() == pytest.approx(mix_pdf["size"].sum(), rel=0.1)
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
