"""Test that each stage consumes the previous stage's output, using synthetic documents with injected defects."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SCHEMA,
    make_arrow_corpus,
    make_document,
    generate_text,
)
from tests.support import as_multiset, rows
from touchloom.sources.scratch import materialize


def test_removes_injected_defects_and_packs_clean_documents(
    spark, tmp_path, monkeypatch
):
    footer = generate_text(0, 12)
    clean_docs = [
        make_document(n, f"{generate_text(n, 80)}\n{footer}", source="abc"[n % 3])
        for n in range(100, 190)
    ]
    low_quality_doc = make_document(200, generate_text(200, 80).replace(" ", "$$$ "))
    duplicate_docs = [make_document(n, clean_docs[0][1]) for n in (201, 202, 203)]
    pq.write_table(
        make_arrow_corpus(
            [*EDGE_CASE_DOCUMENTS[:6], *clean_docs, low_quality_doc, *duplicate_docs]
        ),
        tmp_path / "documents.parquet",
    )
    stage_outputs = {}

    def spy_on_stage(name, stage):
        def stage_spy(*args):
            result_df = materialize(stage(*args))
            stage_outputs[name] = rows(result_df), result_df.columns
            return result_df

        return name, stage_spy

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    (filtered, line_deduped, near_deduped, mixed, _), columns = zip(
        *stage_outputs.values(), strict=True
    )

    without_footer = [
        clean_docs[0],
        *(
            make_document(n, generate_text(n, 80), source=source)
            for n, _, _, source, _ in clean_docs[1:]
        ),
    ]
    assert list(columns[:-1]) == [SCHEMA.names] * 4
    assert filtered == as_multiset(*clean_docs, *duplicate_docs)
    assert line_deduped == as_multiset(
        *without_footer, *(make_document(n, "") for n in (201, 202, 203))
    )
    assert near_deduped == as_multiset(*without_footer, make_document(201, ""))
    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 2
    packed_df = spark.read.parquet(str(tmp_path / "sequences")).selectExpr(
        "explode(doc_ids)"
    )
    assert rows(packed_df) == as_multiset(*(row[:1] for row in mixed.elements()))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, odd, empty, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd, "")
    assert rows(result_df) and (
        result_df.dtypes == odd.dtypes or stage is corpus_pipeline.best_fit_packing
    )
    assert not rows(stage(spark, empty, ""))
