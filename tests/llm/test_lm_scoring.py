"""Test scores against a Counter-based model, and that the count filter never undercounts and rarely overcounts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    make_documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import rows, override_spark_conf
from touchloom.llm import lm_scoring
from touchloom.llm.count_filter import build_segment, probe_counts
from touchloom.llm.lm_scoring import (
    HALF_WEIGHT_COUNT,
    MAX_CONTEXT_WEIGHT,
    score_texts,
    train_ngram_model,
)
from touchloom.llm.queries import language_model_scores


def tokenize(text):
    return (*(text or "").encode().lower().split(), None)


def quantise_count(count):
    return count and (3 * 2 ** (int(count).bit_length() - 1) - 1) / 2


def assert_base_scores(scored_rows, documents, training_docs):
    counts = Counter(token for _, text, *_ in training_docs for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_per_doc = [
        (doc_id, [counts[token] for token in tokenize(text)])
        for doc_id, text, *_ in documents
    ]
    expected = [
        (
            doc_id or 0,
            len(freqs),
            np.count_nonzero(freqs),
            counts.total(),
            np.log10((np.array(freqs) + 0.5) / smoothed_total).sum(),
        )
        for doc_id, freqs in counts_per_doc
    ]
    actual = [
        (row.doc_id or 0, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scored_rows
    ]
    assert np.array(sorted(actual)) == pytest.approx(
        np.array(sorted(expected)), rel=1e-9
    )


def test_count_filter_never_undercounts():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(2, len(keys))
    segment = build_segment(keys, counts)
    expected = np.array(list(map(quantise_count, counts)))
    actual = probe_counts(segment, keys)
    assert (actual >= expected).all() and (actual > expected).mean() < 0.015
    assert (probe_counts(segment, absent_keys) > 0).mean() < 0.015
    assert segment.nbytes < 4 * len(keys)


def test_sample_base_scores_are_exact(spark, sample_folder):
    documents = read_parquet_rows(sample_folder)
    training_docs = [
        row for row in documents if zlib.crc32(str(row[0]).encode()) % 5 != 1
    ]
    scored_rows = language_model_scores(spark, sample_folder).collect()
    assert_base_scores(scored_rows, documents, training_docs)
    assert {row.doc_id for row in scored_rows if not row.held_out} == {
        row[0] for row in training_docs
    }
    assert all(-math.inf < row.score < 0 for row in scored_rows)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_scores_with_large_filter_match_reference_model(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lm_scoring, "_SLICE_BYTES", 500)
    monkeypatch.setattr(lm_scoring, "_KEYS_PER_ANSWER", 100)
    texts = [generate_text(seed, seed, "ab", (1, 3)) for seed in range(60)]
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        model = train_ngram_model(
            make_corpus_df(spark, make_documents(texts[:50])),
            3,
            bits_per_entry=1000,
            segment_text_bytes=1000,
        )

    def extract_ngrams(text):
        padded = (None, *tokenize(text))
        return [
            [padded[end - size : end] for size in (1, 2, 3) if size <= end]
            for end in range(2, len(padded) + 1)
        ]

    counts = Counter(
        ngram
        for text in texts[:50]
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )

    def interpolate_probability(unigram, *higher_order_ngrams):
        probability = (quantise_count(counts[unigram]) + 0.5) / (
            model.shape.tokens + 0.5 * (model.shape.distinct + 1)
        )
        for ngram in higher_order_ngrams:
            if context_count := quantise_count(counts[ngram[:-1]]):
                weight = (
                    MAX_CONTEXT_WEIGHT
                    * context_count
                    / (context_count + HALF_WEIGHT_COUNT)
                )
                probability = (
                    weight * quantise_count(counts[ngram]) / context_count
                    + (1 - weight) * probability
                )
        return probability

    scored_rows = sorted(
        score_texts(
            make_corpus_df(spark, make_documents(texts)), model, broadcast_bytes
        ).collect()
    )
    expected = [
        sum(
            math.log10(interpolate_probability(*ngrams))
            for ngrams in extract_ngrams(text)
        )
        for text in texts
    ]
    assert model.shape.segments > 3 and [
        row.score for row in scored_rows
    ] == pytest.approx(expected)


def test_word_order_affects_score_and_model_size_scales_with_corpus(spark):
    small_model, large_model = (
        train_ngram_model(
            make_corpus_df(spark, make_documents([generate_text(0, size)] * 5))
        )
        for size in (500, 2500)
    )
    fluent_text = generate_text(0, 50)
    scored_rows = sorted(
        score_texts(
            make_corpus_df(
                spark,
                make_documents([fluent_text, " ".join(fluent_text.split()[::-1])]),
            ),
            small_model,
        ).collect()
    )
    assert (
        scored_rows[0].base_score == pytest.approx(scored_rows[1].base_score)
        and scored_rows[0].score > scored_rows[1].score + 40
    )
    assert large_model.shape.size_in_bytes > 4 * small_model.shape.size_in_bytes


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_handles_edge_cases_and_empty_input(odd, empty, broadcast_bytes):
    model = train_ngram_model(odd)
    untrained_model = train_ngram_model(empty)
    assert_base_scores(
        score_texts(odd, model, broadcast_bytes).collect(),
        EDGE_CASE_DOCUMENTS,
        EDGE_CASE_DOCUMENTS,
    )
    assert_base_scores(
        score_texts(odd, untrained_model, broadcast_bytes).collect(),
        EDGE_CASE_DOCUMENTS,
        [],
    )
    assert not rows(score_texts(empty, model, broadcast_bytes))
