"""Test forward-backward against brute-force path enumeration, and model accuracy on held-out texts."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    make_document,
    make_documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import as_multiset, rows, count_rows_shuffled
from touchloom.llm.language_id import (
    forward_backward,
    identify_languages,
    train_language_model,
)
from touchloom.llm.queries import document_languages

# Alphabets of three synthetic languages, which all share the word "so".
ALPHABETS = {"aa": "abcdeio", "bb": "klmneiu", "cc": "абвгдео"}


@pytest.fixture(scope="module")
def model(spark):
    documents = [
        make_document(n, generate_text(n, 40, ALPHABETS[lang]) + " so so", lang)
        for n in range(20)
        for lang in ALPHABETS
    ]
    return train_language_model(
        make_corpus_df(
            spark,
            [
                *documents,
                make_document(1, "no language", None),
                make_document(2, "123", "dd"),
            ],
        )
    )


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 4])
    scores = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    expected_marginals = np.zeros((8, 3))
    expected_transitions = np.zeros((3, 3))
    for positions in np.split(np.arange(8), np.cumsum(lengths)[:-1]):
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(positions))
        ]
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            expected_marginals[positions, path] += probability
            for transition in pairwise(path):
                expected_transitions[transition] += probability
    actual = forward_backward(scores, lengths, transitions)
    assert actual[0] == pytest.approx(expected_marginals) and actual[
        1
    ] == pytest.approx(expected_transitions)


def test_held_out_accuracy_on_sample(spark, sample_folder):
    labels = {doc_id: lang for doc_id, _, lang, *_ in read_parquet_rows(sample_folder)}
    predictions = document_languages(spark, sample_folder).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_detects_language_switch_and_labels_shared_words_by_context(spark, model):
    aa_text = f"{generate_text(98, 4, ALPHABETS['aa'])} so {generate_text(99, 5, ALPHABETS['aa'])}"
    bb_text = f"{generate_text(98, 24, ALPHABETS['bb'])} so {generate_text(99, 5, ALPHABETS['bb'])}"
    (prediction,) = identify_languages(
        make_corpus_df(spark, make_documents([f"{aa_text} {bb_text}"])), model
    ).collect()
    assert prediction.spans == [(0, 10, "aa"), (10, 30, "bb")]
    assert prediction.lang_pred == "bb" and 0.6 < prediction.score < 0.9
    assert (
        model.languages == list(ALPHABETS)
        and (model.transitions.argmax(axis=1) == range(3)).all()
    )


def test_long_text_is_not_truncated(spark, model):
    text = (
        generate_text(1, 5000, ALPHABETS["aa"])
        + "\n"
        + generate_text(2, 6000, ALPHABETS["cc"])
    )
    assert rows(
        identify_languages(make_corpus_df(spark, make_documents([text])), model),
        "lang_pred",
    ) == as_multiset(("cc",))


def test_normalizes_words_before_shuffle(spark):
    vocabulary = set(generate_text(1, 100).split())
    text = " ".join(
        case_fn(word) + punct
        for word in vocabulary
        for case_fn in (str.lower, str.upper)
        for punct in ".,;:!?"
    )
    assert count_rows_shuffled(
        spark,
        lambda: train_language_model(make_corpus_df(spark, make_documents([text]))),
    ) < 2 * len(vocabulary)


def test_lexicon_contains_normalized_words_seen_at_least_three_times(spark):
    # Synthetic texts. The lowercase form of sigma depends on whether it ends a word.
    duplicate_doc = make_document(1, "Again, ... ---", "en")
    greek_doc = make_document(None, "ΟΔΟΣ ΟΔΟΣ.\t(οδος)\nΣ Σ σ", "el")
    other_docs = [
        make_document(2, "twice TWICE! İt's 'İT'S' İt's"),
        make_document(3, None),
        make_document(4, "twice no no no", None),
    ]
    model = train_language_model(
        make_corpus_df(spark, [*[duplicate_doc] * 3, greek_doc, *other_docs])
    )
    assert model.lexicon.to_pylist() == ["again", "İt's".lower(), "οδος", "σ"]


def test_handles_edge_cases_and_empty_input(odd, empty, model):
    predictions = identify_languages(odd, train_language_model(odd)).collect()
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS) and {
        row.lang_pred for row in predictions
    } == {"en", "de", "und"}
    assert sorted(row for row in predictions if row.lang_pred == "und") == [
        (n, "und", 0, []) for n in (1, 2, 3, 6)
    ]
    assert set(
        rows(identify_languages(odd, train_language_model(empty)), "lang_pred")
    ) == {("und",)}
    assert not rows(identify_languages(empty, model))
