"""Test line deduplication against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    make_document,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import as_multiset, rows
from touchloom.llm import line_dedup
from touchloom.llm.line_dedup import dedup_lines, remove_repeated_lines
from touchloom.llm.queries import deduplicated_lines


def brute_force_dedup(documents, similarity):
    numerator, denominator = Fraction(str(similarity)).as_integer_ratio()
    seen_word_sets = []

    def is_new(line):
        words = frozenset(split_words(line))
        candidate_sizes = range(
            len(words) * numerator // denominator,
            len(words) * denominator // numerator + 1,
        )
        overlaps = (
            (len(words & other), len(other))
            for other in seen_word_sets
            if len(other) in candidate_sizes
        )
        is_duplicate = words and any(
            denominator * overlap >= numerator * (len(words) + size - overlap)
            for overlap, size in overlaps
        )
        seen_word_sets.append(words)
        return not is_duplicate

    return as_multiset(
        *(
            (doc_id, text and "\n".join(filter(is_new, text.split("\n"))))
            for doc_id, text, *_ in documents
        )
    )


def generate_near_duplicate_lines(seed):
    """Yield synthetic lines of varying length over a small vocabulary by randomly editing a few base lines."""
    rng = random.Random(seed)
    vocabulary = generate_text(seed, 400).split()
    base_lines = [
        rng.sample(vocabulary, size)
        for size in (1, 2, 4, 5, 9, 10, 15, 20, 45, 150, 300)
    ]
    for _ in range(900):
        line = list(rng.choice(base_lines))
        for _ in range(rng.randint(0, 2 + len(line) // 3)):
            position = rng.randrange(len(line) + 1)
            line[position : position + rng.randrange(2)] = rng.sample(
                vocabulary, rng.randrange(2)
            )
        yield rng.choice([" ", " ", "\t"]).join(line)


def test_sample_matches_brute_force(spark, sample_folder):
    actual = rows(deduplicated_lines(spark, sample_folder), "doc_id", "text")
    assert actual == brute_force_dedup(sorted(read_parquet_rows(sample_folder)), 0.8)


@pytest.mark.parametrize(("similarity", "crowd_lines"), [(0.8, 1000), (0.7, 12)])
def test_lines_near_threshold_match_brute_force(
    spark, without_broadcasts, similarity, crowd_lines
):
    lines = list(generate_near_duplicate_lines(crowd_lines))
    documents = make_documents(
        "\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)
    )
    result_df = dedup_lines(
        make_corpus_df(spark, documents[::-1]), similarity, crowd_lines
    )
    assert rows(result_df, "row.doc_id", "text") == brute_force_dedup(
        documents, similarity
    )


def test_ignores_extra_whitespace(spark):
    # Counting empty tokens as words would miss the first pair (Jaccard 4/5) and wrongly match the second (7/9).
    texts = ["a b c d", " a  b c d e\r", " k l m n o p q r", "k l m n o p q\v\fs "]
    result_df = dedup_lines(make_corpus_df(spark, make_documents(texts)))
    assert rows(result_df, "row.doc_id", "text") == as_multiset(
        (0, texts[0]), (1, ""), (2, texts[2]), (3, texts[3])
    )


def test_handles_edge_cases_and_empty_input(spark, empty):
    documents = [make_document(0, generate_text(8, 60)), *EDGE_CASE_DOCUMENTS]
    expected = list(documents)
    expected[8:12] = [
        make_document(8, ""),
        make_document(8, ""),
        make_document(8, generate_text(9, 60), source="books"),
        make_document(None, ""),
    ]
    expected[13] = make_document(-(2**63), "a a a a\n\n")
    docs_df = make_corpus_df(spark, documents, clashing=True)
    cleaned_df = remove_repeated_lines(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert rows(cleaned_df) == as_multiset(*with_conflicting_columns(expected))
    assert not rows(remove_repeated_lines(empty))


def test_skewed_tokens_avoid_quadratic_self_join(spark, monkeypatch):
    # Synthetic lines sharing all their rare words. Few pairs are similar, so checking the earliest lines prunes little.
    rng = random.Random(1)
    rare_words = [f"r{n}" for n in range(30)]
    common_words = [f"c{n}" for n in range(36)]
    skewed_lines = [
        " ".join(rare_words + rng.sample(common_words, 20)) for _ in range(300)
    ]
    documents = make_documents(
        [*skewed_lines, "\n".join([" ".join(common_words)] * 900)]
    )
    pair_counts = []
    original_pairs = line_dedup._pairs

    def pairs_spy(*args):
        pairs_df = original_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(line_dedup, "_pairs", pairs_spy)
    monkeypatch.setattr(line_dedup, "_LINES_PER_BLOCK", 64)
    result_df = dedup_lines(make_corpus_df(spark, documents))
    assert rows(result_df, "row.doc_id", "text") == brute_force_dedup(documents, 0.8)
    assert sum(pair_counts) < 10 * len(skewed_lines)


def test_does_not_join_lines_of_very_different_lengths(spark, monkeypatch):
    # Synthetic lines sharing their rarest word. The 15- and 17-word lines are similar but in different length bands.
    common_words = [f"c{n}" for n in range(200)]
    texts = [" ".join(["rare", *common_words[: size - 1]]) for size in (3, 15, 17, 100)]
    documents = make_documents([*texts, "\n".join([" ".join(common_words)] * 20)])
    joined_sizes = set()
    original_pairs = line_dedup._pairs

    def pairs_spy(left_df, right_df, condition):
        joined_df = (
            left_df.alias("one")
            .join(right_df.alias("other"), "token")
            .filter("one.size != other.size")
        )
        joined_sizes.update(
            map(
                tuple,
                joined_df.filter("200 NOT IN (one.size, other.size)")[
                    "one.size", "other.size"
                ].collect(),
            )
        )
        return original_pairs(left_df, right_df, condition)

    monkeypatch.setattr(line_dedup, "_pairs", pairs_spy)
    result_df = dedup_lines(make_corpus_df(spark, documents))
    assert rows(result_df, "row.doc_id", "text") == brute_force_dedup(documents, 0.8)
    assert joined_sizes == {(17, 15)}
