"""Test that exact deduplication matches a GROUP BY on text, including under hash collisions and bucket overflow."""

from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    query_documents,
    make_corpus_df,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import as_multiset, rows
from touchloom.llm.exact_dedup import (
    HashDirectory,
    drop_exact_duplicates,
    build_hash_index,
    find_exact_duplicates,
)
from touchloom.llm.queries import exact_copies
from touchloom.llm.queries_sql import EXACT_COPIES_SQL


def test_sample_matches_reference_sql(spark, sample_folder):
    assert rows(exact_copies(spark, sample_folder)) == query_documents(
        read_parquet_rows(sample_folder), EXACT_COPIES_SQL
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, without_broadcasts):
    whitespace_variants = [
        "a b",
        "a  b",
        "a\t\n b",
        " a b",
        "a b ",
        "a b",
        "A b",
        "a\vb",
        None,
        "",
        " ",
        "\r\n",
    ]
    documents = make_documents(
        [
            *whitespace_variants,
            *(generate_text(seed % 40, 5) for seed in range(100)),
            *["hot"] * 60,
        ]
    )
    result_df = find_exact_duplicates(
        make_corpus_df(spark, documents), bucket_bytes=600, key_bits=3
    )
    assert rows(result_df.drop("text_hash")) == query_documents(
        documents, EXACT_COPIES_SQL
    )


def test_splits_only_overflowing_buckets(spark):
    entries_df = spark.createDataFrame(
        [(key, "") for key in (0b0000, 0b0001, 0b0010, 0b1000)],
        "key long, bytes string",
    )
    directory = HashDirectory.fitting(entries_df, bucket_bytes=256, key_bits=4)
    assert directory.depth == 3
    assert rows(directory.slots) == as_multiset(
        *enumerate([0b1000, 0b1001, 0b101, 0b101, 0b11, 0b11, 0b11, 0b11])
    )


def test_chains_distinct_texts_with_same_hash_key(spark):
    texts_df = spark.createDataFrame(list(enumerate("bab")), "first long, bytes string")
    index_df = build_hash_index(
        texts_df.selectExpr("*", "1 AS bucket", "5 AS key", "1 AS group_size")
    )
    assert rows(index_df, "link", "bytes", "first", "group_size") == as_multiset(
        (0, "a", 1, 1), (1, "b", 0, 2)
    )


def test_handles_edge_cases_and_empty_input(odd, empty):
    all_rows = with_conflicting_columns(EDGE_CASE_DOCUMENTS)
    empty_text_row = all_rows[1]
    duplicate_row = all_rows[7]
    null_id_whitespace_variant = all_rows[10]
    assert rows(drop_exact_duplicates(odd)) == Counter(all_rows) - as_multiset(
        empty_text_row, duplicate_row, null_id_whitespace_variant
    )
    assert not rows(find_exact_duplicates(empty))
