"""Shard assignment matches a global cumulative sum regardless of partitioning."""

import pyarrow.parquet as pq

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    query_documents,
    make_corpus_df,
    make_document,
    make_documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import as_multiset, rows, override_spark_conf
from touchloom.llm.queries import document_shards
from touchloom.llm.queries_sql import BYTE_BALANCED_SHARDS_SQL
from touchloom.llm.sharding import assign_shards, write_shards


def test_shards_match_reference_sql_across_range_partitions(spark, sample_folder):
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = rows(
            document_shards(spark, sample_folder), "doc_id", "size", "shard", "slot"
        )
    assert actual == query_documents(
        read_parquet_rows(sample_folder), BYTE_BALANCED_SHARDS_SQL
    )


def test_duplicate_rows_are_distributed_evenly(spark):
    sharded_df = assign_shards(make_corpus_df(spark, [make_document(1, "é")] * 12), 4)
    assert rows(sharded_df, "size", "shard", "slot") == as_multiset(
        *((10, shard, slot) for shard in range(4) for slot in range(3))
    )


def test_handles_edge_cases_and_empty_input(odd, empty):
    assignments = sorted(
        assign_shards(odd, 24).collect(), key=lambda row: (row.shard, row.slot)
    )
    assert as_multiset(*(row.row for row in assignments)) == as_multiset(
        *with_conflicting_columns(EDGE_CASE_DOCUMENTS)
    )
    assert [row.row.doc_id for row in assignments] == [
        -(2**63),
        *range(1, 9),
        8,
        8,
        2**63 - 1,
        None,
        None,
    ]
    shards = [row.shard for row in assignments]
    assert [row.slot for row in assignments] == [
        index - shards.index(shard) for index, shard in enumerate(shards)
    ]
    assert not rows(assign_shards(empty, 24))


def test_writes_one_file_per_shard_in_corpus_order(spark, tmp_path):
    write_shards(
        make_corpus_df(spark, make_documents("abcdef")[::-1]),
        2,
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards").rglob("*.parquet"))
    assert [
        "".join(row["text"] for row in pq.read_table(path)["row"].to_pylist())
        for path in files
    ] == ["abc", "def"]
