"""Small test corpora. All texts are synthetic, and some are deliberately corrupted."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import as_multiset

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "size",
        "key",
        "count",
        "kept",
        "shard",
        "slot",
        "score",
        "copies",
        "rate",
        "text_hash",
        "line",
    ),
    *("fingerprint", "n_words", "length", "offset", "removed", "once", "order", "a.b"),
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, alphabet="abcdefghijklmnop", lengths=(2, 8)):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(*lengths))) for _ in range(n_words)
    )


def make_document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, text and len(text) or 0


EDGE_CASE_DOCUMENTS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\v\f ", None, None),
    make_document(4, "one"),
    make_document(5, "Two Words ÄÖ\x1c😀", "de", None),
    make_document(6, "12 34 ?!", None),
    make_document(7, generate_text(7, 20_000), source="books"),
    make_document(8, generate_text(8, 60)),
    make_document(8, generate_text(8, 60)),
    make_document(
        8, generate_text(9, 60) + "\n" + generate_text(8, 60), source="books"
    ),
    make_document(None, generate_text(8, 60).replace(" ", "\t ")),
    make_document(None, generate_text(10, 70), "de"),
    make_document(-(2**63), "a a a a\na a a a\n\n\na a a a\r"),
    make_document(2**63 - 1, "x" * 5000),
]


def make_arrow_corpus(documents):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in documents], SCHEMA
    )


def make_corpus_df(spark, documents, clashing=False):
    table = make_arrow_corpus(documents)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table)


def with_conflicting_columns(documents):
    return [(*row, *CONFLICTING_COLUMNS) for row in documents]


def make_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def read_parquet_rows(folder, table="documents"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def query_documents(documents, sql):
    connection = duckdb.connect()
    connection.register("documents", make_arrow_corpus(documents))
    return as_multiset(*connection.execute(sql).fetchall())
