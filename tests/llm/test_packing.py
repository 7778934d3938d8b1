"""Test that packing preserves the tokenizer's ids and that the genetic algorithm improves on best-fit."""

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, read_parquet_rows
from tests.support import as_multiset, rows
from touchloom.llm.packing import (
    EvolutionConfig,
    Island,
    assemble_sequences,
    pack_pieces,
)
from touchloom.llm.queries import packed_pieces
from touchloom.llm.tokenizing import (
    DEFAULT_TOKENIZER,
    CachingEncoder,
    tokenize_and_split,
)

TEXT_FRAGMENTS = [
    *"a Z9.é春😀'\n\t\r\x00\x1c\x85 ᠎ 　",
    " ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]


def load(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@pytest.fixture(scope="module")
def tokenizer():
    return load(DEFAULT_TOKENIZER)


def encode_text(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def assert_contiguous(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    tokenizer = load(name)
    encoder = CachingEncoder(tokenizer)

    @settings(max_examples=1000, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        expected = [encode_text(tokenizer, text)[:-1].tobytes() for text in texts]
        assert encoder.encode([text.encode() for text in texts]) == expected

    assert_ids_match()


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_folder, tokenizer):
    pieces = packed_pieces(spark, sample_folder).collect()
    expected = []
    for doc_id, text, *_ in read_parquet_rows(sample_folder):
        ids = encode_text(tokenizer, text)
        starts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids), 2048)]
        for piece_index, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]), strict=True)
        ):
            expected.append(
                (doc_id, piece_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    assert as_multiset(*(piece[:5] for piece in pieces)) == as_multiset(*expected)
    assert assert_contiguous(pieces, 2048) <= 1.02 * math.ceil(
        sum(piece.length for piece in pieces) / 2048
    )


def test_edge_case_rows_round_trip_across_multiple_pools(
    odd, tokenizer, without_broadcasts
):
    packed_df = pack_pieces(
        tokenize_and_split(odd, sequence_tokens=100),
        100,
        EvolutionConfig(pool_pieces=5),
    )
    pieces = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert assert_contiguous(pieces, 100) == len(sequences)
    actual = Counter(
        (
            piece.doc_id,
            piece.start + position,
            np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset + position],
        )
        for piece in pieces
        for position in range(piece.length)
    )
    assert actual == Counter(
        (row[0], *entry)
        for row in EDGE_CASE_DOCUMENTS
        for entry in enumerate(encode_text(tokenizer, row[1]))
    )


def test_island_model_beats_best_fit_and_is_deterministic(spark):
    # Best-fit decreasing needs 11 bins for these lengths; the optimum is 9.
    lengths = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12
    lengths_df = spark.createDataFrame(list(enumerate(lengths)), ["doc_id", "length"])
    pieces_df = lengths_df.selectExpr("*", "0 AS piece", "'replaced' AS offset")
    config = EvolutionConfig(generations=60)
    first_run, second_run = (
        pack_pieces(df, 100, config).collect()
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert assert_contiguous(first_run, 100) < 11
    assert sorted(first_run) == sorted(second_run)


def test_crossover_and_mutation_produce_valid_packings():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 100, 300)
    island = Island(lengths, 100, rng)
    parent_a, parent_b = island.founders(2)
    for _ in range(50):
        parent_a, parent_b = island.mutate(island.cross(parent_a, parent_b)), parent_a
        bin_loads = np.bincount(parent_a, lengths)
        assert bin_loads.min() > 0 and bin_loads.max() <= 100


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark, empty):
    assert not rows(pack_pieces(tokenize_and_split(empty)))
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 11), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            10,
        )


def test_replaces_invalid_utf8(spark, tokenizer):
    # A deliberately invalid UTF-8 byte between two letters.
    pieces_df = tokenize_and_split(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    )
    assert rows(pieces_df, "ids") == as_multiset(
        (encode_text(tokenizer, "a\ufffdb").tobytes(),)
    )
