"""SimHash fingerprints and near-duplicate clusters match a brute-force reference implementation."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import as_multiset, rows
from touchloom.llm.queries import near_copies
from touchloom.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hash_bits)]
            for bits in zip(*hash_bits, strict=True)
        ),
        2,
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def generate_clustered_fingerprints(seed, centres, variants, flippable_bits=range(64)):
    rng = random.Random(seed)
    bases = [rng.getrandbits(64) for _ in range(centres)]
    bit_flips = (
        rng.sample(flippable_bits, rng.randrange(6)) for _ in range(centres * variants)
    )
    return sorted(
        {rng.choice(bases) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )


def test_sample_near_duplicates_match_brute_force(spark, sample_folder):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text, *_ in read_parquet_rows(sample_folder)
    }
    components = reference_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ),
    )
    expected = (
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in fingerprints
    )
    assert rows(near_copies(spark, sample_folder)) == as_multiset(*expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 30])
def test_close_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = generate_clustered_fingerprints(radius, centres=3, variants=120)[
        :200
    ]
    bucket_ends = np.repeat([1, 64, 70, 200], [1, 63, 6, 130])
    actual = zip(
        *find_close_pairs(np.array(fingerprints, np.uint64), bucket_ends, radius),
        strict=True,
    )
    pairs = combinations(range(len(fingerprints)), 2)
    assert sorted(actual) == [
        (a, b)
        for a, b in pairs
        if b < bucket_ends[a]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_connected_components(
    spark, without_broadcasts
):
    fingerprints = generate_clustered_fingerprints(
        1, 2, 250, range(3, 64, 3)
    ) + generate_clustered_fingerprints(2, 100, 4)
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in rows(link_fingerprints(signed_df, 3, bucket_fingerprints=80))
    ]
    reference_edges = (
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (src ^ dst).bit_count() <= 3
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_edges
    )


def test_handles_edge_cases_and_empty_input(odd, empty):
    blank_or_duplicate_indices = {1, 2, 8, 10}
    expected = (
        row
        for index, row in enumerate(with_conflicting_columns(EDGE_CASE_DOCUMENTS))
        if index not in blank_or_duplicate_indices
    )
    assert rows(drop_near_duplicates(odd)) == as_multiset(*expected)
    assert not rows(find_near_duplicates(empty))
