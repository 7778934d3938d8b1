"""Near-duplicate detection using SimHash and bit-sliced fingerprint comparison.

If the bits are split into ``radius + 1`` bands, two fingerprints within the Hamming radius match on at least one
band. Only fingerprints in the same *bucket* (equal under a bitmask) are therefore compared. Oversized buckets are
split recursively on their remaining bits, which bounds the size of each task without missing any pair.

Each task transposes its fingerprints into bit planes: each word of plane ``b`` holds bit ``b`` of 64 fingerprints.
One XOR compares a query bit with a whole block, and a bit-sliced counter accumulates 64 Hamming distances at once.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchloom.llm.batches import positions_in_runs, find_run_starts
from touchloom.llm.corpus import (
    DOCUMENT_KEY,
    corpus_sort_key,
    document_key,
    lookup_join,
    filter_kept_documents,
)
from touchloom.llm.text import null_to_empty
from touchloom.operators.components import with_connected_components
from touchloom.operators.joins import union_by_name
from touchloom.sources.scratch import materialize, scratch_scope

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
MAX_BUCKET_FINGERPRINTS = 2048

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_CELL_FINGERPRINTS = 16_384
_PLANES_BETWEEN_CHECKS = 8
_ALL_LANES_MASK = np.uint64(2**_FINGERPRINT_BITS - 1)
_LOW_LANE_MASKS = np.array(
    [2**num_lanes - 1 for num_lanes in range(_FINGERPRINT_BITS + 1)], dtype=np.uint64
)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep one row of ``docs`` per cluster found by ``find_near_duplicates``, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, radius)
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_fingerprints: int = MAX_BUCKET_FINGERPRINTS,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``radius``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after ASCII
    lowercasing. Returns, for every row, ``doc_id``, ``text_hash``, ``fingerprint`` (as a signed long),
    ``component_id`` (the smallest id in its cluster) and ``kept``.

    A text shorter than ``shingle_words`` words forms a single shingle. Null and blank texts have fingerprint 0,
    which is matched like any other. Exactly one row per cluster is kept, even among duplicate rows; a null id is
    kept only if its cluster has no non-null id. Other columns are ignored. Empty input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    fingerprint = simhash(null_to_empty("text").cast("binary")).alias("fingerprint")
    with scratch_scope(docs.sparkSession) as persist_result:
        hashed_docs = materialize(
            docs.select(
                *document_key(),
                fingerprint,
                F.monotonically_increasing_id().alias("row_no"),
            )
        )
        edges = link_fingerprints(
            hashed_docs.select("fingerprint").distinct(), radius, bucket_fingerprints
        )
        clustered_docs = materialize(
            with_connected_components(hashed_docs, "fingerprint", edges)
        )
        representative = F.min(corpus_sort_key("text_hash", "row_no")).alias("first")
        clusters = (
            clustered_docs.groupBy("component")
            .agg(representative, F.count("*").alias("members"))
            .filter("members > 1")
        )
        with_representative = lookup_join(
            clustered_docs, materialize(clusters.drop("members")), ["component"], "left"
        )
        return persist_result(
            with_representative.selectExpr(
                *DOCUMENT_KEY,
                "fingerprint",
                "ifnull(first.doc_id, doc_id) AS component_id",
                "ifnull(first.row_no = row_no, true) AS kept",
            )
        )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_fingerprints: int
) -> DataFrame:
    """Return edges over distinct ``fingerprints`` with the same connected components as all pairs within ``radius``.

    Each task reduces its matching pairs to a spanning forest, so dense clusters produce few edges.
    """
    if not 0 <= radius < _FINGERPRINT_BITS:
        raise ValueError(
            f"The radius must be from 0 to {_FINGERPRINT_BITS - 1} bits, not {radius}"
        )
    entries = _build_bounded_buckets(
        fingerprints, radius, max(bucket_fingerprints, 2**radius)
    )
    cell_id = F.pmod(
        F.xxhash64("mask", "fixed"), F.lit(entries.count() // _CELL_FINGERPRINTS + 1)
    )
    by_cell = entries.select(cell_id.alias("cell"), "mask", "fingerprint").groupBy(
        "cell"
    )
    return by_cell.applyInArrow(
        lambda table: _link_cell(table, radius), "one long, other long"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )
    majority_bits = 2 * _unpack_bits(hashes).sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority_bits, bitorder="little").view("<i8")[0])


def _build_bounded_buckets(
    fingerprints: DataFrame, radius: int, capacity: int
) -> DataFrame:
    """Bucket each ``fingerprint`` by ``mask`` and ``fixed`` (its masked bits), with at most ``capacity`` per bucket."""
    bounded_buckets = []
    pending_entries, masks = fingerprints.withColumn("mask", F.lit(0)), [0]
    while masks:
        extended_masks = F.create_map(
            *(
                item
                for mask in masks
                for item in (F.lit(mask), F.lit(_extend_mask(mask, radius)))
            )
        )
        exploded = pending_entries.select(
            "fingerprint",
            F.explode(extended_masks[F.col("mask")].cast("array<long>")).alias("mask"),
        )
        entries = materialize(exploded).withColumn(
            "fixed", F.expr("fingerprint & mask")
        )
        oversized = materialize(
            entries.groupBy("mask", "fixed")
            .count()
            .filter(F.col("count") > capacity)
            .drop("count")
        )
        bounded_buckets.append(
            lookup_join(entries, oversized, oversized.columns, "left_anti")
        )
        pending_entries = lookup_join(
            entries, oversized, oversized.columns, "left_semi"
        )
        # Safe to collect: the possible masks do not depend on the corpus, and there are at most (radius + 1) ** level.
        masks = oversized.agg(F.collect_set("mask")).first()[0]
    return union_by_name(bounded_buckets)


def _extend_mask(mask: int, radius: int) -> list[int]:
    """Split the unset bits into ``radius + 1`` bands and return ``mask`` extended by each, as signed longs."""
    unset_bits = [
        bit
        for bit in (np.int64(1) << np.arange(_FINGERPRINT_BITS)).tolist()
        if not mask & bit
    ]
    return [mask + sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]


def _link_cell(entries: pa.Table, radius: int) -> pa.Table:
    """Return a spanning forest of the pairs within ``radius`` in each bucket of a cell (a batch of whole buckets)."""
    values, masks = (
        entries[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
    )
    order = np.lexsort((values & masks, masks))
    values, masks = values[order], masks[order]
    offsets = np.append(find_run_starts(masks, values & masks), len(values))
    roots = _find_component_roots(
        len(values),
        *find_close_pairs(values, np.repeat(offsets[1:], np.diff(offsets)), radius),
    )
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.table(
        {
            "one": values[non_roots].view(np.int64),
            "other": values[roots[non_roots]].view(np.int64),
        }
    )


def find_close_pairs(
    values: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs within ``radius``, comparing each value with later ones in its bucket in blocks of 64."""
    padded = np.pad(values, (0, -len(values) % _FINGERPRINT_BITS))
    planes = np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")

    next_index = np.arange(1, len(values) + 1)
    block_counts = np.where(
        next_index < bucket_ends,
        (bucket_ends - 1) // _FINGERPRINT_BITS - next_index // _FINGERPRINT_BITS + 1,
        0,
    )
    query = np.repeat(np.arange(len(values)), block_counts)
    block = next_index[query] // _FINGERPRINT_BITS + positions_in_runs(block_counts)
    first_lane, end_lane = (
        np.clip(bound[query] - block * _FINGERPRINT_BITS, 0, _FINGERPRINT_BITS)
        for bound in (next_index, bucket_ends)
    )
    exceeded = _LOW_LANE_MASKS[first_lane] | ~_LOW_LANE_MASKS[end_lane]

    # Bias the counter so that it overflows as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    counter = [
        np.full(len(query), _ALL_LANES_MASK * ((2**width - 1 - radius) >> digit & 1))
        for digit in range(width)
    ]
    for bit in range(0, _FINGERPRINT_BITS, 2):
        diff_a, diff_b = (
            planes[plane][block] ^ (values[query] >> plane & 1) * _ALL_LANES_MASK
            for plane in (bit, bit + 1)
        )
        # A carry-save adder adds both planes to the lowest digit, so only one carry needs to propagate.
        carry = diff_a & diff_b | counter[0] & (diff_a ^ diff_b)
        counter[0] ^= diff_a ^ diff_b
        for digit in range(1, width):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        exceeded |= carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            has_candidates = exceeded != _ALL_LANES_MASK
            query, block, exceeded, *counter = (
                array[has_candidates] for array in (query, block, exceeded, *counter)
            )
    match_index, lane = np.nonzero(_unpack_bits(~exceeded))
    return query[match_index], block[match_index] * _FINGERPRINT_BITS + lane


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, _FINGERPRINT_BITS)
