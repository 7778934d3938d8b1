"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

A text is tokenized into its words, with A-Z lower-cased, followed by one end token. All training n-grams are counted
without pruning, so the filter grows with the corpus. At two bytes per n-gram, it can be broadcast for much larger
corpora than a count table could, which allows scoring without a shuffle. A filter that exceeds the broadcast limit
stays partitioned by segment, and the lookup keys are shuffled to it instead. Both strategies give the same result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from touchloom.llm.batches import (
    to_list_array,
    positions_in_runs,
    find_run_starts,
    mix64,
    lengths_to_offsets,
    slice_text_batches,
)
from touchloom.llm.corpus import lookup_join, select_utf8_texts
from touchloom.llm.count_filter import (
    BITS_PER_ENTRY,
    build_segment,
    probe_counts,
    assign_segments,
)
from touchloom.sources.scratch import materialize, scratch_scope

NGRAM_ORDER = 2
BROADCAST_MODEL_BYTES = 256 << 20
SEGMENT_TEXT_BYTES = 8 << 20

# Additive smoothing constant, so that unseen tokens have a non-zero probability.
PSEUDO_COUNT = 0.5
# Maximum interpolation weight of a context. A context seen ``HALF_WEIGHT_COUNT`` times gets half of this weight.
MAX_CONTEXT_WEIGHT = 0.5
HALF_WEIGHT_COUNT = 50

_END_TOKEN = b" "
_SLICE_BYTES = 2 << 20
_KEYS_PER_ANSWER = 2_000_000
_COUNTS_SCHEMA = "segment int, keys array<long>, counts array<int>"
_SEGMENT_SCHEMA = "segment int, filter binary, tokens binary, token_counts binary, n_tokens long, n_distinct long"
_LOOKUP_RESULT_SCHEMA = (
    "chunk long, keys array<long>, approximate array<double>, exact array<double>"
)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Maps sorted, distinct keys to two rows: approximate counts from the filter, and exact unigram counts.
Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ModelMetadata:
    """A model's n-gram order, total and distinct training token counts, and storage layout."""

    order: int
    segments: int
    tokens: int
    distinct: int
    size_in_bytes: int


@dataclass(frozen=True)
class NgramModel:
    """A materialized ``table`` with one row per segment, holding its Bloom filter and exact unigram counts."""

    table: DataFrame
    shape: ModelMetadata


def train_ngram_model(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    bits_per_entry: int = BITS_PER_ENTRY,
    segment_text_bytes: int = SEGMENT_TEXT_BYTES,
) -> NgramModel:
    """Train a model by counting all n-grams up to ``order`` in the full texts of ``docs``.

    Counts are pre-aggregated map-side, so even a hot n-gram is shuffled only once per text slice. A null text is
    treated as empty and has only the end token. Duplicate rows are all counted. Empty input gives an empty vocabulary.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}")
    texts = select_utf8_texts(docs).drop("doc_id")
    num_segments = (
        _count_text_bytes(texts) * max(order - 1, 1) // segment_text_bytes + 1
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ngrams = _Ngrams(batch["text"], order)
            keys, counts = np.unique(
                np.concatenate([ngrams.whole(size) for size in range(order)]),
                return_counts=True,
            )
            yield _partition_by_segment(
                keys, num_segments, counts=counts.astype(np.int32)
            )

    def build_segment_row(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = _merge_counts(batches)
        unigram_mask = _is_unigram(keys)
        row = {
            "segment": group_key[0],
            "filter": build_segment(keys, counts, bits_per_entry).tobytes(),
            "tokens": keys[unigram_mask].tobytes(),
            "token_counts": counts[unigram_mask].tobytes(),
            "n_tokens": counts[unigram_mask].sum(),
            "n_distinct": unigram_mask.sum(),
        }
        yield pa.RecordBatch.from_pylist([row])

    table = materialize(
        texts.mapInArrow(count_ngrams, _COUNTS_SCHEMA)
        .groupBy("segment")
        .applyInArrow(build_segment_row, _SEGMENT_SCHEMA)
    )
    size_bytes = (
        F.octet_length("filter").cast("long")
        + F.octet_length("tokens")
        + F.octet_length("token_counts")
    )
    totals = table.agg(
        *(
            F.zeroifnull(F.sum(column))
            for column in ("n_tokens", "n_distinct", size_bytes)
        )
    ).first()
    return NgramModel(table, ModelMetadata(order, num_segments, *totals))


def score_texts(
    docs: DataFrame, model: NgramModel, broadcast_bytes: int = BROADCAST_MODEL_BYTES
) -> DataFrame:
    """Compute the log10 probability of each full text. The model is broadcast if it fits in ``broadcast_bytes``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and two scores.
    ``base_score`` is the unigram score from exact counts smoothed by ``PSEUDO_COUNT``. ``score`` uses the filter's
    counts and interpolates the unigram estimate with higher orders, giving more weight to more frequent contexts.

    A null text is treated as empty and has only the end token. Rows are scored independently, regardless of id.
    Other columns are ignored, and empty input gives an empty result.
    """
    if model.shape.size_in_bytes <= broadcast_bytes:
        scores = _score_with_broadcast(select_utf8_texts(docs), model)
    else:
        with scratch_scope(docs.sparkSession) as persist_result:
            scores = persist_result(_score_with_shuffle(select_utf8_texts(docs), model))
    return scores.withColumn("train_tokens", F.lit(model.shape.tokens).cast("long"))


def _score_with_broadcast(texts: DataFrame, model: NgramModel) -> DataFrame:
    metadata = model.shape
    sc = texts.sparkSession.sparkContext
    # Broadcast each segment separately, so that no process holds two copies of the model.
    broadcasts = {
        row.segment: sc.broadcast(_deserialise_segment(row.asDict()))
        for row in model.table.toLocalIterator()
    }

    def lookup(keys: np.ndarray) -> np.ndarray:
        counts = np.zeros((2, len(keys)))
        bounds = np.searchsorted(
            assign_segments(keys, metadata.segments), np.arange(metadata.segments + 1)
        )
        for segment_id, segment in broadcasts.items():
            key_range = slice(bounds[segment_id], bounds[segment_id + 1])
            counts[:, key_range] = _lookup_counts(keys[key_range], *segment.value)
        return counts

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_batch(batch, metadata, lookup)
            for batch in slice_text_batches(batches, _SLICE_BYTES)
        )

    try:
        return materialize(texts.mapInArrow(score_partition, _SCORE_SCHEMA))
    finally:
        for segment in broadcasts.values():
            segment.destroy()


def _score_with_shuffle(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Shuffle each text chunk's distinct keys to their segments, then score the chunk with the returned counts."""
    metadata = model.shape
    chunk_id = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()),
        F.lit(_count_text_bytes(texts) // _SLICE_BYTES + 1),
    )
    chunks = materialize(texts.withColumn("chunk", chunk_id))

    def build_requests(batch: pa.Table) -> pa.Table:
        chunk_requests = _partition_by_segment(
            np.unique(_Ngrams(batch["text"], metadata.order).keys), metadata.segments
        )
        return pa.table(chunk_requests).append_column(
            "chunk", pa.repeat(batch["chunk"][0], chunk_requests.num_rows)
        )

    def resolve_requests(
        segment_requests: pa.Table, segment_rows: pa.Table
    ) -> pa.Table:
        keys = segment_requests["keys"].combine_chunks()
        counts = np.zeros((2, len(keys.flatten())))
        for row in segment_rows.to_pylist():
            counts = _lookup_counts(
                keys.flatten().to_numpy().view(np.uint64), *_deserialise_segment(row)
            )
        approximate, exact = (
            to_list_array(values, keys.value_lengths().to_numpy()) for values in counts
        )
        return pa.table(
            {
                "chunk": segment_requests["chunk"],
                "keys": keys,
                "approximate": approximate,
                "exact": exact,
            }
        )

    def score_chunk(batch: pa.Table, chunk_results: pa.Table) -> pa.Table:
        keys, *counts = (
            column.combine_chunks().flatten().to_numpy()
            for column in chunk_results.drop_columns("chunk").columns
        )
        sorted_counts = np.array(counts)[:, np.argsort(keys.view(np.uint64))]
        return pa.table(
            _score_batch(
                batch.combine_chunks().to_batches()[0],
                metadata,
                lambda _: sorted_counts,
            )
        )

    requests = materialize(
        chunks.groupBy("chunk").applyInArrow(
            build_requests, "segment int, keys array<long>, chunk long"
        )
    )
    # Every chunk requests the hot keys. To avoid skew, replicate their segments and salt the requests across replicas.
    num_replicas = F.ceil(F.sum(F.size("keys")) / _KEYS_PER_ANSWER).alias("copies")
    replica_counts = materialize(requests.groupBy("segment").agg(num_replicas))
    salted_requests = lookup_join(requests, replica_counts, ["segment"]).withColumn(
        "copy", F.expr("chunk % copies")
    )
    replicas = lookup_join(model.table, replica_counts, ["segment"]).selectExpr(
        "*", "explode(sequence(0, copies - 1)) AS copy"
    )
    cogrouped = salted_requests.groupBy("segment", "copy").cogroup(
        replicas.drop("copies").groupBy("segment", "copy")
    )
    lookup_results = materialize(
        cogrouped.applyInArrow(resolve_requests, _LOOKUP_RESULT_SCHEMA)
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(lookup_results.groupBy("chunk"))
        .applyInArrow(score_chunk, _SCORE_SCHEMA)
    )


def _deserialise_segment(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode one row of the model table into its filter, sorted unigram keys and unigram counts."""
    # Append a maximal sentinel key with count 0, so that searchsorted always returns a valid index.
    tokens = np.append(np.frombuffer(row["tokens"], np.uint64), np.uint64(2**64 - 1))
    counts = np.append(np.frombuffer(row["token_counts"], np.int64), 0)
    return (
        np.frombuffer(row["filter"], np.uint64),
        tokens,
        counts.astype(np.min_scalar_type(counts.max())),
    )


def _lookup_counts(
    keys: np.ndarray,
    filter_words: np.ndarray,
    tokens: np.ndarray,
    token_counts: np.ndarray,
) -> np.ndarray:
    """Look up the approximate and exact counts of ``keys`` in one segment. See ``Lookup``."""
    exact = np.zeros(len(keys))
    unigram_indices = np.flatnonzero(_is_unigram(keys))
    positions = np.searchsorted(tokens, keys[unigram_indices])
    exact[unigram_indices] = token_counts[positions] * (
        tokens[positions] == keys[unigram_indices]
    )
    return np.array([probe_counts(filter_words, keys), exact])


class _Ngrams:
    """Hashed n-grams of a text batch. ``keys[n][t]`` is a 64-bit hash of token ``t`` and the ``n`` preceding tokens.

    The end token also serves as the context of a text's first word. N-grams that extend further back are incomplete.
    """

    def __init__(self, texts: pa.Array, order: int):
        tokenized = ([*text.as_py().lower().split(), _END_TOKEN] for text in texts)
        hashed = [
            np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
            for tokens in tokenized
        ]
        self.lengths = np.array([len(hashes) for hashes in hashed])
        self._place = positions_in_runs(self.lengths)
        tokens = np.concatenate(hashed)
        self.keys = [tokens | 1]
        for _ in range(1, order):
            self.keys.append(mix64(mix64(np.roll(self.keys[-1], 1)) + tokens) >> 1 << 1)

    def is_whole(self, context_size: int) -> np.ndarray:
        """Return a mask of the tokens that have at least ``context_size`` preceding tokens."""
        return self._place + 1 >= context_size

    def whole(self, context_size: int) -> np.ndarray:
        """Return the keys of the complete n-grams with ``context_size`` context tokens."""
        return self.keys[context_size][self.is_whole(context_size)]


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    return keys & 1 == 1


def _score_batch(
    batch: pa.RecordBatch, metadata: ModelMetadata, lookup: Lookup
) -> pa.RecordBatch:
    ngrams = _Ngrams(batch["text"], metadata.order)
    unique_keys, key_indices = np.unique(ngrams.keys, return_inverse=True)
    approximate, exact = lookup(unique_keys)
    key_indices = key_indices.reshape(metadata.order, -1)
    smoothed_total = metadata.tokens + PSEUDO_COUNT * (metadata.distinct + 1)

    counts = approximate[key_indices[0]]
    probability = np.minimum((counts + PSEUDO_COUNT) / smoothed_total, 1)
    for context_size in range(1, metadata.order):
        context_counts = np.roll(counts, 1) * ngrams.is_whole(context_size)
        # Cap each n-gram's count by those of its prefix and suffix, which removes most false positives.
        counts = np.minimum.reduce(
            [approximate[key_indices[context_size]], context_counts, counts]
        )
        weight_per_count = MAX_CONTEXT_WEIGHT / (context_counts + HALF_WEIGHT_COUNT)
        probability = (
            weight_per_count * counts
            + (1 - weight_per_count * context_counts) * probability
        )

    per_token = {
        "n_known": (exact[key_indices[0]] > 0).astype(np.int64),
        "base_score": np.log10((exact[key_indices[0]] + PSEUDO_COUNT) / smoothed_total),
        "score": np.log10(probability),
    }
    sums = {
        name: np.add.reduceat(values, lengths_to_offsets(ngrams.lengths))
        for name, values in per_token.items()
    }
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "n_tokens": ngrams.lengths, **sums}
    )


def _partition_by_segment(
    keys: np.ndarray, num_segments: int, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Split the sorted ``keys`` and the aligned ``extra_columns`` into one row per segment."""
    segment_ids = assign_segments(keys, num_segments)
    run_starts = find_run_starts(segment_ids)
    lengths = np.diff(run_starts, append=len(keys))
    columns = {
        name: to_list_array(values, lengths)
        for name, values in {"keys": keys.view(np.int64), **extra_columns}.items()
    }
    return pa.record_batch({"segment": segment_ids[run_starts], **columns})


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts incrementally, so that memory scales with a segment's distinct keys, not its input size."""
    keys, counts = [], []

    def sum_by_key() -> tuple[np.ndarray, np.ndarray]:
        unique_keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
        return unique_keys, np.bincount(key_indices, np.concatenate(counts)).astype(
            np.int64
        )

    for batch in batches:
        if keys and sum(map(len, keys)) > 2 * len(keys[0]):
            keys, counts = ([merged] for merged in sum_by_key())
        keys.append(batch["keys"].flatten().to_numpy().view(np.uint64))
        counts.append(batch["counts"].flatten().to_numpy())
    return sum_by_key()


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text") + len(_END_TOKEN))).first()[0] or 0
