"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from touchloom.llm.batches import slice_text_batches
from touchloom.llm.corpus import select_utf8_texts

MAX_SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 8 << 20
_MAX_CACHED_CHUNKS = 1_000_000
_ENCODE_BATCH_SIZE = 256


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = MAX_SEQUENCE_LENGTH,
    eod_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each full text, append ``eod_id``, and split only documents longer than ``sequence_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset in the document), ``length`` and ``ids``
    (little-endian uint32). The first piece holds the remainder, so all later pieces are full length.

    ``tokenizer_file`` is a ``tokenizers`` file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``. It is read
    on the driver and broadcast to the executors. Null or empty text yields only the end-of-document token. Rows are
    split independently, regardless of id. Other columns are ignored. Empty input produces empty output.
    """
    if sequence_tokens < 1:
        raise ValueError(
            f"A sequence must hold at least one token, not {sequence_tokens}"
        )
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    eod_bytes = np.array([eod_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(Tokenizer.from_str(tokenizer_broadcast.value))
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            encoded = encoder.encode(batch["text"].to_pylist())
            pieces = [
                (row_index, *piece)
                for row_index, ids in enumerate(encoded)
                for piece in _split_token_ids(ids + eod_bytes, sequence_tokens)
            ]
            row_indices, piece_indices, starts, lengths, ids = map(
                list, zip(*pieces, strict=True)
            )
            doc_ids = batch["doc_id"].take(row_indices)
            piece_indices = pa.array(piece_indices, pa.int32())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "piece": piece_indices,
                    "start": starts,
                    "length": lengths,
                    "ids": ids,
                }
            )

    return select_utf8_texts(docs).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _split_token_ids(
    ids: bytes, sequence_tokens: int
) -> Iterator[tuple[int, int, int, bytes]]:
    num_tokens = len(ids) // ID_TYPE.itemsize
    for piece_index, (start, end) in enumerate(
        pairwise([0, *reversed(range(num_tokens, 0, -sequence_tokens))])
    ):
        yield piece_index, start, end - start, ids[
            start * ID_TYPE.itemsize : end * ID_TYPE.itemsize
        ]


class CachingEncoder:
    """Tokenizer wrapper that returns identical ids but caches them to encode each distinct word only once.

    A byte-level token never spans a word and the whitespace after it, so a text can be encoded as independent *chunks*,
    each a word with its leading whitespace. Other tokenizer types bypass the cache and encode full texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._chunks = self._chunk_ids = pa.array([], pa.large_binary())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed token ids."""
        if not self._keeps_words_apart():
            return [self._ids(text).tobytes() for text in texts]
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        # Retain the earliest chunks, which cover the frequent ones. Their indices are stable; new chunks are appended.
        num_cached = min(len(self._chunks), _MAX_CACHED_CHUNKS)
        dict_encoded = pa.concat_arrays(
            [self._chunks[:num_cached], _split_at_offsets(data, chunk_offsets)]
        ).dictionary_encode()
        self._chunks = dict_encoded.dictionary
        self._chunk_ids = pa.concat_arrays(
            [
                self._chunk_ids[:num_cached],
                self._encode_chunks(self._chunks[num_cached:]),
            ]
        )

        ids, id_offsets = _concat_with_offsets(
            self._chunk_ids.take(dict_encoded.indices[num_cached:])
        )
        return _split_at_offsets(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        ).to_pylist()

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each batch of chunks as one text, then split the ids back into chunks using token byte lengths."""
        data, offsets = _concat_with_offsets(chunks)
        is_batch_boundary = ~np.isin(
            offsets, _find_chunk_offsets(data, []), kind="table"
        )
        is_batch_boundary[::_ENCODE_BATCH_SIZE] = True
        # After concatenation, a lone space can be mistaken for the start of a word because of the chunk after it.
        is_batch_boundary[:-1] |= np.diff(offsets) == 1
        ids = np.concatenate(
            [
                self._ids(batch)
                for batch in [
                    b"",
                    *_split_at_offsets(data, offsets[is_batch_boundary]).to_pylist(),
                ]
            ]
        )
        token_offsets = np.append(0, np.cumsum(self._token_bytes[ids]))
        return _split_at_offsets(
            ids.tobytes(), np.searchsorted(token_offsets, offsets) * ID_TYPE.itemsize
        )

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids,
            ID_TYPE,
        )

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens_are_safe = all(
            re.fullmatch(r"<[!-~]+", token.content)
            and not (token.lstrip or token.rstrip)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        is_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        return (
            is_byte_level
            and added_tokens_are_safe
            and self._tokenizer.normalizer is None
        )


def _find_chunk_offsets(data: bytes, text_offsets: Sequence[int]) -> np.ndarray:
    """Return ``text_offsets`` plus the offsets where adjacent ASCII characters guarantee a token boundary."""
    codes = np.frombuffer(data, np.uint8)
    is_visible = codes - ord("!") <= ord("~") - ord("!")
    is_letter = (codes | 0x20) - ord("a") < 26
    is_space = codes == ord(" ")
    is_newline = codes == ord("\n")
    is_visible[np.array(text_offsets, int)[np.greater(text_offsets, 0)] - 1] = False
    is_letter[np.array(text_offsets, int)[np.less(text_offsets, len(data))]] = False

    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | is_newline)[1:]
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _concat_with_offsets(slices: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate ``slices`` and return the bytes and their offsets. Inverse of ``_split_at_offsets``."""
    list_array = pa.LargeListArray.from_arrays([0, len(slices)], slices)
    data = pc.binary_join(list_array, pa.scalar(b"", pa.large_binary()))[0].as_py()
    return data, np.append(0, np.cumsum(pc.binary_length(slices).to_numpy()))
