"""Helpers for tasks that process Arrow batches of documents."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` of ``text`` each, to bound a task's memory usage.

    Documents are never split, so a slice can exceed that size by one document.
    """
    for batch in batches:
        slice_ids = (
            lengths_to_offsets(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
            // slice_bytes
        )
        for start, end in pairwise([*find_run_starts(slice_ids), batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given ``lengths`` (an exclusive prefix sum)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, for consecutive runs with the given ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(lengths_to_offsets(lengths), lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row where any column differs from the previous row."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group flat ``values`` into an Arrow list array with the given list ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit ``keys`` with the SplitMix64 finaliser, so each input bit affects every output bit."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)
