"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in about two bytes per key.

Each count is quantised to its bit length, or *level*, and the key is inserted once per level up to that value. A
lookup probes successive levels until the first miss. A stored count is therefore never reported as zero or below
its level. Each level of overestimation requires another false positive, so large errors are exponentially rare.

The filter is range-partitioned by key into *segments*. Each is built by one task and sized for its own keys.
"""

import numpy as np

from touchloom.llm.batches import positions_in_runs, mix64

BITS_PER_ENTRY = 14

# All bits of an entry fall in one 64-bit word, so a probe needs only one memory read.
_BITS_SET_PER_ENTRY = 6
_LEVEL_STEP = 0x9E3779B97F4A7C15
_MAX_LEVEL = 63


def assign_segments(keys: np.ndarray, n_segments: int) -> np.ndarray:
    """Return the segment index of each unsigned 64-bit key, using ``n_segments`` equal key ranges."""
    return ((keys >> 32) * n_segments >> 32).astype(np.int32)


def build_segment(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int = BITS_PER_ENTRY
) -> np.ndarray:
    """Build a segment, as an array of 64-bit words, from distinct ``keys`` and their positive ``counts``."""
    levels = np.frexp(counts)[1]
    segment = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, dtype=np.uint64)
    indices, masks = _locate_entry(
        np.repeat(keys, levels),
        positions_in_runs(levels).astype(np.uint64) + 1,
        len(segment),
    )
    np.bitwise_or.at(segment, indices, masks)
    return segment


def probe_counts(segment: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Estimate each key's count as the midpoint of its level's range, or 0 if it is not found in ``segment``."""
    counts = np.zeros(len(keys))
    present = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        indices, masks = _locate_entry(
            keys[present], np.full(1, level, dtype=np.uint64), len(segment)
        )
        present = present[segment[indices] & masks == masks]
        if not len(present):
            break
        counts[present] = (2 ** (level - 1) + 2**level - 1) / 2
    return counts


def _locate_entry(
    keys: np.ndarray, levels: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index within the segment and the bit mask for each (key, level) pair."""
    index_hash = mix64(keys + levels * _LEVEL_STEP)
    mask_hash = mix64(index_hash)
    masks = np.zeros_like(mask_hash)
    for shift in range(0, 6 * _BITS_SET_PER_ENTRY, 6):
        masks |= np.uint64(1) << (mask_hash >> shift & 63)
    return ((index_hash >> 32) * n_words >> 32).astype(np.int64), masks
