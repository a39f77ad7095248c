"""Winnowing: select a sparse set of suffixes (anchors) that covers every passage of a text.

A passage's anchor is the start position of its byte n-gram with the minimum hash (Schleimer,
Wilkerson and Aiken, "Winnowing", SIGMOD 2003). Identical passages therefore have anchors with the
same relative offset and hash, and adjacent passages usually share an anchor.
"""

import numpy as np

from blotter.llm.batches import is_run_start
from blotter.llm.hashing import combine_hashes, sliding_uint64

# Process passages in chunks small enough for the arrays to fit in the CPU cache.
_PASSAGES_PER_CHUNK = 1 << 14

# The low bits of each hash are replaced with its position, so the minimum also gives the argmin.
_POSITION_MASK = np.uint64((1 << 16) - 1)


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, passage_length: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return anchor positions and hashes for all `passage_length`-byte passages within a text."""
    is_valid_start = np.zeros(len(data), bool)
    for start, end in zip(offsets, offsets[1:]):
        is_valid_start[start : max(end - passage_length + 1, start)] = True

    positions = [np.zeros(0, np.int64)]
    hashes = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - passage_length + 1, _PASSAGES_PER_CHUNK):
        chunk_hashes = gram_hashes(
            data[start : start + _PASSAGES_PER_CHUNK + passage_length - 1], gram_size
        )
        keys = chunk_hashes & ~_POSITION_MASK | np.arange(
            len(chunk_hashes), dtype=np.uint64
        )
        min_keys = _sliding_minimum(keys, passage_length - gram_size + 1)
        min_keys = min_keys[is_valid_start[start : start + len(min_keys)]]
        anchor_indices = (min_keys[is_run_start(min_keys)] & _POSITION_MASK).astype(
            np.int64
        )
        positions.append(start + anchor_indices)
        hashes.append(chunk_hashes[anchor_indices])
    positions = np.concatenate(positions)
    hashes = np.concatenate(hashes)
    return positions[is_run_start(positions)], hashes[is_run_start(positions)]


def gram_hashes(data: np.ndarray, gram_size: int, step: int = 1) -> np.ndarray:
    """Hash the n-grams of `gram_size` bytes (at least 8) with a stride of `step`."""
    blocks = sliding_uint64(data)
    n_positions = len(data) - gram_size + 1
    shifts = [*range(0, gram_size - 8, 8), gram_size - 8]
    return combine_hashes(
        *(blocks[shift : shift + n_positions : step] for shift in shifts)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
