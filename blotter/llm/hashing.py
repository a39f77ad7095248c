"""Fast, vectorized, non-cryptographic hashing of byte array slices."""

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Entry n selects the first n bytes of a little-endian uint64.
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map uint64 values to pseudorandom ones with a bijective bit mixer."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    return mixed


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine unsigned integer columns into one hash per row."""
    hashes = mix64(first)
    for column in others:
        hashes = mix64(hashes + column)
    return hashes


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_words(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word's length and first and last 8 bytes, given `sliding_uint64` of the text.

    Only words of up to 16 bytes are read in full. This is acceptable for feature hashing, which
    tolerates collisions.
    """
    masks = _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    prefix = windows[starts] & masks
    suffix = windows[starts + np.maximum(lengths - 8, 0)] & masks
    return combine_hashes(prefix, suffix, lengths.astype(np.uint64))


def find_words(in_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the text index, start and length of each maximal run of word bytes within a text."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    text_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    return text_indices, starts, lengths
