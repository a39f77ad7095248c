"""Word-level caching for tokenisation, since most words in a corpus are duplicates."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.batches import unflatten_bytes, flatten_bytes

# Larger chunks have a higher proportion of duplicate words.
CHUNK_BYTES = 6 << 20

_NEW_WORDS_PER_BATCH = 1000


class WordCache:
    """A size-limited cache that memoises a function from words to bytes.

    Words and results are stored in Arrow arrays, which use a fifth of the memory of a dict.
    """

    def __init__(
        self, compute: Callable[[list[str]], list[bytes]], max_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = self._results = pa.array([], pa.binary())

    def apply(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.Array:
        """Return the concatenated per-word results for each text in `flatten_bytes` output.

        `is_word_start` has one flag for every byte except the first.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(data)] = is_word_start
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = unflatten_bytes(data, word_offsets).dictionary_encode()
        results, result_offsets = flatten_bytes(
            self._look_up(encoded.dictionary).take(encoded.indices)
        )
        return unflatten_bytes(
            results, result_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Build the hash table on the batch's words (the smaller side) and probe with cached words.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_strings = new_words.cast(pa.string()).to_numpy(zero_copy_only=False)
        new_results = [
            pa.array(
                self._compute(new_strings[i : i + _NEW_WORDS_PER_BATCH].tolist()),
                pa.binary(),
            )
            for i in range(0, len(new_strings), _NEW_WORDS_PER_BATCH)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, *new_results])
        results = self._results.take(cache_indices)
        # Evict the newest entries, since the words seen first are the most likely to recur.
        while self._words.nbytes + self._results.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        return results
