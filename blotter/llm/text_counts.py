"""Exact word, symbol and repetition counts, vectorised over a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.batches import lengths_to_offsets, unflatten_bytes, flatten_bytes
from blotter.llm.hashing import find_words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITE_SPACE = " \t\n\v\f\r"
IS_WORD_BYTE = np.array([chr(byte) not in _WHITE_SPACE for byte in range(256)])
_IS_SYMBOL = np.array([chr(byte) in "#*$%&|<>" for byte in range(256)])

_PHRASE_WORDS = 3


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `COUNT_COLUMNS` for each text. Words are delimited by ASCII whitespace.

    - `word_chars`: number of code points in words.
    - `n_symbols`: number of characters in the set `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a word trigram that occurs at least twice.
    """
    data, offsets = flatten_bytes(texts)
    in_word = IS_WORD_BYTE[data]
    rows, _, lengths = find_words(in_word, offsets)
    words = unflatten_bytes(data[in_word], lengths_to_offsets(lengths))

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    counts = (
        np.bincount(rows, minlength=len(texts)),
        pc.utf8_length(texts).to_numpy() - count_per_text(~in_word),
        count_per_text(_IS_SYMBOL[data]),
        np.bincount(_find_duplicate_line_rows(texts), minlength=len(texts)),
        np.bincount(
            rows[_in_repeated_phrase(rows, _factorize(words))], minlength=len(texts)
        ),
    )
    return dict(zip(COUNT_COLUMNS, counts))


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes below `len(values)`, one code per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(first << 32 | second))


def _find_duplicate_line_rows(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    rows = pc.list_parent_indices(lines_by_text).to_numpy()
    lines = lines_by_text.flatten()
    is_duplicate = pc.binary_length(pc.ascii_ltrim(lines, _WHITE_SPACE)).to_numpy() > 0
    is_duplicate[
        np.unique(_factorize_pairs(rows, _factorize(lines)), return_index=True)[1]
    ] = False
    return rows[is_duplicate]


def _in_repeated_phrase(rows: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its text.

    N-grams are extended one word at a time, pruning those that occur only once.
    """
    last_offset = _PHRASE_WORDS - 1
    starts = np.flatnonzero(rows[:-last_offset] == rows[last_offset:])
    ngram_ids = rows[starts]
    for offset in range(_PHRASE_WORDS):
        ngram_ids = _factorize_pairs(ngram_ids, word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(_PHRASE_WORDS)] = True
    return is_covered
