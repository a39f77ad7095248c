"""Exact token counts of every prefix of a text, for a SentencePiece BPE model.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
i.e. re-encodes to the same two tokens (van Antwerpen and Neubeck, "So many tokens, so little time",
2024). A prefix therefore ends in the unique token that is compatible with the last token of the
preceding prefix, and its count is that prefix's count plus one. One pass counts all prefixes.

The counts are delta-encoded in `token_steps`, with one signed byte per code point. A delta can be
negative, for example when a letter completes a common word. Truncation and token budget queries
use these deltas and do not need the tokenizer.
"""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, lit, replace, substr

from blotter.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    null_to_empty,
    apply_text_udf,
    cache_per_worker,
    make_struct_array,
)
from blotter.llm.vocabularies import read_vocabulary
from blotter.llm.wordwise import CHUNK_BYTES, WordCache

# SentencePiece replaces spaces with this marker and prepends one to every text.
_SPACE_MARKER = "▁"

_MAX_CACHE_SIZE = 1_000_000


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return `doc_id`, `text`, `n_tokens` and the full text's `token_steps` for each row.

    BOS and EOS tokens are not counted, and special token names are treated as ordinary text. Null
    text is treated as empty: no tokens and no steps. IDs may be null or duplicated, and other
    columns are ignored. The model must be a BPE model with byte fallback and no normalisation.
    """
    spark = docs.sparkSession
    get_counter = cache_per_worker(
        spark, PrefixTokenCounter, piece_scores(read_vocabulary(spark, model_file))
    )
    counts = apply_text_udf(
        lambda texts: get_counter().count(texts),
        replace(null_to_empty("text"), lit(_SPACE_MARKER), lit(" ")),
        "struct<n_tokens long, token_steps binary>",
        CHUNK_BYTES,
    )
    counts_df = docs.select("doc_id", "text", counts.alias("counts"))
    return counts_df.select("doc_id", "text", "counts.*")


def tokens_in_prefix(token_steps: Column, n_chars: Column) -> Column:
    """Return the token count of the first `n_chars` code points, or the whole text if shorter."""
    return _query_prefix_counts(
        token_steps, n_chars, lambda counts, n: counts[min(n, len(counts) - 1)]
    )


def chars_within_budget(token_steps: Column, max_tokens: Column) -> Column:
    """Return the length in code points of the longest prefix with at most `max_tokens` tokens."""
    return _query_prefix_counts(
        token_steps, max_tokens, lambda counts, n: np.flatnonzero(counts <= n)[-1]
    )


def truncate_to_budget(counts_df: DataFrame, max_tokens: int) -> DataFrame:
    """Truncate each row of `count_tokens` output to its longest prefix within `max_tokens`."""
    steps = col("token_steps")
    n_chars = chars_within_budget(steps, lit(max_tokens)).cast("int")
    prefixes = {name: substr(name, lit(1), n_chars) for name in ("text", "token_steps")}
    n_tokens = tokens_in_prefix(steps, length(steps))
    return counts_df.withColumns(prefixes).withColumn("n_tokens", n_tokens)


def _query_prefix_counts(
    token_steps: Column, limit: Column, query_fn: Callable[[np.ndarray, int], int]
) -> Column:
    """Apply `query_fn` to each row's prefix counts and `limit`.

    Returns null if either input is null. A negative limit is clamped to 0.
    """

    def query_batch(steps: pa.Array, limits: pa.Array) -> pa.Array:
        results = [
            (
                query_fn(
                    np.frombuffer(b"\0" + row.as_py(), np.int8).cumsum(), max(n, 0)
                )
                if row.is_valid and n is not None
                else None
            )
            for row, n in zip(steps, limits.to_pylist())
        ]
        return pa.array(results, pa.int64())

    return arrow_udf(query_batch, "long")(token_steps, limit.cast("long"))


def piece_scores(model: bytes) -> dict[str, float]:
    """Return the score of each mergeable piece, with space markers decoded to spaces.

    Pieces with higher scores merge first.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    scores = {
        processor.id_to_piece(piece_id).replace(
            _SPACE_MARKER, " "
        ): processor.get_score(piece_id)
        for piece_id in range(processor.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    probe = "  Unbelievably odd\tﬁgures:  12345 Ａ\U0001f9ec\n"
    (probe_counts,) = PrefixTokenCounter(scores).count(pa.array([probe])).to_pylist()
    preserves_text = processor.normalize(probe) == f" {probe}".replace(
        " ", _SPACE_MARKER
    )
    if not preserves_text or probe_counts["n_tokens"] != len(processor.encode(probe)):
        raise ValueError(
            "not a BPE model with byte fallback that leaves texts unnormalised"
        )
    return scores


class PrefixTokenCounter:
    """Counts the tokens in every prefix using dynamic programming.

    Texts are split at boundaries that no token can span, and results are cached per segment.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._never_joined = np.ones((256, 256), bool)
        for piece in map(str.encode, scores):
            for byte_pair in zip(piece, piece[1:]):
                self._never_joined[byte_pair] = False
        self._cache = WordCache(lambda words: list(map(self._word_steps, words)))
        self._forget()

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return `n_tokens` and `token_steps` for each text."""
        data, offsets = flatten_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        n_inserted = np.concatenate([[0], np.cumsum(is_nonempty)])
        data, offsets = (
            np.insert(data, offsets[:-1][is_nonempty], ord(" ")),
            offsets + n_inserted,
        )
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_char_start = data[1:] & 0xC0 != 0x80
        is_word_start = self._never_joined.ravel()[byte_pairs] & is_char_start
        steps, offsets = flatten_bytes(self._cache.apply(data, offsets, is_word_start))

        # Merge the delta of the prepended space into that of the text's first character.
        steps, space_indices = steps.view(np.int8).copy(), offsets[:-1][is_nonempty]
        steps[space_indices + 1] += steps[space_indices]
        steps, offsets = np.delete(steps, space_indices), offsets - n_inserted
        totals = np.array(
            [steps[a:b].sum() for a, b in zip(offsets, offsets[1:])], np.int64
        )
        return make_struct_array(
            n_tokens=totals, token_steps=unflatten_bytes(steps, offsets)
        )

    def _forget(self) -> None:
        # Cached `_advance` transitions, keyed by state and then by next character.
        self._moves: dict[str, dict[str, tuple]] = {"": {}}
        # Cached `_stay_apart` results, keyed by token and then by previous token.
        self._may_follow: dict[str, dict[str, bool]] = {}
        self._n_answers = 0

    def _word_steps(self, word: str) -> bytes:
        if self._n_answers > _MAX_CACHE_SIZE:
            self._forget()
        last_tokens, counts, steps = [""], [0], array("b")
        state, transitions = "", self._moves[""]
        for char in word:
            state, transitions, candidates = transitions.get(char) or self._advance(
                state, char
            )
            for token, prev_index, n_ids, compatibility_cache in candidates:
                is_compatible = compatibility_cache.get(last_tokens[prev_index])
                if (
                    is_compatible
                    or is_compatible is None
                    and self._stay_apart(last_tokens[prev_index], token)
                ):
                    break
            count = counts[prev_index] + n_ids
            steps.append(count - counts[-1])
            counts.append(count)
            last_tokens.append(token)
        return steps.tobytes()

    def _advance(self, state: str, char: str) -> tuple:
        """Compute and cache the transition from `state` on `char`.

        A state is the longest suffix of the text that is a prefix of some piece. Returns the next
        state, its transitions, and the candidate last tokens, longest first. An out-of-vocabulary
        character falls back to one token ID per byte.
        """
        suffixes = [state[start:] + char for start in range(len(state) + 1)]
        n_ids = {suffix: 1 for suffix in suffixes if suffix in self._scores}
        n_ids.setdefault(char, len(char.encode()))
        candidates = [
            (token, -len(token), n, self._may_follow.setdefault(token, {}))
            for token, n in n_ids.items()
        ]
        next_state = next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )
        transition = self._moves[state][char] = (
            next_state,
            self._moves.setdefault(next_state, {}),
            candidates,
        )
        self._n_answers += 2 + len(candidates)
        return transition

    def _stay_apart(self, prev_token: str, token: str) -> bool:
        """Check whether BPE re-encodes a token pair unchanged. `prev_token` may be empty."""
        symbols = list(prev_token + token)
        scores = self._scores
        while merges := [
            (-scores[merged], i)
            for i in range(len(symbols) - 1)
            if (merged := symbols[i] + symbols[i + 1]) in scores
        ]:
            _, i = min(merges)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        is_compatible = symbols == ([prev_token, token] if prev_token else [token])
        self._may_follow[token][prev_token] = is_compatible
        self._n_answers += 1
        return is_compatible
