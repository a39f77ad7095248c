"""Byte-level BPE encoding and decoding, using a bucket queue of merge ranks.

The symbols of a pre-token form a linked list. Candidate pairs are bucketed by merge rank, and a
hierarchical bitmap locates the lowest non-empty bucket with find-first-set. Entries invalidated by
a merge are skipped when popped (lazy deletion). A pre-token is never scanned for its best pair, so
runtime is roughly linear in its length, even for multi-megabyte pre-tokens.
"""

import base64
from array import array
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from blotter.llm.batches import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    apply_text_udf,
    apply_arrow_udf,
    cache_per_worker,
    make_struct_array,
)
from blotter.llm.vocabularies import read_vocabulary
from blotter.llm.wordwise import CHUNK_BYTES, WordCache

# GPT-2-style pre-tokenization pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Code points that became letters or numbers after Unicode 16. They are treated as symbols to match
# tiktoken, although recent versions of `regex` classify them as letters or numbers.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


class BytePairCodec:
    """BPE column functions backed by a rank file with one base64 token and its rank per line."""

    def __init__(self, spark: SparkSession, rank_file: str) -> None:
        ranks = parse_ranks(read_vocabulary(spark, rank_file))
        self._encoder = cache_per_worker(spark, Encoder, ranks)
        self._tokens = cache_per_worker(spark, _tokens_by_id, ranks)

    def encode(self, text: Column) -> Column:
        """Encode the full text to token ids, without special tokens. Null or empty text gives []."""
        get_encoder = self._encoder
        return apply_text_udf(
            lambda texts: get_encoder().encode(texts), text, "array<int>", CHUNK_BYTES
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Null arrays and null or unknown ids produce no bytes."""
        get_tokens = self._tokens
        ids_or_empty = coalesce(ids.cast("array<int>"), F.array().cast("array<int>"))
        return apply_arrow_udf(
            lambda id_lists: _decode(id_lists, get_tokens()), ids_or_empty, "binary"
        )

    def round_trip(self, text: Column) -> Column:
        """Return a struct of token `ids` and `decoded` bytes, using one worker instead of two."""
        get_encoder = self._encoder
        get_tokens = self._tokens

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_encoder().encode(texts)
            return make_struct_array(ids=ids, decoded=_decode(ids, get_tokens()))

        result_type = "struct<ids array<int>, decoded binary>"
        return apply_text_udf(encode_and_decode, text, result_type, CHUNK_BYTES)


def encode_documents(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """For each row, `doc_id` and `ids`. Ids may be null or repeated; other columns are ignored."""
    return docs_df.select("doc_id", codec.encode(col("text")).alias("ids"))


def parse_ranks(content: bytes) -> dict[bytes, int]:
    lines = filter(None, map(bytes.split, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class RankQueue:
    """Bucket queue of positions by rank. Each bitmap level marks the next level's non-zero words."""

    def __init__(self, n_ranks: int) -> None:
        self._buckets: dict[int, list[int]] = {}
        self._levels = [[0] * (n_ranks // 64 + 1)]
        while len(self._levels[0]) > 1:
            self._levels.insert(0, [0] * (len(self._levels[0]) // 64 + 1))

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(position)
        else:
            self.fill(rank, [position])

    def fill(self, rank: int, positions: list[int]) -> None:
        """Use `positions` as the bucket for `rank`, which must not already have one."""
        self._buckets[rank] = positions
        for words in reversed(self._levels):
            words[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6

    def pop(self) -> tuple[int, list[int]]:
        """Remove the lowest-ranked bucket and return its rank and positions."""
        rank = 0
        for words in self._levels:
            word = words[rank]
            rank = (rank << 6) + (word & -word).bit_length() - 1
        index = rank
        for words in reversed(self._levels):
            index >>= 6
            words[index] &= words[index] - 1
            if words[index]:
                break
        return rank, self._buckets.pop(rank)


class Encoder:
    """Batch BPE encoder that caches the token ids of previously seen words."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._widths = {rank: len(token) for token, rank in ranks.items()}
        self._queue = RankQueue(max(self._widths) + 1)
        self._split = _build_pretokenizer()
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        packed, offsets = flatten_bytes(
            self._cache.apply(data, offsets, _find_safe_splits(data))
        )
        ids = packed.view(np.int32)
        return pa.ListArray.from_arrays((offsets // ids.itemsize).astype(np.int32), ids)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        split_words = list(map(self._split, words))
        pretokens = set(chain.from_iterable(split_words))
        encoded = dict(
            zip(
                pretokens,
                self._encode_pieces([pretoken.encode() for pretoken in pretokens]),
            )
        )
        return [b"".join(map(encoded.__getitem__, word)) for word in split_words]

    def _encode_pieces(self, pretokens: list[bytes]) -> list[bytes]:
        """Encode each pre-token as packed 32-bit ids, using a single queue pass for all of them."""
        data = b"".join(pretokens)
        ranks = self._ranks
        push = self._queue.push
        # Symbols are indexed by start offset. `ends` holds the next symbol's start, or 0 once merged.
        ends = list(range(1, len(data) + 2))
        prev_starts = list(range(-1, len(data)))
        offsets = lengths_to_offsets([len(pretoken) for pretoken in pretokens]).tolist()
        for pretoken, start, stop in zip(pretokens, offsets, offsets[1:]):
            prev_starts[stop] = -1
            if pretoken in ranks:
                ends[start] = stop
                continue
            for position in range(start, stop - 1):
                if (rank := ranks.get(data[position : position + 2])) is not None:
                    push(rank, position)
        self._merge(data, ends, prev_starts)

        encoded = []
        for start, stop in zip(offsets, offsets[1:]):
            ids = array("i")
            while start < stop:
                ids.append(ranks[data[start : ends[start]]])
                start = ends[start]
            encoded.append(ids.tobytes())
        return encoded

    def _merge(self, data: bytes, ends: list[int], prev_starts: list[int]) -> None:
        """Merge the lowest-ranked, leftmost pair until no mergeable pairs remain."""
        queue = self._queue
        get_rank = self._ranks.get
        push = self._queue.push
        # Number of already sorted entries in each requeued bucket.
        sorted_counts: dict[int, int] = {}
        while queue:
            rank, positions = queue.pop()
            if sorted_counts.pop(rank, 1) != len(positions):
                positions.sort(reverse=True)
            width, preempted = self._widths[rank], False
            while positions and not preempted:
                left = positions.pop()
                right, end = ends[left], left + width
                if not right or ends[right] != end:
                    continue
                ends[left], ends[right] = end, 0
                prev_start = prev_starts[left]
                if (
                    prev_start >= 0
                    and (new_rank := get_rank(data[prev_start:end])) is not None
                ):
                    push(new_rank, prev_start)
                    preempted = new_rank < rank
                if prev_starts[end] >= 0:
                    prev_starts[end] = left
                    if (new_rank := get_rank(data[left : ends[end]])) is not None:
                        push(new_rank, left)
                        preempted = preempted or new_rank < rank
            if positions:
                queue.fill(rank, positions)
                sorted_counts[rank] = len(positions)


def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a function that finds all `SPLIT_PATTERN` matches using Unicode 16 character classes."""
    newer_ranges = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16
    )
    # Exclude ASCII first so that most characters skip the range checks.
    excluded_class = rf"[\P{{ASCII}}&&[{newer_ranges}]]"
    pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{excluded_class}]", SPLIT_PATTERN
    )
    return regex.compile(pattern, regex.VERSION1).findall


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Find context-independent split points: before whitespace and a word's trailing `.` or `,`."""
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    is_split = is_space[1:] & ~is_space[:-1]
    # Non-ASCII whitespace is two bytes with lead byte C2, or three bytes with lead byte E1 to E3.
    is_split[1:] &= data[:-2] != 0xC2
    is_split[2:] &= data[:-3] - 0xE1 >= 3
    after_letter = data[:-1] - ord("a") < 26
    return is_split | after_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup table with a trailing empty entry for unknown ids."""
    tokens = [b""] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, byte_offsets = flatten_bytes(
        tokens.take(np.minimum(ids.view(np.uint32), len(tokens) - 1))
    )
    list_offsets = id_lists.offsets.to_numpy()
    return unflatten_bytes(data, byte_offsets[list_offsets - list_offsets[0]])
