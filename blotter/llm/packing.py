"""Pack documents into training sequences, keeping similar documents together.

Each document's bag of tokens is reduced to a few dimensions by a random projection hashed from the
token ids. Documents are range-partitioned and sorted by the Hilbert index of that projection, then
concatenated and split into fixed-length sequences. Only the last sequence may be shorter.
"""

import math
import os
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from tokenizers import Tokenizer

from blotter.llm.batches import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    apply_text_udf,
    cache_per_worker,
    iter_chunk_slices,
    ranges,
    is_run_start,
    make_struct_array,
)
from blotter.llm.documents import text_hash
from blotter.llm.hashing import mix64
from blotter.llm.hilbert import hilbert_keys
from blotter.llm.vocabularies import read_vocabulary
from blotter.llm.wordwise import CHUNK_BYTES, WordCache
from blotter.operators.skew import shuffle_partitions
from blotter.storage.scratch import materialize, materialize_with_aggregate

_SORT_COLUMNS = ("curve_key", "doc_id", "tie", "row_no")

_PIECE_NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "curve_key",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
    range_tokens: int = 1 << 25,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and split them at sequence boundaries.

    Returns one row per piece, with its document's `doc_id`, `doc_tokens` and `curve_key`; its
    `start` in the document and its `length`; its `sequence_id` and `offset` in that sequence; and
    its `ids` as little-endian uint32. Sequence ids start at 0 and do not depend on partitioning.

    Null or empty text encodes to just `end_id`. Every row is packed, including those with null or
    duplicate ids. Documents with the same `curve_key` are ordered by id. Other columns are ignored.

    `range_tokens` roughly caps the tokens sorted per task. It affects performance, not the result.
    """
    spark = docs.sparkSession
    tokenizer_json = read_vocabulary(spark, tokenizer_file).decode()
    get_encoder = cache_per_worker(
        spark, _DocumentEncoder, tokenizer_json, end_id, dimensions
    )
    encoding = apply_text_udf(
        lambda texts: get_encoder().place(texts),
        col("text"),
        "struct<ids binary, doc_tokens long, curve_key long>",
        CHUNK_BYTES,
    )
    encoded = docs.select(
        "doc_id", text_hash().alias("tie"), encoding.alias("placed")
    ).select("doc_id", "tie", monotonically_increasing_id().alias("row_no"), "placed.*")
    sorted_docs, tokens_before = _range_partition_by_curve(encoded, range_tokens)
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    numeric_fields = ", ".join(f"{name} long" for name in _PIECE_NUMERIC_COLUMNS)
    split_batches = partial(
        _split_into_pieces, tokens_before=tokens_before, sequence_length=sequence_length
    )
    return sorted_docs.mapInArrow(
        split_batches, f"doc_id {id_type}, {numeric_fields}, ids binary"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by `sequence_id` into `doc_ids`, `lengths` and concatenated `ids`."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            concatenated_ids.alias("ids"),
        )
    )


class _DocumentEncoder:
    """Tokenizes texts and computes their Hilbert curve keys."""

    def __init__(self, tokenizer_json: str, end_id: int, dimensions: int) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_normalization(self._tokenizer)
        self._cache = WordCache(self._encode)
        self._end_id = end_id
        self._bits = min(63 // dimensions, 32)
        self._n_ids = max(self._tokenizer.get_vocab_size(), end_id + 1)
        self._id_type = np.dtype("<u2" if self._n_ids <= 1 << 16 else "<u4")
        hashes = mix64(np.arange(1, dimensions * self._n_ids + 1, dtype=np.uint64))
        # Uniformly distributed with zero mean and unit variance.
        self._directions = (
            hashes.view(np.int64).reshape(dimensions, -1) / 2**63 * math.sqrt(3)
        )

    def place(self, texts: pa.Array) -> pa.StructArray:
        if self._by_word:
            data, offsets = flatten_bytes(texts)
            data, is_word_start = _normalize_words(data)
            packed, offsets = flatten_bytes(
                self._cache.apply(data, offsets, is_word_start)
            )
        else:
            packed, offsets = flatten_bytes(pa.array(self._encode(texts.to_pylist())))
        offsets = offsets // self._id_type.itemsize
        ids = np.insert(packed.view(self._id_type), offsets[1:], self._end_id)
        lengths = np.diff(offsets) + 1
        return make_struct_array(
            ids=unflatten_bytes(ids, lengths_to_offsets(lengths) * ids.itemsize),
            doc_tokens=lengths,
            curve_key=self._curve_keys(np.split(ids, np.cumsum(lengths[:-1]))),
        )

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, self._id_type).tobytes() for encoding in encodings
        ]

    def _curve_keys(self, documents: list[np.ndarray]) -> np.ndarray:
        points = np.array([self._project(ids) for ids in documents])
        # Coordinates are roughly standard normal; an approximate CDF evens them out over the grid.
        quantiles = (1 + np.tanh(0.85 * points)) / 2
        return hilbert_keys(quantiles * ((1 << self._bits) - 1), self._bits)

    def _project(self, ids: np.ndarray) -> np.ndarray:
        """Project the unit vector of square-rooted relative token frequencies."""
        sorted_ids = np.sort(ids.astype(np.int32))
        run_starts = np.flatnonzero(is_run_start(sorted_ids))
        counts = np.append(run_starts[1:], len(ids)) - run_starts
        return self._directions.take(sorted_ids[run_starts], axis=1) @ np.sqrt(
            counts / len(ids)
        )


def _supports_word_normalization(tokenizer: Tokenizer) -> bool:
    """Check if the tokenizer marks word ends, drops whitespace and case, and splits punctuation."""
    probes = ["An\nox,  yoked.", "an", "ox", ",", "yoked", "."]
    sentence, *words = tokenizer.encode_batch(probes, add_special_tokens=False)
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    return bool(word_suffix) and sentence.ids == [
        token for word in words for token in word.ids
    ]


def _normalize_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalize newlines and initial capitals, and return the bytes with a word-start mask.

    Only valid for tokenizers that ignore these differences; see `_supports_word_normalization`.
    """
    data = np.where(data == ord("\n"), np.uint8(ord(" ")), data)
    is_initial_cap = (data[:-2] == ord(" ")) & (data[1:-1] - ord("A") < 26)
    # A combining accent (lead byte >= 0xCC) may compose with a letter only in its lowercase form.
    data[1:-1] += (is_initial_cap & (data[2:] < 0xCC)) * np.uint8(ord("a") - ord("A"))
    is_punctuation = (data[1:] == ord(".")) | (data[1:] == ord(","))
    return data, (data[1:] == ord(" ")) | is_punctuation & (data[:-1] - ord("a") < 26)


def _compute_balanced_ranges(
    encoded: DataFrame, n_ranges: int, mean_tokens: int
) -> DataFrame:
    """Return one row listing `ranges` of roughly equal `tokens`, each with its `first` sort key.

    Spark balances ranges by row count, but long documents tend to cluster. To avoid skew, each
    document is exploded into one row per `mean_tokens` tokens, which at most doubles the row count.
    """
    remaining = explode(sequence("doc_tokens", lit(1), lit(-mean_tokens)))
    n_tokens = F.sum(least("remaining", lit(mean_tokens)))
    return (
        encoded.select(*_SORT_COLUMNS, remaining.alias("remaining"))
        .repartitionByRange(n_ranges, *_SORT_COLUMNS)
        .groupBy(spark_partition_id().alias("range_no"))
        .agg(
            struct(
                F.min(struct(*_SORT_COLUMNS)).alias("first"), n_tokens.alias("tokens")
            ).alias("of")
        )
        .agg(sort_array(collect_list("of")).alias("ranges"))
    )


def _range_partition_by_curve(
    encoded: DataFrame, range_tokens: int
) -> tuple[DataFrame, list[int]]:
    """Return the range-partitioned, sorted documents and each partition's global token offset.

    Range boundaries are precomputed from the narrow columns, so token ids are shuffled only once
    and a retried task receives the same rows.
    """
    token_stats = struct(zeroifnull(F.sum("doc_tokens")), ceil(avg("doc_tokens")))
    encoded, (n_tokens, mean_tokens) = materialize_with_aggregate(
        encoded, "tokens", token_stats
    )
    n_ranges = max(
        math.ceil(n_tokens / range_tokens), shuffle_partitions(encoded.sparkSession)
    )
    range_stats = materialize(
        _compute_balanced_ranges(encoded, n_ranges, mean_tokens or 1), "ranges"
    )
    sizes = range_stats.select("ranges.tokens").first()[0]
    lower_bounds = range_stats.select("ranges.first").scalar()

    sort_key = struct(*_SORT_COLUMNS)
    assigned = encoded.withColumn("range_no", lit(0))
    for bit in reversed(range(len(sizes).bit_length())):
        candidate = col("range_no") + (1 << bit)
        range_no = when(get(lower_bounds, candidate) <= sort_key, candidate).otherwise(
            col("range_no")
        )
        assigned = assigned.withColumn("range_no", range_no)
    sorted_docs = assigned.repartitionById(
        max(len(sizes), 1), "range_no"
    ).sortWithinPartitions(*_SORT_COLUMNS)
    return sorted_docs, list(accumulate(sizes, initial=0))


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], tokens_before: list[int], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    tokens_seen = 0
    for docs in (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["ids"], 4 << 20)
    ):
        doc_tokens = docs["doc_tokens"].to_numpy()
        base_offset = tokens_before[docs["range_no"][0].as_py()] + tokens_seen
        doc_offsets = base_offset + lengths_to_offsets(doc_tokens)
        tokens_seen += int(doc_tokens.sum())

        first_seq = doc_offsets[:-1] // sequence_length
        last_seq = (doc_offsets[1:] - 1) // sequence_length
        doc_indices = np.repeat(np.arange(len(docs)), last_seq - first_seq + 1)
        sequence_ids = ranges(first_seq, last_seq - first_seq + 1)
        starts = np.maximum(doc_offsets[doc_indices], sequence_ids * sequence_length)
        piece_offsets = np.append(starts, doc_offsets[-1]) - base_offset

        packed, _ = flatten_bytes(docs["ids"])
        ids = packed.view(f"<u{len(packed) // doc_tokens.sum()}").astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": starts - doc_offsets[doc_indices],
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": sequence_ids,
                "offset": starts % sequence_length,
                "curve_key": docs["curve_key"].take(doc_indices),
                "ids": unflatten_bytes(ids, piece_offsets * ids.itemsize),
            }
        )
