"""Exact substring deduplication using a distributed suffix sort.

Removes every passage that also occurs earlier in the corpus. The suffix array is sparse: it holds
only suffixes that start at an anchor (see `anchors`) and whose prefix hash occurs more than once,
truncated to the passage length. Hashes are only a prefilter. Every match is verified on the bytes,
so the result is exact.

1. Each task sorts its suffixes and emits a front-coded run for each bucket.
2. Each bucket merges its runs with a loser tree, which also yields the longest common prefix (LCP)
   array.
3. Two passages that start d bytes before their anchors are equal if those d bytes match and the
   suffixes share the remaining bytes. All but the first occurrence are removed.

Suffixes with the same prefix go to the same bucket, except that hot prefixes are salted across
several buckets. The passages that survive in those buckets are deduplicated in a second sort,
partitioned by a hash of the full passage.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm.anchors import find_anchors, gram_hashes
from blotter.llm.batches import (
    flatten_bytes,
    null_to_empty,
    iter_chunk_slices,
    is_run_start,
)
from blotter.llm.documents import (
    nest_rows,
    doc_id_sort_key,
    text_hash,
    unnest_rows_with_text,
)
from blotter.llm.hashing import hash_to_bucket
from blotter.llm.suffix_runs import Run, Strings, merge, sort_keys
from blotter.operators.skew import salted_join, shuffle_partitions
from blotter.storage.scratch import (
    materialize_with_count,
    materialize_step,
    materialize_with_aggregate,
)

MIN_BYTES = 100

_DOCUMENT_KEY = ["id", "tie"]
_CHUNK_BYTES = 16 << 20

# Column indices into a suffix location, which is laid out as (id, tie, position, is_split).
_POSITION, _IS_SPLIT = 2, 3

# Each shuffle message has one compressed payload: a sorted `run`, or `spans` to remove.
_MESSAGE_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "run": pa.binary(), "spans": pa.binary()}
)
_ANCHOR_COLUMNS = ["position", "bucket", "is_split"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY, "start", "end"]


@dataclass(frozen=True)
class SuffixSortConfig:
    """Passage length, plus two tuning parameters that affect only performance.

    Suffixes with the same prefix are split across buckets if their count exceeds `crowd_share` of
    the average bucket size.
    """

    length: int = MIN_BYTES
    bucket_size: int = 100_000
    crowd_share: float = 0.25

    def __post_init__(self) -> None:
        if not 8 <= self.length <= 10_000:
            raise ValueError("a passage must have 8 to 10,000 bytes")

    @property
    def gram(self) -> int:
        """N-gram size. Longer grams repeat less often by chance; shorter ones need fewer anchors."""
        return max(self.length // 3 - 1, 8)

    @property
    def reach(self) -> int:
        """Maximum number of bytes by which a passage can precede its anchor."""
        return self.length - self.gram


def find_repeated_passages(
    docs: DataFrame, sorting: SuffixSortConfig = SuffixSortConfig()
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal `removed` spans and the `kept` bytes for each row.

    A UTF-8 byte is removed if it lies in a passage that also starts earlier, either in a document
    with a smaller id or in the same document. A span has a `start` and an exclusive `end`.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    Other columns are ignored.
    """
    rows = _with_removed_spans(docs.select("doc_id", "text"), sorting)
    kept_bytes = _remove_spans(
        col("bytes"), col("removed.start"), col("removed.end")
    ).cast("binary")
    n_bytes = F.length("bytes").cast("long")
    return rows.select(
        "row.doc_id", n_bytes.alias("n_bytes"), "removed", kept_bytes.alias("kept")
    )


def remove_repeated_passages(
    docs: DataFrame, sorting: SuffixSortConfig = SuffixSortConfig()
) -> DataFrame:
    """Remove the spans found by `find_repeated_passages` from `text`, keeping all columns.

    Updates `n_chars` if present. Characters only partly covered by a span are preserved. Rows whose
    entire text is removed are dropped.
    """
    data = col("bytes")
    starts = _align_to_char_boundaries(data, col("removed.start"), 1)
    ends = _align_to_char_boundaries(data, col("removed.end"), -1)
    first_span = get("removed", 0)
    rows = _with_removed_spans(docs, sorting).where(
        ~(first_span.end - first_span.start).eqNullSafe(F.length(data))
    )
    return unnest_rows_with_text(
        rows, when(first_span.isNotNull(), _remove_spans(data, starts, ends))
    )


def _with_removed_spans(docs: DataFrame, sorting: SuffixSortConfig) -> DataFrame:
    """Return each input row as a `row` struct, with its text `bytes` and `removed` spans."""
    has_duplicate_ids = (
        not docs.groupBy(doc_id_sort_key()).count().where(col("count") > 1).isEmpty()
    )
    # Every anchor carries the tiebreaker, so use a constant when possible to keep the shuffle small.
    rows = nest_rows(
        docs,
        id=doc_id_sort_key(),
        tie=text_hash() if has_duplicate_ids else lit(0).cast("long"),
    )
    data = null_to_empty("row.text").cast("binary").alias("bytes")
    texts = rows.select(*_DOCUMENT_KEY, data)
    removed_spans = materialize_step(
        docs.sparkSession,
        lambda: _merge_overlapping_spans(_find_spans(texts, sorting)),
        "removed",
    )
    empty_spans = array().cast(removed_spans.schema["removed"].dataType)
    joined = rows.join(removed_spans.hint("merge"), _DOCUMENT_KEY, "left")
    return joined.select("row", data, coalesce("removed", empty_spans).alias("removed"))


def _find_spans(texts: DataFrame, sorting: SuffixSortConfig) -> DataFrame:
    n_partitions = shuffle_partitions(texts.sparkSession)

    def get_bucket_count(n_suffixes: int) -> int:
        return n_partitions * max(
            math.ceil(n_suffixes / sorting.bucket_size / n_partitions), 1
        )

    def assign_anchor_buckets() -> DataFrame:
        nonlocal n_hot_anchors
        anchors, n_anchors = materialize_with_count(
            _find_duplicate_anchors(texts, sorting), "anchors"
        )
        n_buckets = get_bucket_count(n_anchors)
        hot_hashes = _find_hot_hashes(
            anchors, sorting.crowd_share * n_anchors / n_buckets
        )
        hot_hashes, n_hot_anchors = materialize_with_aggregate(
            hot_hashes, "crowds", F.sum("total")
        )
        salt = pmod(xxhash64(*_DOCUMENT_KEY, "position"), col("n_parts"))
        bucket = pmod(xxhash64("hash", salt), n_buckets).cast("int")
        anchor_struct = struct(
            "position", bucket.alias("bucket"), salt.isNotNull().alias("is_split")
        )
        return (
            salted_join(anchors, hot_hashes.drop("total"), ["hash"], "left")
            .groupBy(*_DOCUMENT_KEY)
            .agg(collect_list(anchor_struct).alias("anchors"))
            .select(*_DOCUMENT_KEY, *(f"anchors.{name}" for name in _ANCHOR_COLUMNS))
        )

    n_hot_anchors = 0
    anchors_by_doc = materialize_step(
        texts.sparkSession, assign_anchor_buckets, "suffixes"
    )
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    messages = texts.join(anchors_by_doc.hint("merge"), _DOCUMENT_KEY).mapInArrow(
        partial(_sort_texts, sorting=sorting), schema
    )
    n_next = get_bucket_count((n_hot_anchors or 0) * (sorting.reach + 1))
    merge_buckets = partial(_merge_buckets, sorting=sorting, n_next=n_next)

    def shuffle_by_bucket(df: DataFrame) -> DataFrame:
        # Sort the input so that a retried task emits the same messages.
        return df.repartitionById(n_partitions, "bucket").sortWithinPartitions(
            "bucket", "run"
        )

    if n_hot_anchors:
        messages = shuffle_by_bucket(messages).mapInArrow(merge_buckets, schema)
    return shuffle_by_bucket(messages).mapInArrow(
        lambda batches: _decode_spans(merge_buckets(batches)),
        ", ".join(f"{name} long" for name in _SPAN_COLUMNS),
    )


def _find_duplicate_anchors(texts: DataFrame, sorting: SuffixSortConfig) -> DataFrame:
    """Return the anchors whose hash occurs more than once.

    Counts are pre-aggregated onto the first anchor with each hash in a chunk. Only those anchors
    are grouped by hash, so the window partition stays small even for a hash found in most
    documents. Texts are sorted so that a retried task picks the same anchors.
    """
    anchors = texts.sortWithinPartitions(*_DOCUMENT_KEY).mapInArrow(
        partial(_list_anchors, sorting=sorting),
        "hash long, id long, tie long, position int, n int",
    )
    is_chunk_duplicate = col("n") == 0
    hash_window = Window.partitionBy(
        "hash", when(is_chunk_duplicate, F.hash(*_DOCUMENT_KEY, "position"))
    )
    counted = anchors.withColumn("total", F.sum("n").over(hash_window))
    return counted.where(col("total") != 1).drop("n")


def _find_hot_hashes(anchors: DataFrame, threshold: float) -> DataFrame:
    """Return each `hash` with more than `threshold` anchors, and its number of salts, `n_parts`.

    For a very large `total`, both the salt count and the anchors per salt are about sqrt(`total`).
    """
    hot_hashes = (
        anchors.where(col("total") > threshold).select("hash", "total").distinct()
    )
    anchors_per_salt = greatest(lit(threshold), sqrt("total"))
    return hot_hashes.withColumn("n_parts", ceil(col("total") / anchors_per_salt))


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    Starts and ends are sorted independently. A gap occurs where a start exceeds the previous end.
    """
    starts = col("starts")
    ends = col("ends")
    last_index = size("ends") - 1
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == last_index) | (get(starts, i + 1) > end)
    )
    return (
        spans.groupBy(*_DOCUMENT_KEY)
        .agg(
            *(
                sort_array(collect_list(name)).alias(f"{name}s")
                for name in ("start", "end")
            )
        )
        .select(*_DOCUMENT_KEY, merged_starts.alias("start"), merged_ends.alias("end"))
        .select(*_DOCUMENT_KEY, arrays_zip("start", "end").alias("removed"))
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Otherwise a binary column referenced in a higher-order function is copied for every element.
    """
    return transform(array(value), func)[0]


def _remove_spans(data: Column, starts: Column, ends: Column) -> Column:
    def extract_kept_segments(data: Column) -> Column:
        return zip_with(
            array_prepend(ends, lit(0).cast("long")),
            array_append(starts, F.length(data).cast("long")),
            lambda start, end: substr(data, start + 1, end - start).cast("string"),
        )

    return array_join(_bind_once(data, extract_kept_segments), "")


def _align_to_char_boundaries(data: Column, offsets: Column, step: int) -> Column:
    """Move each byte offset to the nearest UTF-8 character boundary in the direction of `step`."""
    continuation_range = lit(b"\x80"), lit(b"\xbf")

    def find_boundary(data: Column, offset: Column) -> Column:
        candidates = array(*(offset + step * distance for distance in range(4)))
        boundaries = F.filter(
            candidates,
            lambda pos: ~substr(data, pos + 1, lit(1)).between(*continuation_range),
        )
        return coalesce(get(boundaries, 0), offset)

    return _bind_once(
        data,
        lambda data: transform(offsets, lambda offset: find_boundary(data, offset)),
    )


def _iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["bytes"], _CHUNK_BYTES)
    )


def _list_anchors(
    batches: Iterator[pa.RecordBatch], sorting: SuffixSortConfig
) -> Iterator[pa.RecordBatch]:
    for texts in _iter_text_chunks(batches):
        data, offsets = flatten_bytes(texts["bytes"])
        starts, hashes = find_anchors(data, offsets, sorting.length, sorting.gram)
        rows = np.searchsorted(offsets, starts, "right") - 1
        _, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        partial_counts = np.zeros(len(starts), np.int32)
        partial_counts[first_indices] = counts
        yield pa.record_batch(
            {
                "hash": hashes.view(np.int64),
                **{name: texts[name].take(rows) for name in _DOCUMENT_KEY},
                "position": (starts - offsets[rows]).astype(np.int32),
                "n": partial_counts,
            }
        )


def _sort_texts(
    batches: Iterator[pa.RecordBatch], sorting: SuffixSortConfig
) -> Iterator[pa.RecordBatch]:
    for texts in _iter_text_chunks(batches):
        data, offsets = flatten_bytes(texts["bytes"])
        anchors = [pc.list_parent_indices(texts["position"])]
        anchors += [texts[name].flatten() for name in _ANCHOR_COLUMNS]
        for chunk_start in range(0, len(anchors[0]), sorting.bucket_size):
            anchor_chunk = (
                np.asarray(column.slice(chunk_start, sorting.bucket_size))
                for column in anchors
            )
            rows, positions, buckets, is_split = anchor_chunk
            starts = offsets[rows] + positions
            suffix_lengths = np.minimum(offsets[rows + 1] - starts, sorting.length)
            context_lengths = np.minimum(positions, sorting.reach)
            doc_keys = (texts[name].to_numpy()[rows] for name in _DOCUMENT_KEY)
            yield from _emit_sorted_runs(
                Strings.cut(data, starts, suffix_lengths, sorting.length),
                Strings.cut(
                    data[::-1], len(data) - starts, context_lengths, sorting.reach
                ),
                np.column_stack([*doc_keys, positions, is_split]),
                buckets,
            )


def _emit_sorted_runs(
    suffixes: Strings, left_context: Strings, locations: np.ndarray, buckets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit one sorted run per bucket.

    A suffix that duplicates an earlier one, including its left context, is emitted directly as a
    span to remove.
    """
    keys, order = sort_keys(suffixes, left_context), _argsort_by_corpus_position(
        locations
    )
    order = order[np.argsort(keys[order], kind="stable")]
    is_first = is_run_start(keys[order])
    duplicates, order = order[~is_first], order[is_first]
    yield _encode_spans(
        locations[duplicates],
        left_context.lengths[duplicates],
        suffixes.lengths[duplicates],
    )

    order = order[np.argsort(buckets[order], kind="stable")]
    bucket_starts = np.flatnonzero(is_run_start(buckets[order]))
    runs = [
        Run.of(
            suffixes.take(indices), locations[indices], left_context.take(indices)
        ).to_bytes()
        for indices in np.split(order, bucket_starts[1:])
    ]
    yield _build_message_batch(bucket=buckets[order[bucket_starts]], run=runs)


def _encode_spans(
    locations: np.ndarray, bytes_before: np.ndarray, bytes_after: np.ndarray
) -> pa.RecordBatch:
    """Merge each document's overlapping spans and encode all in one message for an arbitrary bucket."""
    ids, tiebreakers, positions, _ = locations.T
    spans = np.stack(
        [ids, tiebreakers, positions - bytes_before, positions + bytes_after]
    )
    ids, tiebreakers, starts, ends = spans[:, np.lexsort(spans[::-1])]
    is_first = is_run_start(ids, tiebreakers)
    is_first[1:] |= starts[1:] > ends[:-1]
    first_indices = np.flatnonzero(is_first)
    lengths = np.maximum.reduceat(ends, first_indices) - starts[first_indices]
    columns = np.array(
        [
            np.diff(ids[first_indices], prepend=0),
            tiebreakers[first_indices],
            starts[first_indices],
            lengths,
        ]
    )
    payload = zstandard.compress(columns.astype("<i8").tobytes())
    return _build_message_batch(bucket=[zlib.crc32(payload) >> 1], spans=[payload])


def _decode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for payload in (payload for batch in batches for payload in batch["spans"]):
        columns = np.frombuffer(zstandard.decompress(payload.as_py()), "<i8")
        id_deltas, tiebreakers, starts, lengths = np.split(columns, len(_SPAN_COLUMNS))
        yield pa.record_batch(
            [np.cumsum(id_deltas), tiebreakers, starts, starts + lengths], _SPAN_COLUMNS
        )


def _build_message_batch(**fields: np.ndarray | list) -> pa.RecordBatch:
    nulls = pa.nulls(len(fields["bucket"]))
    columns = {name: fields.get(name, nulls) for name in _MESSAGE_SCHEMA.names}
    return pa.record_batch(columns).cast(_MESSAGE_SCHEMA)


def _argsort_by_corpus_position(locations: np.ndarray) -> np.ndarray:
    """Return suffix indices in corpus order, deduplicated by location."""
    columns = locations.T[:_IS_SPLIT]
    order = np.lexsort(columns[::-1])
    return order[is_run_start(*columns[:, order])]


def _merge_buckets(
    batches: Iterator[pa.RecordBatch], sorting: SuffixSortConfig, n_next: int
) -> Iterator[pa.RecordBatch]:
    current_bucket, runs = None, []
    for batch in batches:
        yield batch.filter(batch["run"].is_null())
        for message in (
            batch.filter(batch["run"].is_valid()).select(["bucket", "run"]).to_pylist()
        ):
            if runs and message["bucket"] != current_bucket:
                yield from _merge_bucket(runs, sorting, n_next)
                runs = []
            current_bucket = message["bucket"]
            runs.append(Run.from_bytes(message["run"]))
    if runs:
        yield from _merge_bucket(runs, sorting, n_next)


def _merge_bucket(
    runs: list[Run], sorting: SuffixSortConfig, n_next: int
) -> Iterator[pa.RecordBatch]:
    run_indices, suffixes, lcps = zip(*merge([run.suffixes() for run in runs]))
    merge_order = np.argsort(np.argsort(run_indices, kind="stable"))
    locations = np.concatenate([run.places for run in runs])[merge_order]
    left_context = Strings(
        *map(np.concatenate, zip(*(run.before for run in runs)))
    ).take(merge_order)

    is_repeat = _repeats(np.array(lcps), left_context, locations, sorting.length)
    distances = np.arange(is_repeat.shape[1])
    has_repeat = is_repeat.any(axis=1)
    min_distances = is_repeat[has_repeat].argmax(axis=1)
    max_distances = distances[-1] - is_repeat[has_repeat, ::-1].argmax(axis=1)
    yield _encode_spans(
        locations[has_repeat], max_distances, sorting.length - min_distances
    )

    salted_indices = np.flatnonzero(locations[:, _IS_SPLIT])
    chunk_size = max(sorting.bucket_size // len(distances), 1)
    for indices in np.split(
        salted_indices, range(chunk_size, len(salted_indices), chunk_size)
    ):
        chunk = [suffixes[i] for i in indices]
        lengths = np.array(list(map(len, chunk)))[:, None]
        in_bounds = (distances <= left_context.lengths[indices, None]) & (
            distances + lengths >= sorting.length
        )
        rows, shifts = np.nonzero(in_bounds & ~is_repeat[indices])
        if len(rows):
            suffix_bytes = (
                np.array(chunk, f"S{sorting.length}")
                .view(np.uint8)
                .reshape(len(chunk), -1)
            )
            full_context = np.hstack([left_context.rows[indices, ::-1], suffix_bytes])
            passages = sliding_window_view(full_context, sorting.length, axis=1)[
                rows, -1 - shifts
            ]
            passage_locations = locations[indices[rows]]
            passage_locations[:, _POSITION] -= shifts
            passage_locations[:, _IS_SPLIT] = False
            yield from _emit_passages(passages, passage_locations, n_next)


def _emit_passages(
    rows: np.ndarray, locations: np.ndarray, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    n, length = rows.shape
    hashes = gram_hashes(rows.ravel(), length, step=length)
    passages = Strings(rows, np.full(n, length))
    empty_context = Strings(rows[:, :0], np.full(n, 0))
    return _emit_sorted_runs(
        passages, empty_context, locations, hash_to_bucket(hashes, 62) % n_buckets
    )


def _repeats(
    lcps: np.ndarray, left_context: Strings, locations: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask, true at [i, d] if the passage starting d bytes before suffix i occurs earlier."""
    context_order = np.argsort(sort_keys(left_context), kind="stable")
    context_lcps = left_context.take(context_order).common_prefixes()
    corpus_order = _argsort_by_corpus_position(locations)
    context_ranks = np.argsort(context_order)[corpus_order]
    is_repeat = np.zeros((left_context.rows.shape[1] + 1, len(lcps)), bool)
    for distance, mask in enumerate(is_repeat):
        suffix_groups = np.cumsum(lcps < length - distance)[corpus_order]
        context_groups = np.cumsum(context_lcps < distance)[context_ranks]
        mask[corpus_order] = pd.Series(
            suffix_groups * (len(lcps) + 1) + context_groups
        ).duplicated()
    return is_repeat.T
