"""Exact top-k inner product search over vectors bucketed by norm.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product" (SIGMOD 2015). A query's current k-th best score, divided by its norm and a bucket's
maximum norm, gives its cosine threshold for that bucket. If the threshold exceeds 1, the bucket is
skipped. Otherwise it bounds both a candidate's norm and each coordinate of its unit vector. The
cheaper pruning strategy is used, and the remaining candidates are scored exactly.

Vectors are sorted by norm and split into slabs of several buckets. The highest-norm vectors seed a
score threshold for every query. Each query block is then joined only to slabs that could meet it.
"""

import math
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from blotter.llm.batches import ranges
from blotter.operators.numbering import OFFSET, RowNumbering
from blotter.operators.skew import shuffle_partitions
from blotter.storage.scratch import materialize, materialize_with_aggregate

# Widen bounds by this much so that floating-point rounding never prunes a valid candidate.
_TOLERANCE = 1e-6

# Approximate cost of a dot product of gathered vectors, relative to one in a matrix multiplication.
_GATHER_COST = 16

_FOCUS_COORDINATES = 3

# Squared norms below this limit guarantee that every inner product fits in a long.
_MAX_SQUARED_NORM = float(2**62)
_NO_SCORE = -(2**63)

_BLOCKS_PER_TASK = 32


def quantize(embedding: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if it is non-finite or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < math.sqrt(_MAX_SQUARED_NORM), floor(scaled))

    return transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    bucket_size: int = 1024,
    slab_size: int = 16_384,
    block_size: int = 512,
) -> DataFrame:
    """Return the top `k` inner products per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have an integer `vec_id` and a `vector` of integers; other columns are ignored. A
    query's candidates are all vectors with a different id, and ties go to the smaller id. Duplicate
    rows count as separate queries and candidates. Vectors with fewer dimensions are zero-padded. A
    row is excluded if its id, vector or any component is null, or if its squared norm is at least
    2 ** 62.

    `bucket_size`, `slab_size` and `block_size` affect performance but not the result.
    """
    slabs, n_slabs, width = _build_matrix_blocks(vectors, slab_size)
    blocks, n_blocks, _ = _build_matrix_blocks(queries, block_size, width)
    slabs = slabs.toDF("slab", "longest", "vectors")
    blocks = blocks.select(col("number").alias("block"), col("matrix").alias("queries"))

    def join_slabs(pairs: DataFrame, n_active_slabs: int) -> DataFrame:
        """Join blocks to their slabs, salting on `lane` to spread a slab's blocks across tasks."""
        n_partitions = shuffle_partitions(vectors.sparkSession)
        n_salts = math.ceil(
            max(
                n_blocks / _BLOCKS_PER_TASK,
                min(n_partitions / n_active_slabs, n_blocks),
            )
        )
        active_slabs = slabs.filter(col("slab") < n_active_slabs)
        replicas = active_slabs.withColumn(
            "lane", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        pairs = pairs.withColumn("lane", (col("block") % n_salts).cast("int"))
        pairs, replicas = (
            df.repartition(n_partitions, "slab", "lane") for df in (pairs, replicas)
        )
        return pairs.join(replicas.hint("merge"), ["slab", "lane"])

    seeded_blocks = join_slabs(
        blocks.withColumn("slab", lit(0).cast("long")), 1
    ).mapInArrow(
        partial(_seed_score_thresholds, k=k, bucket_size=bucket_size),
        "block long, queries binary, floors array<long>, shortest double",
    )
    seeded_blocks = materialize(seeded_blocks, "queries")
    slab_ids = explode(sequence(lit(0).cast("long"), lit(n_slabs - 1)))
    candidate_pairs = (
        seeded_blocks.select("block", "shortest", slab_ids.alias("slab"))
        .join(slabs.select("slab", "longest"), "slab")
        .filter(col("longest") >= col("shortest"))
        .select("block", "slab")
    )
    scored = join_slabs(
        candidate_pairs.join(seeded_blocks.hint("merge"), "block"), n_slabs
    ).mapInArrow(
        partial(_scan, k=k, bucket_size=bucket_size),
        "block long, row_no long, query_id long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("block", "row_no").orderBy(desc("score"), "vec_id")
    ranked = scored.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _build_matrix_blocks(
    df: DataFrame, size: int, width: int | None = None
) -> tuple[DataFrame, int, int]:
    """Pack valid vectors into materialized matrices, sorted by descending norm.

    Returns the matrices, their count and their width. If `width` is given, components beyond it are
    dropped, since they would only be multiplied by zero.
    """
    vector = col("vector").cast("array<long>")
    squared_norm = aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    truncated = F.slice(vector, 1, width) if width else vector
    valid_df = df.select(
        col("vec_id").cast("long"),
        truncated.alias("vector"),
        (-squared_norm).alias("shortness"),
    ).filter(col("vec_id").isNotNull() & (col("shortness") > -_MAX_SQUARED_NORM))
    valid_df, max_width = materialize_with_aggregate(
        valid_df, "vectors", F.max(F.size("vector"))
    )
    width = width or max_width or 1
    numbering = RowNumbering(valid_df, ["shortness", "vec_id"])
    matrices = numbering.in_blocks(size).mapInArrow(
        partial(_pack_matrices, size=size, width=width),
        "number long, longest double, matrix binary",
    )
    return (
        materialize(matrices, "matrices"),
        max(math.ceil(numbering.n_rows / size), 1),
        width,
    )


def _pack_matrices(
    batches: Iterator[pa.RecordBatch], size: int, width: int
) -> Iterator[pa.RecordBatch]:
    def pack_block(rows: pa.RecordBatch) -> pa.RecordBatch:
        values = np.zeros((len(rows), width), np.int64)
        has_value = (
            np.arange(width) < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
        )
        values[has_value] = rows["vector"].flatten().to_numpy()
        matrix = Matrix(rows["vec_id"].to_numpy(), values)
        row = rows[OFFSET][0].as_py() // size, matrix.lengths.max(), matrix.to_bytes()
        return _single_row_batch(row, ["number", "longest", "matrix"])

    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= size:
            yield pack_block(buffer[:size])
            buffer = buffer[size:]
    if buffer:
        yield pack_block(buffer)


class Matrix:
    """A matrix of integer row vectors and their ids."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.values = ids, values

    def __getitem__(self, rows: slice | np.ndarray) -> "Matrix":
        return Matrix(self.ids[rows], self.values[rows])

    def to_bytes(self) -> bytes:
        """Serialize the shape, ids and values, using the smallest dtype that fits the values."""
        dtype = np.min_scalar_type(-1 - int(np.abs(self.values).max())).newbyteorder(
            "<"
        )
        header = np.concatenate(
            [[*self.values.shape, dtype.itemsize], self.ids]
        ).astype("<i8")
        return header.tobytes() + self.values.astype(dtype).tobytes()

    @staticmethod
    def from_bytes(data: bytes) -> "Matrix":
        n_rows, width, item_size = np.frombuffer(data, "<i8", 3)
        header = np.frombuffer(data, "<i8", 3 + n_rows)
        values = np.frombuffer(data, f"<i{item_size}", offset=header.nbytes)
        return Matrix(header[3:], values.reshape(n_rows, width))

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.sqrt(
            np.einsum("ij,ij->i", self.values, self.values, dtype=np.float64)
        )

    @cached_property
    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


class TopKSearch:
    """Running top-k inner products per query. `floors` holds each query's minimum qualifying score."""

    def __init__(
        self, queries: Matrix, k: int, thresholds: np.ndarray | None = None
    ) -> None:
        self.queries, self.k = queries, k
        self.floors = (
            np.full(len(queries.ids), _NO_SCORE)
            if thresholds is None
            else thresholds.copy()
        )
        self.rows = self.ids = self.scores = np.zeros(0, np.int64)
        self.n_verified = 0

    def shortest_useful(self) -> np.ndarray:
        """Return the minimum norm a vector needs to reach each query's score threshold."""
        return self.floors / np.maximum(self.queries.lengths, 1) * (1 - _TOLERANCE)

    def scan(self, vectors: Matrix, bucket_size: int) -> None:
        """Scan `vectors` one bucket at a time. They must be sorted by descending norm."""
        for start in range(0, len(vectors.ids), bucket_size):
            bucket = vectors[start : start + bucket_size]
            min_norms = self.shortest_useful()
            n_candidates = np.searchsorted(-bucket.lengths, -min_norms, "right")
            if not n_candidates.any():
                return
            min_cosines = min_norms / max(bucket.lengths[0], 1)
            rows = np.flatnonzero((n_candidates > 0) & (min_cosines > 0))
            processed_rows = self._by_coordinates(
                bucket, rows, min_cosines[rows], n_candidates[rows]
            )
            n_candidates[processed_rows] = 0
            if n_candidates.any():
                self._by_length(
                    bucket[: n_candidates.max()], np.flatnonzero(n_candidates)
                )

    def _by_coordinates(
        self,
        bucket: Matrix,
        rows: np.ndarray,
        min_cosines: np.ndarray,
        n_norm_candidates: np.ndarray,
    ) -> np.ndarray:
        """Score the queries for which coordinate pruning is cheaper, and return their row indices.

        If a vector is within some angle of a query, their angles to any axis differ by at most that
        much. This bounds the unit vector's coordinate on that axis. Pruning uses the axes of the
        query's largest coordinates.
        """
        directions = self.queries.directions[rows]
        axes = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
        axis_angles = np.arccos(
            np.clip(np.take_along_axis(directions, axes, axis=1), -1, 1)
        )
        max_angles = np.arccos(np.minimum(min_cosines, 1))[:, None]
        lower_bounds = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _TOLERANCE
        upper_bounds = np.cos(np.maximum(axis_angles - max_angles, 0)) + _TOLERANCE

        primary_axes, axis_indices = np.unique(axes[:, 0], return_inverse=True)
        sorted_indices = np.argsort(bucket.directions.T[primary_axes], axis=1)
        starts, counts = np.zeros((2, len(rows)), np.int64)
        for i, axis in enumerate(primary_axes):
            sorted_coords = bucket.directions[sorted_indices[i], axis]
            uses_axis = axis_indices == i
            starts[uses_axis] = np.searchsorted(
                sorted_coords, lower_bounds[uses_axis, 0]
            )
            counts[uses_axis] = (
                np.searchsorted(sorted_coords, upper_bounds[uses_axis, 0], "right")
                - starts[uses_axis]
            )

        selected = np.flatnonzero(counts * _GATHER_COST < n_norm_candidates)
        query_indices = np.repeat(selected, counts[selected])
        vector_indices = sorted_indices[
            axis_indices[query_indices], ranges(starts[selected], counts[selected])
        ]
        coords = bucket.directions[vector_indices[:, None], axes[query_indices]]
        in_bounds = (
            (coords >= lower_bounds[query_indices])
            & (coords <= upper_bounds[query_indices])
        ).all(axis=1)
        query_indices = rows[query_indices[in_bounds]]
        vector_indices = vector_indices[in_bounds]
        operands = self.queries.values[query_indices], bucket.values[vector_indices]
        self.n_verified += len(vector_indices)
        self._offer(
            query_indices,
            bucket.ids[vector_indices],
            np.einsum("ij,ij->i", *operands, dtype=np.int64),
        )
        return rows[selected]

    def _by_length(self, vectors: Matrix, rows: np.ndarray) -> None:
        queries = self.queries[rows]
        # float64 matrix multiplication is much faster, and is exact for integers up to 2 ** 53.
        dtype = (
            np.float64
            if queries.lengths.max() * vectors.lengths[0] < 2**52
            else np.int64
        )
        scores = (queries.values.astype(dtype) @ vectors.values.astype(dtype).T).astype(
            np.int64
        )
        self.n_verified += scores.size
        scores[queries.ids[:, None] == vectors.ids] = _NO_SCORE
        thresholds = self.floors[rows]
        needs_pruning = (
            np.count_nonzero(scores >= thresholds[:, None], axis=1) > 2 * self.k
        )
        if needs_pruning.any():
            thresholds[needs_pruning] = np.partition(scores[needs_pruning], -self.k)[
                :, -self.k
            ]
        query_indices, vector_indices = np.nonzero(scores >= thresholds[:, None])
        self._offer(
            rows[query_indices],
            vectors.ids[vector_indices],
            scores[query_indices, vector_indices],
        )

    def _offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_eligible = (scores >= self.floors[rows]) & (ids != self.queries.ids[rows])
        if not is_eligible.any():
            return
        candidates = np.stack([rows, ids, scores])[:, is_eligible]
        rows, ids, scores = entries = np.hstack(
            [[self.rows, self.ids, self.scores], candidates]
        )
        rows, ids, scores = entries = entries[:, np.lexsort((ids, -scores, rows))]
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        self.floors[rows[ranks == self.k - 1]] = scores[ranks == self.k - 1]
        self.rows, self.ids, self.scores = entries[:, ranks < self.k]


def _seed_score_thresholds(
    batches: Iterator[pa.RecordBatch], k: int, bucket_size: int
) -> Iterator[pa.RecordBatch]:
    for pair in _iter_rows(batches):
        search = TopKSearch(Matrix.from_bytes(pair["queries"]), k)
        search.scan(
            Matrix.from_bytes(pair["vectors"])[: max(bucket_size, k + 1)], bucket_size
        )
        row = (
            pair["block"],
            pair["queries"],
            search.floors,
            search.shortest_useful().min(),
        )
        yield _single_row_batch(row, ["block", "queries", "floors", "shortest"])


def _scan(
    batches: Iterator[pa.RecordBatch], k: int, bucket_size: int
) -> Iterator[pa.RecordBatch]:
    for pair in _iter_rows(batches):
        search = TopKSearch(
            Matrix.from_bytes(pair["queries"]), k, np.array(pair["floors"], np.int64)
        )
        search.scan(Matrix.from_bytes(pair["vectors"]), bucket_size)
        yield pa.record_batch(
            {
                "block": np.full(len(search.rows), pair["block"]),
                "row_no": search.rows,
                "query_id": search.queries.ids[search.rows],
                "vec_id": search.ids,
                "score": search.scores,
            }
        )


def _single_row_batch(values: tuple, names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([[value] for value in values], names)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()
