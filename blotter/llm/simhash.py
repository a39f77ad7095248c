"""Near-duplicate detection using exact, tiled comparison of SimHash fingerprints.

A fingerprint is the bitwise majority of a text's shingle hashes (Charikar, STOC 2002). Distinct
fingerprints are grouped into tiles by popcount, and Hamming distances between two tiles are
computed with XOR and bit counts. Tile pairs whose popcounts differ by more than the radius cannot
contain a match and are skipped.

That alone would still be quadratic in corpus size, so tiles are built within shards. Any two
matching fingerprints share a shard: when split into `radius + n` blocks, they agree on at least n
of them. No match is missed, and the work per fingerprint stays roughly constant as the corpus grows.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from blotter.llm.batches import null_to_empty, apply_arrow_udf
from blotter.llm.documents import nest_rows, doc_id_sort_key, text_hash
from blotter.operators.components import connected_components, label_components
from blotter.operators.skew import salted_join, shuffle_partitions
from blotter.storage.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 4
RADIUS = 4

_BITS = 64
_SEED = 42
_SHINGLES_PER_CHUNK = 50_000

# Comparisons per chunk, sized so that the results fit in the CPU cache.
_CELLS_PER_CHUNK = 1 << 16


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text as a signed long.

    A bit is set if it is set in more than half of the shingle hashes. Text is split on ASCII
    whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words forms a
    single shingle. Null or blank text has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return apply_arrow_udf(hash_batch, null_to_empty(text).cast("binary"), "long")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and the smallest id in its connected component.

    Fingerprints match if their Hamming distance is at most `radius`, so all blank texts match each
    other. Rows with null or duplicate ids are matched like any other. `component_id` is null only
    if every id in the component is null. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, radius)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labelled = salted_join(members, materialize(component_ids, "firsts"), ["component"])
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the full row with the smallest id in each `find_near_duplicates` component.

    Null ids sort last. Ties are broken by text hash, and only one of any duplicate rows is kept.
    """
    members = _assign_components(docs, shingle_words, radius)
    min_key = F.min(struct(doc_id_sort_key().alias("id"), "tie")).alias("first")
    canonical_keys = members.groupBy("component").agg(min_key).select("first.*")
    rows = nest_rows(docs, id=doc_id_sort_key(), tie=text_hash()).dropDuplicates(
        ["id", "tie"]
    )
    return rows.join(canonical_keys, ["id", "tie"], "left_semi").select("row.*")


def find_similarity_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    shard_size: int = 8192,
    tile_size: int = 2048,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same components as the full `fingerprint` similarity graph.

    Each tile pair emits a spanning forest, so a large cluster of near-duplicates is never expanded
    into all its pairs. `shard_size` and `tile_size` are target averages that affect performance but
    not the components.
    """
    if not 0 <= radius <= 16:
        raise ValueError("the radius must be from 0 to 16 bits")
    distinct, n_distinct = materialize_with_count(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    n_shards = max(math.ceil(n_distinct / shard_size), 1)
    shards = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), n_shards) + i * n_shards
        for i, mask in enumerate(_shard_masks(radius, n_shards))
    ]
    sharded = distinct.withColumn("shard", explode(array(*shards)))
    pairs = _pair_candidate_tiles(_build_tiles(sharded, tile_size), radius)
    return pairs.mapInArrow(partial(_link_tiles, radius=radius), "a long, b long")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8)).reshape(-1, _BITS).sum(0, np.uint16)
        )
        n_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's `doc_id`, text hash (`tie`), `fingerprint` and `component`."""
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    rows = materialize(
        docs.select("doc_id", text_hash().alias("tie"), simhash), "simhash"
    )
    components = connected_components(find_similarity_edges(rows, radius)).toDF(
        "fingerprint", "component"
    )
    members = salted_join(rows, components, ["fingerprint"], "left")
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    return materialize(members, "members")


def _shard_masks(radius: int, n_shards: int) -> list[int]:
    """Return bit masks wide enough for `n_shards`. Any matching pair agrees under at least one."""
    if n_shards == 1:
        return [0]
    blocks_per_mask = 1
    while _BITS * blocks_per_mask / (radius + blocks_per_mask) < math.log2(n_shards):
        blocks_per_mask += 1
    blocks = np.array_split(np.int64(1) << np.arange(_BITS), radius + blocks_per_mask)
    return [
        int(np.bitwise_or.reduce(np.concatenate(mask_blocks)))
        for mask_blocks in combinations(blocks, blocks_per_mask)
    ]


def _build_tiles(sharded: DataFrame, tile_size: int) -> DataFrame:
    """Group each shard into tiles by popcount, splitting skewed shards into `n_slices` by hash."""
    sharded = sharded.withColumn("ones", bit_count("fingerprint"))
    oversized_tiles = (
        sharded.groupBy("shard", "ones").count().filter(col("count") > tile_size)
    )
    skewed_shards = oversized_tiles.groupBy("shard").agg(
        ceil(F.max("count") / tile_size).alias("n_slices")
    )
    return (
        salted_join(sharded, materialize(skewed_shards, "crowded"), ["shard"], "left")
        .fillna({"n_slices": 1})
        .withColumn("slice", pmod(F.hash("fingerprint"), col("n_slices")))
        .groupBy("shard", "n_slices", "ones", "slice")
        # Sort so that a retried task emits the same spanning forest.
        .agg(sort_array(collect_list("fingerprint")).alias("tile"))
    )


def _pair_candidate_tiles(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the unique tile pairs in each shard whose popcounts differ by at most `radius`."""
    popcount = col("ones")
    tile_key = array("ones", "slice")
    other_key = array("other_ones", "other_slice")
    n_partitions = shuffle_partitions(tiles.sparkSession)

    def build_join_side(
        name: str, other_popcounts: Column, lower_key: Column, upper_key: Column
    ) -> DataFrame:
        return (
            tiles.withColumn("other_ones", explode(other_popcounts))
            .withColumn("other_slice", explode(sequence(lit(0), col("n_slices") - 1)))
            .filter(lower_key <= upper_key)
            .select(
                "shard",
                lower_key.alias("lower"),
                upper_key.alias("upper"),
                col("tile").alias(name),
            )
            # Pin the partition count: comparisons cost far more than the data size suggests to AQE.
            .repartition(n_partitions, "shard", "lower", "upper")
        )

    left = build_join_side(
        "left", sequence(popcount, popcount + radius), tile_key, other_key
    )
    right = build_join_side(
        "right", sequence(popcount - radius, popcount), other_key, tile_key
    )
    return left.join(right.hint("merge"), ["shard", "lower", "upper"]).select(
        "left", "right"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            _build_spanning_forest(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            for left, right in zip(batch["left"], batch["right"])
        ]
        if forests:
            yield pa.record_batch(list(np.concatenate(forests, axis=1)), ["a", "b"])


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return a 2 x n edge array linking matched fingerprints in two tiles to their component roots."""
    nodes = np.concatenate([left, right])
    roots = np.arange(len(nodes))
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    chunk_size = max(_CELLS_PER_CHUNK // len(right), 1)
    for start in range(0, len(left), chunk_size):
        distances = np.bitwise_count(left[start : start + chunk_size, None] ^ right)
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        if distances[rows, columns].any():
            endpoints = roots[start + rows], roots[len(left) + columns]
            roots = label_components(len(nodes), *endpoints)[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
