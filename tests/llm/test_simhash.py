import random
import re

import numpy as np
import pytest
import xxhash

from blotter.llm.queries import near_duplicate_groups
from blotter.llm.simhash import (
    drop_near_duplicates,
    find_similarity_edges,
    find_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    read_ids_and_texts,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, make_df_from_tuples


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_groups(fingerprints, radius: int = 4) -> dict:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return reference_components(fingerprints, edges)


def reference_result(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({value for _, value in fingerprints})

    def get_canonical_id(value: int) -> int | None:
        return min(
            {n for n, other in fingerprints if other in groups[value]} - {None},
            default=None,
        )

    return [(doc_id, value, get_canonical_id(value)) for doc_id, value in fingerprints]


def test_edge_cases_match_brute_force(spark, any_size):
    rows = [
        *make_edge_case_rows(),
        (500, generate_text(0, 60_000).replace("k", "K") + " x"),
    ]
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert_same_rows(
        [(n, value % 2**64, canonical_id) for n, value, canonical_id in actual],
        reference_result(rows),
    )


def test_near_duplicate_groups_match_brute_force(spark, small_data):
    expected = reference_result(read_ids_and_texts(small_data))
    assert any(doc_id != canonical_id for doc_id, _, canonical_id in expected)
    assert_same_rows(
        near_duplicate_groups(spark, small_data),
        [
            (doc_id, f"{value:016x}", canonical_id)
            for doc_id, value, canonical_id in expected
        ],
    )


@pytest.mark.parametrize(
    "radius, shard_size, tile_size", [(4, 8192, 2048), (4, 40, 5), (7, 99, 9)]
)
def test_sharding_and_tiling_preserve_connected_components(
    spark, radius, shard_size, tile_size
):
    rng = random.Random(radius)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            flipped_bits = rng.sample(
                range(64), rng.choice([1, radius, radius, radius + 1])
            )
            fingerprints.add(value := value ^ sum(1 << bit for bit in flipped_bits))
    fingerprints |= {
        value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(250)
    }
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df_from_tuples(spark, "fingerprint long", *zip(signed))
    edges = find_similarity_edges(
        fingerprints_df, radius, shard_size, tile_size
    ).collect()
    assert reference_components(signed, edges) == reference_groups(signed, radius)


def test_dense_cluster_does_not_emit_all_pairs(spark):
    cluster = [(1 << a | 1 << b,) for a in range(60) for b in range(a)]
    assert find_similarity_edges(
        make_df_from_tuples(spark, "fingerprint long", *cluster)
    ).count() < 3 * len(cluster)


def test_deduplication_keeps_one_full_row_per_group(spark, any_size):
    text = generate_text(1, 3000)
    other = generate_text(2, 50)
    third = generate_text(3, 50)
    rows = [
        (5, text),
        (3, text + " more"),
        (None, text),
        (8, other),
        (8, other),
        (8, third),
    ]
    rows += [(20, None), (21, ""), (None, "alone")]
    expected = [
        (3, text + " more"),
        (8, other),
        (8, third),
        (20, None),
        (None, "alone"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == documents(spark, []).columns
    assert_same_rows(deduplicated_df, documents(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
