import numpy as np
import pytest
from pyspark.sql.functions import col

from blotter.llm.queries import nearest_by_product
from blotter.llm.search import Matrix, TopKSearch, quantize, top_inner_products
from tests.llm.corpus import assert_matches_sql, with_clashing_columns
from tests.support import assert_same_rows, get_query_plan, make_df_from_tuples


def reference_top_k(queries: list[tuple], vectors: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = [
            (-sum(map(int.__mul__, query, v)), n) for n, v in vectors if n != query_id
        ]
        top_k = enumerate(sorted(candidates)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return results


def table(spark, rows):
    return with_clashing_columns(
        make_df_from_tuples(spark, "vec_id long, vector array<long>", *rows)
    )


def make_random_vectors(
    n: int, width: int, norm_sigma: float, size: float = 100
) -> np.ndarray:
    rng = np.random.default_rng(width)
    directions = rng.normal(size=(n, width))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return (directions * size * rng.lognormal(0, norm_sigma, (n, 1))).astype(np.int64)


@pytest.mark.parametrize(
    "width, spread, size", [(2, 0, 3), (16, 1, 100), (3, 0.1, 10**9)]
)
def test_partitioned_search_matches_brute_force(spark, width, spread, size):
    vectors = list(enumerate(make_random_vectors(600, width, spread, size).tolist()))
    options = {"bucket_size": 50, "slab_size": 130, "block_size": 7}
    actual_df = top_inner_products(
        table(spark, vectors[::9]), table(spark, vectors), 5, **options
    )
    assert_same_rows(actual_df, reference_top_k(vectors[::9], vectors, 5))
    assert "Cartesian" not in get_query_plan(
        actual_df
    ) and "NestedLoop" not in get_query_plan(actual_df)


@pytest.mark.parametrize(
    "width, spread", [(3, 0), (32, 1.5)], ids=["coordinates", "lengths"]
)
def test_pruning_skips_most_candidates_and_returns_exact_top_k(width, spread):
    vectors = Matrix(
        np.arange(20_000), make_random_vectors(20_000, width, spread, 10_000)
    )
    search = TopKSearch(vectors[:40], 3)
    search.scan(vectors[np.argsort(-vectors.lengths)], 1000)
    scores = vectors.values[:40] @ vectors.values.T
    np.fill_diagonal(scores, -1)
    assert (
        search.ids.tolist()
        == np.argsort(-scores, kind="stable")[:, :3].ravel().tolist()
    )
    assert search.n_verified < scores.size / 3


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid = [
        (1, [0, 0]),
        (2, []),
        (3, [-5]),
        (4, [1, 2]),
        (4, [1, 2]),
        (4, [2, 1]),
        (-6, [1, 2]),
    ]
    extra_dim = [(7, [1, 1, 9])]
    invalid = [(None, [9, 9]), (8, None), (9, [9, None]), (10, [2**31, 0])]
    cases = [
        (valid + extra_dim, valid),
        (valid, valid + extra_dim),
        ([], valid),
        (extra_dim, []),
    ]
    for queries, vectors in cases:
        input_dfs = table(spark, queries + invalid), table(spark, vectors + invalid)
        actual_df = top_inner_products(*input_dfs, 20)
        assert_same_rows(actual_df, reference_top_k(queries, vectors, 20))


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = [-0.001, 0.5, 0.99, float("nan"), float("-inf"), 1e30, None]
    embeddings_df = make_df_from_tuples(spark, "embedding array<float>", (values,))
    (vector,) = embeddings_df.select(quantize(col("embedding"), 64)).first()
    assert vector == [-1, 32, 63, None, None, None, None]


def test_nearest_by_product_matches_sql(spark, large_data):
    assert_matches_sql(
        nearest_by_product(spark, large_data), large_data, "nearest_by_product"
    )
