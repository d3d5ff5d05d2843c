"""Compare dual cover tree top-k search with a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyweek.llm.cover_tree import (
    HIGHEST,
    LOWEST,
    RADIUS_SHRINK_FACTOR,
    DualTreeSearch,
    build_tree,
)
from tallyweek.llm.top_k_search import (
    build_joint_index,
    quantize,
    find_top_inner_products,
)
from tests.support import collect_sorted_tuples


def brute_force_top_k(queries: dict, data: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        inner_products = {
            vec_id: sum(a * b for a, b in zip(query, vector, strict=False))
            for vec_id, vector in data.items()
        }
        ranked = sorted(
            (-min(max(score, LOWEST), HIGHEST), vec_id)
            for vec_id, score in inner_products.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def generate_clustered_vectors(num_vectors: int, width: int, spread: int) -> np.ndarray:
    rng = np.random.default_rng(width)
    centers = rng.integers(-1000, 1000, (20, width))
    return centers[rng.integers(0, 20, num_vectors)] + rng.integers(
        -spread, spread + 1, (num_vectors, width)
    )


def test_tree_satisfies_covering_and_separation_invariants():
    tree = build_tree(
        np.arange(2000), generate_clustered_vectors(2000, 4, 80), leaf_size=4
    )
    assert sorted(tree.ids) == list(range(2000))
    for start, count, first_child, num_children, radius in zip(*tree[2:], strict=True):
        distances = np.linalg.norm(
            tree.vectors[start : start + count] - tree.vectors[start], axis=1
        )
        assert distances.max() == pytest.approx(radius)
        if num_children:
            child_slice = slice(first_child, first_child + num_children)
            centers = tree.vectors[tree.starts[child_slice]]
            pairwise_distances = np.linalg.norm(centers[:, None] - centers, axis=2)[
                np.triu_indices(num_children, 1)
            ]
            assert (tree.starts[first_child], tree.counts[child_slice].sum()) == (
                start,
                count,
            )
            assert (
                tree.radii[child_slice].max()
                <= radius / RADIUS_SHRINK_FACTOR
                < pairwise_distances.min()
            )


@pytest.mark.parametrize(
    ("width", "spread", "most_scored"), [(3, 30, 0.15), (2, 1, 0.2), (48, 900, 1.1)]
)
def test_search_is_exact_and_prunes_well_clustered_data(width, spread, most_scored):
    vectors = generate_clustered_vectors(3000, width, spread)
    ids = np.random.default_rng(0).permutation(3000)
    search = DualTreeSearch(
        build_tree(ids[:120], vectors[:120], 4),
        build_tree(ids, vectors),
        7,
        skip_own_id=True,
    )
    actual = sorted(zip(*(column.tolist() for column in search.run()), strict=True))
    data = dict(zip(ids.tolist(), vectors.tolist(), strict=True))
    expected = brute_force_top_k(
        {vec_id: data[vec_id] for vec_id in ids[:120].tolist()}, data, 7
    )
    assert actual == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )
    assert search.pairs_scored < most_scored * 120 * 3000


def test_block_merge_is_exact_with_many_duplicate_vectors(spark):
    vectors = generate_clustered_vectors(600, 8, 400)
    vectors[::3] = vectors[0]
    data = dict(enumerate(vectors.tolist()))
    vectors_df = spark.createDataFrame(
        list(data.items()), "vec_id long, vector array<long>"
    )
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 10, block_rows=70
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        {vec_id: data[vec_id] for vec_id in range(0, 600, 4)}, data, 10
    )


def test_query_trees_are_routed_only_to_candidate_blocks(spark):
    data = dict(enumerate(generate_clustered_vectors(3000, 6, 10).tolist()))
    vectors_df = spark.createDataFrame(
        list(data.items()), "vec_id long, vector array<long>"
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = build_joint_index(
        queries_df, vectors_df, k=3, skip_own_id=True, block_rows=40, max_landmarks=100
    )
    assert (
        index.visits().count()
        < 0.3 * index.trees.filter("is_query").count() * index.blocks
    )
    result_df = find_top_inner_products(
        queries_df, vectors_df, 3, block_rows=40, max_landmarks=100
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        {vec_id: data[vec_id] for vec_id in range(0, 3000, 20)}, data, 3
    )


def test_skewed_cell_is_split_across_blocks(spark):
    vectors_df = spark.range(400).select(
        col("id").alias("vec_id"), lit([3, 4]).alias("vector")
    )
    index = build_joint_index(
        vectors_df.limit(0),
        vectors_df,
        k=3,
        skip_own_id=True,
        block_rows=50,
        max_landmarks=2,
    )
    tree_sizes = [len(row.ids) for row in index.trees.collect()]
    assert sum(tree_sizes) == 400 and max(tree_sizes) < 80


def test_score_lower_bound_keeps_ties_and_excludes_lower_scores():
    data_tree = build_tree(np.arange(5), np.array([[1], [2], [2], [3], [0]]))
    query_tree = build_tree(np.array([9]), np.array([[1]]))
    _, ids, scores = DualTreeSearch(
        query_tree, data_tree, 4, skip_own_id=True, floors=np.array([2])
    ).run()
    assert (ids.tolist(), scores.tolist()) == ([3, 1, 2], [3, 2, 2])


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [1, 2],
        2: [],
        3: [5],
        4: [1, 2],
        5: [HIGHEST, HIGHEST],
        6: [LOWEST, 0, 3],
        7: [(1 << 53) + 1, 0],
    }
    invalid_rows = [(None, [1, 1]), (8, None), (9, [1, None]), (1, [1, 2]), (1, [9, 9])]
    vectors_df = spark.createDataFrame(
        [*valid_vectors.items(), *invalid_rows], "vec_id long, vector array<long>"
    )
    vectors_df = vectors_df.withColumns(
        {"score": lit("x"), "block": lit(None), "rank": lit(0)}
    )
    assert collect_sorted_tuples(
        find_top_inner_products(vectors_df, vectors_df, 10, block_rows=3)
    ) == brute_force_top_k(valid_vectors, valid_vectors, 10)
    assert (
        find_top_inner_products(vectors_df.limit(0), vectors_df).isEmpty()
        and find_top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[-0.0001, 0.5], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors)), "id int, vector array<float>"
    )
    assert [
        row[1]
        for row in collect_sorted_tuples(
            vectors_df.select("id", quantize(col("vector")))
        )
    ] == [[-1, 512], [], *[None] * 4]
