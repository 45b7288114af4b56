"""Tests for cover trees and embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from revtally.llm.cover_tree import (
    LEVELS,
    CoverTree,
    build_tree_layout,
    dual_traversal,
    normalize_vectors,
)
from revtally.llm.embedding_dedup import find_embedding_duplicates
from revtally.llm.queries import embedding_groups
from tests.llm.corpus import (
    assert_matches_sql,
    reference_connected_components,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.tables import make_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
FLOAT_EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    """Generate random vectors around a few centroids, ranging from exact duplicates to outliers."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(8, dimensions))[rng.integers(8, size=count)]
    noise_scale = rng.choice([0, 1e-4, 0.05, 0.2, 0.3, 2], size=(count, 1))
    return centroids + noise_scale * rng.normal(size=(count, dimensions))


def tree_of(vectors: np.ndarray) -> CoverTree:
    order, levels = build_tree_layout(normalize_vectors(vectors))
    return CoverTree(normalize_vectors(vectors)[order], levels, np.zeros(len(vectors)))


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = tree_of(make_clustered_vectors(400, 5))

    for level in range(1, LEVELS):
        assert set(tree.centres[level - 1]) <= set(tree.centres[level])
        assert tree.radii[level].max() <= 2 / 2**level + 1e-9
        for node in range(len(tree.centres[level - 1])):
            siblings = tree.points[
                tree.centres[level][tree.below(level - 1, np.array([node]))]
            ]
            distances = np.linalg.norm(siblings[:, None] - siblings, axis=2)
            assert (distances <= 2 / 2**level).sum() == len(siblings)


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_dual_traversal_finds_each_close_pair_once(dimensions):
    left_tree, right_tree = map(
        tree_of, np.split(make_clustered_vectors(600, dimensions), 2)
    )
    match_counts = np.zeros((300, 300), int)

    for left_indices, right_indices, match_mask in dual_traversal(
        left_tree, right_tree, 0.3
    ):
        match_counts[np.ix_(left_indices, right_indices)] += match_mask

    assert (
        match_counts
        == (
            np.linalg.norm(left_tree.points[:, None] - right_tree.points, axis=2) <= 0.3
        )
    ).all()


def test_dual_traversal_batches_small_subtrees():
    tree = tree_of(np.random.default_rng(0).normal(size=(2000, 8)))

    assert len(list(dual_traversal(tree, tree, 0.3))) < 200


@pytest.mark.parametrize("dimensions", [3, 64, 1536])
def test_rounding_error_does_not_prune_pairs_at_distance_threshold(dimensions):
    rng = np.random.default_rng(0)
    angle = 2 * math.asin(0.3 / 2)
    points = normalize_vectors(rng.normal(size=(200, dimensions)))
    orthogonal = rng.normal(size=dimensions)
    orthogonal = normalize_vectors(orthogonal - points * (points @ orthogonal)[:, None])
    left_tree = tree_of(points)
    right_tree = tree_of(math.cos(angle) * points + math.sin(angle) * orthogonal)

    n_matches = sum(
        match_mask.sum()
        for _, _, match_mask in dual_traversal(left_tree, right_tree, 0.3)
    )

    assert (
        n_matches
        == (left_tree.points @ right_tree.points.T >= math.cos(angle) - 1e-12).sum()
        >= 200
    )


@pytest.mark.parametrize(("dimensions", "shard_size"), [(3, 12), (64, 100)])
def test_multi_tier_dedup_matches_brute_force(cramped, dimensions, shard_size):
    vectors = make_clustered_vectors(300, dimensions)
    embeddings_df = make_df(cramped, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))

    result_df = find_embedding_duplicates(embeddings_df, shard_size=shard_size)

    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    roots = reference_connected_components(range(300), np.argwhere(adjacency).tolist())
    assert_same_rows(
        result_df,
        [(n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()],
    )


@pytest.mark.parametrize("shard_size", [4, 4096])
def test_edge_case_rows(spark, shard_size):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons += [[1.0] * length for length in (1, 3, 4, 6, 7)]
    at_threshold = [(20, [1.0, 0.0, 0.0, 0.0, 0.0]), (21, [19.0, 5.0, 3.0, 2.0, 1.0])]
    scaled = [
        (30, [1e300, 2e300]),
        (31, [1e-300, 2e-300]),
        (32, [1.0, 2.0]),
        (32, [1.0, 2.0]),
    ]
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [*enumerate(singletons), *at_threshold, *scaled, (None, [1.0, 2.0])],
    )

    result_df = find_embedding_duplicates(
        with_colliding_columns(embeddings_df), shard_size=shard_size
    )

    assert_same_rows(
        result_df,
        [(n, 0, n, True) for n in [*range(len(singletons)), None]]
        + [(20, 1, 20, True), (21, 1, 20, False)]
        + [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)],
    )


@pytest.mark.parametrize("shard_size", [4, 4096])
def test_float_edge_cases_and_exact_duplicates(cramped, shard_size):
    singletons = [
        None,
        [],
        [None],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    at_threshold = [(20, [1.0, 0.0, 0.0, 0.0, 0.0]), (21, [19.0, 5.0, 3.0, 2.0, 1.0])]
    scaled = [(30, [-3e38, 1e-44]), (31, [-1e-44, 0.0])]
    duplicates = [
        (32, [-1.0, 0.0]),
        (32, [-1.0, 0.0]),
        (33, [-1.0, -0.0]),
        (None, [-1.0, 0.0]),
    ]
    duplicates += [(40, [1.0, 1.0]), (41, [1.0, 1.0])]
    rows = [*enumerate(singletons), *at_threshold, *scaled, *duplicates]

    result_df = find_embedding_duplicates(
        make_df(cramped, FLOAT_EMBEDDINGS_SCHEMA, rows), shard_size=shard_size
    )

    assert_same_rows(
        result_df,
        [(n, 0, n, True) for n in [*range(len(singletons)), None]]
        + [(20, 1, 20, True), (21, 1, 20, False), (40, 1, 40, True), (41, 1, 40, False)]
        + [(n, 3, 30, n == 30) for n in range(30, 34)],
    )
    assert "GreaterThan(copies,1)" in get_physical_plan(result_df)
    assert "array<double>" not in get_physical_plan(result_df)


def test_vectors_are_written_without_dictionary_encoding(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    original_conf = session.conf.getAll
    sign_vectors = np.sign(np.random.default_rng(0).normal(size=(20, 64)))

    find_embedding_duplicates(
        make_df(session, FLOAT_EMBEDDINGS_SCHEMA, enumerate(sign_vectors.tolist()))
    )

    dictionary_flags = {
        (column["path_in_schema"], column["has_dictionary_page"])
        for file in tmp_path.rglob("*.parquet")
        for row_group in pq.read_metadata(file).to_dict()["row_groups"]
        for column in row_group["columns"]
        if column["physical_type"] == "FLOAT" and column["num_values"] > 64
    }
    assert dictionary_flags == {
        ("vector.list.element", False),
        ("tree.vectors.list.element", False),
    }
    assert session.conf.getAll == original_conf


def test_empty_input(spark):
    assert (
        find_embedding_duplicates(make_df(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
    )


def test_embedding_groups_matches_reference_sql(spark, tmp_path):
    embeddings_df = make_df(
        spark, EMBEDDINGS_SCHEMA, enumerate(make_clustered_vectors(200, 16).tolist())
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))

    assert_matches_sql(spark, embedding_groups, tmp_path, "embeddings")
