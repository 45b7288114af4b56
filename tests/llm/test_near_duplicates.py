"""Test LSH forest near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from revtally.llm.clusters import find_components
from revtally.llm.crowds import link_large_buckets
from revtally.llm.lsh_forest import LSHForestConfig, find_near_duplicates
from revtally.llm.minhash import compute_shingle_sets
from revtally.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    assert_matches_sql,
    make_documents_df,
    replace_random_words,
    generate_text,
    reference_connected_components,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df


def brute_force_near_duplicates(
    texts: dict[int, str], shingle_size: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if set_a and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
    ]
    roots = reference_connected_components(texts, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def make_near_duplicate_corpus() -> dict[int, str]:
    """Build a corpus of exact duplicates, near-threshold variants, shared passages and chained edits."""
    original = generate_text(0, 150)
    passage = generate_text(1, 100)
    texts = [original] * 30 + [
        replace_random_words(original, 1 + n % 12, n) for n in range(120)
    ]
    texts += [f"{passage} {generate_text(100 + n, 8 + n % 40)}" for n in range(80)]
    texts += [generate_text(2, 200)]
    for step in range(12):
        texts.append(replace_random_words(texts[-1], 3, 500 + step))
    texts += [generate_text(300 + n, 60) for n in range(30)]
    random.Random(0).shuffle(texts)
    return {7 * n - 100: text for n, text in enumerate(texts)}


@pytest.mark.parametrize(
    ("width", "forest"),
    [(2, LSHForestConfig()), (5, LSHForestConfig(region_size=4, neighbours=1))],
)
def test_groups_match_brute_force(cramped, width, forest):
    texts = make_near_duplicate_corpus()

    result = find_near_duplicates(
        make_documents_df(cramped, texts), width, forest=forest
    )

    assert_same_rows(result, brute_force_near_duplicates(texts, width))


def test_large_bucket_split_into_blocks_preserves_connectivity(spark):
    texts = make_near_duplicate_corpus()
    shingles_df = compute_shingle_sets(make_documents_df(spark, texts), 5)
    leaves_df = shingles_df.selectExpr(
        "0L as branch",
        "doc_id",
        "doc_id as component",
        "bigint(size(shingles)) as n_shingles",
    )

    edges = link_large_buckets(
        leaves_df, shingles_df, 80, block_shingles=15_000
    ).collect()

    assert reference_connected_components(texts, edges) == {
        row[0]: row[2] for row in brute_force_near_duplicates(texts, 5)
    }


def test_finds_connected_components_across_tasks(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]

    roots_df = find_components(
        make_df(spark, "a long, b long", edges), links_per_task=50
    )

    expected = reference_connected_components(range(300), edges)
    assert_same_rows(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_edge_case_rows(spark):
    long_text = generate_text(0, 120_000)
    texts = {
        1: "",
        2: " \t\n",
        3: "One",
        4: "oNE\x0b",
        5: "É a",
        6: "é a",
        7: "a b",
        8: "p q r s t",
        9: "p q r s t u",
        10: "k l m n",
        11: "k l m n o",
        12: long_text,
        13: replace_random_words(long_text, 500, 1),
    }
    rows = [*texts.items(), (14, None), (3, "One"), (3, "Another"), (None, "one")]

    result = find_near_duplicates(
        with_colliding_columns(make_documents_df(spark, rows)), 2
    )

    expected = brute_force_near_duplicates(texts, 2)
    assert (9, 5, 8, False) in expected and (11, 4, 11, True) in expected
    assert_same_rows(result, [*expected, (14, 0, 14, True), (None, 1, None, True)])


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_data_matches_reference_sql(spark, sample_root):
    assert_matches_sql(
        spark, near_duplicate_groups, sample_root / "sf0.01", "documents"
    )
