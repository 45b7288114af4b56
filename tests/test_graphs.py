"""Test hierarchy traversal, connected components and the similarity join against brute force."""

from random import Random

import pytest

from revtally.operators import similarity
from revtally.operators.chains import resolve_roots, roll_up
from revtally.operators.components import connected_components
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Build a node-to-parent map with shuffled IDs.

    The graph has a long chain, a wide star, and cycles of several lengths with chains attached.
    """
    rng = Random(3)
    edges = {0: None, **{node: node - 1 for node in range(1, 70)}}
    edges |= {70: None, **dict.fromkeys(range(71, 110), 70)}
    for length in (1, 2, 4, 7, 19):
        start = len(edges)
        edges |= {start + n: start + (n + 1) % length for n in range(length)}
        edges |= {node: node - 1 for node in range(start + length, start + length + 9)}
    edges |= {node: rng.randrange(node) for node in range(len(edges), 230)}
    ids = dict(enumerate(rng.sample(range(1000), len(edges))))
    return {ids[node]: ids.get(parent) for node, parent in edges.items()}


def walk_ancestors(parents: dict, node: int) -> tuple[list[int], bool]:
    """Return the node and its distinct ancestors in order, and whether the path reaches a root."""
    path = [node]
    while parents[path[-1]] is not None and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path, parents[path[-1]] is None


def test_resolve_roots_returns_root_or_null_for_cycles(spark, parents):
    edges = [(node, parent) for node, parent in parents.items() if parent is not None]
    paths = [walk_ancestors(parents, node) for node, _ in edges]

    assert_same_rows(
        resolve_roots(make_df(spark, "node int, parent int", edges)),
        [
            (path[0], path[-1], len(path) - 1) if has_root else (path[0], None, None)
            for path, has_root in paths
        ],
    )


def test_roll_up_counts_each_node_once_even_in_cycles(spark, parents):
    nodes = [(node, parent, node) for node, parent in parents.items()]
    paths = [walk_ancestors(parents, node) for node in parents]

    expected = []
    for path, has_root in paths:
        subtree_total = sum(
            other_path[0] for other_path, _ in paths if path[0] in other_path
        )
        root_and_depth = (path[-1], len(path) - 1) if has_root else (None, None)
        expected.append((path[0], *root_and_depth, subtree_total))
    rollup_df = roll_up(
        make_df(spark, "node int, parent int, value bigint", nodes), ["value"]
    )
    assert_same_rows(rollup_df, expected)


def test_components_are_labelled_by_minimum_node_id(spark, parents):
    edges = [*parents.items(), (None, None)] * 2
    components = {node: {node} for node in parents}
    for node, parent in parents.items():
        merged = components[node] | components.get(parent, set())
        components |= dict.fromkeys(merged, merged)

    assert_same_rows(
        connected_components(make_df(spark, "one int, other int", edges)),
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            current_row.append(
                min(substitution_cost, current_row[-1] + 1, previous_row[j + 1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


def add_typos(text: str, rng: Random) -> str:
    """Return the text with up to three random insertions, deletions or substitutions."""
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "𝒵"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("max_partners", [similarity.MAX_PARTNERS, 1])
def test_similarity_join_finds_all_matching_pairs(spark, monkeypatch, max_partners):
    monkeypatch.setattr(similarity, "MAX_PARTNERS", max_partners)
    rng = Random(4)
    stems = ["".join(rng.choices("abé𝒵", k=rng.randrange(7))) for _ in range(120)]
    left = [stem + rng.choice(["", " holdings"]) for stem in stems]
    right = [add_typos(text, rng) for text in left]
    pairs = [(a, b, edit_distance(a, b)) for a in set(left) for b in set(right)]

    input_dfs = [
        make_df(spark, "text string", zip([*texts, None])) for texts in (left, right)
    ]
    assert_same_rows(
        similarity.find_fuzzy_matches(*input_dfs),
        [pair for pair in pairs if pair[2] <= 2],
    )
