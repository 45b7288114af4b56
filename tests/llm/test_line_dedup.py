"""Tests for the suffix array and line deduplication against pure Python references."""

import random
from itertools import pairwise
from os.path import commonprefix

import pytest

from revtally.llm.line_dedup import LineDedupRules, remove_repeated_lines
from revtally.llm.suffix_array import build_suffix_array
from tests.llm.corpus import make_documents_df, with_colliding_columns
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df

LONG_LINE = "a line that is long enough to count as a run by itself"


def brute_force_line_dedup(texts: dict[int, str], rules: LineDedupRules) -> list[tuple]:
    lines = {doc_id: text.split("\n") for doc_id, text in texts.items()}
    non_blank_indices = {
        doc_id: [n for n, line in enumerate(lines[doc_id]) if line.strip()]
        for doc_id in lines
    }
    suffixes = {
        (doc_id, pos): [lines[doc_id][n] for n in indices[pos:]]
        for doc_id, indices in non_blank_indices.items()
        for pos in range(len(indices))
    }
    removed = {doc_id: set() for doc_id in texts}
    longest_run = dict.fromkeys(texts, 0)
    for (doc_id, pos), suffix in suffixes.items():
        for other_start, other_suffix in suffixes.items():
            run = (
                commonprefix([suffix, other_suffix])
                if other_start != (doc_id, pos)
                else []
            )
            longest_run[doc_id] = max(longest_run[doc_id], len(run))
            if other_start < (doc_id, pos) and len(run) >= rules.min_lines:
                removed[doc_id].update(non_blank_indices[doc_id][pos : pos + len(run)])
            elif (
                other_start < (doc_id, pos)
                and run
                and len(run[0]) >= rules.long_line_chars
            ):
                removed[doc_id].add(non_blank_indices[doc_id][pos])
    return [
        (
            doc_id,
            "\n".join(
                line for n, line in enumerate(lines[doc_id]) if n not in removed_indices
            ),
        )
        + (
            len(lines[doc_id]),
            len(removed_indices),
            sorted(removed_indices),
            longest_run[doc_id],
        )
        for doc_id, removed_indices in removed.items()
    ]


def test_suffix_array_is_sorted_with_correct_lcp(cramped):
    rng = random.Random(0)
    sequences = [rng.choices([0, 1], k=rng.randint(1, 14)) for _ in range(20)] + [
        [0] * 16
    ] * 2
    symbols = [
        (doc_id, pos, symbol, len(sequence) - pos, len(sequence))
        for doc_id, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    schema = "doc_id long, pos int, rank long, length int, sequence_length int"

    result_df = build_suffix_array(
        make_df(cramped, schema, symbols), doublings_per_pass=1
    )

    rows = result_df.orderBy("slice", "place").collect()
    sorted_suffixes = sorted(sequences[doc_id][pos:] for doc_id, pos, *_ in symbols)
    assert [sequences[row.doc_id][row.pos :] for row in rows] == sorted_suffixes
    assert [row.lcp for row in rows] == [
        len(commonprefix(pair)) for pair in pairwise([[], *sorted_suffixes])
    ]
    assert len({(row.doc_id, row.pos) for row in rows}) == len(symbols)


@pytest.mark.parametrize(
    "rules",
    [
        LineDedupRules(),
        LineDedupRules(min_lines=2),
        LineDedupRules(min_lines=3, doublings_per_pass=2),
    ],
)
def test_line_dedup_matches_brute_force(cramped, rules):
    rng = random.Random(1)
    line_pool = [f"line {n}" for n in range(14)] + ["", " ", LONG_LINE]
    bodies = [
        rng.choices(line_pool, k=rng.randint(1, 25)) + [f"only {n}"] for n in range(20)
    ]
    bodies += [body[:-1] for body in bodies[:5]] + [
        ["same"] * 20,
        bodies[6][2:] + bodies[7],
    ]
    rng.shuffle(bodies)
    texts = {doc_id: "\n".join(body) for doc_id, body in enumerate(bodies, -3)}

    result_df = remove_repeated_lines(make_documents_df(cramped, texts), rules)

    assert_same_rows(result_df, brute_force_line_dedup(texts, rules))


def test_keeps_only_first_occurrence_of_isolated_short_line(spark):
    # Synthetic boilerplate.
    texts = {n: f"Menu\nstory {n}\nShare this page\nend {n}" for n in range(3)}

    result_df = remove_repeated_lines(make_documents_df(spark, texts))

    assert_same_rows(
        result_df.select("doc_id", "text", "removed_lines"),
        [
            (0, texts[0], []),
            (1, "story 1\nend 1", [0, 2]),
            (2, "story 2\nend 2", [0, 2]),
        ],
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(f"row {n}" for n in range(30_000))
    tail_text = "\n".join(f"row {n}" for n in range(29_600, 30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "a\nb"),
        (3, "a\nb"),
        (None, "a\nb"),
        (4, "a\n\nb\nc"),
    ]
    rows += [(5, "a"), (6, long_text), (7, f"{tail_text}\nend")]

    result_df = remove_repeated_lines(
        with_colliding_columns(make_documents_df(spark, rows))
    )

    assert_same_rows(
        result_df.drop("removed_lines"),
        [
            (1, None, 0, 0, 0),
            (2, "", 1, 0, 0),
            (3, "a\nb", 2, 0, 2),
            (None, "a\nb", 2, 0, 0),
            (4, "\nc", 4, 2, 2),
            (5, "", 1, 1, 1),
            (6, long_text, 30_000, 0, 400),
            (7, "end", 401, 400, 400),
        ],
    )


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
