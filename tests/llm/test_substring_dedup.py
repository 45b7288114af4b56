"""Test the FM-index and substring deduplication against brute-force search."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revtally.llm.fm_index import END_SYMBOL, FMIndex
from revtally.llm.queries import repeated_passage_digests
from revtally.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    assert_matches_sql,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows


def brute_force_substring_dedup(texts: dict[int, str], width: int = 13) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        words = [word.decode() for word in text.encode().split()]
        ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(width)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                [(run[0], run[-1] + 1) for run in runs],
                deduped_text,
            )
        )
        seen.update(ngrams)
    return rows


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 5), min_size=1, max_size=20), min_size=1, max_size=12
    )
)
def test_matching_statistics_against_earlier_passages(passages):
    text = np.array(
        [symbol for passage in passages for symbol in [*passage, END_SYMBOL]], np.uint32
    )
    passage_ids = np.repeat(
        np.arange(len(passages)), [len(passage) + 1 for passage in passages]
    )
    positions = np.flatnonzero(text != END_SYMBOL)

    lengths = FMIndex(text, passage_ids).matching_statistics(
        text, positions + 1, passage_ids[positions]
    )

    expected = []
    for passage_id, passage in enumerate(map(bytes, passages)):
        earlier_text = bytes([END_SYMBOL]).join(map(bytes, passages[:passage_id]))
        for end in range(1, len(passage) + 1):
            expected.append(
                max(n for n in range(end + 1) if passage[end - n : end] in earlier_text)
            )
    assert lengths.tolist() == expected


@pytest.mark.parametrize(("width", "salt_passages"), [(13, 512), (13, 3), (4, 3)])
def test_removed_passages_match_brute_force(cramped, width, salt_passages):
    rng = random.Random(0)
    shared_text = generate_text(0, 80)
    texts = [shared_text] * 20 + [
        replace_random_words(shared_text, n % 6, n) for n in range(40)
    ]
    for n in range(40):
        excerpt = " ".join(shared_text.split()[n : n + 10 + n % 8])
        texts.append(
            f"{generate_text(n + 1, n)}\n{excerpt}\t {generate_text(n + 50, 5)}"
        )
    texts += [" ".join(rng.choices("ab", k=150)) for _ in range(15)] + [
        "w " * 300,
        "w " * 14,
    ]
    rng.shuffle(texts)
    texts = {3 * n - 50: text for n, text in enumerate(texts)}

    result = remove_repeated_passages(
        make_documents_df(cramped, texts), width, 200, salt_passages
    )

    assert_same_rows(result, brute_force_substring_dedup(texts, width))


def test_edge_case_rows(spark):
    passage = generate_text(0, 13)
    long_text = generate_text(1, 100_000)
    texts = {
        1: "",
        2: f"{passage} {passage}",
        3: passage.upper(),
        4: passage[:-1],
        5: passage,
    }
    texts |= {6: long_text, 7: replace_random_words(long_text, 300, 0), 8: "é 😀\x0bx"}
    rows = [*texts.items(), (9, None), (2, texts[2]), (None, passage)]

    result = remove_repeated_passages(
        with_colliding_columns(make_documents_df(spark, rows))
    )

    assert_same_rows(
        result,
        [
            *brute_force_substring_dedup(texts),
            (9, 0, 0, [], ""),
            (None, 13, 0, [], passage),
        ],
    )


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_sample_data_matches_reference_sql(spark, sample_root):
    assert_matches_sql(
        spark, repeated_passage_digests, sample_root / "sf0.01", "documents"
    )
