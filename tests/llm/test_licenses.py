"""Tests for patience diff alignment and license scanning."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from revtally.llm.license_templates import TEMPLATES, LicenseTemplate
from revtally.llm.licenses import LicenseScanner, scan_licenses
from revtally.llm.patience import align_words
from tests.llm.corpus import make_documents_df, generate_text, with_colliding_columns
from tests.support.compare import assert_same_rows

SCANNER = LicenseScanner(TEMPLATES, 0.8)


def common_subsequence_length(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        prev_lengths = lengths[:]
        for n, right_word in enumerate(right):
            lengths[n + 1] = (
                prev_lengths[n] + 1
                if left_word == right_word
                else max(lengths[n], prev_lengths[n + 1])
            )
    return lengths[-1]


@given(st.lists(st.sampled_from("abcdef")), st.lists(st.sampled_from("abcdef")))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align_words(text, template)

    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(a < b and c < d for (a, c), (b, d) in zip(pairs, pairs[1:]))
    assert len(align_words(text, text)) == len(text)


@given(st.permutations("abcdefghij"), st.permutations("defghijklm"))
def test_alignment_of_unique_words_is_longest_common_subsequence(text, template):
    assert len(align_words(text, template)) == common_subsequence_length(text, template)


def test_repeated_words_are_aligned_between_anchors():
    pairs = align_words(
        "x the cat y the dog the".split(), "the cat the dog the".split()
    )

    assert pairs == [(1, 0), (2, 1), (4, 2), (5, 3), (6, 4)]


def test_each_template_matches_only_its_own_license():
    for template in TEMPLATES:
        prefix = f"{generate_text(1, 40)}\n"
        (notice,) = SCANNER.notices(
            f"{prefix}{template.text.strip().upper()}\n{generate_text(2, 40)}"
        )

        assert notice[:3] == (template.license, 1.0, len(prefix)), template


def test_reworded_notice_has_partial_coverage():
    mit_text = next(
        template.text for template in TEMPLATES if "sublicense" in template.required
    )
    reworded = mit_text.replace("free of charge", "gratis").replace(
        "copy of", "copy, old or new, of"
    )

    (notice,) = SCANNER.notices(
        f"{generate_text(1, 30)} {reworded} {generate_text(2, 30)}"
    )

    assert notice.license == "MIT" and 0.9 < notice.coverage < 1


@pytest.mark.parametrize(
    "text",
    [
        "All of the seats, and the rights to the film, were reserved.",
        "She studied at MIT and got her driving license under the bridge.",
        "Licensed under the Apache License, Version 1.1",
    ],
)
def test_scattered_or_missing_words_do_not_match(text):
    assert SCANNER.notices(text) == []


def test_matches_notice_with_a_few_extra_words():
    text = "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License."

    assert [notice.license for notice in SCANNER.notices(text)] == ["CC-BY-SA-4.0"]


def test_rejects_template_missing_its_required_words():
    with pytest.raises(ValueError):
        LicenseScanner([LicenseTemplate("X", "absent", "some other words")], 0.8)


def test_edge_case_rows(spark):
    two_notice_text = "é — All rights reserved. Licensed under CC BY-NC 4.0."
    long_text = f"{generate_text(1, 100_000)} Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, two_notice_text),
        (3, two_notice_text),
        (None, long_text),
    ]
    rows += [(4, "All rights reserved. " * 500)]

    result_df = scan_licenses(with_colliding_columns(make_documents_df(spark, rows)))

    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert_same_rows(
        result_df.selectExpr("doc_id", "license", "coverage", "size(notices)"),
        [
            (1, None, 0.0, 0),
            (2, None, 0.0, 0),
            (None, "MIT", 1.0, 1),
            (4, all_rights_reserved, 1.0, 500),
        ]
        + [(3, all_rights_reserved, 1.0, 2)] * 2,
    )
    spans = [
        two_notice_text[start:end]
        for *_, start, end in result_df.filter("doc_id = 3").first().notices
    ]
    assert spans == ["All rights reserved", "Licensed under CC BY-NC 4.0"]


def test_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
