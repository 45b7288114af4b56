"""Test quality metrics against a Python reference, and filtering against synthetic and labeled data."""

import math
import random
import re
from collections import Counter

import pytest

from revtally.llm import quality
from revtally.llm.quality import (
    QualityRules,
    build_char_references,
    evaluate_quality,
    filter_by_quality,
    build_word_references,
)
from revtally.llm.queries import quality_verdicts
from tests.llm.corpus import (
    by_id,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows

CLEAN_DOCUMENTS = [
    (n, generate_text(n, 20 + 9 * n, lang), lang)
    for n, lang in enumerate(["en", "de"] * 30)
]


def reference_quality_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)


def jensen_shannon_distance(left: list[float], right: list[float]) -> float:
    symmetric_pairs = [*zip(left, right), *zip(right, left)]
    return math.sqrt(
        sum(p * math.log2(2 * p / (p + q)) for p, q in symmetric_pairs if p) / 2
    )


def test_metrics_for_edge_case_rows(spark):
    rng = random.Random(0)
    passage = generate_text(1, 15)
    texts = [None, "", " \n\x0b\n", "a 😀 <b>#\n\n \nx\r\nx\r\nx", "w " * 8, "w " * 9]
    texts += [
        generate_text(0, 19),
        generate_text(0, 20),
        generate_text(0, 100_000),
        "spam " * 100_000,
    ]
    texts += [f"{passage} {generate_text(2, gap)} {passage}" for gap in (69, 70)]
    texts += ["".join(rng.choices(["a ", "b ", "a\n"], k=60)) for _ in range(30)]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[7])]

    result = evaluate_quality(
        with_colliding_columns(make_documents_df(spark, rows))
    ).collect()

    assert_same_rows(
        [row[:7] for row in result],
        [(n, *reference_quality_metrics(text)) for n, text in rows],
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_computes_jensen_shannon_distance_to_reference_distributions(spark):
    text = "The 12 cats of the town, and a $ sign. " * 6
    docs_df = make_documents_df(spark, [*CLEAN_DOCUMENTS, (99, text, "en")])

    result = by_id(evaluate_quality(docs_df))[99]

    ref_char_freqs = by_id(build_char_references(docs_df, QualityRules()))[
        "en"
    ].char_shares
    doc_char_freqs = [count / 39 for count in (23, 10, 1, 2, 2, 1)]
    top_words = dict(by_id(build_word_references(docs_df, QualityRules()))["en"].common)
    ref_word_freqs = [freq_sum / 31 for freq_sum in top_words.values()]
    doc_word_freqs = [text.split().count(word) / 60 for word in top_words]
    expected = jensen_shannon_distance(
        [*doc_word_freqs, 1 - sum(doc_word_freqs)],
        [*ref_word_freqs, 1 - sum(ref_word_freqs)],
    )
    assert {"the", "of", "and"} <= top_words.keys()
    assert result.char_distance == pytest.approx(
        jensen_shannon_distance(doc_char_freqs, ref_char_freqs), abs=1e-5
    )
    assert result.word_distance == pytest.approx(expected, abs=1e-5)


def test_top_words_have_no_length_limit(spark):
    # Synthetic texts: one with frequent long words in three scripts, one with only whitespace.
    text = "который " * 8 + "επειδή " * 6 + "क्योंकि " * 4 + "и a"
    docs_df = make_documents_df(spark, [(1, text, "xx"), (2, " " * 100, "xx")])

    top_words = by_id(build_word_references(docs_df, QualityRules(common_words=3)))[
        "xx"
    ].common

    assert dict(top_words) == {"который": 0.4, "επειδή": 0.3, "क्योंकि": 0.2}


def test_most_rare_words_are_pruned_before_shuffle(spark, monkeypatch):
    rare_word_texts = (" ".join(f"w{n}x{i}" for i in range(500)) for n in range(100))
    docs_df = make_documents_df(
        spark,
        [(n, f"a a b c {words}", "xx") for n, words in enumerate(rare_word_texts)],
    )
    original_group_by = type(docs_df).groupBy
    group_counts = []

    def group_by_spy(df, *keys):
        if "word" in keys:
            group_counts.append(df.select(*keys).distinct().count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(docs_df), "groupBy", group_by_spy)

    top_words = by_id(build_word_references(docs_df, QualityRules(common_words=3)))[
        "xx"
    ].common

    assert [word for word, _ in top_words] == ["a", "b", "c"]
    assert 0 < sum(group_counts) < 500


@pytest.mark.parametrize(
    "limits", [{}, {"WORD_BUCKETS": 16}, {"MAX_BROADCAST_LANGUAGES": 1}], ids=str
)
def test_top_words_are_exact_for_skewed_and_uniform_distributions(
    cramped, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(quality, name, limit)
    uniform_text = " ".join(f"w{n}" for n in range(5000))
    rows = [
        *CLEAN_DOCUMENTS,
        CLEAN_DOCUMENTS[0],
        (None, uniform_text, "tied"),
        (70, f"{uniform_text} w4321", "nearly tied"),
    ]
    rows += [
        (71, "a " * 50, "terse"),
        (72, " " * 99, "blank"),
        (73, None, "en"),
        (74, uniform_text, None),
    ]

    references = by_id(
        build_word_references(
            make_documents_df(cramped, rows), QualityRules(common_words=3)
        )
    )

    assert references.keys() == {"en", "de", "tied", "nearly tied", "terse"}
    for lang, reference in references.items():
        freq_sums = Counter()
        for words in (
            text.split() for _, text, doc_lang in rows if text and doc_lang == lang
        ):
            freq_sums.update(
                {word: n / len(words) for word, n in Counter(words).items()}
            )
        top_words = sorted(
            freq_sums, key=lambda word: (-round(freq_sums[word], 6), word)
        )[:3]
        assert dict(reference.common) == pytest.approx(
            {w: freq_sums[w] for w in top_words}, abs=1e-6
        )


def test_filter_drops_low_quality_documents_and_preserves_columns(cramped):
    # Synthetic low-quality texts: all caps, symbols, digits, keyword lists and one repeated word.
    words = generate_text(100, 300).split()
    low_quality_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(str(n * 7919) for n in range(300)),
        " ".join(word for word in words if len(word) > 4),
        "of " * 200_000,
    ]
    unknown_lang_rows = [
        (200, generate_text(200, 90, "es"), "es"),
        (201, generate_text(201, 90), None),
    ]
    rows = [*CLEAN_DOCUMENTS, *unknown_lang_rows, (202, low_quality_texts[0], None)]
    rows += [(100 + n, text, "en") for n, text in enumerate(low_quality_texts)]
    docs_df = with_colliding_columns(make_documents_df(cramped, rows))

    filtered_df = filter_by_quality(docs_df)

    assert filtered_df.columns == docs_df.columns
    assert by_id(filtered_df).keys() == {
        row[0] for row in CLEAN_DOCUMENTS + unknown_lang_rows
    }


def test_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_filter_decisions_agree_with_sample_labels(spark, sample_root):
    labels_df = spark.read.parquet(str(sample_root / "sf0.01" / "labels.parquet"))
    evaluated_df = quality_verdicts(spark, str(sample_root / "sf0.01")).join(
        labels_df, "doc_id"
    )

    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in evaluated_df.filter("not base_failed").collect()
    )

    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
