"""Tests for language identification against brute-force segmentation and on held-out documents."""

import math

import pytest

from revtally.llm.frames import read_documents
from revtally.llm.language_id import fit_language_model, predict_languages
from revtally.llm.queries import predicted_languages
from revtally.llm.vocabulary import PieceVocabulary
from tests.llm.corpus import (
    LANGUAGES,
    by_id,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows, values

LABELLED_DOCUMENTS = [
    (n, generate_text(n, 100, lang), lang)
    for n, lang in enumerate(list(LANGUAGES) * 12)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, None, "xx"), (91, "123", "yy"), (92, "unlabelled words", None)]
    training_df = with_colliding_columns(
        make_documents_df(spark, LABELLED_DOCUMENTS + invalid_rows)
    )
    return fit_language_model(training_df, documents_per_language=8)


def test_score_sums_over_all_segmentations(spark, model):
    vocabulary = PieceVocabulary()
    piece_ids = vocabulary.ordinary | vocabulary.fallback

    def compute_likelihood(text: bytes, log_probs) -> float:
        prefix_lengths = [
            length for length in range(1, len(text) + 1) if text[:length] in piece_ids
        ]
        path_probs = [
            math.exp(log_probs[piece_ids[text[:n]]])
            * compute_likelihood(text[n:], log_probs)
            for n in prefix_lengths
        ]
        return sum(path_probs) if text else 1.0

    words = ["in", "er", "anü", "quiz"]
    predictions = by_id(
        predict_languages(make_documents_df(spark, enumerate(words)), model)
    )

    for doc_id, word in enumerate(words):
        likelihoods = [
            compute_likelihood(f" {word}".encode(), row)
            for row in model.log_probabilities
        ]
        assert (
            predictions[doc_id].lang_pred
            == model.languages[likelihoods.index(max(likelihoods))]
        )
        assert predictions[doc_id].score == pytest.approx(
            max(likelihoods) / sum(likelihoods), abs=1e-5
        )


def test_edge_case_rows(spark, model):
    long_text = f"{generate_text(1, 500)} {generate_text(2, 100_000, 'de')}"
    spanish_text = generate_text(3, 10, "es").upper()
    rows = [(1, None), (2, ""), (3, "12 + 3 😀"), (4, long_text, "en"), (None, "the")]
    rows += [(5, spanish_text)] * 2

    result_df = predict_languages(
        with_colliding_columns(make_documents_df(spark, rows)), model
    )

    assert model.languages == ["de", "en", "es"]
    assert_same_rows(
        result_df.selectExpr("doc_id", "lang_pred", "round(score)"),
        [(n, "und", 0.0) for n in (1, 2, 3)]
        + [(4, "de", 1.0), (5, "es", 1.0), (5, "es", 1.0), (None, "en", 1.0)],
    )


def test_handles_unseen_characters_and_very_long_word(spark, model):
    predictions = by_id(
        predict_languages(
            make_documents_df(spark, {1: "𐌰𐌱", 2: "schung" * 400_000}), model
        )
    )

    assert predictions[1].lang_pred in LANGUAGES and predictions[2].lang_pred == "de"


def test_empty_input(spark, model):
    empty_df = make_documents_df(spark, [])

    assert predict_languages(empty_df, model).collect() == []
    untrained_result_df = predict_languages(
        make_documents_df(spark, {1: "words"}), fit_language_model(empty_df)
    )
    assert_same_rows(untrained_result_df, [(1, "und", 0.0)])


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample_root, tmp_path
):
    docs_df = read_documents(spark, str(sample_root / "sf0.01"))
    masked_lang_expr = "if(crc32(string(doc_id)) % 3 = 1, 'hidden', lang) as lang"
    docs_df.selectExpr("doc_id", "text", masked_lang_expr).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    predictions = predicted_languages(spark, str(tmp_path)).filter("held_out").collect()

    true_labels = values(docs_df, "doc_id", "lang")
    assert "hidden" not in {row.lang_pred for row in predictions}
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in predictions)
        > 0.97 * len(predictions)
        > 0
    )
