"""Test the automaton against brute-force search and the encoder against the SentencePiece library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from revtally.llm.arrays import get_offsets_and_bytes
from revtally.llm.frames import read_documents
from revtally.llm.piece_automaton import Lattice, PieceAutomaton, PieceTrie
from revtally.llm.piece_encoding import (
    PieceCodec,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from revtally.llm.queries import encoded_documents
from revtally.llm.vocabulary import PieceVocabulary
from tests.llm.corpus import make_documents_df, generate_text, with_colliding_columns
from tests.support.compare import assert_same_rows, values
from tests.support.tables import make_df


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=PieceVocabulary().model)


@pytest.fixture(scope="module")
def encoder() -> PieceEncoder:
    return PieceEncoder(PieceCodec(PieceVocabulary()))


@settings(deadline=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=5), min_size=1),
    st.text("abc", min_size=1),
)
def test_automaton_finds_all_occurrences(patterns, text):
    pieces = {pattern.encode(): piece_id for piece_id, pattern in enumerate(patterns)}
    automaton = PieceAutomaton(PieceTrie(pieces, len(pieces)))
    lattice = Lattice(*get_offsets_and_bytes(pa.array([text])))

    matches = [match for step in automaton.matches(lattice) for match in zip(*step)]

    assert matches == list(automaton.matches_in(text.encode()))
    assert sorted(matches) == sorted(
        (start, start + len(piece), piece_id)
        for piece, piece_id in pieces.items()
        for start in range(len(text))
        if text.encode().startswith(piece, start)
    )


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text(" aeths=-\n\r▁é", max_size=80), min_size=1, max_size=6)
)
def test_bpe_ids_match_sentencepiece(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_tied_merges_in_repeated_text_match_sentencepiece(library, encoder):
    texts = [
        char * n + suffix
        for char in " a=-"
        for n in range(70)
        for suffix in ("", "the")
    ]
    texts += [f"a {part * 1501}the end" for part in (" ", "a", "=", "the", "ana")]

    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_encoding_maximizes_total_score():
    vocabulary = PieceVocabulary()
    vocabulary.scores = [
        -1.5 - piece_id * 7919 % 101 / 16 for piece_id in range(len(vocabulary.scores))
    ]
    scores = {
        text: vocabulary.scores[piece_id]
        for text, piece_id in vocabulary.ordinary.items()
    }
    words = generate_text(0, 40, "de").split()

    def compute_best_score(text: bytes) -> float:
        prefix_ends = [end for end in range(1, len(text) + 1) if text[:end] in scores]
        return max(
            (
                scores[text[:end]] + compute_best_score(text[end:])
                for end in prefix_ends
            ),
            default=0,
        )

    encodings = PieceEncoder(PieceCodec(vocabulary)).encode(pa.array(words)).to_pylist()

    for word, piece_ids in zip(words, encodings):
        assert sum(
            vocabulary.scores[piece_id] for piece_id in piece_ids
        ) == compute_best_score(f" {word}".encode())


def test_encodes_and_decodes_edge_case_rows(spark, library):
    texts = [
        "",
        " ",
        "  two\n\tlines ",
        "<s> 😀\x00𐌰",
        "x" * 300_000,
        generate_text(0, 100_000, "es"),
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, "no id")]

    encoded_df = encode_pieces(
        with_colliding_columns(make_documents_df(spark, [*rows, (8, None), (9, "a▁b")]))
    )

    expected = [
        (doc_id, ids := library.encode(text), len(ids), True) for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df,
        [*expected, (8, None, 0, True), (9, library.encode("a b"), 2, False)],
    )
    assert_same_rows(decode_pieces(encoded_df), [*rows, (8, None), (9, "a b")])


def test_decodes_control_and_invalid_token_ids(spark, library):
    hello_id = library.piece_to_id("▁Hello")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        (1, [library.bos_id(), hello_id, invalid_byte_id]),
        (2, [hello_id, None, -1, 10**6]),
    ]

    decoded_df = decode_pieces(
        make_df(spark, "doc_id long, token_ids array<int>", rows)
    )

    assert_same_rows(decoded_df, [(1, "Hello�"), (2, "Hello" + " ⁇ " * 3)])


def test_empty_input(spark):
    assert decode_pieces(encode_pieces(make_documents_df(spark, []))).collect() == []


def test_sample_data_matches_sentencepiece(spark, sample_root, library):
    data_dir = str(sample_root / "sf0.01")
    texts = values(read_documents(spark, data_dir), "doc_id", "text")

    token_ids = values(
        encoded_documents(spark, data_dir).filter("round_trip"), "doc_id", "token_ids"
    )

    assert token_ids == {doc_id: library.encode(text) for doc_id, text in texts.items()}
