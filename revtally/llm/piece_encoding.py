"""SentencePiece encoding and decoding. Encoding is one Viterbi pass over an Aho-Corasick automaton.

For a unigram model, the path with the highest total piece score is selected. BPE scores are merge
ranks, which cannot be meaningfully summed, so a piece may instead only follow one that BPE merging
would leave next to it. In both cases the token IDs match the SentencePiece library, which is only
used to load the model and normalize text. Text is split into words wherever no piece could span the
boundary, and a task encodes each distinct word once per chunk of a few megabytes. No shuffle is
required.
"""

from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from revtally.llm.arrays import (
    get_offsets_and_bytes,
    to_list_array,
    sizes_to_offsets,
    iter_text_chunks,
)
from revtally.llm.frames import select_text_columns
from revtally.llm.piece_automaton import Lattice, PieceAutomaton, PieceTrie
from revtally.llm.piece_merges import MergeTable
from revtally.llm.vocabulary import SPACE_MARK, PieceVocabulary

# Byte fallback scores this far below the worst piece, so it is only used where no piece matches.
_FALLBACK_PENALTY = 10

# Words longer than this are too rare to vectorize and are encoded individually.
LONG_WORD_BYTES = 1024


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row of `docs`, returning `doc_id`, `token_ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if decoding the IDs reproduces the text. This holds unless the model's
    normalization changes the text, e.g. by turning "▁" into a space. A null text gives null
    `token_ids` and an empty text an empty array; both have zero tokens. Duplicate rows and rows with
    a null `doc_id` are encoded normally. Ties between paths go to the one with the longer last
    piece. Only `doc_id` and `text` are read.
    """
    codec = _codec(model_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_text_chunks(batches):
            encoder = encoder or PieceEncoder(codec)
            texts = chunk["text"].fill_null("")
            token_ids = encoder.encode(texts)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "token_ids": pa.ListArray.from_arrays(
                        token_ids.offsets,
                        token_ids.values,
                        mask=chunk["text"].is_null(),
                    ),
                    "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                    "round_trip": pc.equal(codec.decode(token_ids), texts),
                }
            )

    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
    return select_text_columns(docs).mapInArrow(encode_batches, schema)


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and `text` (null if `token_ids` is null).

    Control pieces decode to an empty string. Null and out-of-vocabulary IDs decode as the unknown
    piece, and invalid UTF-8 bytes as the replacement character.
    """
    codec = _codec(model_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = codec.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    tokens_df = encoded.selectExpr("cast(doc_id as long)", "token_ids")
    return tokens_df.mapInArrow(decode_batches, "doc_id long, text string")


class PieceCodec:
    """Model data sent to tasks: the trie, piece scores, merge rules and decoding table."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.model = vocabulary.model
        self.unknown = vocabulary.unknown
        self._adds_space = vocabulary.adds_space
        self._surfaces = pa.array(vocabulary.surfaces, pa.binary())
        is_bpe = all(score.is_integer() for score in vocabulary.scores)
        self.merges = MergeTable(vocabulary) if is_bpe else None
        pieces = self.merges.reachable if is_bpe else vocabulary.ordinary
        self.trie = PieceTrie(pieces | vocabulary.fallback, len(vocabulary.surfaces))
        self.scores = np.array(vocabulary.scores) * (not is_bpe)
        self.scores[list(vocabulary.fallback.values())] = (
            self.scores.min() - _FALLBACK_PENALTY
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        flat_ids = token_ids.flatten().fill_null(self.unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self.unknown
        )
        offsets = sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            to_list_array(offsets, self._surfaces.take(flat_ids)), b""
        ).to_pylist()
        dummy_prefix = b" " * self._adds_space
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace") for text in joined
        ]
        return pa.array(
            texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
        )


class PieceEncoder:
    """Per-task encoder that builds the automaton and normalizer from a codec."""

    def __init__(self, codec: PieceCodec):
        self._codec = codec
        self._automaton = PieceAutomaton(codec.trie)
        self._normalize = SentencePieceProcessor(model_proto=codec.model).normalize

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs. `texts` must not contain nulls."""
        normalized = [
            self._normalize(text).replace(SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        text_offsets, data = get_offsets_and_bytes(pa.array(normalized, pa.string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._codec.trie.adjacent[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        words = words.dictionary_encode()
        paths = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            paths.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
            paths.values,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(words).to_numpy() > LONG_WORD_BYTES
        short_paths = to_list_array(
            *self._best_paths(Lattice(*get_offsets_and_bytes(words.filter(~is_long))))
        )
        long_paths = pa.array(
            map(self._best_path, words.filter(is_long).to_pylist()), short_paths.type
        )
        indices = (
            np.where(
                is_long, len(short_paths) + np.cumsum(is_long), np.cumsum(~is_long)
            )
            - 1
        )
        return pa.concat_arrays([short_paths, long_paths]).take(indices)

    def _best_paths(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        codec = self._codec
        best_score = np.full(lattice.size, -np.inf)
        last_piece = np.full(lattice.size, codec.unknown)
        best_score[lattice.starts] = 0
        for starts, ends, pieces in self._automaton.matches(lattice):
            scores = best_score[starts] + codec.scores[pieces]
            improved = (scores > best_score[ends]).nonzero()[0]
            if codec.merges and len(improved):
                improved = improved[
                    codec.merges.may_adjoin(
                        last_piece[starts[improved]], pieces[improved]
                    )
                ]
            best_score[ends[improved]], last_piece[ends[improved]] = (
                scores[improved],
                pieces[improved],
            )

        on_path = np.zeros(lattice.size, bool)
        positions = lattice.ends
        while len(positions := positions[last_piece[positions] != codec.unknown]):
            on_path[positions] = True
            positions = positions - self._automaton.lengths[last_piece[positions]]
        offsets = sizes_to_offsets(on_path)[np.append(lattice.starts, lattice.size)]
        return offsets, last_piece[on_path].astype(np.int32)

    def _best_path(self, word: bytes) -> list[int]:
        codec = self._codec

        @cache
        def is_valid_pair(*pair: int) -> bool:
            return (
                not codec.merges
                or codec.merges.may_adjoin(*np.array(pair)[:, None]).item()
            )

        best_score = array("d", [0]) + array("d", [-np.inf]) * len(word)
        last_piece = array("i", [codec.unknown]) * len(best_score)
        for start, end, piece in self._automaton.matches_in(word):
            score = best_score[start] + codec.scores.item(piece)
            if score > best_score[end] and is_valid_pair(last_piece[start], piece):
                best_score[end], last_piece[end] = score, piece

        path, position = [], len(word)
        while position:
            path.append(last_piece[position])
            position -= self._automaton.lengths.item(last_piece[position])
        return path[::-1]


@cache
def _codec(model_path: str | None) -> PieceCodec:
    return PieceCodec(PieceVocabulary(model_path))
