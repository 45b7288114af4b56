"""Language identification with unigram models that marginalise over all segmentations.

Each language has its own distribution over the pieces of a fixed public vocabulary, fitted by
expectation maximisation with the forward-backward algorithm. The likelihood of a text is the sum
over all its segmentations, computed by the forward algorithm. Pieces never span words, so both
training and scoring run per distinct word. Words longer than `SEGMENT_BYTES`, such as embedded
files, are scored in full but split into segments of that length to keep the work parallel.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtally.llm.arrays import (
    get_offsets_and_bytes,
    concat_ranges,
    parent_row_indices,
    iter_text_chunks,
)
from revtally.llm.frames import materialize, select_text_columns
from revtally.llm.piece_automaton import Lattice, Matches, PieceAutomaton, PieceTrie
from revtally.llm.vocabulary import PieceVocabulary
from revtally.llm.words import TokenizedTexts, split_words

UNDETERMINED = "und"

# Bounds the model size: every task receives one probability per language and piece.
MAX_LANGUAGES = 500
SEGMENT_BYTES = 1024

# Probability mass spread uniformly so that no piece has zero probability.
_SMOOTHING = 0.01
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models. `log_probabilities` has one row per language and one column per piece."""

    languages: list[str]
    log_probabilities: np.ndarray
    trie: PieceTrie


def fit_language_model(
    labelled_docs: DataFrame,
    documents_per_language: int = 1000,
    iterations: int = 3,
    model_path: str | None = None,
) -> LanguageModel:
    """Fit a model on the full `text` of at most `documents_per_language` distinct texts per `lang`.

    The sample is the deduplicated texts with the lowest hashes. Rows with a null language or no
    letters are ignored. If no rows remain, the model has no languages.
    """
    vocabulary = PieceVocabulary(model_path)
    n_pieces = len(vocabulary.surfaces)
    trie = PieceTrie(vocabulary.ordinary | vocabulary.fallback, n_pieces)
    valid_docs = select_text_columns(labelled_docs, "lang").filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    sample, languages = _sample_training_texts(valid_docs, documents_per_language)
    model = LanguageModel(
        languages,
        _smoothed_log_probabilities(np.ones((len(languages), n_pieces))),
        trie,
    )
    if not languages:
        return model

    words = sample.withColumn("text", F.explode(split_words("text")))
    word_counts = materialize(words.groupBy("language", "text").count())
    for _ in range(iterations):
        model = LanguageModel(
            languages,
            _smoothed_log_probabilities(_expected_counts(word_counts, model)),
            trie,
        )
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (the posterior under a uniform prior) for each row.

    Prediction uses only `text`, lowercased and excluding words with no letters. A text that is null
    or has no letters gets `und` with a score of 0, as does every text if the model has no
    languages. Ties are broken by language name. Duplicate rows are preserved.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automaton = None
        for chunk in iter_text_chunks(batches):
            automaton = automaton or PieceAutomaton(model.trie)
            words = TokenizedTexts(chunk["text"])
            lattice, word_indices = _build_word_lattice(words.vocabulary)
            sum_by_word = partial(
                np.bincount, word_indices, minlength=len(words.vocabulary)
            )
            matches = list(automaton.matches(lattice))
            doc_indices = parent_row_indices(words.sizes)
            log_likelihoods = np.full((len(labels), len(chunk)), np.finfo(float).min)
            for row, log_probs in zip(log_likelihoods, model.log_probabilities):
                word_scores = sum_by_word(
                    _forward_log_probabilities(lattice, matches, log_probs)[
                        lattice.ends
                    ]
                )
                row[:] = np.bincount(doc_indices, word_scores[words.codes], len(chunk))
            has_letter = (
                np.bincount(doc_indices, sum_by_word()[words.codes], len(chunk)) > 0
            )
            best = np.where(
                has_letter, log_likelihoods.argmax(axis=0), len(model.languages)
            )
            posterior = 1 / np.exp(log_likelihoods - log_likelihoods.max(axis=0)).sum(
                axis=0
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "lang_pred": labels.take(best),
                    "score": np.where(
                        best < len(model.languages), posterior.round(6), 0.0
                    ),
                }
            )

    return select_text_columns(docs).mapInArrow(
        predict_partition, "doc_id long, lang_pred string, score double"
    )


def _sample_training_texts(
    docs: DataFrame, sample_size: int
) -> tuple[DataFrame, list[str]]:
    """Return the sampled texts with their `language` index, and the list of languages.

    Hashes are uniform, so a threshold prefilter leaves about twice the sample size per language to rank.
    """
    text_hash = F.xxhash64("text")
    counts_df = docs.groupBy("lang").agg(F.count_distinct(text_hash)).orderBy("lang")
    counts = dict(counts_df.take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = F.lit(list(counts)).cast("array<string>")
    fractions = F.lit(
        [(2 * sample_size + 20) / count for count in counts.values()]
    ).cast("array<double>")
    sample = (
        docs.select(
            (F.array_position(languages, F.col("lang")) - 1).alias("language"), "text"
        )
        .filter(text_hash / 2.0**64 + 0.5 <= fractions[F.col("language").cast("int")])
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("language").orderBy(text_hash)),
        )
        .filter(F.col("place") <= sample_size)
    )
    return sample, list(counts)


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language over all segmentations (the E-step)."""

    def compute_partition_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automaton = None
        counts = np.zeros(model.log_probabilities.shape)
        for chunk in iter_text_chunks(batches):
            automaton = automaton or PieceAutomaton(model.trie)
            languages = chunk["language"].to_numpy()
            for language in np.unique(languages):
                log_probs = model.log_probabilities[language].astype(float)
                counts[language] += _expected_piece_usage(
                    chunk.filter(languages == language), automaton, log_probs
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "expected": counts.ravel()[flat_indices]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_partition_counts, "cell long, expected double"
    )
    flat_indices, sums = (
        partial_counts.groupBy("cell").sum("expected").toArrow().columns
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts.ravel()[flat_indices.to_numpy()] = sums.to_numpy()
    return counts


def _expected_piece_usage(
    word_counts: pa.RecordBatch, automaton: PieceAutomaton, log_probs: np.ndarray
) -> np.ndarray:
    lattice, word_indices = _build_word_lattice(word_counts["text"])
    matches = list(automaton.matches(lattice))
    forward = _forward_log_probabilities(lattice, matches, log_probs)
    backward = np.full(lattice.size, -np.inf)
    backward[lattice.ends] = (
        np.log(word_counts["count"].to_numpy()[word_indices]) - forward[lattice.ends]
    )
    piece_counts = np.zeros(len(log_probs))
    for sources, targets, pieces in reversed(matches):
        edge_backward = backward[targets] + log_probs[pieces]
        backward[sources] = np.logaddexp(backward[sources], edge_backward)
        np.add.at(piece_counts, pieces, np.exp(forward[sources] + edge_backward))
    return piece_counts


def _forward_log_probabilities(
    lattice: Lattice, matches: list[Matches], log_probs: np.ndarray
) -> np.ndarray:
    """Return the log of the total probability of all segmentations up to each lattice position."""
    forward = np.full(lattice.size, -np.inf, log_probs.dtype)
    forward[lattice.starts] = 0
    for sources, targets, pieces in matches:
        forward[targets] = _log_add_exp(
            forward[targets], forward[sources] + log_probs[pieces]
        )
    return forward


def _log_add_exp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute `np.logaddexp` using functions that numpy vectorises. `b` must be finite."""
    return np.maximum(a, b) + np.log(1 + np.exp(-np.minimum(np.abs(a - b), 40)))


def _build_word_lattice(words: pa.Array) -> tuple[Lattice, np.ndarray]:
    """Return a lattice of word segments and the word index of each segment.

    Words with no letters are skipped. The rest are lowercased and prefixed with a space.
    """
    valid_indices = np.flatnonzero(pc.match_substring_regex(words, _LETTER_PATTERN))
    prefixed = pc.binary_join_element_wise(
        "", pc.utf8_lower(words.take(valid_indices)), " "
    )
    offsets, data = get_offsets_and_bytes(prefixed)
    segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
    word_indices = parent_row_indices(segment_counts)
    starts = offsets[word_indices] + SEGMENT_BYTES * concat_ranges(0, segment_counts)
    return Lattice(np.append(starts, len(data)), data), valid_indices[word_indices]


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING / counts.shape[1]).astype(
        np.float32
    )
