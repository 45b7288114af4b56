"""Determine which pieces of a byte-pair encoding (BPE) model may be adjacent.

A piece sequence is the greedy BPE encoding of its text if and only if every adjacent pair is the
encoding of that pair's text (Berglund and van der Merwe, 2023). This reduces BPE to a best-path
problem with forbidden transitions, which the Viterbi algorithm solves.
"""

from itertools import pairwise

import numpy as np

from revtally.llm.arrays import sizes_to_offsets
from revtally.llm.vocabulary import PieceVocabulary

_NO_MERGE_SCORE = -np.inf

# Number of adjacency results cached per task; a prime.
_CACHE_SIZE = 1_048_573


class MergeTable:
    """The ordered merges that build each piece from its characters.

    `reachable` holds the pieces whose own text merges into that piece. BPE never emits the others.
    """

    def __init__(self, vocabulary: PieceVocabulary):
        piece_ids = {
            text.decode(): piece for text, piece in vocabulary.ordinary.items()
        }
        scores = {text: vocabulary.scores[piece] for text, piece in piece_ids.items()}
        self._size = len(vocabulary.surfaces)
        histories = [[(piece, piece, _NO_MERGE_SCORE)] for piece in range(self._size)]
        self.reachable, merge_scores = {}, {self._size**2: _NO_MERGE_SCORE}
        for text, piece in piece_ids.items():
            for split in range(1, len(text)):
                if text[:split] in piece_ids and text[split:] in piece_ids:
                    merge_scores[
                        piece_ids[text[:split]] * self._size + piece_ids[text[split:]]
                    ] = scores[text]
            history = _trace_merges(text, scores)
            if history[-1][0] == text:
                self.reachable[text.encode()] = piece
                unknown_id = vocabulary.unknown
                histories[piece] = [
                    (
                        piece_ids.get(head, unknown_id),
                        piece_ids.get(tail, unknown_id),
                        score,
                    )
                    for head, tail, score in history
                ]
        self._first_stage = sizes_to_offsets([len(history) for history in histories])
        heads, tails, next_scores = zip(
            *(stage for history in histories for stage in history)
        )
        self._heads = np.array(heads, np.int32)
        self._tails = np.array(tails, np.int32)
        self._next_score = np.array(next_scores, np.float32)
        self._join_keys = np.array(sorted(merge_scores))
        self._join_scores = np.array(
            [merge_scores[key] for key in self._join_keys.tolist()], np.float32
        )
        self._memo = None

    def may_adjoin(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's concatenated text encodes to exactly those two pieces."""
        if self._memo is None:
            self._memo = np.full(_CACHE_SIZE, -1)
        pair_keys = left * self._size + right
        entries = self._memo[pair_keys % _CACHE_SIZE]
        if (is_miss := entries >> 1 != pair_keys).any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            new_entries = new_keys * 2 + self._stay_apart(*divmod(new_keys, self._size))
            self._memo[new_keys % _CACHE_SIZE], entries[is_miss] = (
                new_entries,
                new_entries[inverse],
            )
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return true where no cross-boundary merge takes priority."""
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_stage[left]
        right = self._first_stage[right]
        while len(pending):
            keys = self._tails[left].astype(np.int64) * self._size + self._heads[right]
            indices = np.searchsorted(self._join_keys, keys)
            cross_score = np.where(
                self._join_keys[indices] == keys,
                self._join_scores[indices],
                _NO_MERGE_SCORE,
            )
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            is_merged = (cross_score > left_score) & (cross_score >= right_score)
            is_separate[pending[is_merged]] = False
            is_active = ~is_merged & (
                np.maximum(left_score, right_score) > _NO_MERGE_SCORE
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_separate


def _trace_merges(text: str, scores: dict[str, float]) -> list[tuple[str, str, float]]:
    """Return the first part, last part and next merge score at each stage of merging `text`."""
    parts, stages = list(text), []
    while True:
        pair_scores = [
            scores.get(left + right, _NO_MERGE_SCORE) for left, right in pairwise(parts)
        ]
        best_score = max(pair_scores, default=_NO_MERGE_SCORE)
        stages.append((parts[0], parts[-1], best_score))
        if best_score == _NO_MERGE_SCORE:
            return stages
        i = pair_scores.index(best_score)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
