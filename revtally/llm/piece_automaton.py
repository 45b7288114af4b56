"""Byte-level Aho-Corasick automaton for matching vocabulary pieces, vectorized across words."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from revtally.llm.arrays import sizes_to_offsets

_NONE = -1

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class PieceTrie:
    """Trie of piece prefixes in breadth-first order, small enough to serialize with every task.

    `adjacent[a, b]` is true if byte `b` directly follows byte `a` in any piece.
    """

    def __init__(self, pieces: dict[bytes, int], vocab_size: int):
        prefixes = {text[:end] for text in pieces for end in range(len(text) + 1)}
        states = {
            text: i
            for i, text in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self.parents = np.array([states[text[:-1]] for text in states], np.int32)
        self.labels = np.array([text[-1] if text else 0 for text in states], np.uint8)
        self.pieces = np.array([pieces.get(text, _NONE) for text in states], np.int32)
        self.depths = sizes_to_offsets(np.bincount([len(text) for text in states]))
        self.lengths = np.zeros(vocab_size, np.int16)
        self.lengths[list(pieces.values())] = [len(text) for text in pieces]
        self.adjacent = np.zeros((256, 256), bool)
        has_previous_byte = self.parents > 0
        self.adjacent[
            self.labels[self.parents[has_previous_byte]], self.labels[has_previous_byte]
        ] = True


class Lattice:
    """Byte-boundary positions for a batch of words, where word i spans `starts[i]` to `ends[i]`."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray):
        self.offsets, self.data = offsets, data
        self.sizes = np.diff(offsets)
        self.starts = offsets[:-1] + np.arange(len(self.sizes))
        self.ends = self.starts + self.sizes
        self.size = len(data) + len(self.sizes)


class PieceAutomaton:
    """Aho-Corasick automaton with output links and failure links compiled into a transition table."""

    def __init__(self, trie: PieceTrie):
        num_states = len(trie.parents)
        self.lengths = trie.lengths.astype(np.intp)
        self._steps = np.zeros((num_states, 256), np.min_scalar_type(num_states))
        self._longest = np.full(num_states, _NONE)
        self._shorter = np.full(len(trie.lengths), _NONE)
        for start, end in pairwise(trie.depths[1:]):
            edges = trie.parents[start:end], trie.labels[start:end]
            pieces = trie.pieces[start:end]
            # A state inherits the transitions of its failure state until its own edges are set.
            failure_states = self._steps[edges]
            self._steps[edges] = np.arange(start, end)
            self._steps[start:end] = self._steps[failure_states]
            is_piece = pieces != _NONE
            self._longest[start:end] = np.where(
                is_piece, pieces, self._longest[failure_states]
            )
            self._shorter[pieces[is_piece]] = self._longest[failure_states[is_piece]]

    def matches(self, lattice: Lattice) -> Iterator[Matches]:
        """Yield all piece matches in a single pass, as batches of start, end and piece ID arrays.

        After each byte, output links are followed from the longest piece to the shortest. A word's
        matches are therefore ordered by end position, and a batch has at most one match per word.
        """
        sizes = lattice.sizes
        longest_first = np.argsort(-sizes, kind="stable")
        byte_offsets = lattice.offsets[longest_first]
        word_starts = lattice.starts[longest_first]
        states = np.zeros(len(sizes), np.intp)
        for step, num_active in enumerate(
            len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        ):
            states = self._steps[
                states[:num_active], lattice.data[byte_offsets[:num_active] + step]
            ]
            pieces = self._longest[states]
            ends = word_starts[:num_active] + (step + 1)
            while len(matched := (pieces != _NONE).nonzero()[0]):
                pieces, ends = pieces[matched], ends[matched]
                yield ends - self.lengths[pieces], ends, pieces
                pieces = self._shorter[pieces]

    def matches_in(self, word: bytes) -> Iterator[tuple[int, int, int]]:
        """Scalar version of `matches` for one very long word, where vectorizing only adds overhead."""
        state = 0
        for end, byte in enumerate(word, 1):
            state = self._steps.item(state, byte)
            piece = self._longest.item(state)
            while piece != _NONE:
                yield end - self.lengths.item(piece), end, piece
                piece = self._shorter.item(piece)
