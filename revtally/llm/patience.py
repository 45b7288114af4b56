"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

PositionPair = tuple[int, int]


def align_words(text: Sequence[str], template: Sequence[str]) -> list[PositionPair]:
    """Return the (text, template) positions of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are candidate anchors, and their longest
    increasing subsequence is kept. The gaps between anchors are aligned the same way, since a word
    that repeats overall may be unique within a gap. A gap with no anchors falls back to matching
    its first or last words if they are equal.
    """
    aligned = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        if not text_span or not template_span:
            continue
        template_pos = _unique_positions(template, template_span)
        candidates = [
            (i, template_pos[w])
            for w, i in _unique_positions(text, text_span).items()
            if w in template_pos
        ]
        endpoints = [(text_span[end], template_span[end]) for end in (0, -1)]
        matching_endpoints = [(i, j) for i, j in endpoints if text[i] == template[j]]
        if (
            anchors := longest_increasing_subsequence(candidates)
            or matching_endpoints[:1]
        ):
            aligned += anchors
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(i1 + 1, i2), range(j1 + 1, j2))
                for (i1, j1), (i2, j2) in pairwise(bounds)
            ]
    return sorted(aligned)


def longest_increasing_subsequence(pairs: list[PositionPair]) -> list[PositionPair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, node = [], chains[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_positions(words: Sequence[str], span: range) -> dict[str, int]:
    counts = Counter(words[span.start : span.stop])
    return {words[i]: i for i in span if counts[words[i]] == 1}
