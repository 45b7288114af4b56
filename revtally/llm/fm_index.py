"""An FM-index over the words of one shard (Ferragina and Manzini, 2000).

The index stores only the Burrows-Wheeler transform (in a wavelet tree) and the document of each
row, not the text or its suffix array. All queries against a shard run as one vectorised batch.
"""

import numpy as np

from revtally.llm.arrays import sizes_to_offsets, run_start_mask

# Sentinel that terminates each passage.
END_SYMBOL = 0


class WaveletTree:
    """A wavelet tree stored as one packed bit vector per level, with each level's nodes concatenated.

    Uses the pointerless layout of Claude and Navarro (2012), least significant bit first, so that
    the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_one = (symbols >> bit & 1).astype(bool)
            padded = np.append(is_one, np.zeros(32 - len(symbols) % 32, bool))
            words = np.packbits(padded, bitorder="little").view("<u4")
            ones_before = sizes_to_offsets(np.bitwise_count(words)).astype(np.uint32)
            self._levels.append(
                (words, ones_before, np.uint32(len(symbols) - ones_before[-1]))
            )
            symbols = np.concatenate([symbols[~is_one], symbols[is_one]])

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the symbols smaller than each query symbol, plus the equal ones before its position."""
        for bit, (words, ones_before, n_zeros) in enumerate(self._levels):
            word_index = (positions >> 5).astype(np.intp)
            lower_bits = words.take(word_index) & (
                (np.uint32(1) << (positions & 31)) - np.uint32(1)
            )
            rank1 = ones_before.take(word_index) + np.bitwise_count(lower_bits)
            rank0 = positions - rank1
            positions = rank0 + (symbols >> bit & 1) * (n_zeros + rank1 - rank0)
        return positions


class RangeMinimumTree:
    """A segment tree for batched range minimum queries."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def is_below(
        self, low: np.ndarray, high: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return whether each range `[low, high)` contains a value less than `limit`."""
        found = np.zeros(len(low), bool)
        active = np.arange(len(low))
        for values in self._levels:
            unresolved = (low < high) & ~found[active]
            active = active[unresolved]
            low = low[unresolved]
            high = high[unresolved]
            if not len(active):
                break
            found[active] = np.minimum(values[low], values[high - 1]) < limit[active]
            low, high = (low + 1) >> 1, high >> 1
        return found


class FMIndex:
    """An index of `END_SYMBOL`-terminated passages. `doc_indices` gives each symbol's document."""

    def __init__(self, text: np.ndarray, doc_indices: np.ndarray):
        suffixes = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._owners = RangeMinimumTree(doc_indices[suffixes])

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, doc_limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length at each end position, within documents below `doc_limits`.

        `query` holds `END_SYMBOL`-terminated passages in the index's alphabet. Backward search
        extends a match to the left while its row range includes a document below the limit.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        row_ranges = np.repeat(
            np.array([[0], [self._size]], np.uint32), len(ends), axis=1
        )
        while len(active):
            symbols = query[ends - 1]
            row_ranges = self._transform.sorted_position(symbols, row_ranges)
            can_extend = (symbols != END_SYMBOL) & self._owners.is_below(
                *row_ranges.astype(np.intp), doc_limits
            )
            active = active[can_extend]
            ends = ends[can_extend] - 1
            doc_limits = doc_limits[can_extend]
            row_ranges = row_ranges.compress(can_extend, axis=1)
            lengths[active] += 1
        return lengths


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Sentinels rank by position, so no comparison crosses one."""
    is_end = text == END_SYMBOL
    keys = np.where(is_end, np.cumsum(is_end), text.astype(np.int64) + is_end.sum())
    ranks, step = np.empty(len(text), np.int64), 1
    while True:
        order = np.argsort(keys)
        is_new_key = run_start_mask(keys[order])
        if is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key)
        keys = ranks * (len(text) + 1) + np.roll(ranks, -step)
        step = step * 2
