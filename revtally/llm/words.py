"""Word tokenization on ASCII whitespace, consistent between Spark SQL and Arrow code in tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from revtally.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges

WHITESPACE_CHARS = r"\x20\x09-\x0D"

# 2^64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return F.array_remove(
        F.split(F.coalesce(text, F.lit("")), f"[{WHITESPACE_CHARS}]"), ""
    )


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(f"[^{WHITESPACE_CHARS}]")


class TokenizedTexts:
    """The words of a batch of texts, flattened and dictionary-encoded as `codes` into `vocabulary`.

    The words of text i are `codes[offsets[i]:offsets[i + 1]]`. Null text is treated as empty.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        self.offsets = sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        self.sizes = np.diff(self.offsets)
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at `positions` with single spaces, into texts delimited by `offsets`."""
        return pc.binary_join(
            to_list_array(offsets, self.vocabulary.take(self.codes[positions])), " "
        )

    def passages(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the text of each word span defined by `starts` and `sizes`."""
        return self.joined(concat_ranges(starts, sizes), sizes_to_offsets(sizes))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of `ngram_size` words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes ^= ngram_hashes >> np.uint64(29)
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return ngram_hashes
