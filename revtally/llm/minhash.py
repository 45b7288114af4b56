"""Compute document shingle sets and their MinHash signatures."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from revtally.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    run_start_mask,
    iter_text_chunks,
)
from revtally.llm.frames import select_text_columns
from revtally.llm.words import TokenizedTexts, hash_ngrams

# Number of low-order bytes of each minimum hash stored in a signature.
DIGIT_BYTES = 2

# Number of shingles permuted at a time, chosen so the products fit in the CPU cache.
_BLOCK_SIZE = 1024


def compute_shingle_sets(docs: DataFrame, ngram_size: int) -> DataFrame:
    """Return `doc_id` and `shingles`, the 64-bit hashes of each document's distinct word n-grams.

    Text is ASCII-lowercased first. A text with fewer than `ngram_size` words produces a single
    shingle, and a text with no words produces none.
    """

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = list(_iter_shingle_sets(chunk["text"], ngram_size))
            flat_hashes = np.concatenate(shingle_sets).view(np.int64)
            shingles = to_list_array(
                sizes_to_offsets([len(hashes) for hashes in shingle_sets]), flat_hashes
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingles})

    return select_text_columns(docs).mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>"
    )


def compute_signatures(docs: DataFrame, ngram_size: int, num_hashes: int) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `set_hash` and the MinHash `signature` of each document.

    Documents with identical shingle sets have the same `set_hash`.
    """
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=num_hashes, dtype=np.uint32) | 1
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        min_hashes = np.full(num_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _BLOCK_SIZE):
            np.minimum(
                min_hashes,
                (values[start : start + _BLOCK_SIZE] * multipliers).min(axis=0),
                out=min_hashes,
            )
        return min_hashes.astype(f"<u{DIGIT_BYTES}").tobytes()

    def minhash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = list(_iter_shingle_sets(chunk["text"], ngram_size))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "set_hash": [
                        xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
                    ],
                    "signature": [compute_signature(hashes) for hashes in shingle_sets],
                }
            )

    schema = "doc_id long, n_shingles long, set_hash binary, signature binary"
    return select_text_columns(docs).mapInArrow(minhash_batches, schema)


def _iter_shingle_sets(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    words = TokenizedTexts(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    for start, end in pairwise(words.offsets.tolist()):
        shingles = np.sort(
            hash_ngrams(word_hashes[start:end], max(min(ngram_size, end - start), 1))
        )
        yield shingles[run_start_mask(shingles)]
