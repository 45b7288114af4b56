"""Exact substring deduplication across documents, using one FM-index per shard.

Searching every shard for every document would be quadratic, so the data is sharded by content. A
window's seed is its minimizer: the word n-gram with the smallest hash (Roberts et al., 2004).
Identical windows have identical seeds. Consecutive windows with the same seed form a passage, which
is routed to that seed's shard unless no other passage has the seed. Hashes are only used for
routing: each shard indexes the actual words, queries the index with its passages and emits the
matches that reach the minimum length.

Hot seeds are salted across several shards. Each shard resolves all but its earliest copy of a
window, and the unresolved windows go through a second search, partitioned by their own text.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.llm.arrays import (
    to_list_array,
    concat_ranges,
    parent_row_indices,
    run_start_mask,
    iter_text_chunks,
)
from revtally.llm.fm_index import END_SYMBOL, FMIndex
from revtally.llm.frames import deduplicate_by_id, materialize, select_text_columns
from revtally.llm.words import TokenizedTexts, hash_ngrams
from revtally.operators.joins import lookup_join
from revtally.storage.scratch import materialized_briefly

SEED_WORDS = 5
SHARD_PASSAGES = 16_384
SALT_PASSAGES = 512

# Maximum windows per passage. Longer runs with the same seed are split into several passages.
_PASSAGE_WINDOWS = 16

_PASSAGE_SCHEMA = "doc_id long, start long, route long, salted boolean, text string"
_MATCH_SCHEMA = "doc_id long, start long, size long, unsettled string"
_RESULT_SCHEMA = """
    doc_id long, n_words long, n_removed long,
    removed array<struct<start long, end long>>, kept_text string"""


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    shard_passages: int = SHARD_PASSAGES,
    salt_passages: int = SALT_PASSAGES,
) -> DataFrame:
    """Remove every run of at least `min_words` words that also occurs in a lower-id document.

    Returns one row per document with `doc_id`, `n_words`, `n_removed`, the `removed` word intervals
    (zero-based, end-exclusive) and `kept_text`, the remaining words joined by single spaces. Words
    are matched exactly, against the original input. Repeats within a single document are kept.

    Null text is treated as empty. Rows with the same id are deduplicated, keeping the maximum
    text. Rows with a null id are excluded from matching but still returned. Other columns are
    ignored.
    """
    docs = deduplicate_by_id(select_text_columns(docs))
    docs_with_id = docs.filter(F.isnotnull("doc_id"))
    with materialized_briefly(_build_seeded_passages(docs_with_id, min_words)) as seeds:
        routes = materialize(_route_passages(seeds, salt_passages))
    passages = _extract_passages(
        lookup_join(docs_with_id, routes.hint("shuffle_hash"), ["doc_id"], "inner")
    )
    first_pass = materialize(_find_matches(passages, min_words, shard_passages))

    unresolved = first_pass.filter(F.isnotnull("unsettled")).selectExpr(
        "doc_id",
        "start",
        "xxhash64(unsettled) as route",
        "false as salted",
        "unsettled as text",
    )
    matches = materialize(
        first_pass.filter(F.isnull("unsettled"))
        .union(_find_matches(unresolved, min_words, shard_passages))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    )
    return lookup_join(docs, matches.hint("shuffle_hash"), ["doc_id"]).mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _build_seeded_passages(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each passage's `seed`, `start` and `size`. Every window is in exactly one passage."""
    seed_words = min(SEED_WORDS, window_size)

    def compute_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts(chunk["text"])
            minimizers = hash_ngrams(words.hashes(), seed_words).view(np.int64)
            for _ in range(window_size - seed_words):
                minimizers = np.minimum(minimizers[:-1], minimizers[1:])
            window_counts = np.maximum(words.sizes - window_size + 1, 0)
            doc_idx = parent_row_indices(window_counts)
            positions = concat_ranges(words.offsets[:-1], window_counts)
            seeds = minimizers[positions]
            starts = positions - words.offsets[doc_idx]
            run_starts = np.flatnonzero(run_start_mask(seeds) | (starts == 0))
            run_sizes = np.diff(run_starts, append=len(seeds))
            first_windows = np.flatnonzero(
                concat_ranges(0, run_sizes) % _PASSAGE_WINDOWS == 0
            )
            yield pa.record_batch(
                {
                    "seed": seeds[first_windows],
                    "doc_id": chunk["doc_id"].take(doc_idx[first_windows]),
                    "start": starts[first_windows],
                    "size": np.diff(first_windows, append=len(seeds)) + window_size - 1,
                }
            )

    return docs.mapInArrow(
        compute_seeds, "seed long, doc_id long, start long, size long"
    )


def _route_passages(seeds: DataFrame, salt_passages: int) -> DataFrame:
    """Collect each document's shared-seed passages into `spans`, each with a `route` shard key."""
    # Cap the salt count at sqrt(count) to balance the group sizes of the two search passes.
    num_salts = F.ceil(F.least(F.col("count") / salt_passages, F.sqrt("count"))).alias(
        "salts"
    )
    shared_seeds = (
        seeds.groupBy("seed").count().filter("count > 1").select("seed", num_salts)
    )
    route = F.xxhash64("seed", F.pmod(F.xxhash64("doc_id", "start"), "salts")).alias(
        "route"
    )
    span = F.struct("start", "size", route, (F.col("salts") > 1).alias("salted"))
    return (
        lookup_join(seeds, shared_seeds.hint("shuffle_hash"), ["seed"], "inner")
        .groupBy("doc_id")
        .agg(F.collect_list(span).alias("spans"))
    )


def _extract_passages(routed_docs: DataFrame) -> DataFrame:
    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, spans = TokenizedTexts(chunk["text"]), chunk["spans"].flatten()
            doc_idx, starts, sizes = _locate_spans(chunk["spans"], words)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"].take(doc_idx)}
                | {name: spans.field(name) for name in ("start", "route", "salted")}
                | {"text": words.passages(starts, sizes)}
            )

    return routed_docs.mapInArrow(extract_batches, _PASSAGE_SCHEMA)


def _find_matches(
    passages: DataFrame, window_size: int, shard_passages: int
) -> DataFrame:
    """Find matches in earlier documents. Unmatched salted windows are returned as `unsettled`."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _split_into_shards(batches, shard_passages):
            yield from _search_shard(shard, window_size)

    return (
        passages.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(search_partition, _MATCH_SCHEMA)
    )


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split route-sorted rows into shards of about `target_size` rows, keeping routes intact."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > target_size:
            routes = buffer["route"].to_numpy()
            end = np.searchsorted(routes, routes[target_size - 1], side="right")
            if end == len(buffer):
                break
            yield buffer.slice(0, end)
            buffer = buffer.slice(end)
    if buffer:
        yield buffer


def _search_shard(shard: pa.RecordBatch, window_size: int) -> Iterator[pa.RecordBatch]:
    doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )
    encoded = shard["text"].dictionary_encode()
    words = TokenizedTexts(encoded.dictionary)
    passage_idx = encoded.indices.to_numpy()

    # Index each distinct passage once, under the earliest document that contains it.
    min_doc_ranks = np.full(len(words.sizes), len(shard), np.int32)
    np.minimum.at(min_doc_ranks, passage_idx, doc_ranks)
    text = np.insert(words.codes + 1, words.offsets[1:], END_SYMBOL).astype(np.uint32)
    index = FMIndex(text, np.repeat(min_doc_ranks, words.sizes + 1))

    # If a passage matches in full, skip the searches from its interior end positions.
    sizes = words.sizes[passage_idx]
    text_starts = words.offsets[passage_idx] + passage_idx
    suffix_match_lengths = index.matching_statistics(
        text, text_starts + sizes, doc_ranks
    )
    interior_counts = np.where(suffix_match_lengths == sizes, 0, sizes - window_size)
    row_idx, ends = parent_row_indices(interior_counts), concat_ranges(
        window_size, interior_counts
    )
    match_lengths = index.matching_statistics(
        text, text_starts[row_idx] + ends, doc_ranks[row_idx]
    )
    row_idx, ends = np.append(np.arange(len(shard)), row_idx), np.append(sizes, ends)
    match_lengths = np.append(suffix_match_lengths, match_lengths)

    def build_batch(
        mask: np.ndarray, size: np.ndarray, texts: pa.Array
    ) -> pa.RecordBatch:
        start = shard["start"].to_numpy()[row_idx[mask]] + ends[mask] - size
        doc_id = shard["doc_id"].take(row_idx[mask])
        return pa.record_batch(
            {"doc_id": doc_id, "start": start, "size": size, "unsettled": texts}
        )

    is_duplicate = match_lengths >= window_size
    yield build_batch(
        is_duplicate,
        match_lengths[is_duplicate],
        pa.nulls(is_duplicate.sum(), pa.string()),
    )
    is_unresolved = (
        ~is_duplicate & shard["salted"].to_numpy(zero_copy_only=False)[row_idx]
    )
    window_sizes = np.full(is_unresolved.sum(), window_size)
    starts = (
        words.offsets[passage_idx[row_idx[is_unresolved]]]
        + ends[is_unresolved]
        - window_size
    )
    yield build_batch(is_unresolved, window_sizes, words.passages(starts, window_sizes))


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        doc_idx, starts, sizes = _locate_spans(chunk["spans"], words)
        # Pad each document with one slot so that intervals never merge across documents.
        padded_offsets = words.offsets + np.arange(len(words.offsets))
        start_counts = np.bincount(starts + doc_idx, minlength=padded_offsets[-1])
        is_removed = (
            np.cumsum(
                start_counts
                - np.bincount(starts + doc_idx + sizes, minlength=padded_offsets[-1])
            )
            > 0
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2).T
        )
        interval_offsets = np.searchsorted(run_starts, padded_offsets)
        doc_starts = np.repeat(padded_offsets[:-1], np.diff(interval_offsets))
        intervals = pa.StructArray.from_arrays(
            [run_starts - doc_starts, run_ends - doc_starts], ["start", "end"]
        )
        kept_positions = np.flatnonzero(~np.delete(is_removed, padded_offsets[1:] - 1))
        kept_offsets = np.searchsorted(kept_positions, words.offsets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.sizes,
                "n_removed": words.sizes - np.diff(kept_offsets),
                "removed": to_list_array(interval_offsets, intervals),
                "kept_text": words.joined(kept_positions, kept_offsets),
            }
        )


def _locate_spans(
    spans: pa.ListArray, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index, start offset in the flattened word array, and size."""
    doc_idx = parent_row_indices(pc.list_value_length(spans).fill_null(0).to_numpy())
    flat_spans = spans.flatten()
    return (
        doc_idx,
        words.offsets[doc_idx] + flat_spans.field("start").to_numpy(),
        flat_spans.field("size").to_numpy(),
    )
