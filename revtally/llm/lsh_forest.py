"""Near-duplicate detection with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a different rotation of their signature. Documents that share the
first `min_depth` digits in a tree form a bucket (`branch`), the only source of candidate pairs.

1. Top-down phase: each bucket is split into regions by ever longer prefixes until the regions are
   small. Every document is compared with the neighbours that share its longest prefixes. This takes
   linear work and connects almost all of a near-duplicate cluster, regardless of its size.
2. Bottom-up phase: in buckets that still span several connected components, all remaining
   cross-component pairs are checked, so edges beyond a document's nearest neighbours are not missed.

Every edge is verified against the full shingle sets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtally.llm.arrays import get_offsets_and_bytes, run_start_mask
from revtally.llm.clusters import find_components, with_component_id
from revtally.llm.crowds import link_large_buckets
from revtally.llm.frames import (
    filter_by_ids,
    deduplicate_by_id,
    materialize,
    materialize_and_count,
)
from revtally.llm.minhash import DIGIT_BYTES, compute_shingle_sets, compute_signatures
from revtally.operators.joins import lookup_join


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters. A pair of similarity s is missed with probability (1 - s^min_depth)^trees.

    With the defaults, that is 3 in a million at s = 0.8. Increase `min_depth` and `trees` to reduce
    false candidates when short shingles make unrelated documents slightly similar.
    """

    trees: int = 32
    min_depth: int = 5
    max_depth: int = 10
    region_size: int = 32
    neighbours: int = 4


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `kept` (true for the document with that id). A text that is null or has
    no words has no shingles and no edges. Rows with the same id are deduplicated, keeping the
    greatest text. Rows with a null id are never matched and always kept. Other columns are not read.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    signatures = materialize(
        compute_signatures(docs, shingle_words, forest.trees * forest.min_depth)
    )
    is_matchable = (F.col("n_shingles") > 0) & F.isnotnull("doc_id")
    distinct_signatures = materialize(
        signatures.filter(is_matchable)
        .groupBy("set_hash", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    leaves = materialize(_find_colliding_leaves(distinct_signatures, forest))
    shingle_sets = materialize(
        compute_shingle_sets(
            filter_by_ids(docs, leaves.select("doc_id").distinct()), shingle_words
        )
    )

    neighbour_pairs = materialize(_find_nearest_neighbours(leaves, forest, min_percent))
    components = find_components(
        _verify_candidate_pairs(neighbour_pairs, shingle_sets, min_percent)
    )
    unresolved, n_unresolved = materialize_and_count(
        _find_unresolved_leaves(leaves, components)
    )
    if n_unresolved:
        is_large_bucket = F.col("members") > forest.region_size
        remaining_pairs = _find_cross_component_pairs(
            unresolved.filter(~is_large_bucket), min_percent
        ).subtract(neighbour_pairs)
        components = find_components(
            components.union(
                _verify_candidate_pairs(remaining_pairs, shingle_sets, min_percent)
            ).union(
                link_large_buckets(
                    unresolved.filter(is_large_bucket), shingle_sets, min_percent
                )
            )
        )

    representatives = distinct_signatures.select(
        "set_hash", F.col("doc_id").alias("first_copy")
    )
    keyed_docs = signatures.withColumn(
        "set_hash", F.when(is_matchable, F.col("set_hash"))
    )
    clustered = lookup_join(
        keyed_docs,
        with_component_id(representatives, components, "first_copy", "root"),
        ["set_hash"],
    )
    component_id = F.coalesce("root", "doc_id")
    return clustered.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _find_colliding_leaves(signatures: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return each document's bucket (`branch`) and next digits (`twig`) in every tree where it collides."""
    prefix_bytes = forest.min_depth * DIGIT_BYTES
    suffix_bytes = (forest.max_depth - forest.min_depth) * DIGIT_BYTES
    start = F.col("tree") * prefix_bytes + 1
    leaves = (
        signatures.withColumn("ring", F.concat("signature", "signature"))
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1))))
        .select(
            F.xxhash64("tree", F.substring("ring", start, prefix_bytes)).alias(
                "branch"
            ),
            F.substring("ring", start + prefix_bytes, suffix_bytes).alias("twig"),
            "doc_id",
            "n_shingles",
        )
    )
    shared_buckets = (
        leaves.groupBy("branch")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return lookup_join(leaves, shared_buckets.hint("shuffle_hash"), ["branch"], "inner")


def _find_nearest_neighbours(
    leaves: DataFrame, forest: LSHForestConfig, min_percent: int
) -> DataFrame:
    """Pair each `node` with the smaller ids that share its longest signature prefixes.

    Leaves are range-partitioned, which spreads a skewed bucket across as many tasks as needed.
    """

    def generate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_region_pairs(batch, forest)

    sort_cols = ["branch", "twig", "doc_id"]
    rank_window = Window.partitionBy("node").orderBy(
        F.desc("depth"), F.desc("trees"), "root"
    )
    return (
        leaves.select(*sort_cols, "n_shingles")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
        .mapInArrow(
            generate_pairs,
            "node long, root long, node_size long, root_size long, depth long",
        )
        .filter(
            _passes_size_filter(F.col("node_size"), F.col("root_size"), min_percent)
        )
        .groupBy("node", "root")
        .agg(F.max("depth").alias("depth"), F.count("*").alias("trees"))
        .withColumn("choice", F.row_number().over(rank_window))
        .filter(F.col("choice") <= forest.neighbours)
        .select("node", "root")
    )


def _generate_region_pairs(
    leaves: pa.RecordBatch, forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    """Pair each sorted leaf with its region's smallest id, and that id with the parent region's smallest."""
    ids = leaves["doc_id"].to_numpy()
    sizes = leaves["n_shingles"].to_numpy()
    digits = (
        get_offsets_and_bytes(leaves["twig"])[1]
        .view(f"<u{DIGIT_BYTES}")
        .reshape(len(ids), -1)
    )
    is_region_start = run_start_mask(leaves["branch"].to_numpy())
    id_order = np.argsort(ids, kind="stable")
    id_ranks = np.argsort(id_order)
    row_indices = np.arange(len(ids))
    neighbour = row_indices.copy()
    active = np.ones(len(ids), bool)
    for depth in range(digits.shape[1] + 1):
        if depth:
            is_region_start |= run_start_mask(digits[:, depth - 1])
        region = np.cumsum(is_region_start) - 1
        representative = id_order[
            np.minimum.reduceat(id_ranks, np.flatnonzero(is_region_start))
        ][region]
        neighbour = np.where(
            active & (representative != row_indices), representative, neighbour
        )
        active &= np.bincount(region)[region] > forest.region_size
    depth = forest.min_depth + np.cumprod(digits == digits[neighbour], axis=1).sum(
        axis=1
    )
    pairs = {
        "node": ids,
        "root": ids[neighbour],
        "node_size": sizes,
        "root_size": sizes[neighbour],
    }
    yield pa.record_batch(pairs | {"depth": depth}).filter(neighbour != row_indices)


def _find_unresolved_leaves(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """Return the leaves, labelled with their `component`, in buckets that span multiple components."""
    labelled = materialize(
        with_component_id(leaves.drop("twig"), components, "doc_id", "component")
    )
    has_multiple_components = (F.min("component") != F.max("component")).alias("mixed")
    unresolved_buckets = (
        labelled.groupBy("branch").agg(has_multiple_components).filter("mixed")
    )
    return lookup_join(labelled, unresolved_buckets, ["branch"], "left_semi")


def _find_cross_component_pairs(leaves: DataFrame, min_percent: int) -> DataFrame:
    """Self-join each bucket to pair leaves from different components.

    Expects buckets of at most `region_size` leaves, which bounds the number of pairs per leaf.
    """
    return (
        leaves.alias("one")
        .join(leaves.alias("other"), "branch")
        .filter("one.component != other.component and one.doc_id > other.doc_id")
        .filter(
            _passes_size_filter(
                F.col("one.n_shingles"), F.col("other.n_shingles"), min_percent
            )
        )
        .selectExpr("one.doc_id as node", "other.doc_id as root")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    for join_key in ("root", "node"):
        pairs = lookup_join(
            pairs, shingle_sets.toDF(join_key, f"{join_key}_set"), [join_key], "inner"
        )
    intersection_size = F.size(F.array_intersect("node_set", "root_set")).cast("long")
    total_size = F.size("node_set").cast("long") + F.size("root_set")
    return pairs.filter(
        (100 + min_percent) * intersection_size >= min_percent * total_size
    ).select("node", "root")


def _passes_size_filter(
    left_size: Column, right_size: Column, min_percent: int
) -> Column:
    return 100 * F.least(left_size, right_size) >= min_percent * F.greatest(
        left_size, right_size
    )
