"""Find the remaining duplicate edges in LSH forest buckets too large for pair enumeration.

Most such buckets (branches) are caused by a passage that many different documents share. A document
can only match another component if enough of its shingles occur in other components, so a single
shingle count rules out most documents. The rest are compared exactly, in tiles of bounded size.
Components connected through shared buckets form a group (the `crowd` column). Pairs within a
group's largest component are never generated, and a tile returns at most one edge per document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.llm.arrays import parent_row_indices
from revtally.llm.clusters import (
    EDGE_SCHEMA,
    find_components,
    build_spanning_edges,
    with_component_id,
)
from revtally.llm.frames import materialize, materialize_and_count
from revtally.operators.joins import lookup_join

# Target number of shingles per block. Each document also counts for a fixed overhead, which bounds
# the number of documents per block and therefore the size of a tile's matrix.
BLOCK_SHINGLES = 1 << 19
_DOCUMENT_SHINGLES = 256
_SHINGLES_PER_PRODUCT = 2048


def link_large_buckets(
    leaves_df: DataFrame,
    shingle_sets_df: DataFrame,
    min_percent: int,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return edges connecting similar documents that share a `branch` but not yet a component."""
    candidates_df, n_candidates = materialize_and_count(
        _filter_candidate_documents(leaves_df, shingle_sets_df, min_percent)
    )
    if not n_candidates:
        return candidates_df.selectExpr("doc_id as node", "component as root")

    memberships_df = lookup_join(
        leaves_df, candidates_df.select("doc_id"), ["doc_id"], "left_semi"
    )
    memberships_df = materialize(
        memberships_df.select("branch", "component").distinct()
    )
    representatives_df = memberships_df.groupBy("branch").agg(
        F.min("component").alias("host")
    )
    groups_df = find_components(
        lookup_join(memberships_df, representatives_df, ["branch"])
        .select("component", "host")
        .distinct()
    )
    members_df = materialize(
        with_component_id(candidates_df, groups_df, "component", "crowd")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_find_tile_edges(tile, min_percent)])

    return (
        lookup_join(
            _assign_blocks(members_df, block_shingles), shingle_sets_df, ["doc_id"]
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("crowd", "low", "high")
        .applyInArrow(compare_tile, EDGE_SCHEMA)
    )


def _filter_candidate_documents(
    leaves_df: DataFrame, shingle_sets_df: DataFrame, min_percent: int
) -> DataFrame:
    doc_cols = ["doc_id", "component", "n_shingles"]
    docs_df = lookup_join(
        leaves_df.select(doc_cols).distinct(), shingle_sets_df, ["doc_id"]
    )
    shingles_df = docs_df.select(*doc_cols, F.explode("shingles").alias("shingle"))
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    shared_shingles_df = (
        shingles_df.groupBy("shingle").agg(spans_components).filter("mixed")
    )
    return (
        lookup_join(shingles_df, shared_shingles_df, ["shingle"], "left_semi")
        .groupBy(doc_cols)
        .count()
        .filter(100 * F.col("count") >= min_percent * F.col("n_shingles"))
        .select(doc_cols)
    )


def _assign_blocks(members_df: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each group into blocks, numbering the blocks of its largest component last.

    A document's `block` must be compared with blocks 0 to `partners` - 1.
    """
    load = F.sum(F.col("n_shingles") + _DOCUMENT_SHINGLES).alias("load")
    block_counts_df = (
        members_df.groupBy("crowd", "component")
        .agg(load)
        .groupBy("crowd")
        .agg(
            F.max(F.struct("load", "component"))["component"].alias("largest"),
            F.ceil(F.max("load") / block_shingles).alias("inside"),
            F.ceil((F.sum("load") - F.max("load")) / block_shingles).alias("outside"),
        )
        .filter("outside > 0")
    )
    in_largest = F.col("component") == F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    n_inside = F.col("inside")
    n_outside = F.col("outside")
    block = F.when(in_largest, n_outside + F.pmod(doc_hash, n_inside)).otherwise(
        F.pmod(doc_hash, n_outside)
    )
    n_partners = F.when(in_largest, n_outside).otherwise(n_outside + n_inside)
    return lookup_join(members_df, block_counts_df, ["crowd"], "inner").select(
        *members_df.columns, block.alias("block"), n_partners.alias("partners")
    )


def _find_tile_edges(tile: pa.Table, min_percent: int) -> pa.RecordBatch:
    blocks = tile["block"].to_numpy()
    left, right = (
        tile.filter(blocks == tile[side].to_numpy()) for side in ("low", "high")
    )
    size_sums = left["n_shingles"].to_numpy()[:, None] + right["n_shingles"].to_numpy()
    is_similar = (100 + min_percent) * _intersection_sizes(
        left, right
    ) >= min_percent * size_sums
    left_components = left["component"].to_numpy()
    right_components = right["component"].to_numpy()
    rows, columns = np.nonzero(
        is_similar & (left_components[:, None] != right_components)
    )
    return build_spanning_edges(left_components[rows], right_components[columns])


def _intersection_sizes(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Count shared shingles per pair by multiplying indicator matrices over the common shingles."""
    shingles = [
        side["shingles"].combine_chunks().flatten().to_numpy() for side in (left, right)
    ]
    common_shingles = np.intersect1d(*shingles)
    nonzero_indices = []
    for side, values in zip((left, right), shingles):
        is_shared = np.isin(values, common_shingles)
        rows = parent_row_indices(side["n_shingles"].to_numpy())[is_shared]
        columns = np.searchsorted(common_shingles, values[is_shared])
        nonzero_indices.append((rows, *divmod(columns, _SHINGLES_PER_PRODUCT)))
    sizes = np.zeros((len(left), len(right)))
    for chunk_id in range(-(-len(common_shingles) // _SHINGLES_PER_PRODUCT)):
        matrices = [
            np.zeros((n_rows, _SHINGLES_PER_PRODUCT), np.float32)
            for n_rows in sizes.shape
        ]
        for matrix, (rows, chunk_ids, columns) in zip(matrices, nonzero_indices):
            matrix[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
        sizes += matrices[0] @ matrices[1].T
    return sizes
