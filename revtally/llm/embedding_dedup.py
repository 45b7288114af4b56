"""Near-duplicate embeddings, exactly, by dual traversal of cover trees.

The distinct vectors are sorted by direction and cut into shards of a bounded size, with one cover
tree each. The roots of these trees are the points of the next tier, and so on until one shard is
left. Traversing a tier tells which trees of the tier below can hold close pairs, and only those
meet in a task. A task returns link counts and spanning links, never the pairs themselves.

How much is pruned depends on the data. Clustered vectors take nearly linear work. Among vectors
spread evenly over many dimensions no metric tree prunes much, and the work is quadratic.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtally.llm.arrays import to_list_array
from revtally.llm.clusters import (
    find_components,
    update_component_labels,
    with_component_id,
)
from revtally.llm.cover_tree import (
    CoverTree,
    build_tree_layout,
    dual_traversal,
    normalize_vectors,
)
from revtally.llm.frames import deduplicate_by_id, materialize, materialize_and_count
from revtally.operators.joins import lookup_join

SHARD_SIZE = 4096

_SHARD_SCHEMA = """
    id long, vector {kind}, extent double, copies long,
    tree struct<ids array<long>, copies array<long>, vectors {kind}, levels array<long>,
        extents array<double>>"""


def find_embedding_duplicates(
    embeddings: DataFrame, min_cosine: float = 0.95, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is `min_cosine` or more.

    Returns per vector `vec_id`, `n_links`, `component_id` (the smallest id that links lead to) and
    `kept`, true for that smallest. Vectors that are null, empty or zero, that hold a null or a
    non-finite value, or that have no id link with nothing, and nor do vectors of unequal length.
    Rows that share an id are one vector, their greatest. Other columns are not read.
    """
    rows = deduplicate_by_id(embeddings.select("vec_id", "embedding"), "vec_id")
    # Floats are stored and shuffled as they are; tasks widen them, which is exact.
    floats = dict(rows.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if floats else "array<double>")
    usable = F.isnotnull("vec_id") & _is_valid_vector(vector)
    rows = rows.select(
        F.col("vec_id").cast("long"), F.when(usable, vector).alias("vector")
    )
    points, count = _materialize_vectors(
        rows.filter(F.isnotnull("vector"))
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("extent", F.lit(0.0))
    )
    distance = math.sqrt(2 - 2 * min_cosine)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one, other in _iter_shard_pairs(batches):
            yield _tally(one, other, distance, min_cosine)

    meetings = _find_candidate_shard_pairs(points, count, distance, shard_size)
    tallies = materialize(meetings.mapInArrow(link, "id long, links long, root long"))
    roots = find_components(
        tallies.filter("id != root").select("id", "root").distinct()
    )
    totals = tallies.groupBy("id").agg(F.sum("links").alias("links"))
    # A vector without copies is its own point, so only copies are looked up by their coordinates.
    members = lookup_join(rows, points.filter("copies > 1"), ["vector"]).select(
        "vec_id", F.coalesce("id", "vec_id").alias("id"), "copies"
    )
    return with_component_id(
        lookup_join(members, totals, ["id"]), roots, "id", "component_id"
    ).select(
        "vec_id",
        F.expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
        "component_id",
        F.col("component_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    """NaN is greater than any number, and a search that fails is null if the array has a null."""
    infinity = F.lit(math.inf).cast("float")
    largest = F.greatest(F.array_max(vector), -F.array_min(vector))
    return ~F.array_contains(vector, infinity) & (largest > 0) & (largest < infinity)


def _materialize_vectors(
    rows: DataFrame, column: str = "vector"
) -> tuple[DataFrame, int]:
    """`stored_and_counted`, without a Parquet dictionary for the column unless the session asks.

    Coordinates hardly repeat, so each file would build one only to throw it away.
    """
    conf, setting = (
        rows.sparkSession.conf,
        f"parquet.enable.dictionary#{column}.list.element",
    )
    if lent := conf.get(setting, None) is None:
        conf.set(setting, "false")
    try:
        return materialize_and_count(rows)
    finally:
        if lent:
            conf.unset(setting)


def _find_candidate_shard_pairs(
    points: DataFrame, count: int, distance: float, shard_size: int
) -> DataFrame:
    """The pairs of trees over the points, `one` and `other`, that the tiers above do not prune."""

    def close_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one, other in _iter_shard_pairs(batches):
            for ours, theirs, meet in dual_traversal(one.tree, other.tree, distance):
                rows, columns = np.nonzero(meet)
                left = one.ids[ours[rows]]
                right = other.ids[theirs[columns]]
                pairs = pa.record_batch({"left": left, "right": right})
                yield pairs.filter(left <= right) if one is other else pairs

    shards, n_shards = _materialize_vectors(
        _build_shard_trees(points, count, shard_size), "tree.vectors"
    )
    if count <= shard_size:
        return shards.selectExpr("tree as one", "tree as other")
    # Vectors of many lengths may give nearly a shard each; larger shards then end the tiers.
    upper_size = shard_size if 2 * n_shards <= count else 2 * shard_size
    pairs = _find_candidate_shard_pairs(
        shards.drop("tree"), n_shards, distance, upper_size
    )
    pairs = pairs.mapInArrow(close_shards, "left long, right long")
    for end, name in (("left", "one"), ("right", "other")):
        pairs = lookup_join(
            pairs, shards.select("id", "tree").toDF(end, name).hint("merge"), [end]
        )
    return pairs.select("one", "other")


def _build_shard_trees(points: DataFrame, count: int, shard_size: int) -> DataFrame:
    """One row per shard: its root as a point of the next tier, and its `tree`."""

    def plant(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 2 * shard_size:
                yield from _build_shards(pa.Table.from_batches(held))
                held = []
        if held:
            yield from _build_shards(pa.Table.from_batches(held))

    schema = _SHARD_SCHEMA.format(kind=dict(points.dtypes)["vector"])
    if count <= shard_size:
        return points.coalesce(1).mapInArrow(plant, schema)
    orthant = F.transform("vector", lambda x: x > 0)
    ranges = points.repartitionByRange(
        -(-count // shard_size), F.size("vector"), orthant, "id"
    )
    return ranges.mapInArrow(plant, schema)


def _build_shards(points: pa.Table) -> Iterator[pa.RecordBatch]:
    lengths = pc.list_value_length(points["vector"]).to_numpy()
    for length in np.unique(lengths):
        alike = points.filter(lengths == length)
        vectors = (
            alike["vector"].combine_chunks().flatten().to_numpy().reshape(-1, length)
        )
        directions = normalize_vectors(_rescale_vectors(vectors))
        order, levels = build_tree_layout(directions)
        alike, vectors = alike.take(order), vectors[order]
        ids, copies, extents = (
            alike[name].to_numpy() for name in ("id", "copies", "extent")
        )
        tree = CoverTree(directions[order], levels, extents)
        parts = dict(
            ids=ids, copies=copies, vectors=vectors, levels=levels, extents=extents
        )
        fields = [
            to_list_array([0, part.size], part.ravel()) for part in parts.values()
        ]
        yield pa.record_batch(
            {
                "id": ids[:1],
                "vector": to_list_array([0, length], vectors[0]),
                "extent": tree.radii[0],
                "copies": [copies.sum()],
                "tree": pa.StructArray.from_arrays(fields, list(parts)),
            }
        )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """The vectors as doubles whose squares neither overflow nor vanish; those of floats never do.

    A power of two changes no cosine.
    """
    if vectors.dtype == np.float32:
        return vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


class _Shard:
    def __init__(self, row: pa.StructScalar):
        parts = {name: part.values.to_numpy() for name, part in row.items()}
        self.ids = parts["ids"]
        self.copies = parts["copies"]
        self.vectors = _rescale_vectors(parts["vectors"].reshape(len(self.ids), -1))
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.tree = CoverTree(
            self.vectors / self.norms[:, None], parts["levels"], parts["extents"]
        )


def _iter_shard_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_Shard, _Shard]]:
    for batch in batches:
        for first, second in zip(batch["one"], batch["other"]):
            one = _Shard(first)
            yield one, one if first["ids"][0] == second["ids"][0] else _Shard(second)


def _tally(
    one: _Shard, other: _Shard, distance: float, min_cosine: float
) -> pa.RecordBatch:
    """Per linked point, its number of `links` across the two shards and a `root` it reaches."""
    shift = 0 if one is other else len(one.ids)
    ids = one.ids if one is other else np.concatenate([one.ids, other.ids])
    links = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    for ours, theirs, meet in dual_traversal(one.tree, other.tree, distance):
        products = one.vectors[ours] @ other.vectors[theirs].T
        linked = meet & (
            products / np.outer(one.norms[ours], other.norms[theirs]) >= min_cosine
        )
        if one is other:
            linked &= ours[:, None] < theirs
        links[ours] += linked @ other.copies[theirs]
        links[theirs + shift] += one.copies[ours] @ linked
        rows, columns = np.nonzero(
            linked & (labels[ours, None] != labels[theirs + shift])
        )
        labels = update_component_labels(labels, ours[rows], theirs[columns] + shift)
    return pa.record_batch({"id": ids, "links": links, "root": ids[labels]}).filter(
        links > 0
    )
