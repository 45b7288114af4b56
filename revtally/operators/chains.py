"""Operators for graphs where each node has at most one parent, such as redirects and org charts.

Both operators use pointer jumping, at least doubling the jump length on each pass. A chain of n
edges takes about log2(n) passes with one row per node, and the transitive closure is never
materialized. There is no depth limit; cycles are detected when a pass stops making progress.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.functions.arithmetic import coalesce_zero
from revtally.operators.joins import lookup_join
from revtally.storage.scratch import materialize, materialize_with_metrics

# Jumps within a pass join against the same known paths, so they share one shuffle and one write.
JUMPS_PER_PASS = 3


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Return each node's `root` and the number of `hops` to it, given (`node`, `parent`) edges.

    The root is the first ancestor id that does not appear as a `node`. Both columns are null if the
    chain leads into a cycle.
    """
    known_paths = pending = materialize(
        edges.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).cast("bigint").alias("hops"),
            F.lit(False).alias("ended"),
        )
    )
    resolved = known_paths.limit(0)
    while True:
        extended = pending
        for _ in range(JUMPS_PER_PASS):
            extended = _jump_pointers(extended, known_paths)
        extended, metrics = materialize_with_metrics(
            extended, rows=F.count("*"), ended=F.count_if("ended")
        )
        known_paths = resolved.union(extended)
        # Every pending acyclic chain resolves at least one node per pass, so if none was resolved,
        # all remaining chains lead into cycles.
        if metrics["ended"] in (0, metrics["rows"]):
            result_cols = [
                F.when(F.col("ended"), F.col(name)).alias(name)
                for name in ("root", "hops")
            ]
            return known_paths.select("node", *result_cols)
        resolved = resolved.union(extended.filter("ended"))
        pending = extended.filter("not ended")


def _jump_pointers(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path that starts at its current endpoint."""
    next_paths = known_paths.toDF("root", "next_root", "next_hops", "next_ended")
    return lookup_join(paths, next_paths, ["root"]).selectExpr(
        "node",
        "coalesce(next_root, root) as root",
        "hops + coalesce(next_hops, 0) as hops",
        "coalesce(next_ended, true) as ended",
    )


def roll_up(nodes: DataFrame, measures: list[str]) -> DataFrame:
    """Sum non-null measures over each node and all of its descendants.

    `nodes` has one row per `node`; its `parent` is null or another node. The result adds each
    node's `root` and `depth`, both null if its chain leads into a cycle. Every node in a cycle gets
    the total of the whole cycle and all of its descendants, with each node counted once.
    """
    with_own_measures = nodes.withColumns(
        {f"_own_{name}": F.col(name) for name in measures}
    )
    state = _double_pointers_until_stable(with_own_measures, measures)
    has_root = F.isnull("ahead")
    state = state.withColumn(
        "loop", F.when(F.col("reached") & ~has_root, F.col("least"))
    )
    # Pointer doubling counts nodes repeatedly within a cycle, so recompute the sums for cycles.
    cycle_members = state.dropna(subset="loop").select(
        F.col("node").alias("ahead"), "loop"
    )
    cycle_sums = (
        lookup_join(state.drop("loop"), cycle_members, ["ahead"], "inner")
        .groupBy("loop")
        .agg(*[F.sum(f"_own_{name}").alias(f"_loop_{name}") for name in measures])
    )
    return lookup_join(state, cycle_sums, ["loop"]).select(
        *nodes.drop("parent", *measures).columns,
        F.when(has_root, F.col("last")).alias("root"),
        F.when(has_root, F.col("length") - 1).alias("depth"),
        *[F.coalesce(f"_loop_{name}", name).alias(name) for name in measures],
    )


def _double_pointers_until_stable(nodes: DataFrame, measures: list[str]) -> DataFrame:
    """Apply pointer doubling until every path has reached a root or fully traversed a cycle.

    After k passes, each row summarizes the first 2^k nodes on its path: the `length`, the `last`
    node, the minimum node id (`least`) and the next node (`ahead`). Its measures cover 2^k levels
    of its subtree, starting with the node itself. `reached` is true if any path pointed to it in
    the latest pass. Once the reached set stops shrinking, it contains exactly the nodes in cycles,
    and once `least` stops decreasing, it serves as their cycle id.
    """
    path_cols = ["ahead", "last", "least", "length"]
    passthrough_cols = nodes.drop("parent", *measures).columns
    state = materialize(
        nodes.select(
            *passthrough_cols,
            F.col("parent").alias("ahead"),
            F.col("node").alias("last"),
            F.col("node").alias("least"),
            F.lit(1).cast("bigint").alias("length"),
            *measures,
        )
    )
    prev_reached_count = None
    while True:
        next_paths = state.select("node", *path_cols).toDF(
            "ahead", *[f"next_{c}" for c in path_cols]
        )
        descendant_sums = (
            state.dropna(subset="ahead")
            .groupBy(F.col("ahead").alias("node"))
            .agg(*[F.sum(name).alias(f"below_{name}") for name in measures])
        )
        state, metrics = materialize_with_metrics(
            lookup_join(
                state.join(descendant_sums, "node", "left"), next_paths, ["ahead"]
            ).select(
                *passthrough_cols,
                F.col("next_ahead").alias("ahead"),
                F.coalesce("next_last", "last").alias("last"),
                F.least("next_least", "least").alias("least"),
                (F.col("length") + coalesce_zero("next_length")).alias("length"),
                *[
                    (F.col(name) + coalesce_zero(f"below_{name}")).alias(name)
                    for name in measures
                ],
                F.isnotnull(f"below_{measures[0]}").alias("reached"),
                (F.col("next_least") < F.col("least")).alias("lowered"),
            ),
            unfinished=F.count("ahead"),
            reached=F.count_if("reached"),
            lowered=F.count_if(F.col("reached") & F.col("lowered")),
        )
        if not metrics["unfinished"] or (
            metrics["reached"] == prev_reached_count and not metrics["lowered"]
        ):
            return state
        prev_reached_count = metrics["reached"]
