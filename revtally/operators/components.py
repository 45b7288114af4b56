"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the number of iterations is roughly logarithmic in the component size. Neighbourhoods
are aggregated to their minimum and joined back, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.operators.joins import lookup_join
from revtally.storage.scratch import materialize, materialize_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest id in its component.

    Root nodes get no row of their own. Edges with a null endpoint are ignored.
    """
    endpoint_cols = edges_df.columns
    edges_df = materialize(
        edges_df.select(
            F.greatest(*endpoint_cols).alias("high"),
            F.least(*endpoint_cols).alias("low"),
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )
    while True:
        edges_df, metrics = materialize_with_metrics(
            _small_star(_large_star(edges_df)), moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return edges_df.select(
                F.col("high").alias("node"), F.col("low").alias("root")
            )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup_join(edges_df, min_neighbours_df, ["low"]).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest lower neighbour and relink the other ones to it."""
    needs_relink = F.col("low") != F.col("least")
    return (
        lookup_join(edges_df, _min_neighbours(edges_df), ["high"])
        .groupBy(
            F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
        )
        .agg(F.max(F.col("moved") | needs_relink).alias("moved"))
    )
