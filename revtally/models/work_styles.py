"""K-means segmentation of reps by activity profile, for coaching."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally import policy
from revtally.storage.scratch import materialize_with_metrics

AVERAGE_FEATURES = {
    "avg_calls": "calls_made",
    "avg_meetings": "meetings_booked",
    "avg_proposals": "proposals_sent",
    "avg_closed": "deals_closed",
}
MIN_PARTITIONS = 8
REPS_PER_PARTITION = 500_000
SEEDS = (1, 2, 3, 4, 5)


def segment_reps(activity: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each rep's mean weekly counters and k-means `segment`, numbered by ascending calls.

    Rows with a null or out-of-range counter are dropped, and the means are standardized so that
    calls do not dominate the other features. Fewer than `num_segments` segments are returned only
    if there are fewer distinct feature vectors.
    """
    valid_activity = activity.dropna(subset="rep_id")
    for counter in AVERAGE_FEATURES.values():
        valid_activity = valid_activity.filter(
            F.col(counter).between(*policy.COUNTER_RANGE)
        )
    reps, metrics = materialize_with_metrics(
        valid_activity.groupBy("rep_id").agg(
            *[F.avg(col).alias(name) for name, col in AVERAGE_FEATURES.items()]
        ),
        reps=F.count("*"),
        **{f"mean_{name}": F.avg(name) for name in AVERAGE_FEATURES},
        **{f"spread_{name}": F.stddev_pop(name) for name in AVERAGE_FEATURES},
    )
    num_segments = len(reps.select(*AVERAGE_FEATURES).distinct().take(num_segments))
    if num_segments < 2:
        return reps.withColumn("segment", F.lit(1))
    scaled_cols = [
        (F.col(name) - metrics[f"mean_{name}"]) / (metrics[f"spread_{name}"] or 1)
        for name in AVERAGE_FEATURES
    ]
    # Initial centroids are sampled per partition, so reproducibility needs fixed partitions and order.
    num_partitions = max(MIN_PARTITIONS, ceil(metrics["reps"] / REPS_PER_PARTITION))
    features = (
        reps.repartition(num_partitions, "rep_id")
        .sortWithinPartitions("rep_id")
        .withColumn("features", array_to_vector(F.array(scaled_cols)))
    )
    clustered, clusters_by_calls = _fit_kmeans(features, num_segments)
    segment = F.array_position(F.lit(clusters_by_calls), F.col("prediction")).cast(
        "int"
    )
    return clustered.select(*reps.columns, segment.alias("segment"))


def _fit_kmeans(features: DataFrame, num_clusters: int) -> tuple[DataFrame, list[int]]:
    """Return the rows with their cluster as `prediction`, and the cluster ids sorted by mean calls.

    Retries with the next seed in the rare case that k-means produces an empty cluster.
    """
    for seed in SEEDS:
        model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit(features)
        clustered = model.transform(features)
        cluster_means = clustered.groupBy("prediction").avg(*AVERAGE_FEATURES).collect()
        if len(cluster_means) == num_clusters:
            break
    return clustered, [
        row.prediction for row in sorted(cluster_means, key=lambda row: row[1:])
    ]
