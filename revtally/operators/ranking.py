"""Exact ranks, shares and medians for groups of any size, up to the whole table.

A large group is never sorted in a single task. It is split into value ranges that are processed in
parallel, and each range is then offset by the totals of the preceding ranges.
"""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from revtally.operators.hot_keys import HotKeys
from revtally.operators.joins import lookup_join
from revtally.operators.sequences import with_sliced_sums
from revtally.session import get_shuffle_partitions
from revtally.storage.scratch import materialize


def with_group_ranking(
    df: DataFrame,
    value_col: str,
    group_cols: list[str],
    prefix: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Rank the rows within each group by `value_col`, descending with nulls last.

    Adds `<prefix>_rank` (gaps after ties), `<prefix>_dense_rank` (no gaps), `<prefix>_cumulative`
    (the running sum through the current value, ties included) and `<prefix>_total`. Null keys form
    a group. `df` is read more than once, so materialize it first. Hot keys are detected in
    `source`, which defaults to `df`.
    """
    rank_col, dense_rank_col, cumulative_col, total_col = (
        f"{prefix}_{suffix}" for suffix in ("rank", "dense_rank", "cumulative", "total")
    )

    def rank_with_window(subset_df: DataFrame) -> DataFrame:
        desc_window = Window.partitionBy(group_cols).orderBy(F.desc(value_col))
        full_window = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return subset_df.withColumns(
            {
                rank_col: F.rank().over(desc_window).cast("bigint"),
                dense_rank_col: F.dense_rank().over(desc_window).cast("bigint"),
                cumulative_col: F.sum(value_col).over(desc_window),
                total_col: F.sum(value_col).over(full_window),
            }
        )

    def rank_with_slices(subset_df: DataFrame) -> DataFrame:
        """Rank only distinct values, so that any number of ties collapses to one row."""
        histogram_df = subset_df.groupBy(*group_cols, value_col).agg(
            F.count("*").alias("_ties"), F.sum(value_col).alias("_amount")
        )
        running_sums = {
            "_reached": "_ties",
            dense_rank_col: F.lit(1),
            cumulative_col: "_amount",
        }
        ranks_df = (
            with_sliced_sums(
                histogram_df,
                group_cols,
                [F.desc(value_col)],
                running_sums,
                {total_col: "_amount"},
            )
            .withColumn(rank_col, F.col("_reached") - F.col("_ties") + 1)
            .drop("_ties", "_amount", "_reached")
        )
        return lookup_join(
            subset_df, ranks_df, [*group_cols, value_col], match_nulls=True
        )

    return HotKeys(df if source is None else source, group_cols).apply(
        df, rank_with_window, rank_with_slices
    )


def with_global_ranking(df: DataFrame, value_col: str, prefix: str) -> DataFrame:
    """Add `<prefix>_rank`, `<prefix>_cumulative` and `<prefix>_total` over all rows.

    The columns are defined as in `with_group_ranking`. `df` is read three times and shuffled once.
    """
    bucketed_df, num_buckets = _assign_range_buckets(df, value_col)
    stats_df = bucketed_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.sum(value_col).alias("amount")
    )
    row_counts = [0] * num_buckets
    amounts = [0] * num_buckets
    for bucket_id, row_count, amount in stats_df.collect():
        row_counts[bucket_id], amounts[bucket_id] = row_count, amount or 0
    rank_offsets = _array_literal(accumulate(row_counts, initial=0), LongType())
    amount_offsets = _array_literal(
        accumulate(amounts, initial=0), stats_df.schema["amount"].dataType
    )

    # Rows in a single-value bucket all tie and need not be colocated, so salt them to avoid skew.
    bucket_id = F.col("_range")
    is_single_value = F.col("_range") % 2 == 1
    bucket_window = Window.partitionBy(bucket_id, "_spread").orderBy(F.desc(value_col))
    cumulative_sum = F.when(is_single_value, amount_offsets[bucket_id + 1]).otherwise(
        amount_offsets[bucket_id] + F.sum(value_col).over(bucket_window)
    )
    return (
        bucketed_df.withColumn(
            "_spread", F.when(is_single_value, F.spark_partition_id())
        )
        .withColumns(
            {
                f"{prefix}_rank": rank_offsets[bucket_id]
                + F.rank().over(bucket_window),
                f"{prefix}_cumulative": cumulative_sum,
                f"{prefix}_total": amount_offsets[num_buckets],
            }
        )
        .drop("_range", "_spread")
    )


def _assign_range_buckets(df: DataFrame, value_col: str) -> tuple[DataFrame, int]:
    """Return `df` with a `_range` bucket id, in descending value order, and the bucket count.

    Bucket boundaries are approximate quantiles, about one per shuffle partition. Each quantile gets
    its own odd-numbered bucket, as does null, so every frequent value is isolated in one bucket.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    steps = [2**power for power in reversed(range(num_partitions.bit_length()))]
    num_quantiles = sum(steps)
    fractions = ", ".join(
        f"{n / (num_quantiles + 1)}d" for n in range(num_quantiles, 0, -1)
    )
    (quantile_values,) = df.selectExpr(
        f"percentile_approx(`{value_col}`, array({fractions}))"
    ).first()
    quantiles = _array_literal(
        quantile_values or [0] * num_quantiles, df.schema[value_col].dataType
    )

    # Binary search for the number of quantiles greater than the value.
    num_above = F.col("_above")
    df = df.withColumn("_above", F.lit(0))
    for step in steps:
        at_or_above_pivot = F.col(value_col) >= quantiles[num_above + (step - 1)]
        df = df.withColumn(
            "_above", F.when(at_or_above_pivot, num_above).otherwise(num_above + step)
        )
    equals_quantile = (
        F.col(value_col).eqNullSafe(F.get(quantiles, num_above)).cast("int")
    )
    return (
        df.withColumn("_range", 2 * num_above + equals_quantile).drop("_above"),
        2 * num_quantiles + 2,
    )


def _array_literal(values: Iterable, data_type: DataType) -> Column:
    """Build a constant array column, passing the values to the JVM as a single string."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(ArrayType(data_type))


def with_group_total(
    df: DataFrame, value_col: str, group_cols: list[str], output_col: str
) -> DataFrame:
    """Add the group sum of `value_col` to each row, without colocating or sorting any group."""
    totals_df = materialize(
        df.groupBy(group_cols).agg(F.sum(value_col).alias(output_col))
    )
    return lookup_join(df, totals_df, group_cols, match_nulls=True)


def compute_median_bounds(
    histogram_df: DataFrame, value_col: str, group_cols: list[str]
) -> DataFrame:
    """Return `lower_middle` and `upper_middle` per group; they are equal if the count is odd.

    `histogram_df` has one row per group and non-null value, with its frequency in `count`.
    """
    cumulative_df = with_sliced_sums(
        histogram_df, group_cols, [value_col], {"_reached": "count"}, {"_size": "count"}
    )
    running_count = F.col("_reached")
    group_size = F.col("_size")
    is_median_bound = (2 * running_count >= group_size) & (
        2 * (running_count - F.col("count")) <= group_size
    )
    return (
        cumulative_df.filter(is_median_bound)
        .groupBy(group_cols)
        .agg(
            F.min(value_col).alias("lower_middle"),
            F.max(value_col).alias("upper_middle"),
        )
    )
