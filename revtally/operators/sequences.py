"""Skew-aware lags and running sums over the ordered rows of each key.

A window function sorts all rows of a key in one task, which is the cheapest plan for ordinary keys.
The rows of a hot key, such as the null id that all unidentified reps share, are instead range
partitioned into slices that are processed in parallel and then combined at their boundaries.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revtally.operators.hot_keys import HotKeys
from revtally.operators.joins import lookup_join
from revtally.storage.scratch import materialize


class SkewAwareWindow:
    """A window partitioned by `key` and ordered by `order_cols`. Distinct rows must not tie.

    Hot keys are detected in `source`. Pass the table that the rows are aggregated from, so that
    detection scans one column instead of recomputing the aggregation.
    """

    def __init__(self, source: DataFrame, key: list[str], order_cols: list[str]):
        self._key = key
        self._order = order_cols
        self._hot_keys = HotKeys(source, key)

    def gather(self, rows: DataFrame, *, sorted_keys: bool = False) -> DataFrame:
        """Repartition by key ahead of an aggregation that barely reduces the row count.

        The aggregation and the windows then share one shuffle, as does a final sort by key if
        `sorted_keys` is set. If any key is hot, skip repartitioning to allow partial aggregation.
        """
        if self._hot_keys:
            return rows
        return (
            rows.repartitionByRange(*self._key)
            if sorted_keys
            else rows.repartition(*self._key)
        )

    def with_previous(
        self, rows: DataFrame, **columns: str | tuple[str, int]
    ) -> DataFrame:
        """Add lag columns: `name="column"` lags by one row, and `name=("column", n)` by n rows."""
        lags = {
            name: (spec, 1) if isinstance(spec, str) else spec
            for name, spec in columns.items()
        }
        window = Window.partitionBy(self._key).orderBy(self._order)
        return self._hot_keys.apply(
            rows,
            ordinary=lambda df: df.withColumns(_build_lag_columns(lags, window)),
            hot=lambda df: _with_sliced_lags(df, self._key, self._order, lags),
        )

    def with_running_sum(
        self, rows: DataFrame, *, restart: str, **columns: str
    ) -> DataFrame:
        """Add a running sum for each `name="column"`, computed per key and value of `restart`."""
        key = [*self._key, restart]
        window = _cumulative_window(Window.partitionBy(key).orderBy(self._order))
        running_sums = {name: F.sum(col).over(window) for name, col in columns.items()}
        return self._hot_keys.apply(
            rows,
            ordinary=lambda df: df.withColumns(running_sums),
            hot=lambda df: with_sliced_sums(df, key, self._order, running=columns),
        )


def with_sliced_sums(
    rows: DataFrame,
    key: list[str],
    order_cols: list[Column | str],
    running: dict[str, Column | str],
    totals: dict[str, Column | str] | None = None,
) -> DataFrame:
    """Add running sums and totals per key, computed in parallel over range-partitioned slices.

    The only window that spans a whole key processes one row per slice.
    """
    totals = totals or {}
    sliced_df = _assign_slices(rows, key, order_cols)
    key_window = Window.partitionBy(key)
    preceding_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy(*key, "_slice")
        .agg(*[F.sum(col).alias(name) for name, col in (running | totals).items()])
        .select(
            *key,
            "_slice",
            *[F.sum(name).over(preceding_window).alias(name) for name in running],
            *[F.sum(name).over(key_window).alias(name) for name in totals],
        )
    )
    slice_window = _cumulative_window(
        Window.partitionBy(*key, "_slice").orderBy(order_cols)
    )

    def build_running_sum(name: str, col: Column | str) -> Column:
        offset = F.col(name)
        local_sum = F.sum(col).over(slice_window)
        return F.coalesce(offset + local_sum, offset, local_sum)

    joined_df = lookup_join(
        sliced_df, materialize(offsets_df), [*key, "_slice"], match_nulls=True
    )
    summed_df = joined_df.withColumns(
        {name: build_running_sum(name, col) for name, col in running.items()}
    )
    return summed_df.drop("_slice")


def _with_sliced_lags(
    rows: DataFrame,
    key: list[str],
    order_cols: list[str],
    lags: dict[str, tuple[str, int]],
) -> DataFrame:
    """Compute lags per slice, then recompute each slice's first rows from the boundary rows."""
    max_offset = max(offset for _, offset in lags.values())
    slice_window = Window.partitionBy(*key, "_slice").orderBy(order_cols)
    lagged_df = _assign_slices(rows, key, order_cols).withColumns(
        _build_lag_columns(lags, slice_window)
        | {
            "_head": F.lag("_slice", max_offset).over(slice_window).isNull(),
            "_tail": F.lead("_slice", max_offset).over(slice_window).isNull(),
        }
    )
    boundary_df = lagged_df.filter(F.col("_head") | F.col("_tail"))
    head_df = boundary_df.withColumns(
        _build_lag_columns(lags, Window.partitionBy(key).orderBy(order_cols))
    ).filter("_head")
    return (
        lagged_df.filter(~F.col("_head"))
        .union(head_df)
        .drop("_slice", "_head", "_tail")
    )


def _assign_slices(
    rows: DataFrame, key: list[str], order_cols: list[Column | str]
) -> DataFrame:
    """Add the range partition id as `_slice`. Materializing keeps the sampled bounds stable."""
    partitioned_df = rows.repartitionByRange(*key, *order_cols)
    return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))


def _build_lag_columns(
    lags: dict[str, tuple[str, int]], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: F.lag(col, offset).over(window) for name, (col, offset) in lags.items()
    }


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
