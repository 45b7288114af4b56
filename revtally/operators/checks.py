"""Data quality checks. They report issues without dropping or correcting any rows."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import growth_percent
from revtally.operators.joins import salted_lookup_join
from revtally.storage.scratch import materialize

Range = tuple[float | None, float | None]


def outside(col_name: str, bounds: Range) -> Column:
    """Return true where the column is out of range. A None bound is unbounded, and nulls pass."""
    low, high = bounds
    too_low = "false" if low is None else f"`{col_name}` < {low}"
    too_high = "false" if high is None else f"`{col_name}` > {high}"
    return F.expr(f"({too_low} or {too_high}) is true")


def flag_out_of_range(df: DataFrame, ranges: Mapping[str, Range]) -> DataFrame:
    """Add `failed_checks` (the columns that are out of range), `null_fields` and `flagged`."""
    violations = {name: outside(name, bounds) for name, bounds in ranges.items()}
    is_flagged = reduce(or_, violations.values())
    failed_cols = F.split(
        F.concat_ws(
            ",", *[F.when(failed, name) for name, failed in violations.items()]
        ),
        ",",
    )
    return df.withColumns(
        {
            "failed_checks": F.when(is_flagged, failed_cols).otherwise(F.array()),
            "null_fields": sum(F.isnull(name).cast("int") for name in ranges),
            "flagged": is_flagged,
        }
    )


def find_duplicate_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the keys that would cause join fan-out, with `row_count`, `versions` and `kind`.

    A key is 'repeated' if all of its rows are identical and 'conflicting' otherwise. Keys are
    counted first, so that full rows are compared only for duplicate keys.
    """
    duplicate_keys_df = (
        df.groupBy(key_cols).count().filter(F.col("count") > 1).select(key_cols)
    )
    return (
        salted_lookup_join(
            df, materialize(duplicate_keys_df), key_cols, "left_semi", match_nulls=True
        )
        .groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(key_cols)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("versions"))
        .withColumn(
            "kind", F.when(F.col("versions") == 1, "repeated").otherwise("conflicting")
        )
    )


def count_stage_rows(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with each stage's row count, as input for `compare_stage_counts`."""
    tagged_dfs = [df.select(F.lit(name).alias("stage")) for name, df in stages.items()]
    count_exprs = [F.count_if(F.col("stage") == name).alias(name) for name in stages]
    return reduce(DataFrame.union, tagged_dfs).agg(*count_exprs)


def compare_stage_counts(counts_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return one row per pipeline stage, validating its row count against the previous stage.

    `counts_df` has a single row with one column per stage, in pipeline order. Growth from zero rows
    has a null percentage and passes validation, unless `strict` is set.
    """
    row_counts = [F.col(name) for name in counts_df.columns]
    stage_structs = [
        F.struct(
            F.lit(name).alias("stage"),
            F.lit(index + 1).alias("stage_order"),
            row_counts[index].alias("row_count"),
            (row_counts[index - 1] if index else F.lit(None).cast("bigint")).alias(
                "prev_count"
            ),
        )
        for index, name in enumerate(counts_df.columns)
    ]
    delta = F.col("row_count") - F.col("prev_count")
    status = F.when(F.isnull("prev_count"), policy.SOURCE_STAGE)
    if strict:
        status = status.when(
            (F.col("prev_count") == 0) & (delta > 0), policy.ROW_CHANGE_ALERT
        )
    return counts_df.select(F.inline(F.array(stage_structs))).withColumns(
        {
            "rows_delta": delta,
            "delta_pct": growth_percent("row_count", "prev_count"),
            "validation_status": status.otherwise(
                policy.ROW_CHANGE_BANDS.of_percent(F.abs(delta), "prev_count")
            ),
        }
    )
