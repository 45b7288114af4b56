"""Infer CSV column types from all values, without sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtally.functions.csv_text import (
    BOOLEAN,
    DATE,
    INT,
    MONEY,
    RATE,
    STRING,
    unescape_quotes,
)

CANDIDATE_TYPES = (INT, MONEY, RATE, DATE, BOOLEAN)
MIN_FIT_PERCENT = 95


def infer_types(lines: DataFrame, fields: Column, group_cols: list[str]) -> DataFrame:
    """Infer a type for each group and `position` in the `fields` array.

    The first candidate type matching at least 95% of the non-blank values is chosen, so a few
    typos are counted in `misfit_values` instead of making the column fall back to string.
    """
    value = F.col("value")
    non_blank_count = F.col("filled_values")
    match_counts = (
        lines.select(*group_cols, F.posexplode(fields))
        .withColumns(
            {"position": F.col("pos") + 1, "value": F.trim(unescape_quotes("col"))}
        )
        .groupBy(*group_cols, "position")
        .agg(
            F.count_if(value != "").alias("filled_values"),
            *[
                F.count_if(field_type.fits(value)).alias(field_type.name)
                for field_type in CANDIDATE_TYPES
            ],
        )
    )

    def build_result(type_name: str, match_count: Column) -> Column:
        return F.struct(
            F.lit(type_name).alias("inferred_type"),
            (non_blank_count - match_count).alias("misfit_values"),
        )

    candidates = [
        F.when(
            (non_blank_count > 0)
            & (F.col(field_type.name) * 100 >= non_blank_count * MIN_FIT_PERCENT),
            build_result(field_type.name, F.col(field_type.name)),
        )
        for field_type in CANDIDATE_TYPES
    ]
    inferred = match_counts.withColumn(
        "chosen", F.coalesce(*candidates, build_result(STRING.name, non_blank_count))
    )
    return inferred.select(*group_cols, "position", "filled_values", "chosen.*")
