"""Deduplicate records by selecting one version per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_max_row_per_key(
    df: DataFrame, key_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Return the row with the greatest `order_cols` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result does not depend on input order. Partial
    aggregation reduces a hot key to one row per task before the shuffle.
    """
    tiebreaker_cols = [name for name in df.columns if name not in key_cols + order_cols]
    max_df = df.groupBy(key_cols).agg(
        F.max(F.struct(*order_cols, *tiebreaker_cols)).alias("_greatest")
    )
    return max_df.select(*key_cols, "_greatest.*").select(df.columns)
