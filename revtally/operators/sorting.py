"""Skew-aware sorting for results that may contain duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_with_salt(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort like `orderBy`, but distribute large groups of tied rows across tasks.

    A sort sends all rows with the same sort key to one task. The input partition id serves as a
    tiebreaker when no column can.
    """
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    return salted_df.orderBy(*order_cols, "_origin").drop("_origin")
