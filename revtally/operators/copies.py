"""Operations on DataFrames that store each distinct row once, with a copy count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.operators.hot_keys import get_hot_key_threshold
from revtally.session import get_shuffle_partitions

COPY_COUNT_COLUMN = "_copies"


def with_copy_count(df: DataFrame) -> DataFrame:
    """Add `COPY_COUNT_COLUMN` with a value of 1, unless the column already exists."""
    return (
        df
        if COPY_COUNT_COLUMN in df.columns
        else df.withColumn(COPY_COUNT_COLUMN, F.lit(1).cast("bigint"))
    )


def subtract_copy_counts(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Subtract the copy counts of `other_df` from `df`, keeping rows with a positive remainder."""
    df = with_copy_count(df)
    negated_df = with_copy_count(other_df).withColumn(
        COPY_COUNT_COLUMN, -F.col(COPY_COUNT_COLUMN)
    )
    grouped = df.unionByName(negated_df).groupBy(df.drop(COPY_COUNT_COLUMN).columns)
    return grouped.agg(F.sum(COPY_COUNT_COLUMN).alias(COPY_COUNT_COLUMN)).filter(
        F.col(COPY_COUNT_COLUMN) > 0
    )


def expand_copies(df: DataFrame) -> DataFrame:
    """Replicate each row by its copy count. Large counts are split across tasks to avoid skew."""
    if COPY_COUNT_COLUMN not in df.columns:
        return df
    spark = df.sparkSession
    copy_count = F.col(COPY_COUNT_COLUMN)
    chunk_size = get_hot_key_threshold(spark)
    chunks_df = (
        df.filter(copy_count > chunk_size)
        .withColumn(
            COPY_COUNT_COLUMN,
            F.explode(F.sequence(copy_count, F.lit(1), F.lit(-chunk_size))),
        )
        .withColumn(COPY_COUNT_COLUMN, F.least(copy_count, F.lit(chunk_size)))
        .repartition(get_shuffle_partitions(spark))
    )
    bounded_df = df.filter(copy_count <= chunk_size).union(chunks_df)
    return bounded_df.withColumn(
        COPY_COUNT_COLUMN, F.explode(F.sequence(F.lit(1), copy_count))
    ).drop(COPY_COUNT_COLUMN)
