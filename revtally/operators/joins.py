"""Joins that handle hot keys without losing records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtally.operators.hot_keys import (
    HotKeys,
    get_hot_key_threshold,
    estimate_size_bytes,
)
from revtally.session import get_shuffle_partitions
from revtally.storage.scratch import materialize

# Number of salt buckets that a hot key's rows are distributed across.
NUM_SALTS = 1024

MATCHED = "matched"
LEFT_ONLY = "left_only"
RIGHT_ONLY = "right_only"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df` many-to-one to `lookup_df`, which must have at most one row per join key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    (AQE) splits skewed partitions, but only if both sides come directly from a shuffle, which a
    lookup table aggregated by the same key does not. Adding the key's hash to the join key forces a
    dedicated shuffle on both sides, so skew handling applies regardless of the surrounding plan.
    """
    key_aliases = {name: f"_entry_{name}" for name in join_keys}
    dtypes = dict(df.dtypes)
    key_sql = ", ".join(f"`{name}`" for name in join_keys)
    lookup_key_sql = ", ".join(
        f"try_cast(`{key_aliases[name]}` as {dtypes[name]})" for name in join_keys
    )
    equality_op = "<=>" if match_nulls else "="
    conditions = [f"xxhash64({key_sql}) = xxhash64({lookup_key_sql})"]
    conditions += [
        f"`{name}` {equality_op} `{alias}`" for name, alias in key_aliases.items()
    ]
    renamed_df = lookup_df.withColumnsRenamed(key_aliases)
    return df.join(renamed_df, F.expr(" and ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Run `lookup_join` with hot-key salting, for unaggregated input that may contain duplicates.

    AQE detects skew by compressed size, and duplicate rows compress to almost nothing. Hot keys are
    therefore detected by row count in `source`, which defaults to `df`. Their rows are salted by
    input partition id, which is stable across task retries, and only their lookup rows are
    replicated once per salt. Salting is skipped if the lookup table is small enough to broadcast.
    """
    broadcast_threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if estimate_size_bytes(lookup_df) <= broadcast_threshold:
        return lookup_join(df, lookup_df, join_keys, how, match_nulls=match_nulls)
    hot_keys = HotKeys(df if source is None else source, join_keys)
    if not hot_keys:
        return lookup_join(df, lookup_df, join_keys, how, match_nulls=match_nulls)
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    hot_keys_df = hot_keys.unlisted()
    if hot_keys_df is not None:
        hot_keys_df = materialize(hot_keys_df.toDF("_hash")).withColumn(
            "_salts", F.lit(NUM_SALTS)
        )

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        if hot_keys_df is None:
            return side_df.withColumn(
                "_salts", F.when(hot_keys.is_listed(), NUM_SALTS).otherwise(1)
            )
        hashed_df = side_df.withColumns(
            {"_hash": hot_keys.hash, "_salt": F.spark_partition_id() % NUM_SALTS}
        )
        tagged_df = lookup_join(
            hashed_df,
            hot_keys_df.withColumn("_salt", exploded_salts),
            ["_hash", "_salt"],
        )
        return tagged_df.fillna({"_salts": 1}).drop("_hash", "_salt")

    salted_df = with_salt_count(df.withColumn("_origin", F.spark_partition_id()))
    salted_df = salted_df.withColumn("_salt", F.col("_origin") % F.col("_salts"))
    replicated_df = (
        with_salt_count(lookup_df).withColumn("_salt", exploded_salts).drop("_salts")
    )
    joined_df = lookup_join(
        salted_df, replicated_df, [*join_keys, "_salt"], how, match_nulls=match_nulls
    )
    return joined_df.drop("_origin", "_salts", "_salt")


def join_many_to_many(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Inner join two deduplicated DataFrames many-to-many. Each input is read twice.

    A key with many rows on both sides has a small input but a large output, so Spark would process
    it in a single task. To avoid that, keys are salted according to their output size.
    """
    count_dfs = [
        df.groupBy(join_keys).count().toDF(*join_keys, name)
        for df, name in ((left_df, "l"), (right_df, "r"))
    ]
    required_salts = F.ceil(
        F.col("l") / get_hot_key_threshold(left_df.sparkSession) * F.col("r")
    )
    key_counts_df = count_dfs[0].join(count_dfs[1], join_keys)
    salt_counts_df = materialize(
        key_counts_df.select(*join_keys, F.least(required_salts, "l").alias("_salts"))
    )
    hash_salt = F.pmod(F.xxhash64(*left_df.columns), "_salts")
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_df, replicated_df = (
        lookup_join(df, salt_counts_df, join_keys, "inner")
        .withColumn("_salt", salt)
        .drop("_salts")
        .repartition(get_shuffle_partitions(left_df.sparkSession), *join_keys, "_salt")
        for df, salt in ((left_df, hash_salt), (right_df, exploded_salts))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"]).drop("_salt")


def full_join_one_to_one(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Full outer join two DataFrames with unique keys; `side` records where each key was found.

    Inputs that were just aggregated by the join key need no additional shuffle. Null keys never
    match and are kept, once per side.
    """
    marker = F.lit(True)
    joined_df = left_df.withColumn("_left", marker).join(
        right_df.withColumn("_right", marker), join_keys, "full"
    )
    side = F.when(F.isnull("_left"), RIGHT_ONLY).when(F.isnull("_right"), LEFT_ONLY)
    return joined_df.withColumn("side", side.otherwise(MATCHED)).drop("_left", "_right")


def full_join_many_to_one(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Full outer join like `full_join_one_to_one`, but allow duplicate keys on the left side.

    Spark can neither broadcast a full outer join nor split its skewed partitions. This uses a left
    join instead, and finds unmatched lookup rows with an anti join on the distinct keys of `df`.
    """
    tagged_df = lookup_df.withColumn("side", F.lit(MATCHED))
    joined_df = salted_lookup_join(df, tagged_df, join_keys).fillna({"side": LEFT_ONLY})
    unmatched_df = lookup_df.join(
        df.select(join_keys).distinct(), join_keys, "left_anti"
    )
    return joined_df.unionByName(
        unmatched_df.withColumn("side", F.lit(RIGHT_ONLY)), allowMissingColumns=True
    )


def has_join_side(side: str) -> Column:
    """Return a predicate on the `side` of `full_join_one_to_one` or `full_join_many_to_one`."""
    return F.col("side") == side
