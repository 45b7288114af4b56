"""Suffix array and longest common prefix (LCP) construction over many sequences, using DataFrames.

Prefix doubling (Manber and Myers, 1993) ranks the suffixes by their first symbol, then by pairs of
ranks, and so on. Each pass here performs several doublings at once by ranking tuples, and sequences
fully covered by the ranked prefixes are discarded from later passes (Dementiev et al., 2008). Only
distinct tuples are sorted, so very frequent symbols or sequences do not cause partition skew.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtally.llm.frames import materialize, materialize_and_count
from revtally.operators.joins import lookup_join

# Sentinel rank for positions past the end of a sequence. Sorts before all other ranks.
_END_RANK = -1


def assign_ranks(values: DataFrame) -> DataFrame:
    """Add an order-preserving, non-consecutive `rank` to a single column of distinct values."""
    (col_name,) = values.columns
    sorted_values = values.repartitionByRange(col_name).sortWithinPartitions(col_name)
    return materialize(
        sorted_values.withColumn("rank", F.monotonically_increasing_id())
    )


def build_suffix_array(symbols: DataFrame, doublings_per_pass: int = 3) -> DataFrame:
    """Sort the suffixes starting at each row of `symbols`.

    Each input row holds the `rank` of the symbol at `pos` in `doc_id`, the `length` of its suffix,
    and the `sequence_length` of the run of consecutive positions it belongs to. The result adds
    `slice` and `place`, which define the sort order, `previous_doc_id`, and `lcp`, the length of
    the prefix shared with the preceding suffix. Equal suffixes are adjacent.
    The number of slices is at most the number of shuffle partitions.
    """
    tuple_size = 2**doublings_per_pass
    active = symbols.withColumn("ranks", F.array("rank"))
    finished = []
    tuples_by_level = []
    prefix_length = 1
    while True:
        finished.append(active.filter(F.col("sequence_length") <= prefix_length))
        pending = active.filter(F.col("sequence_length") > prefix_length)
        with_tuples, count = materialize_and_count(
            pending.withColumn("tuple", _rank_tuple(prefix_length, tuple_size))
        )
        if not count:
            break
        tuples_by_level.append(with_tuples.select("doc_id", "pos", "tuple"))
        ranked = lookup_join(
            with_tuples.drop("rank"),
            assign_ranks(with_tuples.select("tuple").distinct()),
            ["tuple"],
        )
        active = ranked.withColumn(
            "ranks", F.array_append("ranks", F.col("rank"))
        ).drop("tuple")
        prefix_length *= tuple_size
    suffixes = reduce(DataFrame.unionByName, finished).drop("rank")
    return _with_lcp(_with_previous_suffix(suffixes), tuples_by_level, tuple_size)


def _rank_tuple(prefix_length: int, tuple_size: int) -> Column:
    doc_window = Window.partitionBy("doc_id").orderBy("pos")
    return F.array(
        [
            F.when(
                F.col("length") > offset, F.lead("rank", offset).over(doc_window)
            ).otherwise(_END_RANK)
            for offset in range(0, prefix_length * tuple_size, prefix_length)
        ]
    )


def _with_previous_suffix(suffixes: DataFrame) -> DataFrame:
    """Range-partition and sort the suffixes, adding each one's predecessor in the global order.

    The predecessor of a partition's first suffix is the last suffix of the previous partition.
    """
    sort_cols = ["ranks", "doc_id", "pos"]
    partitioned = materialize(
        suffixes.repartitionByRange(*sort_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    suffix = F.struct(*sort_cols, "length")
    boundaries = (
        partitioned.groupBy("slice")
        .agg(F.max(suffix).alias("last"))
        .select("slice", F.lag("last").over(Window.orderBy("slice")).alias("border"))
    )
    # One row per slice, so it is safe to broadcast.
    with_boundaries = partitioned.join(F.broadcast(boundaries), "slice")
    slice_window = Window.partitionBy("slice").orderBy(sort_cols)
    previous = F.coalesce(F.lag(suffix).over(slice_window), "border")
    numbered = with_boundaries.withColumns(
        {"place": F.row_number().over(slice_window), "previous": previous}
    )
    return materialize(numbered.drop("border"))


def _with_lcp(
    suffixes: DataFrame, tuples_by_level: list[DataFrame], tuple_size: int
) -> DataFrame:
    """Add `lcp`, the length of the longest common prefix with the preceding suffix.

    Most adjacent suffixes differ at the first symbol or not at all. The rest are resolved level by
    level, working down from the pass in which their ranks first differed.
    """
    suffixes = suffixes.withColumn(
        "parted", _first_mismatch_index("ranks", "previous.ranks")
    )
    min_length = F.least("length", "previous.length")
    trivial_pairs = suffixes.filter(
        F.isnull("parted") | (F.col("parted") <= 0)
    ).withColumn("lcp", F.when(F.col("parted") < 0, min_length).otherwise(0))
    active_pairs = trivial_pairs.limit(0)
    for level, level_tuples in reversed(list(enumerate(tuples_by_level))):
        new_pairs = suffixes.filter(F.col("parted") == level + 1).withColumn(
            "lcp", F.lit(0)
        )
        active_pairs = active_pairs.unionByName(new_pairs)
        for tuple_col, prefix in (("own", ""), ("other", "previous.")):
            keys = {
                "at_doc": F.col(f"{prefix}doc_id"),
                "at": F.col(f"{prefix}pos") + F.col("lcp"),
            }
            active_pairs = lookup_join(
                active_pairs.withColumns(keys),
                level_tuples.toDF(*keys, tuple_col),
                list(keys),
            )
        num_matching = F.coalesce(_first_mismatch_index("own", "other"), F.lit(0))
        active_pairs = active_pairs.withColumn(
            "lcp", F.col("lcp") + num_matching * tuple_size**level
        )
        active_pairs = active_pairs.drop("own", "other", "at_doc", "at")
    return (
        trivial_pairs.unionByName(materialize(active_pairs))
        .withColumn("previous_doc_id", F.col("previous.doc_id"))
        .drop("ranks", "previous", "parted")
    )


def _first_mismatch_index(left_col: str, right_col: str) -> Column:
    """Return the first index where the arrays hold different non-null values, or -1 if none."""
    is_equal = F.zip_with(left_col, right_col, lambda x, y: x == y)
    return F.array_position(is_equal, False).cast("int") - 1
