"""An exact similarity join for strings within edit distance 2, without a cross join.

If a string is split into four segments, two edits leave at least two of them unchanged. Each choice
of unchanged segments serves as a blocking key. An oversized block, such as one caused by a common
suffix like "Holdings Ltd", is neither expanded into pairs nor truncated. Its members can differ
only in the two remaining segments (the `open` column), so those are split and blocked in the same
way. The remaining text halves with every iteration.
"""

from functools import reduce
from itertools import combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.operators.joins import lookup_join
from revtally.storage.scratch import materialize, materialize_with_metrics

MAX_EDITS = 2
PARTS = 4
MAX_PARTNERS = 16


def find_fuzzy_matches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all (`left_text`, `right_text`, `distance`) pairs within `MAX_EDITS` edits.

    Each input has a single string column. An edit inserts, deletes or replaces one code point.
    Inputs are deduplicated and nulls are ignored.
    """
    tagged_dfs = [
        df.toDF("text").dropna().withColumn("is_left", F.lit(is_left))
        for df, is_left in ((left, True), (right, False))
    ]
    initial_cols = {"block": F.lit(0).cast("bigint"), "open": F.col("text")}
    blocked_df = materialize(
        reduce(DataFrame.union, tagged_dfs).distinct()
    ).withColumns(initial_cols)
    candidate_dfs = []
    while True:
        blocked_df, metrics = materialize_with_metrics(
            _flag_oversized_blocks(_refine_blocks(blocked_df)),
            crowded=F.count_if("crowded"),
        )
        candidate_dfs.append(
            _generate_candidate_pairs(blocked_df.filter("not crowded"))
        )
        if not metrics["crowded"]:
            break
        blocked_df = blocked_df.filter("crowded")
    distance = F.levenshtein("left_text", "right_text", MAX_EDITS)
    pairs_df = reduce(DataFrame.union, candidate_dfs).withColumn("distance", distance)
    return pairs_df.filter(F.col("distance") >= 0).distinct()


def _split_points_sql(length_deltas: list[tuple[int, int]]) -> str:
    """Build a SQL array of every choice of two editable segments, for each pair of length deltas.

    Each struct holds the four segment boundaries of the two editable spans, then the length delta
    of each span. Adjacent segments merge into one span, leaving the other span empty.
    """
    splits = {
        (
            (first, first, first, second + 1, 0, first_delta + second_delta)
            if second == first + 1
            else (first, first + 1, second, second + 1, first_delta, second_delta)
        )
        for (first, second), (first_delta, second_delta) in product(
            combinations(range(PARTS), 2), length_deltas
        )
    }
    return f"array({', '.join(f'struct{split}' for split in sorted(splits))})"


def _refine_blocks(blocked_df: DataFrame) -> DataFrame:
    """Split each block into sub-blocks keyed by the unchanged segments of the `open` text.

    The left string determines the split points. A right string tries length deltas of -1, 0 and 1
    for each editable segment, which covers every length that a matching left string can have.
    """
    left_splits = _split_points_sql([(0, 0)])
    right_splits = _split_points_sql(list(product((-1, 0, 1), repeat=2)))
    splits = F.inline(F.expr(f"if(is_left, {left_splits}, {right_splits})"))
    first_delta = F.col("growth_one")
    second_delta = F.col("growth_two")
    left_length = F.length("open") - first_delta - second_delta
    offsets = {
        "start_one": 0,
        "end_one": first_delta,
        "start_two": first_delta,
        "end_two": first_delta + second_delta,
    }
    positions = {
        f"at_{boundary}": (left_length * F.col(boundary) / PARTS).cast("int") + offset
        for boundary, offset in offsets.items()
    }
    prefix, first_span, middle, second_span, suffix = (
        F.substring("open", start + 1, end - start)
        for start, end in pairwise([F.lit(0), *map(F.col, positions), F.length("open")])
    )
    return (
        blocked_df.select("*", splits.alias(*offsets, "growth_one", "growth_two"))
        .withColumns(positions)
        .filter(left_length >= 0)
        .filter("at_start_one <= at_end_one and at_start_two <= at_end_two")
        .select(
            "text",
            "is_left",
            F.xxhash64("block", left_length, *offsets, prefix, middle, suffix).alias(
                "block"
            ),
            F.concat(first_span, second_span).alias("open"),
        )
    )


def _flag_oversized_blocks(blocked_df: DataFrame) -> DataFrame:
    """Keep the blocks with strings from both sides, and flag those that need another iteration.

    Once `open` has at most two characters, nearly all of a block's pairs are true matches.
    """
    is_left = F.col("is_left")
    block_stats_df = blocked_df.groupBy("block").agg(
        F.least(F.count_if(is_left), F.count_if(~is_left)).alias("partners"),
        F.max(F.when(is_left, F.length("open"))).alias("open_length"),
    )
    is_oversized = (F.col("partners") > MAX_PARTNERS) & (
        F.col("open_length") > MAX_EDITS
    )
    shared_blocks_df = block_stats_df.filter(F.col("partners") > 0).select(
        "block", is_oversized.alias("crowded")
    )
    return lookup_join(blocked_df, shared_blocks_df, ["block"], "inner")


def _generate_candidate_pairs(blocked_df: DataFrame) -> DataFrame:
    left = blocked_df.filter("is_left").select(
        "block", F.col("text").alias("left_text")
    )
    right = blocked_df.filter("not is_left").select(
        "block", F.col("text").alias("right_text")
    )
    return left.join(right, "block").drop("block")
