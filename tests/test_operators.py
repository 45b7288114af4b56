"""Test the generic operators against brute-force results, with and without hot keys."""

from collections import Counter
from decimal import Decimal
from random import Random
from statistics import median_high, median_low

import pytest
from pyspark.sql import functions as F

from revtally import policy
from revtally.operators import checks, hot_keys
from revtally.operators.cleansing import cleanse, standardize_columns, split
from revtally.operators.joins import (
    lookup_join,
    full_join_many_to_one,
    salted_lookup_join,
)
from revtally.operators.ranking import (
    compute_median_bounds,
    with_global_ranking,
    with_group_ranking,
)
from revtally.operators.sequences import SkewAwareWindow
from revtally.operators.sorting import sort_with_salt
from revtally.operators.versions import get_max_row_per_key
from tests.support.compare import assert_same_rows, values
from tests.support.tables import make_df

SCHEMA = "team string, step int, value int"


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate skewed rows with ties and nulls: two large teams (one null) and many small ones."""
    rng = Random(2)
    teams = ["big"] * 12 + [None] * 8 + list("abcdefghijklmnopqrst")
    return [
        (rng.choice(teams), n, rng.choice([None, *range(-3, 9)])) for n in range(150)
    ]


def total(numbers) -> int | None:
    non_null = [number for number in numbers if number is not None]
    return sum(non_null) if non_null else None


def test_only_high_frequency_keys_are_hot(spark, cramped, rows):
    assert hot_keys.HotKeys(make_df(cramped, SCHEMA, rows), ["team"])
    assert not hot_keys.HotKeys(make_df(cramped, SCHEMA, rows), ["step"])
    assert not hot_keys.HotKeys(make_df(spark, SCHEMA, rows), ["team"])


@pytest.mark.parametrize("listed_keys", [1000, 1])
def test_lag_values_and_running_sums(session, rows, monkeypatch, listed_keys):
    monkeypatch.setattr(hot_keys, "_MAX_LISTED_KEYS", listed_keys)
    df = make_df(session, SCHEMA, rows).withColumn("half", F.col("step") >= 75)
    window = SkewAwareWindow(df, ["team"], ["step"])

    result_df = window.with_previous(df, last="value", third_last=("value", 3))
    result_df = window.with_running_sum(result_df, restart="half", so_far="value")

    expected = []
    for team, step, value in rows:
        frame_rows = [row for row in rows if row[0] == team and row[1] <= step]
        preceding = [None] * 3 + [row[2] for row in frame_rows[:-1]]
        running_sum = total(
            row[2] for row in frame_rows if (row[1] >= 75) == (step >= 75)
        )
        expected.append(
            (team, step, value, step >= 75, preceding[-1], preceding[-3], running_sum)
        )
    assert_same_rows(result_df, expected)


def reference_rank_stats(value: int | None, group: list[tuple]) -> tuple:
    """Return a value's rank, cumulative sum, group total and dense rank, in descending order."""
    non_null = [row[2] for row in group if row[2] is not None]
    greater = [other for other in non_null if value is None or other > value]
    greater_or_equal = greater + [other for other in non_null if other == value]
    return (
        len(greater) + 1,
        total(greater_or_equal),
        total(non_null),
        len(set(greater)) + 1,
    )


def test_group_ranking(session, rows):
    ranked_df = with_group_ranking(
        make_df(session, SCHEMA, rows), "value", ["team"], "its"
    )

    assert_same_rows(
        ranked_df.select(
            "step", "its_rank", "its_cumulative", "its_total", "its_dense_rank"
        ),
        [
            (n, *reference_rank_stats(value, [row for row in rows if row[0] == team]))
            for team, n, value in rows
        ],
    )


@pytest.mark.parametrize("partitions", [1, 3, 8, 8000])
def test_global_ranking(spark, rows, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)

    ranked_df = with_global_ranking(make_df(session, SCHEMA, rows), "value", "its")

    assert_same_rows(
        ranked_df.select("step", "its_rank", "its_cumulative", "its_total"),
        [(step, *reference_rank_stats(value, rows)[:3]) for _, step, value in rows],
    )


def test_median_bounds(cramped, rows):
    histogram_df = (
        make_df(cramped, SCHEMA, rows)
        .dropna(subset="value")
        .groupBy("team", "value")
        .count()
    )
    groups = {}
    for team, _, value in rows:
        if value is not None:
            groups.setdefault(team, []).append(value)

    expected = [
        (team, median_low(group), median_high(group)) for team, group in groups.items()
    ]
    assert_same_rows(compute_median_bounds(histogram_df, "value", ["team"]), expected)


def test_lookup_join_matches_null_keys_only_when_enabled(session):
    fact_df = make_df(session, "key bigint", [(1,), (1,), (2,), (None,)])
    lookup_df = make_df(session, "key int, label string", [(1, "one"), (None, "none")])

    assert Counter(
        row.label for row in lookup_join(fact_df, lookup_df, ["key"]).collect()
    ) == {
        "one": 2,
        None: 2,
    }
    null_safe_df = lookup_join(fact_df, lookup_df, ["key"], "inner", match_nulls=True)
    assert_same_rows(null_safe_df, [(1, "one"), (1, "one"), (None, "none")])


def max_partition_size(df) -> int:
    return max(map(len, df.rdd.glom().collect()))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cramped, rows, how):
    fact_df = make_df(cramped, SCHEMA, rows)
    lookup_df = make_df(
        cramped, "team string, label int", [("big", 1), (None, 2), ("a", 3)]
    )

    salted_df = salted_lookup_join(fact_df, lookup_df, ["team"], how, match_nulls=True)
    assert_same_rows(
        salted_df, lookup_join(fact_df, lookup_df, ["team"], how, match_nulls=True)
    )


def test_join_sort_and_rank_spread_duplicate_rows_across_partitions(cramped):
    duplicates_df = cramped.range(0, 3000, 1, 30).selectExpr("sign(id + 1) as key")
    lookup_df = make_df(cramped, "key int, label string", [(1, "one")])

    joined_df = salted_lookup_join(duplicates_df, lookup_df, ["key"], "inner")

    assert joined_df.count() == 3000
    assert max_partition_size(joined_df) < 2000
    assert max_partition_size(sort_with_salt(duplicates_df, "key")) < 2000
    assert max_partition_size(with_global_ranking(duplicates_df, "key", "its")) < 2000


def test_full_join_keeps_unmatched_rows_from_both_sides(spark):
    fact_df = make_df(
        spark, "key int, fact string", [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    )
    lookup_df = make_df(
        spark, "key int, entry string", [(1, "x"), (3, "y"), (None, "z")]
    )

    assert_same_rows(
        full_join_many_to_one(fact_df, lookup_df, ["key"]),
        [
            *[(1, "a", "x", "matched")] * 2,
            *[(2, "b", None, "left_only"), (None, "c", None, "left_only")],
            *[(3, None, "y", "right_only"), (None, None, "z", "right_only")],
        ],
    )


def test_max_row_per_key_does_not_mix_values_across_rows(spark):
    versions = [("a", None, 9), ("a", 2, None), ("a", 1, 8), (None, 1, 1), (None, 1, 2)]

    max_rows_df = get_max_row_per_key(
        make_df(spark, SCHEMA, versions), ["team"], ["step"]
    )
    assert_same_rows(max_rows_df, [("a", 2, None), (None, 1, 2)])


def test_standardize_columns_and_cleanse(spark):
    raw_df = make_df(
        spark,
        "name string, Opp_Amt string, speaks string, note string",
        [(" Ada ", " 12.5 ", " YES", "x"), ("  ", "n/a", "true", "y")],
    )
    column_types = {"name": "string", "Opp_Amt": "decimal(18,2)", "speaks": "boolean"}

    cleansed_df = cleanse(
        standardize_columns(raw_df, column_types, {"Opp_Amt": "amount"})
    )
    assert cleansed_df.dtypes == list(
        zip(["name", "amount", "speaks"], column_types.values())
    )
    assert_same_rows(cleansed_df, [("Ada", Decimal("12.50"), True), (None, 0, None)])


def test_split_preserves_rows_with_null_condition(spark, rows):
    positive_df, remaining_df = split(make_df(spark, SCHEMA, rows), F.col("value") > 0)

    assert all(row.value > 0 for row in positive_df.collect())
    assert_same_rows(positive_df.union(remaining_df), rows)


@pytest.mark.parametrize("strict", [False, True])
def test_stage_validation_status_reflects_row_count_change(spark, strict):
    row_counts = {
        "read": 200,
        "joined": 210,
        "checked": 208,
        "filtered": 0,
        "refilled": 5,
    }
    counts_df = checks.count_stage_rows(
        {name: spark.range(size) for name, size in row_counts.items()}
    )

    stages_df = checks.compare_stage_counts(counts_df, strict=strict)
    assert values(stages_df, "stage", "row_count") == row_counts
    assert values(stages_df, "stage", "validation_status") == {
        "read": policy.SOURCE_STAGE,
        "joined": "WARNING: >1% row change - review",
        "checked": "OK",
        "filtered": policy.ROW_CHANGE_ALERT,
        "refilled": policy.ROW_CHANGE_ALERT if strict else "OK",
    }
