"""Tests for Pfair source mixing: the deviation bound and document selection."""

import math
import random
from collections import Counter

import pytest

from revtally.llm.mixing import (
    MixtureConfig,
    mix_sources,
    build_pfair_schedule,
    compute_tempered_quotas,
)
from tests.llm.corpus import make_documents_df, with_colliding_columns
from tests.support.compare import assert_same_rows


def make_corpus(spark, sizes: dict[str | None, int]):
    return make_documents_df(
        spark, [(n, None, None, s) for n, s in enumerate(Counter(sizes).elements())]
    )


def max_weight_deviation(schedule: list, weights: dict) -> float:
    counts = Counter()
    total_weight = sum(weights.values())
    max_deviation = 0.0
    for n_slots, source in enumerate(schedule, 1):
        counts[source] += 1
        max_deviation = max(
            max_deviation,
            *(abs(counts[n] - n_slots * w / total_weight) for n, w in weights.items()),
        )
    return max_deviation


@pytest.mark.parametrize(
    "weights",
    [[1], [1, 1], [10] + [1] * 10, random.Random(0).choices(range(1, 90), k=25)],
)
def test_schedule_deviation_stays_below_one_block(spark, weights):
    schedule = build_pfair_schedule(spark, weights).orderBy("slot").collect()

    assert [row.slot for row in schedule] == list(range(sum(weights)))
    assert (
        max_weight_deviation([row.lane for row in schedule], dict(enumerate(weights)))
        < 1
    )


def test_mix_follows_weights_until_a_source_is_exhausted(cramped):
    weights = {"web": 5, "books": 3, "code": 2}
    docs_df = make_corpus(cramped, {"web": 900, "books": 90, "code": 300})

    rows = (
        mix_sources(docs_df, MixtureConfig(weights, block_size=3))
        .orderBy("position")
        .collect()
    )

    mixed_rows = [row for row in rows if row.in_mix]
    assert len(rows) == 1290 and all(
        row.release <= row.slot < row.deadline for row in rows
    )
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    assert Counter(row.source for row in mixed_rows) == {
        "web": 153,
        "books": 90,
        "code": 60,
    }
    assert max_weight_deviation([row.source for row in mixed_rows[::3]], weights) < 1


def test_order_is_independent_of_partitioning(spark, cramped):
    sizes = {"a": 70, "b": 30}
    mixture = MixtureConfig({"a": 2, "b": 1}, slots=20)

    assert_same_rows(
        mix_sources(make_corpus(spark, sizes), mixture),
        mix_sources(make_corpus(cramped, sizes).repartition(5), mixture),
    )


def test_tempering_downsamples_only_the_large_source(spark):
    sizes = {"large": 900, "a": 120, "b": 80, "c": 24, None: 1}
    docs_df = make_corpus(spark, sizes)

    mixture = compute_tempered_quotas(docs_df, block_size=2)
    source_counts = Counter(
        row.source for row in mix_sources(docs_df, mixture).filter("in_mix").collect()
    )

    assert dict(mixture.weights.collect()) == {
        "large": 225,
        "a": 60,
        "b": 40,
        "c": 12,
        None: 1,
    }
    assert source_counts == sizes | {"large": 450}


def test_multi_segment_tempered_mix_has_no_empty_slots(spark):
    docs_df = make_corpus(spark, {"large": 3000, "a": 411, "b": 257, "c": 20, "d": 19})

    mixture = compute_tempered_quotas(docs_df, block_size=1)
    mixed_rows = (
        mix_sources(docs_df, mixture).filter("in_mix").orderBy("slot").collect()
    )

    assert dict(mixture.weights.collect()) == {
        "large": 1492,
        "a": 411,
        "b": 257,
        "c": 20,
        "d": 19,
    }
    assert [row.slot for row in mixed_rows] == list(range(mixture.slots))


def test_quotas_and_deviation_bound_hold_for_hundreds_of_sources(cramped):
    sizes = {f"large{n}": 40 for n in range(220)} | {
        f"small{n}": 1 + n % 3 for n in range(300)
    }
    quotas = {source: min(size, 27) for source, size in sizes.items()}
    docs_df = make_corpus(cramped, sizes)
    n_slots = sum(quotas.values())

    rows = (
        mix_sources(docs_df, compute_tempered_quotas(docs_df, block_size=1))
        .orderBy("slot")
        .collect()
    )

    mixed_rows = [row for row in rows if row.in_mix]
    assert Counter(row.source for row in mixed_rows) == quotas
    assert [row.slot for row in mixed_rows] == list(range(n_slots))
    assert all(row.target_share == quotas[row.source] / n_slots for row in rows)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert max_weight_deviation([row.source for row in mixed_rows], quotas) < 1


@pytest.mark.parametrize("stretch", [1, 7, 100])
def test_segmented_schedule_matches_earliest_deadline_first(spark, stretch):
    weights = [1, 400, 2, 3, *random.Random(stretch).choices(range(1, 60), k=12)]
    period = sum(weights)
    counts = Counter()
    expected = []
    for slot in range(period):
        eligible_sources = [
            n
            for n, weight in enumerate(weights)
            if counts[n] * period // weight <= slot
        ]
        source = min(
            eligible_sources,
            key=lambda n: math.ceil((counts[n] + 1) * period / weights[n]),
        )
        expected.append((source, counts[source], slot))
        counts[source] += 1

    assert_same_rows(build_pfair_schedule(spark, weights, stretch), expected)


def test_large_mix_fills_every_quota(spark):
    sizes = {"large": 12_000, "a": 4001, "b": 1999, "c": 23, "d": 2}
    docs_df = make_corpus(spark, sizes)

    mixed_rows = (
        mix_sources(docs_df, compute_tempered_quotas(docs_df, block_size=1))
        .filter("in_mix")
        .collect()
    )

    assert Counter(row.source for row in mixed_rows) == sizes | {
        "large": 6578,
        "a": 3798,
    }
    assert sorted(row.slot for row in mixed_rows) == list(range(len(mixed_rows)))


def test_edge_case_rows(spark):
    rows = [(1, "", None, "a"), (1, "x" * 10**6, None, "a"), (None, None, None, "a")]
    rows += [(2, None, None, None), (3, None, None, "muted")]
    mixture = MixtureConfig({"a": 1, None: 1, "muted": 0}, slots=10, block_size=1)

    result_df = mix_sources(
        with_colliding_columns(make_documents_df(spark, rows)), mixture
    )

    assert_same_rows(
        result_df.select("doc_id", "target_share", "slot", "in_mix"),
        [
            (None, 0.5, 0, True),
            (2, 0.5, 1, True),
            (1, 0.5, 2, True),
            (3, 0.0, None, False),
        ],
    )


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])

    assert mix_sources(empty_df, compute_tempered_quotas(empty_df)).collect() == []
    assert mix_sources(empty_df, MixtureConfig({"a": 1})).collect() == []


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}, {"a": 10**6}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(weights)
