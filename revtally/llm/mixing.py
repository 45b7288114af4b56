"""Interleave sources to match target weights using Pfair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. For a source of weight w, block j is released at slot
floor(j / w) and due before slot ceil((j + 1) / w), and each slot is assigned to the released block
with the earliest deadline. After any t slots, a source's block count differs from w * t by less
than one. With integer weights the schedule is periodic, so one period is enough to place every
block in the corpus.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm.frames import bind_value, deduplicate_by_id, materialize
from revtally.operators.joins import salted_lookup_join
from revtally.operators.sequences import with_sliced_sums
from revtally.session import get_shuffle_partitions

# Limits the broadcast size: with explicit weights, one row is broadcast per slot in the period.
MAX_PERIOD = 10_000


@dataclass(frozen=True)
class MixtureConfig:
    """Integer target `weights` by source, for a mix of `slots` blocks of `block_size` documents.

    The weight under the None key is shared by the null source and all unlisted sources. If `slots`
    is not set, the mix ends as soon as any source is exhausted.
    """

    weights: Mapping[str | None, int]
    slots: int | None = None
    block_size: int = 4

    def __post_init__(self):
        if (
            min(self.weights.values(), default=0) < 0
            or not 0 < self.period <= MAX_PERIOD
        ):
            raise ValueError(
                f"weights must not be negative, and must add up to 1 to {MAX_PERIOD}"
            )

    @property
    def period(self) -> int:
        """The number of slots after which the schedule repeats."""
        return sum(self.weights.values())


@dataclass(frozen=True)
class SourceQuotas:
    """Quotas for a mix of `slots` blocks: each `source` in `weights` gets `weight` blocks."""

    weights: DataFrame
    slots: int
    block_size: int = 4


def compute_tempered_quotas(docs: DataFrame, block_size: int = 4) -> SourceQuotas:
    """Compute quotas that downsample large sources without repeating any document.

    For a source larger than the mean, the quota is the geometric mean of its size and the mean
    size, which is sampling at temperature 2. For the others, the quota is their size. Every source,
    including the null source, gets its own weight: its quota rounded up to whole blocks.
    """
    source_counts = materialize(
        deduplicate_by_id(docs.select("doc_id", "source")).groupBy("source").count()
    )
    (mean_count,) = source_counts.agg(F.avg("count")).first()
    quota = F.ceil(F.least("count", F.sqrt(F.col("count") * (mean_count or 0))))
    weights = source_counts.select("source", F.ceil(quota / block_size).alias("weight"))
    (num_slots,) = weights.agg(F.sum("weight")).first()
    return SourceQuotas(weights, num_slots or 0, block_size)


def mix_sources(
    docs: DataFrame, mixture: MixtureConfig | SourceQuotas, seed: int = 0
) -> DataFrame:
    """Assign each document a position in the mix.

    Returns `doc_id`, `source`, `block`, `slot`, `position` and `in_mix`, along with `target_share`
    (the source's weight as a fraction) and the window [`release`, `deadline`) containing the slot.
    To read the mix, filter on `in_mix` and order by `position`. A source exhausted before
    `mixture.slots` leaves its remaining slots empty, and a source with no weight gets no slots.

    Only `doc_id` and `source` are read. Rows are deduplicated by `doc_id`, and rows with a null ID
    sort first within their source. Deadline ties go to the source listed first. With
    `SourceQuotas` they go to the higher weight, and sources of equal weight are scheduled
    round-robin by name.
    """
    queued = deduplicate_by_id(docs.select("doc_id", "source")).withColumn(
        "luck", F.when(F.isnotnull("doc_id"), _shuffle_key(seed))
    )
    schedule_fn = (
        _schedule_by_quotas
        if isinstance(mixture, SourceQuotas)
        else _schedule_by_weights
    )
    scheduled, period, num_slots = schedule_fn(queued, mixture)
    block_size = mixture.block_size
    return scheduled.selectExpr(
        "doc_id",
        "source",
        f"coalesce(weight / {period}, 0) as target_share",
        "block",
        f"block * {period} div weight as release",
        f"((block + 1) * {period} + weight - 1) div weight as deadline",
        "slot",
        f"slot * {block_size} + (reached - 1) % {block_size} as position",
        f"(slot < {num_slots}) is true as in_mix",
    )


def build_pfair_schedule(
    spark: SparkSession, weights: list[int], segment_size: int = 1000
) -> DataFrame:
    """Build one period of the earliest-deadline-first schedule as `lane`, `turn` and `slot` rows.

    `lane` is an index into `weights`, and `turn` is the lane's block index within the period.
    Segments of `segment_size` slots are scheduled in parallel; their size does not affect the result.
    """
    period = sum(weights)
    lane_weights = _long_array_literal(weights)

    def assign_slot(state: Column, slot: Column) -> Column:
        def get_candidate_block(turn: Column, lane: Column) -> Column:
            deadline = _ceil_div((turn + 1) * period, lane_weights[lane]).alias(
                "deadline"
            )
            block = F.struct(
                deadline, lane.alias("lane"), turn.alias("turn"), slot.alias("slot")
            )
            return F.when(turn * period < (slot + 1) * lane_weights[lane], block)

        def append_block(block: Column) -> Column:
            counts = F.transform(
                state["done"], lambda n, i: n + (i == block["lane"]).cast("int")
            )
            return F.struct(
                counts.alias("done"), F.array_append(state["plan"], block).alias("plan")
            )

        return bind_value(
            F.array_min(F.transform(state["done"], get_candidate_block)), append_block
        )

    empty_plan = F.array().cast(
        "array<struct<deadline long, lane int, turn long, slot long>>"
    )
    initial_state = F.struct("done", empty_plan.alias("plan"))
    last_slot = F.least(F.col("first") + segment_size, F.lit(period)) - 1
    final_state = F.aggregate(
        F.sequence("first", last_slot), initial_state, assign_slot
    )
    first_slots, initial_counts = zip(
        *_compute_segment_starts(spark, weights, segment_size)
    )
    # Use an Arrow table because, unlike a list, it reaches the tasks without Python workers.
    segment_starts = pa.table(
        {"first": first_slots, "done": pa.array(initial_counts, pa.list_(pa.int64()))}
    )
    return (
        spark.createDataFrame(segment_starts)
        .filter(F.col("first") < period)
        .repartition(get_shuffle_partitions(spark), "first")
        .select(F.inline(final_state["plan"]))
        .drop("deadline")
    )


def _compute_segment_starts(
    spark: SparkSession, weights: list[int], segment_size: int
) -> list[tuple[int, list[int]]]:
    """Return each segment's first slot and the number of blocks scheduled per lane before it.

    Blocks due by the end of a segment are scheduled by then, leaving at most one undecided block
    per lane. These have the latest deadlines, so one is scheduled only when the number pending
    exceeds the backlog (blocks released minus slots elapsed). The backlog depends only on the
    weights, and its minima between their releases resolve all of them, so each segment collects at
    most one row per lane, plus one.
    """
    period = sum(weights)
    lane_weights = _long_array_literal(weights)
    elapsed = F.col("id")
    segment_end = _ceil_div(elapsed, F.lit(segment_size)) * segment_size
    released = F.transform(
        lane_weights, lambda weight: _ceil_div(elapsed * weight, F.lit(period))
    )
    released_undecided = F.filter(
        "released", lambda n, lane: n * period > F.col("end") * lane_weights[lane]
    )
    backlog_minima = (
        spark.range(1, max(period - 1, 0) // segment_size * segment_size + 1)
        .select(elapsed, segment_end.alias("end"), released.alias("released"))
        .groupBy("end", F.size(released_undecided).alias("opened"))
        .agg(F.min(F.aggregate("released", -elapsed, lambda acc, x: acc + x)))
    )
    segment_starts = [(0, [0] * len(weights))]
    for end, rows in groupby(sorted(backlog_minima.collect()), lambda row: row.end):
        due_counts = [end * weight // period for weight in weights]
        scheduled_counts = list(map(max, segment_starts[-1][1], due_counts))
        undecided_blocks = sorted(
            (
                turn * period // weight,
                ((turn + 1) * period + weight - 1) // weight,
                lane,
            )
            for lane, (turn, weight) in enumerate(zip(due_counts, weights))
            if end * weight % period
        )
        pending, num_seen = [], 0
        for _, num_released, backlog in rows:
            for _, deadline, lane in undecided_blocks[num_seen:num_released]:
                if scheduled_counts[lane] == due_counts[lane]:
                    heappush(pending, (deadline, lane))
            num_seen = num_released
            while len(pending) > backlog:
                scheduled_counts[heappop(pending)[1]] += 1
        segment_starts.append((end, scheduled_counts))
    return segment_starts


def _schedule_by_quotas(
    queued: DataFrame, quotas: SourceQuotas
) -> tuple[DataFrame, int, int]:
    """Return the documents with their slots, the period, and the mix length (one period).

    The k sources with the same weight share a lane of k times that weight, round-robin. Each turn's
    window lies within that of its source's block, so the Pfair bound holds for every source, and a
    mix of n slots has fewer than sqrt(2 * n) lanes regardless of the number of sources.
    """
    one = F.lit(1)
    ranked_sources = with_sliced_sums(
        quotas.weights, ["weight"], ["source"], {"seat": one}, {"seats": one}
    )
    lanes = sorted(quotas.weights.groupBy("weight").count().collect(), reverse=True)
    lane = (
        F.array_position(
            _long_array_literal([weight for weight, _ in lanes]), F.col("weight")
        )
        - 1
    )
    sources = materialize(ranked_sources.withColumn("lane", lane.cast("int")))
    schedule = materialize(
        build_pfair_schedule(
            queued.sparkSession, [weight * count for weight, count in lanes]
        )
    )
    blocks = _assign_blocks(queued, "source", ["luck", "doc_id"], quotas.block_size)
    blocks = salted_lookup_join(
        blocks, sources, ["source"], match_nulls=True, source=queued
    )
    blocks = blocks.withColumn("turn", F.expr("block % weight * seats + seat - 1"))
    return _with_slot(blocks, schedule, quotas.slots), quotas.slots, quotas.slots


def _schedule_by_weights(
    queued: DataFrame, mixture: MixtureConfig
) -> tuple[DataFrame, int, int]:
    """Return the documents with their slots, the period, and the mix length."""
    lanes = [source for source, weight in mixture.weights.items() if weight]
    weights = [mixture.weights[source] for source in lanes]
    listed_sources = F.lit([source for source in mixture.weights if source is not None])
    is_listed = F.array_contains(listed_sources.cast("array<string>"), F.col("source"))
    source_lane = (
        F.array_position(F.lit(lanes).cast("array<string>"), F.col("source")) - 1
    )
    lane = F.when(is_listed, source_lane).otherwise(
        lanes.index(None) if None in lanes else -1
    )
    queued = queued.withColumn("lane", lane.cast("int"))

    period = mixture.period
    block_size = mixture.block_size
    schedule = F.broadcast(
        materialize(build_pfair_schedule(queued.sparkSession, weights))
    )

    def with_slot(blocks: DataFrame) -> DataFrame:
        weighted = blocks.withColumn("weight", F.get(F.lit(weights), F.col("lane")))
        return _with_slot(
            weighted.withColumn("turn", F.expr("block % weight")), schedule, period
        )

    num_slots = mixture.slots
    if num_slots is None:
        lane_counts = queued.filter("lane >= 0").groupBy("lane").count()
        missing_blocks = with_slot(
            lane_counts.withColumn(
                "block", F.expr(f"(count + {block_size - 1}) div {block_size}")
            )
        )
        first_empty_slot, num_nonempty_lanes = missing_blocks.agg(
            F.min("slot"), F.count("*")
        ).first()
        num_slots = first_empty_slot if num_nonempty_lanes == len(lanes) else 0
    return (
        with_slot(
            _assign_blocks(queued, "lane", ["luck", "doc_id", "source"], block_size)
        ),
        period,
        num_slots,
    )


def _assign_blocks(
    queued: DataFrame, partition_col: str, order_cols: list[str], block_size: int
) -> DataFrame:
    numbered = with_sliced_sums(
        queued, [partition_col], order_cols, {"reached": F.lit(1)}
    )
    return numbered.withColumn("block", F.expr(f"(reached - 1) div {block_size}"))


def _with_slot(blocks: DataFrame, schedule: DataFrame, period: int) -> DataFrame:
    joined = blocks.join(schedule, ["lane", "turn"], "left")
    return joined.withColumn("slot", F.expr(f"block div weight * {period} + slot"))


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<long>")


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend + divisor - 1, divisor)


def _shuffle_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")
