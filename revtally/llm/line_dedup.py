"""Deduplication of repeated runs of lines using a suffix array over line ids.

A repeat cannot span a unique line, so only contiguous sequences of duplicated lines are indexed.
Suffixes that start with the same run are adjacent in the array and form an LCP (longest common
prefix) interval. The run is kept at the interval's earliest occurrence and removed from the others.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtally.llm.frames import (
    bind_value,
    evaluate_once,
    deduplicate_by_id,
    materialize,
)
from revtally.llm.suffix_array import assign_ranks, build_suffix_array
from revtally.llm.words import has_word
from revtally.operators.joins import lookup_join


@dataclass(frozen=True)
class LineDedupRules:
    """Deduplication thresholds: at least `min_lines` lines, or one line of at least `long_line_chars`.

    By default, lines of any length are deduplicated. Raise `min_lines` to keep short isolated lines.
    """

    min_lines: int = 1
    long_line_chars: int = 40
    doublings_per_pass: int = 3


def remove_repeated_lines(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Remove every run of lines that also starts earlier in the same document or in a lower `doc_id`.

    Lines are split on \\n and compared exactly. Lines with no words are kept and do not interrupt a
    run. Runs are detected on the original input, so the first occurrence of every line is kept.

    Returns one row per document with `doc_id`, the remaining `text`, `n_lines`, `n_removed`,
    `removed_lines` (zero-based line numbers) and `longest_repeat` (the length of the longest run
    that also starts elsewhere). A null text stays null and has no lines. Rows with the same id are
    deduplicated, keeping the greatest text. Rows with a null id pass through unchanged. Other
    columns are not read.
    """
    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return _with_dedup_results(docs.select("doc_id", "text"), rules).select(
        "doc_id",
        "text",
        F.coalesce(F.array_size(F.split("row.text", "\n")), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        F.size(removed_lines).cast("long").alias("n_removed"),
        removed_lines.alias("removed_lines"),
        F.coalesce("longest_repeat", F.lit(0)).cast("long").alias("longest_repeat"),
    )


def strip_repeated_lines(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Deduplicate `text` as in `remove_repeated_lines`, preserving all input columns."""
    row = F.col("row").withField("text", F.col("text")).alias("row")
    return _with_dedup_results(docs, rules).select(row).select("row.*")


def _with_dedup_results(docs: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Return each document as a `row` struct, with its deduplicated `text` and repeat statistics."""
    docs = deduplicate_by_id(docs)
    suffixes = build_suffix_array(
        materialize(_build_repeated_line_symbols(docs, rules)), rules.doublings_per_pass
    )
    duplicate_positions = F.explode(
        F.sequence("pos", F.col("pos") + F.col("depth") - 1)
    ).alias("pos")
    pair_doc_ids = F.explode(F.array("doc_id", "previous_doc_id")).alias("doc_id")
    repeats_by_doc = materialize(
        _find_duplicate_suffixes(suffixes, rules.min_lines)
        .select("doc_id", duplicate_positions)
        .unionByName(
            suffixes.filter("lcp > 0").select(pair_doc_ids, "lcp"),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("pos")).alias("gone"),
            F.max("lcp").alias("longest_repeat"),
        )
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = F.when(
        F.size("gone") > 0, _remove_lines_at(F.col("row.text"), F.col("gone"))
    )
    return (
        lookup_join(rows, repeats_by_doc.hint("shuffle_hash"), ["doc_id"])
        .withColumn("shortened", evaluate_once(deduplicated))
        .withColumn("text", F.coalesce("shortened.text", "row.text"))
        .withColumn("removed_lines", F.col("shortened.numbers"))
    )


def _build_repeated_line_symbols(docs: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Build the suffix array's input symbols. Positions count only content lines (those with a word)."""
    content_lines = F.filter(F.split("text", "\n"), has_word)
    lines = materialize(
        docs.filter(F.isnotnull("doc_id"))
        .select("doc_id", F.posexplode(content_lines).alias("pos", "line"))
        .withColumn("is_long", F.length("line") >= rules.long_line_chars)
        .select("doc_id", "pos", "is_long", F.unhex(F.md5("line")).alias("digest"))
    )
    line_ids = assign_ranks(
        lines.groupBy("digest").count().filter("count > 1").select("digest")
    )
    doc_window = Window.partitionBy("doc_id").orderBy("pos")
    sequence_window = Window.partitionBy("doc_id", "stretch")
    return (
        lookup_join(lines, line_ids, ["digest"], "inner")
        .withColumn("stretch", F.col("pos") - F.row_number().over(doc_window))
        .withColumns(
            {
                "length": F.max("pos").over(sequence_window) - F.col("pos") + 1,
                "sequence_length": F.count("*").over(sequence_window),
            }
        )
        .drop("digest", "stretch")
    )


def _find_duplicate_suffixes(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return the suffixes whose first `depth` lines qualify as a run and also start an earlier suffix."""
    depths = F.array(F.lit(min_lines), F.when(F.col("is_long"), 1).otherwise(min_lines))
    suffixes = suffixes.withColumn("depth", F.explode(F.array_distinct(depths)))
    is_interval_start = (F.col("lcp") < F.col("depth")).cast("long")
    depth_window = Window.partitionBy("depth").orderBy("slice")
    slice_offsets = (
        suffixes.groupBy("depth", "slice")
        .agg(F.sum(is_interval_start).alias("opened"))
        .withColumn("opened", F.sum("opened").over(depth_window) - F.col("opened"))
    )
    slice_window = Window.partitionBy("depth", "slice").orderBy("place")
    interval_id = (F.col("opened") + F.sum(is_interval_start).over(slice_window)).alias(
        "interval"
    )
    # Safe to broadcast: the offsets have at most two rows per slice.
    with_offsets = suffixes.join(F.broadcast(slice_offsets), ["depth", "slice"])
    occurrences = materialize(
        with_offsets.select("doc_id", "pos", "depth", interval_id)
    )
    start = F.struct("doc_id", "pos")
    first_occurrences = occurrences.groupBy("depth", "interval").agg(
        F.min(start).alias("first")
    )
    return lookup_join(occurrences, first_occurrences, ["depth", "interval"]).filter(
        start > F.col("first")
    )


def _content_line_numbers(lines: Column) -> Column:
    return F.array_compact(
        F.transform(
            lines, lambda line, line_number: F.when(has_word(line), line_number)
        )
    )


def _remove_lines_at(text: Column, positions: Column) -> Column:
    """Remove the content lines at `positions`. Return the remaining `text` and removed line `numbers`."""

    def drop_lines(lines: Column, line_numbers: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        remaining_text = F.array_join(
            F.transform(remaining_numbers, lambda i: lines[i]), "\n"
        )
        return F.struct(remaining_text.alias("text"), line_numbers.alias("numbers"))

    def to_line_numbers(content_line_numbers: Column) -> Column:
        return F.transform(positions, lambda position: content_line_numbers[position])

    def build_result(lines: Column) -> Column:
        return bind_value(
            bind_value(_content_line_numbers(lines), to_line_numbers),
            lambda numbers: drop_lines(lines, numbers),
        )

    return bind_value(F.split(text, "\n"), build_result)
