"""Quality filters based on repetition counts and distance from a language's typical prose.

Each language's reference distribution is computed from all its documents: the median share of each
character class and the mean share of its most common words. Documents are weighted equally in both,
so neither junk nor a single huge text can skew them much. Everything runs as Spark SQL, and
document text is never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtally.llm.frames import (
    bind_value,
    evaluate_once,
    materialize,
    materialize_and_count,
)
from revtally.llm.words import WHITESPACE_CHARS, has_word, split_words
from revtally.operators.joins import lookup_join

SYMBOLS = "#*$%&|<>"

# Character classes. Two more are implied: whitespace and all remaining characters.
PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
RARE_CHAR_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:?'\"()\-‘’“”«»。、，")

# Each language's reference takes about a kilobyte, assuming typical word lengths.
MAX_BROADCAST_LANGUAGES = 10_000

# An average bucket holds 0.02% of a language's word mass, far less than any of its top words.
WORD_BUCKETS = 4096
BUCKETS_PER_COMMON_WORD = 3


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances are base-2 Jensen-Shannon distances, from 0 to 1."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_char_distance: float = 0.17
    max_word_distance: float = 0.3
    # Number of top words in a language's reference, and the documents required to build one.
    common_words: int = 20
    min_reference_documents: int = 20
    # Below these lengths a histogram is mostly noise, so its distance check is skipped.
    min_chars_to_judge: int = 80
    min_words_to_judge: int = 50


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Evaluate each row's `text` and `lang`, returning the `keep` columns, metrics and `kept` flag.

    `base_failed` means the text has too few words, or too many inside repeated n-grams. Other
    documents are kept unless `char_distance` or `word_distance` exceeds its threshold by more than
    the sampling noise for that length. A distance is null if the text is too short to evaluate.

    A null text is treated as empty and fails. If the language is null or has too few documents,
    characters are compared with the corpus-wide reference and the word check is skipped. Duplicate
    rows and rows with a null ID are evaluated normally. Ties among common words are broken
    lexicographically.
    """
    passthrough = F.struct(*keep).alias("carried")
    return _evaluate_documents(docs, rules, passthrough).select(
        "carried.*", "verdict.*"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns regardless of name."""
    evaluated = _evaluate_documents(docs, rules, F.struct("*").alias("carried"))
    return evaluated.filter("verdict.kept").select("carried.*")


def build_char_references(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `char_shares` and the `documents` count per `lang`, plus a corpus-wide `pooled` row."""
    char_counts = _character_counts(F.col("text"))
    shares = bind_value(
        char_counts,
        lambda counts: F.transform(
            _normalize_counts(counts), lambda x: F.rint(x * 1000)
        ),
    )
    medians = [F.median(F.col("shares")[i]) for i in range(len(RARE_CHAR_CLASSES) + 3)]
    return (
        docs.filter(F.length("text") >= rules.min_chars_to_judge)
        .select("lang", evaluate_once(shares).alias("shares"))
        .rollup("lang")
        .agg(
            F.array(medians).alias("medians"),
            F.count("*").alias("documents"),
            (F.grouping("lang") == 1).alias("pooled"),
        )
        .select(
            "lang",
            "pooled",
            "documents",
            _normalize_counts(F.col("medians")).alias("char_shares"),
        )
    )


def build_word_references(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the `common` words per `lang`, each with its shares summed over all documents.

    Most distinct words are rare. To avoid shuffling them, shares are first summed by hash bucket,
    and only words in the top buckets are aggregated individually. A word's mass cannot exceed its
    bucket's, so the result is exact if every selected word has more mass than every excluded
    bucket. Languages that fail this check are recomputed with a full per-word aggregation.
    """
    is_long_enough = F.length("text") >= rules.min_chars_to_judge
    texts = docs.filter(F.isnotnull("lang") & is_long_enough).select("lang", "text")
    top_buckets, num_languages = materialize_and_count(
        _get_top_buckets(_explode_words(texts), rules)
    )
    if num_languages > MAX_BROADCAST_LANGUAGES:
        return _get_top_words(_explode_words(texts), rules)
    top_buckets = F.broadcast(top_buckets)
    candidate_words = _explode_words(texts.join(top_buckets, "lang")).filter(
        "array_contains(buckets, bucket)"
    )
    top_words = materialize(
        _get_top_words(candidate_words, rules).join(top_buckets, "lang")
    )
    # The margin allows for rounding error in both sums.
    is_exact = F.array_min("common.mass") > 1.001 * F.col("next_mass") + 1e-6
    texts_to_recount = texts.join(
        F.broadcast(top_words.filter(~is_exact).select("lang")), "lang"
    )
    recounted = _get_top_words(_explode_words(texts_to_recount), rules)
    return top_words.filter(is_exact).select("lang", "common").union(recounted)


def _explode_words(texts: DataFrame) -> DataFrame:
    """Explode `text` into one row per `word`, with its `share` of the text and its hash `bucket`."""
    return (
        texts.withColumn("words", split_words("text"))
        .withColumn("n_words", F.size("words"))
        .withColumn("word", F.explode_outer("words"))
        .filter(F.isnotnull("word"))
        .withColumn("share", 1 / F.col("n_words"))
        .withColumn("bucket", F.pmod(F.hash("word"), WORD_BUCKETS))
        .drop("text", "words", "n_words")
    )


def _get_top_buckets(words: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the top `buckets` by mass per `lang`, and `next_mass`, the mass of the next bucket."""
    rank_window = Window.partitionBy("lang").orderBy(F.desc("mass"), "bucket")
    num_top_buckets = BUCKETS_PER_COMMON_WORD * rules.common_words
    is_top = F.col("place") <= num_top_buckets
    return (
        words.groupBy("lang", "bucket")
        .agg(F.sum("share").alias("mass"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= num_top_buckets + 1)
        .groupBy("lang")
        .agg(
            F.collect_list(F.when(is_top, F.col("bucket"))).alias("buckets"),
            F.max(F.when(is_top, 0.0).otherwise(F.col("mass"))).alias("next_mass"),
        )
    )


def _get_top_words(words: DataFrame, rules: QualityRules) -> DataFrame:
    rank_window = Window.partitionBy("lang").orderBy(F.desc("mass"), "word")
    return (
        words.groupBy("lang", "word")
        .agg(F.round(F.sum("share"), 6).alias("mass"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= rules.common_words)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("word", "mass"))).alias("common"))
    )


def _evaluate_documents(
    docs: DataFrame, rules: QualityRules, passthrough: Column
) -> DataFrame:
    char_references, num_languages = materialize_and_count(
        build_char_references(docs, rules)
    )
    pooled_row = char_references.filter("pooled").first()
    references = materialize(
        char_references.filter(F.col("documents") >= rules.min_reference_documents)
        .filter(F.isnotnull("lang"))
        .join(build_word_references(docs, rules), "lang", "left")
        .select(
            "lang",
            "char_shares",
            F.col("common.word").alias("common_words"),
            F.transform("common.mass", lambda x: x / F.col("documents")).alias(
                "word_shares"
            ),
        )
    )
    if num_languages <= MAX_BROADCAST_LANGUAGES:
        references = F.broadcast(references)
    fallback_shares = F.lit(pooled_row and pooled_row.char_shares).cast("array<double>")
    texts = docs.select(
        passthrough, "lang", F.coalesce("text", F.lit("")).alias("text")
    )
    metrics = bind_value(
        split_words("text"), lambda words: _compute_metrics(F.col("text"), words, rules)
    )
    verdict = bind_value(metrics, lambda m: _build_verdict(m, rules))
    return (
        lookup_join(texts, references, ["lang"])
        .withColumn("char_shares", F.coalesce("char_shares", fallback_shares))
        .select("carried", evaluate_once(verdict).alias("verdict"))
    )


def _compute_metrics(text: Column, words: Column, rules: QualityRules) -> Column:
    lines = F.filter(F.split(text, "\n"), has_word)
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": bind_value(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
    }
    char_distance = _jensen_shannon_distance(
        _normalize_counts(_character_counts(text)), F.col("char_shares")
    )
    word_shares = _word_shares(words, F.col("common_words"))
    word_distance = _jensen_shannon_distance(
        _append_remainder_share(word_shares),
        _append_remainder_share(F.col("word_shares")),
    )
    return F.struct(
        *[count.cast("long").alias(name) for name, count in counts.items()],
        F.when(F.length(text) >= rules.min_chars_to_judge, char_distance).alias(
            "char_distance"
        ),
        F.when(F.size(words) >= rules.min_words_to_judge, word_distance).alias(
            "word_distance"
        ),
    )


def _build_verdict(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]
    is_repetitive = 100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_char_outlier = _exceeds_threshold(
        metrics["char_distance"],
        rules.max_char_distance,
        len(RARE_CHAR_CLASSES) + 2,
        n_words,
    )
    is_word_outlier = _exceeds_threshold(
        metrics["word_distance"], rules.max_word_distance, rules.common_words, n_words
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return F.struct(
        *[metrics[name].alias(name) for name in count_fields],
        base_failed.alias("base_failed"),
        (~(base_failed | is_char_outlier | is_word_outlier)).alias("kept"),
        *[
            F.round(metrics[name], 6).alias(name)
            for name in ("char_distance", "word_distance")
        ],
    )


def _exceeds_threshold(
    distance: Column, threshold: float, degrees_of_freedom: int, n_words: Column
) -> Column:
    """Return whether `distance` exceeds `threshold` after allowing for sampling noise.

    A sample of size n diverges by chi-square / (8 n ln 2) by chance alone; the allowance is the mean
    plus three standard deviations. Characters are not independent within a word, so the word count
    is the sample size for both histograms.
    """
    noise_margin = (degrees_of_freedom + 3 * math.sqrt(2 * degrees_of_freedom)) / (
        8 * math.log(2)
    )
    max_divergence = threshold**2 + F.try_divide(F.lit(noise_margin), n_words)
    return (distance * distance > max_divergence).eqNullSafe(True)


def _jensen_shannon_distance(shares: Column, reference: Column) -> Column:
    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, reference, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.abs(_total(terms)) / 2)


def _character_counts(text: Column) -> Column:
    """Count characters per class. Most text is a-z and spaces, so class regexes only scan the rest."""
    space_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))

    def count_by_class(rest: Column, n_spaces: Column) -> Column:
        n_letters, n_whitespace, *rare_counts = (
            F.length(F.regexp_replace(rest, f"[^{char_class}]+", ""))
            for char_class in (PLAIN_LETTERS, WHITESPACE_CHARS, *RARE_CHAR_CLASSES)
        )
        n_letters += F.length(text) - F.length(rest) - n_spaces
        class_counts = F.array(n_letters, n_whitespace + n_spaces, *rare_counts).cast(
            "array<double>"
        )
        return bind_value(
            class_counts,
            lambda counts: F.array_append(counts, F.length(text) - _total(counts)),
        )

    remaining_chars = F.regexp_replace(text, "[a-z ]+", "")
    return bind_value(
        remaining_chars,
        lambda rest: bind_value(space_count, partial(count_by_class, rest)),
    )


def _word_shares(words: Column, common_words: Column) -> Column:
    positions = F.array_remove(
        F.transform(words, lambda word: F.array_position(common_words, word)), 0
    )

    def compute_share(matches: Column, index: Column) -> Column:
        return (F.size(matches) - F.size(F.array_remove(matches, index + 1))) / F.size(
            words
        )

    return bind_value(
        positions,
        lambda matches: F.transform(
            common_words, lambda _, i: compute_share(matches, i)
        ),
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Equal n-grams have the same hash over four of their words, which serves as a cheap prefilter.
    The full n-grams are only built and sorted for documents where two such hashes match.
    """

    def count_covered_words(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda text, i: F.struct(text.alias("text"), i.alias("at"))
        )
        return bind_value(
            bind_value(F.sort_array(indexed), find_duplicate_starts), compute_union_size
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def compute_union_size(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(ngram_size)),
        )
        return _total(increments)

    def drop_first(values: Column, n: int) -> Column:
        return F.slice(values, n + 1, F.size(values))

    def has_duplicate_fingerprints(hashes: Column) -> Column:
        fingerprints = F.zip_with(
            hashes, drop_first(hashes, ngram_size // 2), lambda a, b: F.xxhash64(a, b)
        )
        return F.size(F.array_distinct(fingerprints)) < F.size(words)

    pair_hashes = F.zip_with(
        words, drop_first(words, (ngram_size - 1) // 2), lambda a, b: F.xxhash64(a, b)
    )
    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - ngram_size),
        lambda start: F.concat_ws(
            " ", *[words[start + offset] for offset in range(ngram_size)]
        ),
    )
    may_have_duplicates = (F.size(words) > ngram_size) & bind_value(
        pair_hashes, has_duplicate_fingerprints
    )
    return F.when(may_have_duplicates, count_covered_words(ngrams)).otherwise(0)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return bind_value(
        counts, lambda arr: F.transform(arr, lambda n: F.try_divide(n, _total(arr)))
    )


def _append_remainder_share(shares: Column) -> Column:
    return bind_value(
        shares, lambda arr: F.array_append(arr, F.greatest(1 - _total(arr), F.lit(0.0)))
    )
