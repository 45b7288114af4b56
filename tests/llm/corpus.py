"""Helpers for small test corpora. All text is synthetic, generated from random syllables."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm.queries import get_reference_sql
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Per language: stop words, and the syllables used to generate all other words.
LANGUAGES = {
    "en": ("the of and to in a is", "th er on an ing tion wh ble sh ea ly ou"),
    "de": ("der die und in den von zu", "sch ung keit ein ber ü ach pf tz ge ver ä"),
    "es": ("de la que el en y los", "ción ar os mente ñ ado ue rr ez ja í ga"),
}

# Column names that the operators use internally, for testing name collisions.
COLLIDING_COLUMNS = """
    count rank pos line row carried verdict kept signature component root node slot position block
    lane luck spans start size seed route words word n_words n_tokens language score notices id
    vector tree char_shares common_words removed_lines _slice"""


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate deterministic sentences of stop words and synthetic words."""
    rng = random.Random(seed)
    stop_words, syllables = (part.split() for part in LANGUAGES[lang])
    words = []
    for i in range(n_words):
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(stop_words) if rng.random() < 0.35 else synthetic_word
        words.append(
            (word.capitalize() if i % 12 == 0 else word) + "." * (i % 12 == 11)
        )
    return " ".join(words)


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced by unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a documents DataFrame from an ID-to-text mapping or tuples of leading column values."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return make_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(2)


def with_colliding_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return rows.withColumns(
        {name: F.lit("extra") for name in COLLIDING_COLUMNS.split()}
    )


def by_id(rows: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in rows.collect()}


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(spark: SparkSession, query, data_dir: Path, table: str) -> None:
    """Assert that the query returns the same columns and rows as its reference SQL in DuckDB."""
    actual_df = query(spark, str(data_dir))
    path = data_dir / f"{table}.parquet"
    with duckdb.connect() as conn:
        conn.execute(
            f"create view {table} as from '{path}{'/*.parquet' * path.is_dir()}'"
        )
        expected = conn.sql(get_reference_sql(query.__name__))
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
