"""Corpus readers and DataFrame helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.operators.joins import lookup_join
from revtally.storage.scratch import materialize_with_metrics

# At this many ids, the broadcast hash table is about 100 MB.
MAX_BROADCAST_IDS = 2_000_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def select_text_columns(docs: DataFrame, *label_cols: str) -> DataFrame:
    """Select `doc_id`, the given label columns and `text`, cast to the types that tasks expect.

    Invalid UTF-8 bytes are replaced with the Unicode replacement character.
    """
    string_exprs = [
        f"make_valid_utf8(cast({name} as string)) as {name}"
        for name in (*label_cols, "text")
    ]
    return docs.selectExpr("cast(doc_id as long)", *string_exprs)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write `rows` to the shared scratch directory and return the stored table and its row count.

    Downstream stages recover from that table, so upstream shuffle files are cleaned up immediately
    unless the session is configured otherwise. Peak disk usage is then that of the job's largest
    step rather than the sum of all steps.
    """
    conf = rows.sparkSession.conf
    if was_unset := conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        materialized, metrics = materialize_with_metrics(rows, rows=F.count("*"))
    finally:
        if was_unset:
            conf.unset(_SHUFFLE_CLEANUP_SETTING)
    return materialized, metrics["rows"]


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with `materialize_and_count` and return only the DataFrame."""
    return materialize_and_count(rows)[0]


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep the rows whose id is in the single-column DataFrame `ids`, or drop them with "left_anti".

    Up to `MAX_BROADCAST_IDS` ids are broadcast to avoid shuffling text. Larger sets use a shuffle join.
    """
    ids, count = materialize_and_count(ids)
    if count > MAX_BROADCAST_IDS:
        return lookup_join(rows, ids, ids.columns, how)
    (key,) = ids.columns
    return rows.join(F.broadcast(ids), rows[key] == ids[key], how)


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deduplicate on `key`, keeping the greatest row per id. Rows with a null id are all kept.

    Only the ids are shuffled to detect duplicates. If there are none, the input is returned as is.
    """
    counts = rows.filter(F.isnotnull(key)).groupBy(key).count()
    duplicate_ids, count = materialize_and_count(
        counts.filter(F.col("count") > 1).select(key)
    )
    if not count:
        return rows
    sort_key = F.struct(
        [f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype]
    )
    max_rows = (
        filter_by_ids(rows, duplicate_ids)
        .groupBy(key)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
    )
    return filter_by_ids(rows, duplicate_ids, "left_anti").union(
        materialize(max_rows.select("row.*"))
    )


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if lambdas in `func` reference it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression for `select` so the optimiser cannot inline it downstream."""
    return F.explode(F.array(value))
