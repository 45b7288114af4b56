"""Pipeline that turns raw documents into token ids in training order.

Each stage consumes the output of the previous one. The first stage drops null texts; a null
language or source is allowed. From the second stage on, rows are deduplicated by `doc_id`, and rows
with a null `doc_id` are dropped because no decision can be traced back to them. Extra columns of
any name are passed through until the last stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm.frames import (
    filter_by_ids,
    deduplicate_by_id,
    read_documents,
    materialize,
)
from revtally.llm.line_dedup import strip_repeated_lines
from revtally.llm.lsh_forest import find_near_duplicates
from revtally.llm.mixing import mix_sources, compute_tempered_quotas
from revtally.llm.piece_encoding import encode_pieces
from revtally.llm.quality import filter_by_quality
from revtally.llm.words import has_word


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or atypical of their language."""
    return filter_by_quality(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated line sequences and drop documents left without words."""
    stripped_df = strip_repeated_lines(docs.filter(F.isnotnull("doc_id")))
    return stripped_df.filter(has_word(F.col("text"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    docs = _deduplicate_by_doc_id(docs)
    return filter_by_ids(
        docs,
        find_near_duplicates(docs).filter("not kept").select("doc_id"),
        "left_anti",
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select each source's quota of documents and sort them by their position in the mix."""
    docs = _deduplicate_by_doc_id(docs)
    positions_df = mix_sources(docs, compute_tempered_quotas(docs)).filter("in_mix")
    positions_df = materialize(positions_df.select("doc_id", "position"))
    rows_df = docs.select("doc_id", F.struct("*").alias("row"))
    return (
        rows_df.join(positions_df.hint("shuffle_hash"), "doc_id")
        .orderBy("position")
        .select("row.*")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    return encode_pieces(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.filter(F.isnotnull("doc_id")))
