"""Queries that run each operator on a full table in a data directory, with production settings."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm.embedding_dedup import find_embedding_duplicates
from revtally.llm.frames import read_documents, read_embeddings
from revtally.llm.language_id import fit_language_model, predict_languages
from revtally.llm.licenses import scan_licenses
from revtally.llm.line_dedup import remove_repeated_lines
from revtally.llm.lsh_forest import find_near_duplicates
from revtally.llm.mixing import mix_sources, compute_tempered_quotas
from revtally.llm.piece_encoding import encode_pieces
from revtally.llm.quality import evaluate_quality
from revtally.llm.substring_dedup import remove_repeated_passages


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices found in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir), shingle_words=2)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return evaluate_quality(read_documents(spark, data_dir))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and duplicate group."""
    return find_embedding_duplicates(read_embeddings(spark, data_dir))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines in the documents, keeping the first occurrence."""
    return remove_repeated_lines(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are `held_out` from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = predict_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as token ids, verified by round-trip decoding."""
    return encode_pieces(read_documents(spark, data_dir))


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mix that downweights the largest sources."""
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, compute_tempered_quotas(docs))


def get_reference_sql(name: str) -> str:
    """Return the brute-force DuckDB SQL that reproduces the result of the named query function."""
    return (files("revtally.llm") / "sql" / f"{name}.sql").read_text("utf-8")
