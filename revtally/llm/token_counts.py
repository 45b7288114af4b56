"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Totals are additive, so each batch of deltas is aggregated and added to the previous totals. The
cost scales with the batch size, and existing documents are never recounted.
"""

import base64
from collections.abc import Iterable, Iterator
from hashlib import sha256
from uuid import uuid4

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm.arrays import iter_text_chunks
from revtally.llm.frames import select_text_columns
from revtally.llm.vocabulary import resolve_tokenizer_path
from revtally.storage.folder import Folder, VersionedMetadata

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that GPT-2-style byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOTALS_KEY = ["source", "lang", "tokenizer_version"]
TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long"

# tiktoken's built-in splitter overflows its stack on runs of about a million whitespace characters.
_SAFE_TO_SPLIT_CHARS = 400_000


def count_tokens(
    docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `n_tokens` and `tokenizer_version` for each input row.

    The version combines the rank file's name with a hash of its content and the split pattern.
    Null or empty text has zero tokens. Duplicate rows and rows with a null id are all counted.
    Other columns are ignored.
    """
    ranks_file = resolve_tokenizer_path(ranks_path, RANKS_FILE)
    ranks_bytes = ranks_file.read_bytes()
    version = (
        f"{ranks_file.stem}@{sha256(ranks_bytes + pattern.encode()).hexdigest()[:12]}"
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for chunk in iter_text_chunks(batches):
            counter = counter or _TokenCounter(ranks_bytes, pattern)
            counts = [counter.count(text or "") for text in chunk["text"].to_pylist()]
            yield chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(counts, pa.int64())
            )

    return (
        select_text_columns(docs, "source", "lang")
        .mapInArrow(
            count_partition, "doc_id long, source string, lang string, n_tokens long"
        )
        .withColumn("tokenizer_version", F.lit(version))
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build positive deltas for inserted documents. Null token counts are treated as 0."""
    return _build_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents from their original count rows."""
    return _build_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace old counts with new ones. A document's grouping key may change."""
    return build_delete_deltas(before).union(build_insert_deltas(after))


def _build_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *[F.col(name).cast("string").alias(name) for name in TOTALS_KEY],
        F.lit(sign).cast("long").alias("n_documents"),
        (sign * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("n_tokens"),
    )


class TokenTotalsStore:
    """Folder-backed store for token totals that tracks which batches have been applied.

    A commit writes a new snapshot alongside the old one, then atomically records the snapshot and
    the batch id. Commits are idempotent, so a run that fails at any point can safely retry. If two
    commits run concurrently, one fails.

    The metadata records only the latest batch. The next commit writes a receipt file for that batch
    before replacing it, so the size of a commit does not grow with the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._receipts = self._folder / "_receipts"

    def read(self) -> DataFrame:
        """Return `n_documents` and `n_tokens` per key, keeping null keys and omitting zero totals."""
        return self._totals(self._note())

    def commit(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Apply the deltas and return True, or return False if `batch_id` was already committed."""
        metadata = self._note()
        receipt = sha256(str(batch_id).encode()).hexdigest()
        last_receipt = metadata.content["receipt"]
        if receipt == last_receipt or (self._receipts / receipt).exists():
            return False
        snapshot_name = f"totals-{uuid4().hex}"
        (
            self._totals(metadata)
            .unionByName(deltas)
            .groupBy(TOTALS_KEY)
            .agg(*[F.sum(name).alias(name) for name in ("n_documents", "n_tokens")])
            .filter("n_documents != 0 or n_tokens != 0")
            .write.parquet((self._folder / snapshot_name).path)
        )
        if last_receipt and not (self._receipts / last_receipt).exists():
            self._receipts.create_text(last_receipt, str(metadata.version))
        metadata.save({"edition": snapshot_name, "batch": batch_id, "receipt": receipt})
        return True

    def _note(self) -> VersionedMetadata:
        return VersionedMetadata(
            self._folder / "_versions", {"edition": "none", "receipt": None}
        )

    def _totals(self, metadata: VersionedMetadata) -> DataFrame:
        return (self._folder / metadata.content["edition"]).read_parquet(TOTALS_SCHEMA)


class _TokenCounter:
    def __init__(self, ranks_bytes: bytes, pattern: str):
        lines = map(bytes.split, ranks_bytes.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = pattern
        self._encode = self._encoder(pattern)

    def count(self, text: str) -> int:
        if len(text) <= _SAFE_TO_SPLIT_CHARS:
            return len(self._encode(text))
        encode_unsplit = self._encoder(r"[\s\S]+")
        return sum(
            len(encode_unsplit(match[0]))
            for match in regex.finditer(self._pattern, text)
        )

    def _encoder(self, pattern: str):
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        ).encode_ordinary
