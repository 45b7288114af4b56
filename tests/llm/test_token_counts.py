"""Test token counts against an independent tokenizer library, and incremental totals against expected sums."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revtally.llm.token_counts import (
    TokenTotalsStore,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from revtally.llm.vocabulary import resolve_tokenizer_path
from revtally.storage.folder import VersionedMetadata
from tests.llm.corpus import make_documents_df, generate_text, with_colliding_columns
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df


@pytest.fixture
def counts(spark):
    schema = "source string, lang string, tokenizer_version string, n_tokens long"
    return lambda *rows: make_df(spark, schema, rows)


def test_counts_tokens_in_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n ",
        "it's 😀 <|endoftext|>",
        generate_text(1, 80, "de"),
        generate_text(2, 70_000),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(None, "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True

    result = count_tokens(with_colliding_columns(make_documents_df(spark, rows)))

    expected = [(doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", "n_tokens"), expected)


def test_counts_tokens_in_very_long_whitespace_run(spark):
    docs_df = make_documents_df(spark, {1: " " * 1_500_000 + "x"})

    assert count_tokens(docs_df).first().n_tokens == 1_500_000


def test_totals_reflect_inserts_updates_and_deletes(spark, counts, out_dir):
    store = TokenTotalsStore(spark, out_dir)
    first = ("web", "en", "v1", 10)
    second = ("web", "en", "v1", 5)
    third = ("wiki", "de", "v1", 7)

    store.commit(
        "a",
        build_insert_deltas(
            counts(first, first, second, third, (None, None, "v1", None))
        ),
    )
    store.commit(
        "b", build_update_deltas(counts(first), counts(("web", "en", "v1", 12)))
    )
    store.commit(
        "c", build_update_deltas(counts(second), counts(("web", "fr", "v2", 4)))
    )
    store.commit("d", build_delete_deltas(counts(third)))

    assert_same_rows(
        TokenTotalsStore(spark, out_dir).read(),
        [
            ("web", "en", "v1", 2, 22),
            ("web", "fr", "v2", 1, 4),
            (None, None, "v1", 1, 0),
        ],
    )


def test_commit_is_idempotent_regardless_of_batch_order(spark, counts, out_dir):
    store = TokenTotalsStore(spark, out_dir)
    batch_df = build_insert_deltas(counts(("web", "en", "v1", 3)))

    applied = [store.commit(batch_id, batch_df) for batch_id in ("2", "1", "2", "1")]

    assert applied == [True, True, False, False]
    assert_same_rows(store.read(), [("web", "en", "v1", 2, 6)])


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    spark, counts, out_dir
):
    store = TokenTotalsStore(spark, out_dir)
    batch_df = build_insert_deltas(counts(("web", "en", "v1", 3)))
    store.commit("a", batch_df)

    with pytest.raises(PySparkException):
        store.commit(
            "b", batch_df.withColumn("n_tokens", F.raise_error("lost").cast("long"))
        )

    assert_same_rows(store.read(), [("web", "en", "v1", 1, 3)])
    assert store.commit("b", batch_df)


def test_batches_apply_exactly_once_after_crash_before_metadata_save(
    spark, counts, out_dir
):
    store = TokenTotalsStore(spark, out_dir)
    batch_df = build_insert_deltas(counts(("web", "en", "v1", 3)))
    store.commit("2024/01", batch_df)

    with patch.object(VersionedMetadata, "save", side_effect=OSError), pytest.raises(
        OSError
    ):
        store.commit("2024/02", batch_df)

    applied = [
        store.commit(batch_id, batch_df)
        for batch_id in ("2024/01", "2024/02", "2024/01", "2024/02")
    ]
    assert applied == [False, True, False, False]
    assert_same_rows(store.read(), [("web", "en", "v1", 2, 6)])


def test_commit_metadata_size_does_not_grow_with_history(spark, counts, out_dir):
    store = TokenTotalsStore(spark, out_dir)
    batch_df = build_insert_deltas(counts(("web", "en", "v1", 3)))

    assert all(store.commit(batch_id, batch_df) for batch_id in range(5))

    assert (
        len(
            {
                metadata_file.stat().st_size
                for metadata_file in Path(out_dir).glob("_versions/*.json")
            }
        )
        == 1
    )
    assert not any(store.commit(batch_id, batch_df) for batch_id in range(5))


def test_store_accepts_integer_and_string_tokenizer_versions(spark, counts, out_dir):
    store = TokenTotalsStore(spark, out_dir)
    counts_df = counts(("web", "en", "v1", 3))

    store.commit("a", build_insert_deltas(counts_df))
    store.commit(
        "b", build_insert_deltas(counts_df.withColumn("tokenizer_version", F.lit(2)))
    )

    assert_same_rows(
        store.read(), [("web", "en", "v1", 1, 3), ("web", "en", "2", 1, 3)]
    )


def test_empty_input(spark, out_dir):
    store = TokenTotalsStore(spark, out_dir)

    assert store.read().collect() == []
    assert store.commit(
        "a", build_insert_deltas(count_tokens(make_documents_df(spark, [])))
    )
    assert store.read().collect() == []
