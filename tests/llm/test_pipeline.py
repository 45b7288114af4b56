"""Test each stage of the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revtally.llm import frames
from revtally.llm.frames import filter_by_ids, materialize
from revtally.llm.piece_encoding import decode_pieces
from tests.llm.corpus import (
    by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows, values


def test_each_stage_processes_previous_stage_output(spark):
    footer = generate_text(999, 12)
    clean_texts = {n: generate_text(n, 150) for n in range(120)}
    rows = [
        (n, text, "en", "large" if n >= 20 else f"small{n % 4}")
        for n, text in clean_texts.items()
    ]
    edge_case_texts = {
        200: generate_text(200, 150).upper(),
        201: None,
        202: clean_texts[1],
        203: f"{generate_text(203, 150)}\n{footer}",
        204: f"{generate_text(204, 150)}\n{footer}",
        205: replace_random_words(clean_texts[2], 1, 0),
        206: generate_text(206, 60_000),
    }
    rows += [(n, text, "en") for n, text in edge_case_texts.items()]
    rows += [
        rows[3],
        (None, generate_text(207, 150)),
        (208, ""),
        (209, generate_text(209, 150)),
    ]
    docs_df = with_colliding_columns(make_documents_df(spark, rows))

    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused")))

    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    raw, filtered, line_deduped, near_deduped, mixed, _ = map(by_id, outputs)
    assert raw.keys() - filtered.keys() == {200, 201, 208}
    assert filtered.keys() - line_deduped.keys() == {202, None}
    assert line_deduped[203].text == edge_case_texts[203]
    assert (line_deduped[204].text, line_deduped[204].n_chars) == (
        generate_text(204, 150),
        len(generate_text(204, 150)),
    )
    assert line_deduped.keys() - near_deduped.keys() == {205}
    dropped_by_source = Counter(
        row.source for n, row in near_deduped.items() if n not in mixed
    )
    assert dropped_by_source == {"large": 52}
    decoded = values(decode_pieces(outputs[-1]), "doc_id", "text")
    assert decoded == {n: row.text for n, row in mixed.items()}


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("line_dedup", [3, 5]),
        ("near_dedup", [1, 2, 3, 5]),
        ("source_mixing", [1, 2, 3, 4, 5]),
        ("piece_encoding", [1, 2, 3, 3, 4, 5, None]),
    ],
)
def test_downstream_stages_handle_edge_case_rows_in_isolation(spark, stage, kept):
    text = generate_text(0, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, text),
        (5, "broken"),
        (None, text),
    ]
    # Deliberately replace one document's text with invalid UTF-8.
    corrupted_text = F.when(F.col("doc_id") == 5, F.unhex(F.lit("61FF")).cast("string"))
    docs_df = make_documents_df(spark, rows).withColumns(
        {
            "text": F.coalesce(corrupted_text, "text"),
            "meta.data": F.create_map(F.lit("k"), F.lit(1)),
        }
    )

    result = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, "unused")

    assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id in kept])


def test_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_filter_by_ids_uses_shuffle_join_above_broadcast_limit(
    cramped, monkeypatch, capsys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 3)
    df = cramped.range(10)

    remaining_df = filter_by_ids(df, df.filter(F.col("id") > 1), "left_anti")

    remaining_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert by_id(remaining_df).keys() == {0, 1}
