"""Tests for stored tables, exception logs and row count audits."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from revtally.storage import tables
from revtally.storage.audit import RowAudit, RowCountError
from revtally.storage.folder import Folder, VersionedMetadata
from revtally.storage.outputs import JobOutputs
from revtally.storage.scratch import (
    materialize,
    materialized_briefly,
    get_shared_folder,
)
from revtally.storage.tables import KeyedTable, PartitionedTable, read_stored_table
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.tables import make_df

SCHEMA = "id int, value int"


def test_upserts_and_deletes_match_dict_semantics(spark, out_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_SEGMENTS", 3)
    expected = {}
    for changes in (
        {1: 1, 2: 2, 9: None},
        {1: 5, 3: 3},
        {1: None},
        {1: 7, 2: None},
        {2: 8},
    ):
        table = KeyedTable(Folder(spark, out_dir), SCHEMA, ["id"])
        table.upsert(make_df(spark, SCHEMA, changes.items()), delete=F.isnull("value"))

        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(read_stored_table(spark, out_dir), expected.items())


def test_failed_write_leaves_table_unchanged(spark, out_dir):
    table = KeyedTable(Folder(spark, out_dir), SCHEMA, ["id"])
    table.overwrite(make_df(spark, SCHEMA, [(1, 1)]))
    failing_df = spark.range(4).selectExpr(
        "id", "if(id < 3, 0, raise_error('stopped')) as value"
    )

    for write in (table.upsert, table.overwrite):
        with pytest.raises(Exception, match="stopped"):
            write(failing_df)
    assert_same_rows(read_stored_table(spark, out_dir), [(1, 1)])


def test_replace_overwrites_only_specified_partitions(spark, out_dir):
    schema, (jan, feb, mar) = "month date, value int", [
        date(2024, n, 1) for n in (1, 2, 3)
    ]
    table = PartitionedTable(Folder(spark, out_dir), schema, "month")
    table.replace(make_df(spark, schema, [(jan, 1), (feb, 2), (mar, 3)]))

    table.replace(make_df(spark, schema, [(jan, 9), (feb, 5)]), [feb, mar])

    assert_same_rows(read_stored_table(spark, out_dir), [(jan, 1), (feb, 5)])
    assert_same_rows(table.read([feb]), [(feb, 5)])


def test_second_concurrent_writer_fails_on_version_conflict(spark, out_dir):
    for i in range(11):
        VersionedMetadata(Folder(spark, out_dir), None).save(i)
    first_writer, second_writer = (
        VersionedMetadata(Folder(spark, out_dir), None) for _ in range(2)
    )
    assert (first_writer.version, first_writer.content) == (11, 10)

    first_writer.save("mine")
    with pytest.raises(FileExistsError):
        second_writer.save("no, mine")


def test_log_exceptions_appends_only_new_entries(spark, out_dir):
    outputs = JobOutputs(spark, out_dir)
    initial_rows = [(1, 1), (1, 1), (None, 2)]

    outputs.log_exceptions("doubts", make_df(spark, SCHEMA, initial_rows))
    outputs.log_exceptions(
        "doubts", make_df(spark, SCHEMA, [*initial_rows, (1, 1), (3, None)])
    )

    log_df = spark.read.parquet(f"{out_dir}/exceptions/doubts")
    assert_same_rows(log_df.drop("first_seen_at"), [*initial_rows, (1, 1), (3, None)])
    assert {row.id for row in log_df.orderBy(F.desc("first_seen_at")).take(2)} == {1, 3}


def test_many_new_duplicates_are_logged_by_multiple_tasks(cramped, out_dir):
    for num_copies in (1, 50):
        df = make_df(cramped, SCHEMA, [(1, 1)] * num_copies)
        JobOutputs(cramped, out_dir).log_exceptions("doubts", df)

    log_df = cramped.read.parquet(f"{out_dir}/exceptions/doubts")
    assert log_df.count() == 50
    assert log_df.select(F.input_file_name()).distinct().count() > 2


def test_failed_write_preserves_previous_report(spark, out_dir):
    outputs = JobOutputs(spark, out_dir)
    outputs.write_report("figures", spark.range(3))
    failing_df = spark.range(9).filter("assert_true(id < 8, 'stopped') is null")

    with pytest.raises(Exception, match="stopped"):
        outputs.write_report("figures", failing_df)

    assert spark.read.csv(f"{out_dir}/reports/figures", header=True).count() == 3


def test_appends_are_compacted_and_read_in_single_scan(spark, out_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_SEGMENTS", 4)
    table = PartitionedTable(Folder(spark, out_dir), SCHEMA, "id")
    for i in range(30):
        table.publish(table.stage(make_df(spark, SCHEMA, [(i % 2, i)])))
        table.compact()

    partition_df = table.read([1])

    assert_same_rows(partition_df, [(1, i) for i in range(1, 30, 2)])
    assert get_physical_plan(partition_df).count("ReadSchema") == 1
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 6


def test_single_key_upsert_reads_and_compacts_only_its_bucket(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SEGMENTS", 3)
    table = KeyedTable(Folder(spark, out_dir), SCHEMA, ["id"])
    table.overwrite(spark.range(5000).withColumn("value", F.lit(0)))
    base_segments = set(Path(out_dir).glob("segment-*"))
    key_df = make_df(spark, SCHEMA, [(7, 0)])
    assert re.search(
        r"PushedFilters: .*_bucket", get_physical_plan(table.read(near=key_df))
    )

    for value in range(1, 5):
        table.upsert(make_df(spark, SCHEMA, [(7, value)]))

    bucket_df = table.read(near=key_df)
    assert (7, 4) in bucket_df.collect() and bucket_df.count() < 50
    assert not {Path(file).parent.name for file in bucket_df.inputFiles()} & {
        s.name for s in base_segments
    }
    assert (
        spark.read.parquet(
            *map(str, set(Path(out_dir).glob("segment-*")) - base_segments)
        ).count()
        < 50
    )
    assert_same_rows(table.read(), [(n, 4 * (n == 7)) for n in range(5000)])


def test_join_fan_out_raises_row_count_alert(spark, out_dir):
    df = make_df(spark, SCHEMA, [(1, 1), (1, 2)])

    with pytest.raises(RowCountError), RowAudit(
        JobOutputs(spark, out_dir), "flow", 2
    ) as audit:
        audit.unchanged("join", df.join(df.select("id"), "id"))

    alerts_df = spark.read.parquet(f"{out_dir}/alerts/row_counts/flow")
    assert_same_rows(alerts_df.drop("first_seen_at"), [("flow", "join", "2", "4")])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()

    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_materialization_is_deleted_on_context_exit(spark):
    with materialized_briefly(spark.range(3)) as temp_df:
        retained_df = materialize(temp_df)

    assert not any(Folder(spark, file).exists() for file in temp_df.inputFiles())
    assert retained_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
