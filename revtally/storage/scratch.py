"""Intermediate results, kept as Parquet in the shared folder named by `spark.checkpoint.dir`.

A written table outlives any executor and cuts the lineage of iterative jobs. It also tells the
planner its true size, so Spark broadcasts it when it is small and only then.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from revtally.storage.folder import Folder


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = Folder(spark, f"file://{tempfile.gettempdir()}").new_temporary_child(
        "revtally"
    )
    sc.setCheckpointDir(temp_dir.path)
    return Folder(spark, sc.getCheckpointDir())


@cache
def _create_scratch_folder(shared: Folder) -> Folder:
    return shared.new_temporary_child("scratch")


def write_and_reread(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write the rows to a new folder and return a DataFrame that reads them back."""
    rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute the rows once for reuse. The files are kept until the application exits.

    `spark` is the session that reads them back. Pass it to move a micro-batch out of its streaming
    session, where adaptive query execution is disabled.
    """
    scratch_dir = _create_scratch_folder(get_shared_folder(spark or rows.sparkSession))
    return write_and_reread(rows, scratch_dir / uuid4().hex)


@contextmanager
def materialized_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame, freeing its disk space when the `with` block exits."""
    with _create_scratch_folder(
        get_shared_folder(rows.sparkSession)
    ).brief_child() as folder:
        yield write_and_reread(rows, folder / "rows")


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and compute aggregate metrics over them in the same pass.

    The metrics are observed in the write stage, where Spark counts each partition once even if its
    task is retried. Observing them before a shuffle could double-count recomputed rows.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get
