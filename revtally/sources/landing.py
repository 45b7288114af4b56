"""Ingest the CSV files that the source systems deliver to the landing directory.

Files are named `<source>_<period start date>.csv`, with an optional suffix before the extension,
e.g. `rep_activity_2024-11-04_v2.csv`. Ingestion adds each file to the file registry and appends
its unparsed lines to the lines table. The landing directory is never modified.
"""

import logging
import re
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally import policy
from revtally.sources.layouts import LAYOUTS
from revtally.sources.tables import SCHEMAS
from revtally.storage.folder import Folder

LAYOUTS_BY_SOURCE = {layout.name: layout for layout in LAYOUTS}
FILE_NAME_PATTERN = re.compile(
    rf"({'|'.join(LAYOUTS_BY_SOURCE)})_(\d{{4}}-\d\d-\d\d)[\w.-]*\.csv", re.ASCII
)
# A line id is the file id followed by this many position bits, enough for a 16 TB file.
POSITION_BITS = 44
SATURDAY = 5

log = logging.getLogger(__name__)


class Delivery(NamedTuple):
    """A file registry row that has not been assigned a `file_id` yet."""

    source_name: str
    file_name: str
    period_start: date
    due_at: datetime
    arrived_at: datetime | None


def due_at(source: str, period: date) -> datetime:
    """Return a file's deadline: the report run time on the first weekday after its period."""
    due_date = LAYOUTS_BY_SOURCE[source].period_after(period)
    while due_date.weekday() >= SATURDAY:
        due_date += timedelta(days=1)
    return datetime.combine(due_date, policy.REPORT_TIME)


def ingest_landing_files(
    spark: SparkSession, landing_dir: str, data_dir: str, as_of: date
) -> DataFrame:
    """Append new and modified files to the data directory and return their new registry rows.

    A file that is overdue on `as_of` is registered with a null `arrived_at`, so its reports are
    put on hold rather than silently skipped. The registry is written last and ids are never
    reused, so orphaned lines from an interrupted run match no registered file and are ignored.
    """
    landing = Folder(spark, landing_dir)
    data = Folder(spark, data_dir)
    registry = _read_stored_table(data, "export_files").collect()
    seen = {(row.file_name, row.arrived_at) for row in registry}
    new_files = [
        file
        for file in _list_landing_files(landing)
        if (file.file_name, file.arrived_at) not in seen
    ]
    overdue_files = _find_overdue_deliveries([*registry, *new_files], as_of)

    (max_ingested_file_id,) = (
        _read_stored_table(data, "export_lines").agg(F.max("file_id")).first()
    )
    next_file_id = 1 + max(
        [max_ingested_file_id or 0, *[row.file_id for row in registry]]
    )
    rows = [
        (file_id, *file)
        for file_id, file in enumerate([*new_files, *overdue_files], next_file_id)
    ]
    new_entries = spark.createDataFrame(rows, SCHEMAS["export_files"])
    if new_files:
        raw_lines = spark.read.text(
            [(landing / file.file_name).path for file in new_files]
        )
        _append(
            data,
            "export_lines",
            _assign_line_ids(raw_lines, new_entries.dropna(subset="arrived_at")),
        )
    if rows:
        _append(data, "export_files", new_entries.hint("rebalance"))
    return new_entries


def _list_landing_files(landing: Folder) -> Iterator[Delivery]:
    """Yield the validly named files in the landing directory, oldest first."""
    files_by_mtime = sorted(
        (mtime, name) for name, mtime in landing.modification_times().items()
    )
    for arrived_at, name in files_by_mtime:
        if parsed := _parse_file_name(name):
            source, period = parsed
            yield Delivery(source, name, period, due_at(source, period), arrived_at)
        else:
            log.warning(
                "%s is not named after a source and a period, and is left out", name
            )


def _parse_file_name(file_name: str) -> tuple[str, date] | None:
    match = FILE_NAME_PATTERN.fullmatch(file_name)
    try:
        return (match[1], date.fromisoformat(match[2])) if match else None
    except ValueError:
        return None


def _find_overdue_deliveries(
    known_files: list[Delivery], as_of: date
) -> Iterator[Delivery]:
    """Yield the missing deliveries due by `as_of`, starting from each source's earliest period."""
    for source, layout in LAYOUTS_BY_SOURCE.items():
        known_periods = {
            file.period_start for file in known_files if file.source_name == source
        }
        period = min(known_periods, default=as_of)
        while (deadline := due_at(source, period)).date() <= as_of:
            if period not in known_periods:
                yield Delivery(source, f"{source}_{period}.csv", period, deadline, None)
            period = layout.period_after(period)


def _assign_line_ids(text: DataFrame, files: DataFrame) -> DataFrame:
    """Assign line ids that increase monotonically within each file, without a shuffle.

    A large file is split into blocks read by separate tasks. A block has fewer lines than bytes,
    so its byte offset plus the row's index in its partition stays below the next block's offset.
    `files` is a subset of the registry, which grows only by period and is safe to broadcast.
    """
    index_in_partition = F.monotonically_increasing_id() % 2**33
    position = F.col("_metadata.file_block_start") + index_in_partition
    return (
        text.select("_metadata.file_name", position.alias("position"), "value")
        .join(F.broadcast(files), "file_name")
        .select(
            (F.shiftleft("file_id", POSITION_BITS) + F.col("position")).alias(
                "line_id"
            ),
            "file_id",
            F.col("value").alias("line_text"),
        )
    )


def _read_stored_table(data: Folder, name: str) -> DataFrame:
    return (data / f"{name}.parquet").read_parquet(SCHEMAS[name])


def _append(data: Folder, name: str, rows: DataFrame) -> None:
    rows.write.mode("append").parquet((data / f"{name}.parquet").path)
