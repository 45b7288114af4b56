"""Load delivered files into one stored table per source, parsing each file only once."""

import json
import logging
from collections.abc import Collection
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from revtally.functions.arithmetic import MONEY_TOTAL_TYPE, money_sum_or_zero
from revtally.functions.membership import is_in
from revtally.session import run_concurrently
from revtally.sources import parsing
from revtally.sources.exports import Exports
from revtally.sources.layouts import Layout
from revtally.storage.audit import RowAudit
from revtally.storage.outputs import JobOutputs
from revtally.storage.tables import PartitionedTable, StagedSegment

LINE_METADATA_SCHEMA = (
    "line_id bigint, file_id bigint, period_start date, reason string, line_text string"
)
LINE_LOG_SCHEMA = """
    line_id bigint, file_id bigint, source_name string, period_start date, reason string,
    action string, line_text string"""
FILE_COUNT_COLUMNS = (
    "data_lines",
    "valid_records",
    "test_or_deleted",
    "malformed_lines",
    "out_of_range",
)

# Reason code for headers and empty lines. They are stored so one pass can count every line.
NO_DATA = "no_data"

log = logging.getLogger(__name__)


class SourceTable:
    """The parsed lines of one source's current files, partitioned by file.

    Batch jobs load whole files while streams load them incrementally, so each uses its own `area`.
    """

    more_columns: tuple[str, ...] = ()

    def __init__(self, outputs: JobOutputs, layout: Layout, area: str = "files"):
        self.layout = layout
        self.outputs = outputs
        self._log_name = f"{area}/{layout.name}"
        columns = [
            f"`{name}` {field_type.spark_type}"
            for name, field_type in layout.columns.items()
        ]
        schema = ", ".join([LINE_METADATA_SCHEMA, *columns, *self.more_columns])
        self._table = PartitionedTable(
            outputs.tables / area / layout.name, schema, "file_id"
        )

    def files(self) -> dict[int, dict]:
        """Return the statistics for each loaded file, stored so that later runs avoid a rescan.

        Each entry holds the `FILE_COUNT_COLUMNS`, `amount_total`, the total number of `lines`, the
        `periods` its records fall in, the number of `undated` records (assigned to the file's own
        period), and an `edition` identifier that changes with every load.
        """
        return self._table.facts()

    def total(self, count_column: str) -> int:
        """Sum one of the `FILE_COUNT_COLUMNS` across all files."""
        return sum(stats[count_column] for stats in self.files().values())

    def lines(self) -> DataFrame:
        """Return all data lines in the format produced by `parsing.parse_lines`."""
        return self._table.read().filter(_is_data_line())

    def records(self) -> DataFrame:
        """Return the typed, cleansed records, including flagged ones."""
        return parsing.get_accepted_records(self.lines(), self.layout)

    def logged_lines(self) -> DataFrame:
        """Return rejected and flagged lines from the exception log for currently loaded files."""
        log_df = (self.outputs.exceptions / self._log_name).read_parquet(
            LINE_LOG_SCHEMA
        )
        return log_df.filter(is_in("file_id", self.files()))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this streaming micro-batch has already been loaded."""
        return self._table.has_batch(batch_id)

    def remove(self, file_ids: Collection[int]) -> None:
        """Remove the given files' lines from the table."""
        if file_ids:
            self._table.clear(file_ids)

    def load(
        self,
        exports: Exports,
        file_ids: Collection[int],
        *,
        clear: Collection[int] = (),
        batch_id: int | None = None,
    ) -> None:
        """Atomically add the lines of the given files and remove those of the files in `clear`.

        Lines are parsed and written in one pass. They become visible only after the input and
        output row counts are reconciled and invalid lines are written to the exception log.
        """
        observation = Observation()
        lines_df = self._lines(exports, file_ids).observe(
            observation, F.count_if("is_data").alias("lines")
        )
        reason = F.when(F.col("is_data"), F.col("reason")).otherwise(NO_DATA)
        segment = self._table.stage(self._parse(lines_df).withColumn("reason", reason))
        tasks = partial(self._tally, segment), partial(
            self._quarantine, segment, batch_id
        )
        new_stats, _ = run_concurrently(self.outputs.spark, *tasks)
        loaded_count, *rejected_counts = (
            sum(stats[count_column] for stats in new_stats.values())
            for count_column in ("valid_records", "test_or_deleted", "malformed_lines")
        )
        with RowAudit(self.outputs, f"load_{self.layout.name}") as audit:
            audit.expect(
                "parse", observation.get["lines"], loaded_count + sum(rejected_counts)
            )

        old_stats = {
            file_id: stats
            for file_id, stats in self.files().items()
            if file_id not in clear
        }
        merged_stats = {
            file_id: _merge_file_stats(old_stats.get(file_id), new_stats.get(file_id))
            | {"edition": segment.name}
            for file_id in file_ids
        }
        self._table.publish(segment, clear=clear, batch_id=batch_id, facts=merged_stats)
        self._table.compact()
        log.info(
            "%s: %d loaded, %d rejected",
            self._log_name,
            loaded_count,
            sum(rejected_counts),
        )

    def _lines(self, exports: Exports, file_ids: Collection[int]) -> DataFrame:
        return exports.file_lines(file_ids)

    def _parse(self, lines_df: DataFrame) -> DataFrame:
        return parsing.parse_lines(lines_df, self.layout)

    def _log_of(self, batch_id: int | None) -> str:
        return self._log_name

    def _tally(self, segment: StagedSegment) -> dict[int, dict]:
        is_accepted = _is_data_line() & ~parsing.is_rejected()
        layout = self.layout
        record_period = F.trunc(layout.dated_by or "period_start", layout.period)
        effective_period = F.coalesce(
            record_period, F.trunc("period_start", layout.period)
        )
        stats_df = segment.rows.groupBy("file_id").agg(
            F.count("*").alias("lines"),
            F.count_if(_is_data_line()).alias("data_lines"),
            F.count_if(is_accepted).alias("valid_records"),
            F.count_if(F.col("reason") == parsing.TEST_OR_DELETED).alias(
                "test_or_deleted"
            ),
            F.count_if(F.col("reason") == parsing.MALFORMED).alias("malformed_lines"),
            F.count_if(is_accepted & parsing.is_out_of_range(layout)).alias(
                "out_of_range"
            ),
            money_sum_or_zero(F.when(is_accepted, F.col(layout.amount))).alias(
                "amount_total"
            ),
            F.collect_set(F.when(is_accepted, effective_period.cast("string"))).alias(
                "periods"
            ),
            F.count_if(is_accepted & record_period.isNull()).alias("undated"),
        )
        return {row.file_id: row.asDict() for row in stats_df.collect()}

    def _quarantine(self, segment: StagedSegment, batch_id: int | None) -> None:
        invalid_df = segment.rows.filter(F.col("reason") != NO_DATA).select(
            "line_id",
            "file_id",
            F.lit(self.layout.name).alias("source_name"),
            "period_start",
            "reason",
            F.when(parsing.is_rejected(), "rejected")
            .otherwise("flagged")
            .alias("action"),
            "line_text",
        )
        file_filter = is_in("file_id", segment.partitions)
        self.outputs.log_exceptions(
            self._log_of(batch_id), invalid_df, ["line_id"], within=file_filter
        )


def _is_data_line() -> Column:
    return ~F.col("reason").eqNullSafe(NO_DATA)


def _merge_file_stats(*parts: dict | None) -> dict:
    """Merge the statistics from partial loads of one file."""
    parts = [part for part in parts if part]
    count_columns = (*FILE_COUNT_COLUMNS, "lines", "undated")
    return {name: sum(part[name] for part in parts) for name in count_columns} | {
        "amount_total": sum(Decimal(part["amount_total"]) for part in parts),
        "periods": sorted({period for part in parts for period in part["periods"]}),
    }


def get_file_counts(tables: list[SourceTable]) -> DataFrame:
    """Return data line counts by outcome and a control total for each loaded file."""
    file_stats = [
        stats | {"file_id": file_id}
        for table in tables
        for file_id, stats in table.files().items()
    ]
    counts_ddl = ", ".join(
        f"{name} bigint" for name in ("file_id", *FILE_COUNT_COLUMNS)
    )
    stats_json = F.lit(json.dumps(file_stats, default=str))
    stats_array = F.from_json(
        stats_json, f"array<struct<{counts_ddl}, amount_total {MONEY_TOTAL_TYPE}>>"
    )
    return tables[0].outputs.spark.range(0, 1, 1, 1).select(F.inline(stats_array))


def load_sources(
    exports: Exports,
    outputs: JobOutputs,
    *layouts: Layout,
    reload: Collection[date] = (),
    kind: type[SourceTable] = SourceTable,
) -> list[SourceTable]:
    """Sync the source tables with the delivered files and return the tables.

    A current file is loaded if it is new, its line count has changed since the last load, or it
    belongs to a period in `reload`. Files superseded by a redelivery are removed.
    """
    current_files = exports.current_files()

    def load_source(layout: Layout) -> SourceTable:
        table = kind(outputs, layout)
        file_periods = current_files[layout.name]
        file_stats = table.files()
        existing_ids = [
            file_id
            for file_id in file_stats.keys() & file_periods
            if file_periods[file_id] not in reload
        ]
        line_counts = exports.file_sizes(existing_ids)
        unchanged_ids = {
            file_id
            for file_id in existing_ids
            if file_stats[file_id]["lines"] == line_counts[file_id]
        }
        if ids_to_load := file_periods.keys() - unchanged_ids:
            table.load(exports, ids_to_load, clear=file_stats.keys() - unchanged_ids)
        else:
            table.remove(file_stats.keys() - unchanged_ids)
        return table

    return run_concurrently(
        outputs.spark, *[partial(load_source, layout) for layout in layouts]
    )
