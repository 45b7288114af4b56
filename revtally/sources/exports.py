"""Access to delivered CSV files: a file registry with one row per file and a table of raw lines.

The registry grows by about 150 rows a year regardless of data volume. Lists of file ids are
therefore small enough to push down as filters when scanning the lines table.
"""

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from revtally.functions.membership import is_in
from revtally.sources.layouts import LAYOUTS, Layout
from revtally.sources.tables import read_tables


def lookup_by_source(get_value: Callable[[Layout], Column | str]) -> Column:
    """Return a column with `get_value(layout)` for the layout matching each row's `source_name`."""
    source = F.col("source_name")
    return F.coalesce(
        *[F.when(source == layout.name, get_value(layout)) for layout in LAYOUTS]
    )


@dataclass(frozen=True)
class Exports:
    """The file registry and the files' raw lines. `lines` may be a streaming DataFrame."""

    register: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Exports":
        """Read the `export_files` and `export_lines` tables from a data directory."""
        return cls(*read_tables(spark, data_dir, "export_files", "export_lines"))

    @cached_property
    def files(self) -> DataFrame:
        """Registry rows for known sources, each with its source's expected `header`."""
        expected_header = lookup_by_source(lambda layout: layout.header)
        return self.register.withColumn("header", expected_header).dropna(
            subset="header"
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        """The latest `file_id` per source and period, and whether any file arrived `on_time`.

        A re-sent file has a higher id and fully supersedes the earlier ones.
        """
        return self.files.groupBy("source_name", "period_start").agg(
            F.max("file_id").alias("file_id"),
            F.expr("count_if(arrived_at <= due_at) > 0").alias("on_time"),
            F.expr("count(arrived_at) > 1").alias("resent"),
        )

    @cached_property
    def _listing(self) -> list[Row]:
        return sorted(
            self.register.select("file_id", "source_name", "period_start").collect()
        )

    def listed_ids(self) -> set[int]:
        """Return the ids of all registered files, including those from unknown sources."""
        return {file.file_id for file in self._listing}

    def current_files(self) -> dict[str, dict[int, date]]:
        """Return each source's latest file per period as `{source: {file_id: period_start}}`."""
        latest_ids = {
            (source, period): file_id for file_id, source, period in self._listing
        }
        files_by_source = {layout.name: {} for layout in LAYOUTS}
        for (source, period), file_id in latest_ids.items():
            if source in files_by_source:
                files_by_source[source][file_id] = period
        return files_by_source

    def file_sizes(self, file_ids: Collection[int]) -> Counter[int]:
        """Return the line count of each given file. Only the `file_id` column is scanned."""
        if not file_ids:
            return Counter()
        lines = self.lines.filter(is_in("file_id", file_ids))
        return Counter(dict(lines.groupBy("file_id").count().collect()))

    def as_of(self, cutoff: datetime) -> "Exports":
        """Restrict the registry to files that arrived at or before `cutoff` (UTC)."""
        arrived_files = self.register.filter(f"arrived_at <= timestamp_ntz '{cutoff}'")
        return Exports(arrived_files, self.lines)

    def file_lines(self, file_ids: Collection[int]) -> DataFrame:
        """Return all lines of the given files with `source_name`, `period_start` and `is_data`.

        `is_data` is false for empty lines and for header lines anywhere in a file.
        """
        file_filter = is_in("file_id", file_ids)
        # At most one registry row per requested id, so it is safe to broadcast.
        files = self.files.filter(file_filter).select(
            "file_id", "source_name", "period_start", "header"
        )
        return (
            self.lines.filter(file_filter)
            .join(F.broadcast(files), "file_id")
            .withColumn("is_data", F.expr("line_text not in ('', header)"))
            .drop("header")
        )

    def data_lines(self, file_ids: Collection[int]) -> DataFrame:
        """Return `file_lines` without header lines and empty lines."""
        return self.file_lines(file_ids).filter("is_data").drop("is_data")
