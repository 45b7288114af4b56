"""Parse delivered files by their own header, tolerating reordered, extra or missing columns."""

from collections.abc import Collection
from dataclasses import replace
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtally.functions import csv_text
from revtally.functions.membership import is_in
from revtally.sources import parsing
from revtally.sources.exports import Exports
from revtally.sources.layouts import Layout
from revtally.sources.loading import SourceTable
from revtally.storage.outputs import JobOutputs


class HeaderMappedTable(SourceTable):
    """A source table with all expected columns. Columns missing from a file are null."""

    more_columns = ("absent_columns array<string>",)

    def __init__(self, outputs: JobOutputs, layout: Layout):
        super().__init__(outputs, replace(layout, unused=()), area="by_header")

    def _lines(self, exports: Exports, file_ids: Collection[int]) -> DataFrame:
        # At most one row per requested file, so it is safe to broadcast.
        headers = extract_file_headers(
            exports.lines.filter(is_in("file_id", file_ids)), self.layout
        )
        lines = exports.file_lines(file_ids).join(
            F.broadcast(headers), "file_id", "left"
        )
        return lines.withColumn(
            "is_data", F.expr("is_data and line_text != header")
        ).drop("header")

    def _parse(self, lines: DataFrame) -> DataFrame:
        return parse_by_header(lines, self.layout)


def extract_file_headers(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return each file's `header`, field count (`width`) and expected field positions (`places`).

    The first non-empty line is the header if its quoting is valid and at least two of its fields
    match expected names; otherwise the layout's header is used. Positions are 1-based, with 0 for
    a missing field. Names are trimmed and compared ignoring ASCII case.
    """
    line, names = F.col("line_text"), F.col("names")
    expected_names = F.lit([name.lower() for name in layout.fields])
    lowercase_line = F.translate(line, ascii_uppercase, ascii_lowercase)
    normalized_names = F.transform(
        _split_valid_line(lowercase_line, layout), lambda name: F.trim(name)
    )
    is_header = (
        F.array_size(
            F.filter(names, lambda name: F.array_contains(expected_names, name))
        )
        >= 2
    )
    header_names = F.when(is_header, names).otherwise(expected_names)
    return (
        lines.filter(line != "")
        .groupBy("file_id")
        .agg(F.min_by(line, "line_id").alias("line_text"))
        .withColumn("names", normalized_names)
        .select(
            "file_id",
            F.when(is_header, line).otherwise(layout.header).alias("header"),
            F.size(header_names).alias("width"),
            F.transform(
                expected_names, lambda name: F.array_position(header_names, name)
            ).alias("places"),
        )
    )


def parse_by_header(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse like `parse_lines`, using each file's `width` and `places`. Adds `absent_columns`."""
    positions = {
        name: F.col("places")[i].cast("int") for i, name in enumerate(layout.fields)
    }
    values = {
        name: F.get("_split", position - 1) for name, position in positions.items()
    }
    is_well_formed = F.array_size("_split") == F.col("width")
    for name, field_type in layout.fields.items():
        if parsing.required_pattern(field_type):
            value = F.coalesce(F.trim(values[name]), F.lit(""))
            is_well_formed &= (value == "") | field_type.fits(value)
    split_lines = lines.withColumn(
        "_split", _split_valid_line(F.col("line_text"), layout)
    )
    records = parsing.cast_and_validate_fields(
        split_lines, F.when(is_well_formed, F.array(*values.values())), layout
    )
    column_presence = zip(
        layout.columns, (positions[name] > 0 for name in layout.kept_fields)
    )
    missing_fields = F.array(
        [F.when(position == 0, name) for name, position in positions.items()]
    )
    return records.withColumns(
        {
            column: F.when(is_present, F.col(column))
            for column, is_present in column_presence
        }
        | {"absent_columns": F.array_compact(missing_fields)}
    )


def _split_valid_line(line: Column, layout: Layout) -> Column:
    is_valid = csv_text.has_valid_quoting(line, layout.delimiter)
    return F.when(is_valid, csv_text.split_fields(line, layout.delimiter))
