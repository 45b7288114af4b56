"""Parse CSV lines into typed, cleansed records, with a reason code for every invalid line.

Parsing is a projection: it neither shuffles nor filters, so each line produces exactly one row.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions import csv_text
from revtally.operators.checks import outside
from revtally.operators.cleansing import cleanse, standardize_columns, trim_texts
from revtally.sources.layouts import Layout

# Reason codes in order of precedence. The first two reject a line; the others only flag it.
MALFORMED = "malformed"
TEST_OR_DELETED = "test_or_deleted"
MISSING_KEY = "missing_key"
OUT_OF_RANGE = "out_of_range"

KEY_COLUMNS = ("rep_id", "account_id")
VALID_RANGES_BY_TYPE = {
    csv_text.INT: (0, None),
    csv_text.MONEY: (0, None),
    csv_text.RATE: policy.COMMISSION_RATE_RANGE,
}


def is_rejected() -> Column:
    """Return a predicate matching parsed lines that are rejected and produce no record."""
    return F.expr(
        f"reason is not null and reason in ('{MALFORMED}', '{TEST_OR_DELETED}')"
    )


def is_out_of_range(layout: Layout) -> Column:
    """Return a predicate matching records with a negative number or a rate above 1."""
    return _any_of(
        [
            outside(c, VALID_RANGES_BY_TYPE[kind])
            for c, kind in layout.columns.items()
            if kind in VALID_RANGES_BY_TYPE
        ]
    )


def get_accepted_records(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the records that were not rejected, including flagged ones."""
    accepted_df = parsed_df.filter(~is_rejected())
    return accepted_df.select("line_id", "file_id", "period_start", *layout.columns)


def required_pattern(kind: csv_text.FieldType) -> str | None:
    """Return the regex a field must match. Invalid booleans become null, so they need none."""
    return None if kind == csv_text.BOOLEAN else kind.pattern


def parse_lines(
    lines_df: DataFrame, layout: Layout, *, keep_blanks: bool = False
) -> DataFrame:
    """Parse the data lines in `line_text` into the layout's columns and a `reason` code.

    Strings are trimmed, and blank strings and dates become null. Blank numbers become 0, or null
    with `keep_blanks`. `line_text` is retained only for rows with a reason code. Column values are
    undefined for rejected lines.
    """
    line = F.col("line_text")
    patterns = list(map(required_pattern, layout.fields.values()))
    is_well_formed = csv_text.matches_field_patterns(line, patterns, layout.delimiter)
    fields = F.when(is_well_formed, csv_text.split_fields(line, layout.delimiter))
    return cast_and_validate_fields(lines_df, fields, layout, keep_blanks=keep_blanks)


def cast_and_validate_fields(
    lines_df: DataFrame, fields: Column, layout: Layout, *, keep_blanks: bool = False
) -> DataFrame:
    """Like `parse_lines`, but take pre-split `fields` in layout order (null if malformed)."""
    raw_df = lines_df.withColumn("_fields", fields).withColumns(
        {
            name: csv_text.unescape_quotes(f"_fields[{index}]")
            for index, name in enumerate(layout.fields)
        }
    )
    typed_df = standardize_columns(
        raw_df.withColumn("reason", _rejection_reason(layout)),
        types={name: kind.spark_type for name, kind in layout.kept_fields.items()},
        renames=layout.renames,
        keep=(*lines_df.columns, "reason"),
    )
    has_missing_key = _any_of(
        [F.isnull(name) for name in KEY_COLUMNS if name in layout.columns]
    )
    flag_reason = F.when(has_missing_key, MISSING_KEY).when(
        is_out_of_range(layout), OUT_OF_RANGE
    )
    return (
        (trim_texts if keep_blanks else cleanse)(typed_df, list(layout.columns))
        .withColumn("reason", F.coalesce("reason", flag_reason))
        .withColumn("line_text", F.when(F.isnotnull("reason"), F.col("line_text")))
    )


def _rejection_reason(layout: Layout) -> Column:
    invalid_date_conditions = [
        F.expr(f"trim(`{name}`) != '' and try_cast(`{name}` as date) is null")
        for name, kind in layout.fields.items()
        if kind == csv_text.DATE
    ]
    reason = F.when(_any_of([F.isnull("_fields"), *invalid_date_conditions]), MALFORMED)
    if "record_status" not in layout.fields:
        return reason
    has_invalid_status = F.trim("record_status").isin(*policy.INVALID_RECORD_STATUSES)
    return reason.when(has_invalid_status, TEST_OR_DELETED)


def _any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
