"""Standardize records and separate valid rows from invalid ones."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revtally.functions.csv_text import parse_yes_no


def standardize_columns(
    rows: DataFrame,
    types: Mapping[str, str],
    renames: Mapping[str, str] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Select the string columns in `types`, cast them and rename them to their standard names.

    Values that cannot be cast become null. The columns in `keep` pass through unchanged.
    """
    cast_exprs = {
        name: (
            parse_yes_no(f"`{name}`")
            if dtype == "boolean"
            else F.expr(f"try_cast(`{name}` as {dtype})")
        )
        for name, dtype in types.items()
        if dtype != "string"
    }
    return (
        rows.select(*keep, *types)
        .withColumns(cast_exprs)
        .withColumnsRenamed(dict(renames or {}))
    )


def trim_texts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Trim the string columns in `columns` and convert blank strings to null."""
    string_cols = [
        name for name in columns if isinstance(rows.schema[name].dataType, StringType)
    ]
    return rows.withColumns(
        {name: F.expr(f"nullif(trim(`{name}`), '')") for name in string_cols}
    )


def cleanse(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim strings, convert blanks to null and fill numeric nulls with 0 (default: all columns)."""
    columns = rows.columns if columns is None else columns
    return trim_texts(rows, columns).fillna(0, columns)


def split(rows: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those where `condition` is true and those where it is false or null."""
    return rows.filter(condition), rows.filter(~condition.eqNullSafe(True))
