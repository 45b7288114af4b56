"""Read tables stored as plain CSV files, detecting the delimiter and header from the first line.

Intended for clean extracts: a value that does not match its type fails the job. Files that may
contain malformed data go through `landing` and `loading`, which quarantine invalid lines.
"""

import csv
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DELIMITERS = ",;\t|"
NUMBER_OR_DATE_PATTERN = re.compile(r"[-+]?[0-9][-0-9.,/: ]*")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    renames: Mapping[str, str] | None = None,
    delimiter: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of CSV files with the same layout.

    With a `schema`, header columns are matched by name after applying `renames`, in any order:
    extra columns are dropped and missing ones are null. Headerless files are matched by position.
    Without a `schema`, Spark infers the types, which requires an extra pass over the files.
    """
    renames = dict(renames or {})
    delimiter, first_row = _detect_delimiter_and_fields(
        spark, path, delimiter or DELIMITERS
    )
    reader = spark.read.options(
        sep=delimiter, escape='"', mode="FAILFAST", enforceSchema=False
    )
    if schema is None:
        has_header = not any(
            NUMBER_OR_DATE_PATTERN.fullmatch(field.strip()) for field in first_row
        )
        return reader.csv(path, header=has_header, inferSchema=True).withColumnsRenamed(
            renames
        )

    types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    names = [renames.get(field.strip(), field.strip()) for field in first_row]
    if types.keys().isdisjoint(names):
        return reader.csv(path, schema=schema)
    file_fields = [
        StructField(raw, types.get(name, StringType()))
        for raw, name in zip(first_row, names)
    ]
    df = reader.csv(path, schema=StructType(file_fields), header=True).toDF(*names)
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in types.items()
        if name not in names
    }
    return df.withColumns(missing_cols).select(*types)


def _detect_delimiter_and_fields(
    spark: SparkSession, path: str, delimiters: str
) -> tuple[str, list[str]]:
    """Return the delimiter that yields the most fields in the first non-blank line, with them."""
    first_row = spark.read.text(path).filter("trim(value) != ''").first()
    line = first_row.value if first_row else ""
    candidates = [(sep, next(csv.reader([line], delimiter=sep))) for sep in delimiters]
    return max(candidates, key=lambda candidate: len(candidate[1]))
