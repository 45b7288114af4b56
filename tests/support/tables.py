"""Helpers for building small input tables from Python values."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revtally.sources.layouts import Layout
from revtally.sources.tables import SCHEMAS


def _coerce_value(value, arrow_type: pa.DataType):
    """Coerce a value to its column type so tests can write decimals as numbers and dates as ISO strings."""
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    return value


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. `schema` is a DDL string or a table name; missing dict keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    dict_rows = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    typed_rows = [
        {k: _coerce_value(v, arrow_schema.field(k).type) for k, v in row.items()}
        for row in dict_rows
    ]
    return pa.Table.from_pylist(typed_rows, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from rows. `schema` is a DDL string or a table name."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


class DataFolder:
    """A directory of initially empty Parquet tables. Each `add` call appends one file."""

    def __init__(self, root: Path):
        self.path = str(root)
        self._file_ids = count(1)
        self._line_ids = count(1, 3)
        for table_name in SCHEMAS:
            self.add(table_name, [])

    def add(self, table_name: str, rows: Iterable[dict | tuple]) -> Path:
        """Append rows to a table as a new Parquet file and return its path."""
        file_path = Path(self.path, f"{table_name}.parquet", f"{uuid4().hex}.parquet")
        file_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table_name, rows), file_path)
        return file_path

    def deliver(
        self,
        source: Layout | str,
        period: date | str,
        lines: list[str],
        hours_late: int | None = 0,
    ) -> int:
        """Register a CSV export and its lines, and return the file ID. `hours_late=None` means it never arrived."""
        source_name = source if isinstance(source, str) else source.name
        file_id = next(self._file_ids)
        due_at = datetime.combine(date.fromisoformat(str(period)), time(6)) + timedelta(
            days=31
        )
        arrived_at = (
            None if hours_late is None else due_at + timedelta(hours=hours_late)
        )
        self.add(
            "export_files",
            [
                (
                    file_id,
                    source_name,
                    f"{source_name}_{period}.csv",
                    period,
                    due_at,
                    arrived_at,
                )
            ],
        )
        self.add_lines(file_id, lines)
        return file_id

    def add_lines(self, file_id: int, lines: list[str]) -> None:
        """Append raw CSV lines to `export_lines` for the given file ID."""
        self.add(
            "export_lines", [(next(self._line_ids), file_id, line) for line in lines]
        )
