"""Membership filters for lists of ids and dates."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_in(column_name: str, values: Iterable[int | date]) -> Column:
    """Like `Column.isin`, but send the list to the JVM in one call instead of one per value."""
    literals = [
        f"date '{value}'" if isinstance(value, date) else f"{value:d}"
        for value in values
    ]
    return (
        F.expr(f"`{column_name}` in ({', '.join(literals)})")
        if literals
        else F.lit(False)
    )
