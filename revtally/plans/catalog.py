"""Registry of jobs by name, and the reference SQL for their results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from revtally.plans import (
    accounts,
    activity,
    bookings,
    deals,
    forecast,
    ingest,
    organisation,
    predictions,
    quality,
    recurring,
    runs,
    streams,
)

_MODULES = (
    runs,
    recurring,
    ingest,
    activity,
    bookings,
    forecast,
    deals,
    accounts,
    organisation,
    quality,
    streams,
    predictions,
)
_SQL_DIR = files("revtally.plans") / "sql"

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a job's equivalent DuckDB query over the input tables, or None if it has none.

    Each `${part}` placeholder is recursively replaced with the contents of `sql/part.sql`.
    """
    sql_file = _SQL_DIR / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return re.sub(
        r"\$\{([\w/]+)\}",
        lambda match: get_reference_sql(match[1]),
        sql_file.read_text("utf-8"),
    )
