"""Row count assertions that fail a job before it publishes output with lost or duplicated rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtally.functions.arithmetic import coalesce_zero
from revtally.storage.outputs import JobOutputs
from revtally.storage.scratch import materialize_with_metrics


class RowCountError(RuntimeError):
    """Raised when a job step's row counts do not reconcile with its input."""


class RowAudit:
    """Reconciles row counts across the steps of one flow, starting from the count in `rows`.

    Each step is checked against the previous one. Use it as a context manager: on exit, the counts
    are saved with the run metrics.
    """

    def __init__(self, outputs: JobOutputs, flow: str, rows: int = 0):
        self._outputs = outputs
        self._flow = flow
        self._rows = rows
        self._checks = []

    def __enter__(self) -> "RowAudit":
        return self

    def __exit__(self, *exc_info) -> None:
        self._outputs.record(f"row_counts/{self._flow}", self._checks)

    def expect(self, step: str, expected, actual) -> None:
        """Write an alert and raise RowCountError if `actual` differs from `expected`."""
        check = {
            "flow": self._flow,
            "step": step,
            "expected": expected,
            "found": actual,
        }
        self._checks.append(check)
        if actual != expected:
            columns = [F.lit(str(value)).alias(name) for name, value in check.items()]
            alert_df = self._outputs.spark.range(1).select(columns)
            self._outputs.alert(f"row_counts/{self._flow}", alert_df)
            raise RowCountError(
                f"{self._flow}, {step}: expected {expected}, found {actual}"
            )

    def filtered(
        self,
        step: str,
        rows: DataFrame,
        keep_condition: Column,
        *drop_conditions: Column,
    ) -> DataFrame:
        """Filter rows, checking in one pass that the conditions' counts sum to the input count."""
        counts = rows.agg(*map(F.count_if, (keep_condition, *drop_conditions))).first()
        self.expect(step, self._rows, sum(counts))
        self._rows = counts[0]
        return rows.filter(keep_condition)

    def routed(
        self, step: str, retained_df: DataFrame, *excluded_dfs: DataFrame
    ) -> DataFrame:
        """Check that the retained and excluded rows of a split add up to the input count."""
        tagged_dfs = [retained_df.select(F.lit(True).alias("continues"))]
        tagged_dfs += [
            df.select(F.lit(False).alias("continues")) for df in excluded_dfs
        ]
        counts_df = reduce(DataFrame.union, tagged_dfs).agg(
            F.count("*"), F.count_if("continues")
        )
        total_count, retained_count = counts_df.first()
        self.expect(step, self._rows, total_count)
        self._rows = retained_count
        return retained_df

    def grouped(self, step: str, grouped_df: DataFrame) -> DataFrame:
        """Check that an aggregation's per-group `records` counts add up to the input count."""
        grouped_df, metrics = materialize_with_metrics(
            grouped_df, rows=F.count("*"), records=coalesce_zero(F.sum("records"))
        )
        self.expect(step, self._rows, metrics["records"])
        self._rows = metrics["rows"]
        return grouped_df

    def unchanged(self, step: str, rows: DataFrame) -> DataFrame:
        """Check that a join or projection preserved the row count."""
        rows, metrics = materialize_with_metrics(rows, rows=F.count("*"))
        self.expect(step, self._rows, metrics["rows"])
        return rows
