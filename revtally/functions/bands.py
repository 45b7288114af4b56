"""Classification of numeric values into bands by ordered thresholds."""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from revtally.functions.arithmetic import to_column


@dataclass(frozen=True)
class ThresholdBands:
    """Maps a value to the band of the first threshold for which `passes(value, threshold)` is true.

    Values that match no threshold default to `otherwise`. This includes nulls, so a rep without a
    quota is classified as below target rather than left unclassified.
    """

    passes: Callable[[Column, float], Column]
    thresholds: dict[float, str | Decimal]
    otherwise: str | Decimal

    def of(self, value: Column | str) -> Column:
        """Return the band for each value in the column."""
        return self._first(lambda threshold: self.passes(to_column(value), threshold))

    def of_percent(self, numerator: Column | str, denominator: Column | str) -> Column:
        """Return the band for 100 * numerator / denominator, cross-multiplying to stay exact."""
        numerator, denominator = to_column(numerator), to_column(denominator)
        scaled = (
            F.when(denominator > 0, numerator).when(denominator < 0, -numerator) * 100
        )
        return self._first(
            lambda threshold: self.passes(scaled, threshold * F.abs(denominator))
        )

    def _first(self, predicate: Callable[[float], Column]) -> Column:
        result = F.lit(self.otherwise)
        for threshold, band in reversed(self.thresholds.items()):
            result = F.when(predicate(threshold), band).otherwise(result)
        return result
