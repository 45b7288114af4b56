"""Sums, ratios and percentages that are exact for money and return null on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum a money column, returning null if every value is null."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum a money column, returning 0 if every value is null."""
    return coalesce_zero(money_sum(amount))


def money_difference(amount: Column | str, subtrahend: Column | str) -> Column:
    """Subtract one total from another and cast the result to `MONEY_TOTAL_TYPE`."""
    return (to_column(amount) - to_column(subtrahend)).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return numerator / denominator as an unrounded double."""
    return F.try_divide(to_column(numerator).cast("double"), denominator)


def rounded_quotient(dividend: str, divisor: str, places: int) -> Column:
    """Divide two integer or decimal SQL expressions exactly, rounding half away from zero."""
    return F.expr(_rounded_quotient_sql(dividend, divisor, places))


def percent(numerator: str, denominator: str, places: int = 2) -> Column:
    """Return 100 * numerator / denominator as a double, rounded half away from zero.

    Both operands are SQL expressions. Doubles are many times faster than decimals and round to the
    same result unless the quotient is within floating-point error of a rounding tie. Only those
    rows fall back to decimal division.
    """
    scaled = f"try_divide(double({numerator}) * 1e{places + 2}, double({denominator}))"
    is_unambiguous = f"abs({scaled} - rint({scaled})) < 0.5d - abs({scaled}) * 1e-14"
    # Adding zero turns -0.0 into 0.0.
    fast_path = f"rint({scaled}) / 1e{places} + 0d"
    exact_path = _rounded_quotient_sql(f"({numerator}) * 100bd", denominator, places)
    return F.expr(f"if({is_unambiguous}, {fast_path}, double({exact_path}))")


def growth_percent(value: str, baseline: str) -> Column:
    """Return the percentage change from `baseline` to `value`."""
    return percent(f"({value}) - ({baseline})", baseline)


def _rounded_quotient_sql(dividend: str, divisor: str, places: int) -> str:
    """Build SQL that truncates the quotient to `places + 1` decimal places, then rounds it.

    Plain division would round twice, because Spark keeps as few as six places of a decimal
    quotient: 1.0049999 would become 1.005000 and then 1.01.
    """
    scale_factor = 10 ** (places + 1)
    scaled = f"({dividend}) * {scale_factor}bd"
    truncated = f"try_divide({scaled} - try_mod({scaled}, {divisor}), {divisor})"
    return f"round({truncated} / {scale_factor}, {places})"
