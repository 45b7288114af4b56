"""Attribution of each account's revenue variance to its likely causes.

The variance is sponsorship revenue minus booked revenue. Causes are subtracted in a fixed order,
from most to least certain, so the attributed amounts and the unexplained residual sum exactly to
the variance.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    money_difference,
    money_sum_or_zero,
    coalesce_zero,
)
from revtally.functions.sales import is_closed, is_won
from revtally.operators.joins import salted_lookup_join
from revtally.storage.scratch import materialize

KNOWN_CAUSES = (
    "repeated_rows",
    "retired_ids",
    "credit_notes",
    "mistyped_amounts",
    "timing",
    "missing_amounts",
    "missing_rows",
)
CAUSES = (*KNOWN_CAUSES, "unexplained")
# Tie-breaker for corrections that close a gap equally well, ordered by strength of evidence.
CAUSE_PRIORITY = ("credit_notes", "timing", "missing_rows", "mistyped_amounts")
# Multipliers that correct an amount with a misplaced decimal point.
DECIMAL_SHIFT_FACTORS = ("0.01", "0.1", "10", "100")


def explain_variances(
    sponsorships: DataFrame,
    bookings: DataFrame,
    deals: DataFrame,
    resolved_ids: DataFrame,
    as_of: date,
    posting_days: int = 30,
) -> DataFrame:
    """Return one row per account with a material variance, with a column per cause and `main_cause`.

    - `repeated_rows`: exact duplicate rows, if deduplicating them reduces the gap.
    - `retired_ids`: a retired id's balance, which is reassigned to its successor. The successor
      is also included if the reassignment leaves it with a material gap.
    - `credit_notes`: negative rows, if excluding them reduces the gap, plus a single won deal with
      a negative value that only the bookings system has deducted, if that closes the gap.
    - `mistyped_amounts`: a single amount that closes the gap to the cent when its decimal point is
      shifted by one or two places. The match must be exact, because near matches occur by chance
      and whenever a row is simply missing.
    - `timing`: a single deal matching the gap that is still open, or was won in the last
      `posting_days` days, and so has reached only one system.
    - `missing_amounts`: the gap, if the system with the lower total has a row with a null amount.
    - `missing_rows`: the gap, if the account is missing from one system; otherwise a single row
      whose removal closes the gap.
    """
    entries = materialize(
        _deduplicate_entries(sponsorships, "sponsorship_revenue", 1).union(
            _deduplicate_entries(bookings, "booked_revenue", -1)
        )
    )
    accounts = _aggregate_balances(entries).withColumns(
        dict.fromkeys(KNOWN_CAUSES, F.lit(0))
    )
    accounts = _attribute_if_reduces_gap(
        accounts, "repeated_rows", F.col("surplus_copies")
    )
    accounts = _reassign_retired_balances(accounts, resolved_ids)
    accounts = accounts.filter(
        _is_material(F.col("variance")) | _is_material(F.col("gap"))
    )
    accounts = materialize(
        _attribute_if_reduces_gap(accounts, "credit_notes", F.col("negative_rows"))
    )

    corrections = (
        entries.select("account_id", F.lit("missing_rows").alias("cause"), "effect")
        .union(_get_credit_note_corrections(deals))
        .union(_get_timing_corrections(deals, as_of, posting_days))
        .union(_get_decimal_shift_corrections(entries))
    )
    accounts = accounts.join(
        _select_best_correction(corrections, accounts), "account_id", "left"
    )
    for cause in ("credit_notes", "mistyped_amounts", "timing"):
        accounts = _attribute_cause(
            accounts, cause, F.when(F.col("cause") == cause, F.col("effect"))
        )

    gap = F.col("gap")
    null_count = F.when(gap < 0, F.col("blank_sponsored")).otherwise(
        F.col("blank_booked")
    )
    accounts = _attribute_cause(
        accounts, "missing_amounts", F.when(_is_material(gap) & (null_count > 0), gap)
    )
    single_row_effect = F.when(F.col("cause") == "missing_rows", F.col("effect"))
    missing_rows_effect = F.when(_is_in_one_system(), gap).otherwise(single_row_effect)
    accounts = _attribute_cause(
        accounts, "missing_rows", F.when(_is_material(gap), missing_rows_effect)
    )

    max_effect = F.greatest(*[F.abs(cause) for cause in CAUSES])
    main_cause = F.coalesce(
        *[F.when(F.abs(cause) == max_effect, cause) for cause in CAUSES]
    )
    return accounts.withColumnRenamed("gap", "unexplained").select(
        "account_id",
        "current_account_id",
        "revenue_in_sponsorship",
        "revenue_in_bookings",
        "variance",
        *CAUSES,
        main_cause.alias("main_cause"),
    )


def _is_material(amount: Column) -> Column:
    return F.abs(amount) > policy.VARIANCE_TOLERANCE


def _is_in_one_system() -> Column:
    return (F.col("systems") == 1) & (F.col("retired_ids") == 0)


def _attribute_cause(accounts: DataFrame, cause: str, effect: Column) -> DataFrame:
    """Attribute `effect` to a cause and reduce the remaining `gap` by it."""
    effect = coalesce_zero(effect)
    attributed = (F.col(cause) + effect).cast(MONEY_TOTAL_TYPE)
    return accounts.withColumns(
        {cause: attributed, "gap": money_difference("gap", effect)}
    )


def _attribute_if_reduces_gap(
    accounts: DataFrame, cause: str, effect: Column
) -> DataFrame:
    gap = F.col("gap")
    return _attribute_cause(
        accounts, cause, F.when(F.abs(gap - effect) < F.abs(gap), effect)
    )


def _deduplicate_entries(df: DataFrame, amount_column: str, sign: int) -> DataFrame:
    """Return each distinct row's signed `effect` on the variance and its number of `copies`."""
    return (
        df.dropna(subset="account_id")
        .groupBy(df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumns({"sign": F.lit(sign), "effect": F.col(amount_column) * sign})
        .select("account_id", "sign", "effect", "copies")
    )


def _aggregate_balances(entries: DataFrame) -> DataFrame:
    sign = F.col("sign")
    effect = F.col("effect")
    copies = F.col("copies")
    balances = entries.groupBy("account_id").agg(
        money_sum_or_zero(F.when(sign > 0, effect * copies)).alias(
            "revenue_in_sponsorship"
        ),
        money_sum_or_zero(F.when(sign < 0, -effect * copies)).alias(
            "revenue_in_bookings"
        ),
        money_sum_or_zero(effect * copies).alias("variance"),
        money_sum_or_zero(effect * (copies - 1)).alias("surplus_copies"),
        money_sum_or_zero(F.when(effect * sign < 0, effect)).alias("negative_rows"),
        F.count_if((sign > 0) & effect.isNull()).alias("blank_sponsored"),
        F.count_if((sign < 0) & effect.isNull()).alias("blank_booked"),
        F.when(F.min(sign) == F.max(sign), 1).otherwise(2).alias("systems"),
    )
    return balances.withColumn("gap", F.col("variance"))


def _reassign_retired_balances(
    accounts: DataFrame, resolved_ids: DataFrame
) -> DataFrame:
    successors = resolved_ids.dropna(subset="current_account_id").select(
        F.col("old_account_id").alias("account_id"), "current_account_id"
    )
    accounts = materialize(accounts.join(successors, "account_id", "left"))
    inherited_gaps = (
        accounts.dropna(subset="current_account_id")
        .groupBy(F.col("current_account_id").alias("account_id"))
        .agg(F.sum("gap").alias("inherited"))
    )
    transfer_amount = F.when(F.isnotnull("current_account_id"), F.col("gap")).otherwise(
        -F.col("inherited")
    )
    with_successors = accounts.join(inherited_gaps, "account_id", "full").fillna(0)
    return _attribute_cause(with_successors, "retired_ids", transfer_amount).withColumn(
        "current_account_id", F.coalesce("current_account_id", "account_id")
    )


def _get_decimal_shift_corrections(entries: DataFrame) -> DataFrame:
    shift_factor = F.explode(
        F.lit(list(DECIMAL_SHIFT_FACTORS)).cast("array<decimal(5,2)>")
    )
    return entries.withColumn("slip", shift_factor).select(
        "account_id",
        F.lit("mistyped_amounts").alias("cause"),
        (F.col("effect") * (1 - F.col("slip"))).cast(MONEY_TOTAL_TYPE).alias("effect"),
    )


def _get_credit_note_corrections(deals: DataFrame) -> DataFrame:
    value = F.col("booking_value").cast(MONEY_TOTAL_TYPE)
    return deals.filter(is_won() & (value < 0)).select(
        "account_id", F.lit("credit_notes").alias("cause"), (-value).alias("effect")
    )


def _get_timing_corrections(
    deals: DataFrame, as_of: date, posting_days: int
) -> DataFrame:
    """Return candidate corrections for deals that may have reached only one system.

    An open deal may already be in the sponsorship export. A recent win may reach either system
    first, so it yields a candidate with each sign.
    """
    is_recent_win = is_won() & (
        F.col("booking_date") >= F.lit(as_of - timedelta(days=posting_days))
    )
    value = F.col("booking_value").cast(MONEY_TOTAL_TYPE)
    effects = F.when(is_recent_win, F.array(value, -value)).otherwise(F.array(value))
    return deals.filter(is_recent_win | ~is_closed()).select(
        "account_id", F.lit("timing").alias("cause"), F.explode(effects).alias("effect")
    )


def _select_best_correction(corrections: DataFrame, accounts: DataFrame) -> DataFrame:
    """Select the single correction that best closes each account's material gap, if any does."""
    gap, cause = F.col("gap"), F.col("cause")
    material_gaps = accounts.filter(_is_material(gap)).select("account_id", "gap")
    residual = gap - F.col("effect")
    priority = F.array_position(F.lit(list(CAUSE_PRIORITY)), cause)
    return (
        salted_lookup_join(corrections, material_gaps, ["account_id"], "inner")
        .filter(~_is_material(residual))
        .filter((cause != "mistyped_amounts") | (residual == 0))
        .groupBy("account_id")
        .agg(
            F.min(F.struct(F.abs(residual), priority, "cause", "effect")).alias("best")
        )
        .select("account_id", "best.cause", "best.effect")
    )
