"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Loyalty tier thresholds: below 500 Bronze, below 2000 Silver, below 5000 Gold, otherwise Platinum.
TIER_ORDER = ("Platinum", "Gold", "Silver", "Bronze")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loyalty_tier(points: str | Column) -> Column:
    """Tier of a points balance. NULL points fall through to Platinum, like
    the warehouse's original rule; negative points are Bronze."""
    p = col_(points)
    return (
        F.when(p < 500, F.lit("Bronze"))
        .when(p < 2000, F.lit("Silver"))
        .when(p < 5000, F.lit("Gold"))
        .otherwise(F.lit("Platinum"))
    )


def tier_rank(tier: str | Column) -> Column:
    """Sort position of a tier: Platinum, Gold, Silver, then anything else."""
    t = col_(tier)
    return F.when(t == "Platinum", 1).when(t == "Gold", 2).when(t == "Silver", 3).otherwise(4)


def date_key(d: str | Column) -> Column:
    """Integer yyyyMMdd key of a date or timestamp."""
    return F.date_format(F.to_date(col_(d)), "yyyyMMdd").cast(T.IntegerType())


def padded_day_name(d: str | Column) -> Column:
    """English day name blank-padded to 9 characters ('Monday   ')."""
    return F.rpad(F.date_format(col_(d), "EEEE"), 9, " ")


def padded_month_name(d: str | Column) -> Column:
    """English month name blank-padded to 9 characters ('May      ')."""
    return F.rpad(F.date_format(col_(d), "MMMM"), 9, " ")


def iso_day_of_week(d: str | Column) -> Column:
    """Monday = 1 to Sunday = 7."""
    return F.weekday(col_(d)) + 1


def method_label(method: str | Column) -> Column:
    """Display label of a payment method code: credit_card -> 'Credit Card'."""
    return F.initcap(F.regexp_replace(col_(method), "_", " "))


def nights(check_in: str | Column = "check_in_date", check_out: str | Column = "check_out_date") -> Column:
    return F.datediff(col_(check_out), col_(check_in))


def as_decimal(c: str | Column, precision: int = 20, scale: int = 0) -> Column:
    """Widen a count or integer to a decimal so arithmetic on it stays exact."""
    return col_(c).cast(T.DecimalType(precision, scale))


def round_div(num: str | Column, den: str | Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, NULL when
    ``den`` is 0 or NULL. Pass decimals: Spark divides decimals exactly (to at
    least six places) while an integer division would go through doubles."""
    return F.round(col_(num) / F.nullif(col_(den), F.lit(0)), scale)


def percent(num: str | Column, den: str | Column, scale: int) -> Column:
    """``100 * num / den`` rounded half away from zero, computed in decimals."""
    return round_div(col_(num) * F.lit(100).cast(T.DecimalType(3, 0)), den, scale)
