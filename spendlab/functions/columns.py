"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation. Spark's ANSI mode raises on division by zero and bad casts;
the helpers use ``try_*`` forms where a NULL is the wanted answer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlab.config import CHANNELS, LISTED_CHANNELS, MONTH_NAMES, ROI_UNIT


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(date: str | Column) -> Column:
    """Calendar year of a date as BIGINT (NULL for a NULL date)."""
    return F.year(col(date)).cast("bigint")


def month_of(date: str | Column) -> Column:
    """Calendar month 1-12 of a date as BIGINT (NULL for a NULL date)."""
    return F.month(col(date)).cast("bigint")


def is_listed(channel: str | Column, channels: Iterable[str] = LISTED_CHANNELS) -> Column:
    """True exactly for the listed channel values (case-sensitive, untrimmed)."""
    return F.coalesce(col(channel).isin(list(channels)), F.lit(False))


def channel_code(channel: str | Column) -> Column:
    """Normalized code of a channel or label: ASCII spaces removed, upper-cased."""
    return F.upper(F.replace(col(channel), F.lit(" "), F.lit("")))


def code_to_label(code: str | Column) -> Column:
    """Chart label of a channel code; other values pass through unchanged."""
    expr = col(code)
    out = expr
    for ch in reversed(CHANNELS):
        out = F.when(expr == F.lit(ch.code), F.lit(ch.label)).otherwise(out)
    return out


def month_number(month_name: str | Column) -> Column:
    """Calendar position 1-12 of an English month name; NULL for anything else."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), col(month_name))
    return F.when(pos > 0, pos.cast("int"))


def round_half_away(c: str | Column) -> Column:
    """Round to a whole number, halves away from zero (Spark's ``round``)."""
    return F.round(col(c), 0)


def predicted_roi(predicted_revenue: str | Column, unit: int = ROI_UNIT) -> Column:
    """|revenue rounded to whole dollars| in units of ``unit`` dollars.

    The rounded value stays a double, so a prediction beyond the integer range
    cannot overflow a cast.
    """
    return F.abs(round_half_away(predicted_revenue)) / F.lit(float(unit))


def percent_change(new: str | Column, base: str | Column, decimals: int = 1) -> Column:
    """(new - base) / base * 100, rounded half-to-even; NULL for a zero or NULL base."""
    b = col(base)
    ratio = F.try_divide(col(new) - b, F.when(b != 0, b))
    return F.bround(ratio * F.lit(100.0), decimals)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the divisor is 0."""
    d = col(denominator).cast("double")
    return F.try_divide(col(numerator).cast("double"), F.when(d != 0, d))


def nan_to_null(c: str | Column) -> Column:
    expr = col(c)
    return F.when(~F.isnan(expr), expr)


def passes_gate(score: str | Column, threshold: float) -> Column:
    """Score is present, not NaN and at least the threshold (NaN >= x is true in SQL)."""
    s = col(score)
    return F.coalesce(s.isNotNull() & ~F.isnan(s) & (s >= F.lit(threshold)), F.lit(False))


def money_millions_text(predicted_revenue: str | Column, unit: int = ROI_UNIT) -> Column:
    """'$ 12.35 million' from a prediction: |rounded dollars| / unit, two decimals half-up."""
    whole = F.abs(round_half_away(predicted_revenue)).cast("decimal(38,0)")
    scaled = F.round(whole / F.lit(unit).cast("decimal(10,0)"), 2).cast("decimal(38,2)")
    return F.concat(F.lit("$ "), scaled.cast("string"), F.lit(" million"))


def change_text(change_pct: str | Column) -> Column:
    """'-3.0 % vs last month' from a percentage; zero prints as 0.0."""
    c = col(change_pct)
    normalized = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return F.concat(normalized.cast("decimal(38,1)").cast("string"), F.lit(" % vs last month"))
