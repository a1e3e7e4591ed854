"""Polynomial terms of the spend inputs and their standardization.

Terms are named the way the model registry stores them: an input name for a
degree-1 term and ``a*b`` for the product of two inputs, with ``a`` not after
``b`` in input order (so ``search_engine*search_engine`` is a square).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlab.config import LISTED_CHANNELS


def term_names(inputs: Sequence[str] = LISTED_CHANNELS, degree: int = 2) -> list[str]:
    """All monomials of degree 1 to ``degree``: inputs first, then products."""
    if degree < 1:
        raise ValueError("degree must be at least 1")
    names: list[str] = []
    for d in range(1, degree + 1):
        names.extend("*".join(combo) for combo in combinations_with_replacement(inputs, d))
    return names


def term_column(term: str, inputs: Mapping[str, Column]) -> Column:
    """Value of a term from double input columns; ``a*b`` multiplies in double."""
    factors = term.split("*")
    unknown = [f for f in factors if f not in inputs]
    if unknown:
        raise ValueError(f"term {term!r} uses unknown inputs {unknown}")
    out = inputs[factors[0]]
    for f in factors[1:]:
        out = out * inputs[f]
    return out


def product_column_name(term: str) -> str:
    """Column name of an expanded product term: ``a*b`` becomes ``p_a_b``."""
    return "p_" + "_".join(term.split("*")) if "*" in term else term


def double_inputs(inputs: Sequence[str], scale: float = 1.0) -> dict[str, Column]:
    """Input columns cast to double, times ``scale`` (budgets in thousands -> dollars)."""
    if scale == 1.0:
        return {name: F.col(name).cast("double") for name in inputs}
    return {name: F.col(name).cast("double") * F.lit(float(scale)) for name in inputs}


def polynomial_features(
    df: DataFrame,
    inputs: Sequence[str] = LISTED_CHANNELS,
    degree: int = 2,
    keep: Sequence[str] = ("year", "month", "revenue"),
) -> DataFrame:
    """Expand the inputs into named terms: the inputs as doubles, then ``p_a_b`` products."""
    cols = double_inputs(inputs)
    terms = term_names(inputs, degree)
    return df.select(
        *[F.col(k) for k in keep],
        *[term_column(t, cols).alias(product_column_name(t)) for t in terms],
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(mean, population sd) of each column in one aggregate; only 2 numbers per column return."""
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.avg(F.col(c)).alias(f"m{i}"))
        aggs.append(F.stddev_pop(F.col(c)).alias(f"s{i}"))
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def standard_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column by (x - mean) / sd with population sd; a constant column becomes 0."""
    moments = column_moments(df, columns)
    replacements = {}
    for c in columns:
        mean, sd = moments[c]
        if mean is None:
            replacements[c] = F.col(c)
        elif sd is None or sd == 0 or sd != sd:
            replacements[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            replacements[c] = (F.col(c) - F.lit(mean)) / F.lit(sd)
    return df.withColumns(replacements)


# Reference SQL (DuckDB dialect): the expansion over the complete months.
def _poly_sql() -> str:
    from spendlab.operators.spend import SPEND_AND_REVENUE_PER_MONTH_SQL, sql_is_nan

    cols = ", ".join(
        f"CAST({a} AS DOUBLE) * CAST({b} AS DOUBLE) AS p_{a}_{b}"
        for a, b in combinations_with_replacement(LISTED_CHANNELS, 2)
    )
    inputs = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in LISTED_CHANNELS)
    return f"""
SELECT year, month, revenue, {inputs}, {cols}
FROM ({SPEND_AND_REVENUE_PER_MONTH_SQL}) j
WHERE search_engine IS NOT NULL AND social_media IS NOT NULL AND video IS NOT NULL
  AND email IS NOT NULL AND revenue IS NOT NULL AND NOT {sql_is_nan("revenue")}
"""


POLYNOMIAL_FEATURES_SQL = _poly_sql()
