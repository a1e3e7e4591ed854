"""The split of a fixed total over the channels that brings the highest predicted revenue."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlab.config import BUDGET_COLUMNS, BUDGET_UNIT, SLIDER_MAX, SLIDER_MIN
from spendlab.ml.registry import budget_inputs
from spendlab.ml.regression import LinearModel
from spendlab.operators.scenarios import BUDGET_BINDING, predicted_revenue


def _quadratic(model: LinearModel, unit: float) -> tuple[np.ndarray, np.ndarray]:
    """(Q, c) with prediction = x Q x / 2 + c x + intercept, for budgets x in ``BUDGET_COLUMNS`` order."""
    place = {name: BUDGET_COLUMNS.index(BUDGET_BINDING[name]) for name in model.inputs}
    q, c = np.zeros((len(BUDGET_COLUMNS),) * 2), np.zeros(len(BUDGET_COLUMNS))
    for term, coefficient in zip(model.terms, model.coefficients):
        factors = [place[f] for f in term.split("*")]
        if len(factors) > 2:
            raise ValueError("only models of degree 1 or 2 have an exact best split")
        if len(factors) == 1:
            c[factors[0]] += coefficient * unit
        else:
            i, j = factors
            q[i, j] += coefficient * unit**2
            q[j, i] += coefficient * unit**2
    return q, c


def split_rules(
    model: LinearModel, least: float = SLIDER_MIN, most: float = SLIDER_MAX, unit: float = BUDGET_UNIT
) -> list[tuple[list[float], list[float]]]:
    """Every way in which a best split can come about, as (start, step): budgets are start + step * total.

    At a best split each budget is at its least, at its most, or free, and the
    free ones have equal slopes. For each such case this is a linear system in
    the budgets whose solution is linear in the total. Where a system has no
    single solution, revenue does not curve along some direction, so a case
    with fewer free budgets does as well.
    """
    q, c = _quadratic(model, unit)
    size = max(np.abs(q).max(), np.abs(c).max()) or 1.0
    q, c = q / size, c / size
    rules = []
    for case in product((least, most, None), repeat=len(c)):
        free = [i for i, fixed in enumerate(case) if fixed is None]
        if not free:
            continue
        fixed = np.array([0.0 if x is None else float(x) for x in case])
        system = np.ones((len(free) + 1,) * 2)
        system[:-1, :-1] = q[np.ix_(free, free)]
        system[-1, -1] = 0
        right = np.zeros((len(free) + 1, 2))
        right[:-1, 0] = -(c + q @ fixed)[free]
        right[-1] = [-fixed.sum(), 1]
        # Slopes are tiny beside the row of ones; equal scales make the rank visible.
        scale = np.abs(system[:-1, :-1]).max() or 1.0
        system[:-1, :-1] /= scale
        right[:-1] /= scale
        if np.linalg.matrix_rank(system, tol=1e-11) < len(system):
            continue
        solved = np.linalg.solve(system, right)[:-1]
        start, step = fixed.copy(), np.zeros(len(c))
        start[free], step[free] = solved[:, 0], solved[:, 1]
        rules.append((start.tolist(), step.tolist()))
    return rules


def total_budget() -> Column:
    """Sum of the four budgets; NULL if one is NULL."""
    total = F.col(BUDGET_COLUMNS[0])
    for name in BUDGET_COLUMNS[1:]:
        total = F.try_add(total, F.col(name))
    return total


def best_splits(totals: DataFrame, model: LinearModel, least: float = SLIDER_MIN, most: float = SLIDER_MAX) -> DataFrame:
    """(total, the four budgets, best_revenue) for each distinct ``total`` that can be split within the limits."""
    rules = F.array(
        *(F.array(*(F.lit(a) + F.lit(b) * F.col("total") for a, b in zip(*rule))) for rule in split_rules(model, least, most))
    )
    tried = totals.where(F.col("total").between(least * len(BUDGET_COLUMNS), most * len(BUDGET_COLUMNS)))
    tried = tried.select("total", F.explode(rules).alias("split"))
    allowed = F.forall("split", lambda x: x.between(least - 1e-9, most + 1e-9))
    budgets = [F.greatest(F.lit(float(least)), F.least(F.lit(float(most)), F.col("split")[i])).alias(c) for i, c in enumerate(BUDGET_COLUMNS)]
    scored = tried.where(allowed).select("total", *budgets)
    scored = scored.withColumn("best_revenue", model.prediction(budget_inputs(model, BUDGET_BINDING, BUDGET_UNIT)))
    best = F.max_by(F.struct(*BUDGET_COLUMNS, "best_revenue"), "best_revenue")
    return scored.groupBy("total").agg(best.alias("best")).select("total", "best.*")


def reallocate(scenarios: DataFrame, model: LinearModel, id_col: str = "scenario_id") -> DataFrame:
    """Each scenario's best split of its own total, the revenue it brings, and that of the submitted budgets.

    The split is NULL if a budget is NULL or the total cannot be split.
    Budgets are whole thousands, so there are at most a few hundred totals to
    solve, however many scenarios; that small table is broadcast.
    """
    asked = scenarios.select(F.col(id_col), total_budget().alias("total"), predicted_revenue(model).alias("submitted_revenue"))
    splits = best_splits(asked.select("total").distinct(), model)
    return asked.join(F.broadcast(splits), "total", "left").select(
        id_col, *BUDGET_COLUMNS, "best_revenue", "submitted_revenue"
    )
