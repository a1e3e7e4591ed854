"""Spend that carries over into later months, penalized fits, and how sure a score is.

Everything here works on the table of months, which grows with the calendar
and not with the spend rows. Cross-validation needs one pass for all carry-over
rates: the sums of products of each fold. The sums of a training set are the
total minus its fold's, and one eigendecomposition of them solves for every
penalty.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlab.config import LISTED_CHANNELS
from spendlab.ml.features import double_inputs, term_column, term_names
from spendlab.ml.regression import LinearModel, gram_from_row, gram_sums, r2_value

#: What is below this share of a standard deviation of 1 counts as constant.
_CONSTANT = 1e-12


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0, so that neighbours in the calendar differ by one."""
    return (F.col(year) if isinstance(year, str) else year) * 12 + (F.col(month) if isinstance(month, str) else month)


def carried_spend(
    months: DataFrame, spend: DataFrame, decay_percents: Sequence[int], channels: Sequence[str] = LISTED_CHANNELS
) -> DataFrame:
    """``months`` once per decay, their channel columns replaced by carried spends (double), and ``decay_percent``.

    A month's carried spend is its own plus ``decay_percent`` / 100 of the
    carried spend of the calendar month before. ``spend`` (year, month and a
    column per channel) also has months that ``months`` lacks; a missing month
    or a NULL has no spend.
    """
    kept = [c for c in months.columns if c not in channels]
    target = months.select(*kept, month_index("year", "month").alias("_at"))
    source = spend.select(month_index("year", "month").alias("_from"), *(F.col(c).cast("double").alias(c) for c in channels))
    rates = F.explode(F.array(*(F.lit(int(d)) for d in decay_percents))).alias("decay_percent")
    # Both sides have one row per month.
    pairs = target.select("*", rates).join(F.broadcast(source), F.col("_from") <= F.col("_at"), "left")
    weight = F.pow(F.col("decay_percent") / 100.0, F.col("_at") - F.col("_from"))
    totals = (F.coalesce(F.sum(weight * F.coalesce(c, F.lit(0.0))), F.lit(0.0)).alias(c) for c in channels)
    return pairs.groupBy(*kept, "decay_percent").agg(*totals)


def fold_sums(rows: DataFrame, group: str, fold: str, label: str = "revenue", degree: int = 2) -> dict[int, dict[int, np.ndarray]]:
    """By group and fold, the sums of products of [1, terms, label], each scaled to mean 0 and deviation 1 in its group."""
    cols = double_inputs(LISTED_CHANNELS)
    values = {f"_v{i}": term_column(t, cols) for i, t in enumerate(term_names(LISTED_CHANNELS, degree))}
    values["_y"] = F.col(label).cast("double")
    one_group = Window.partitionBy(group)
    projected = rows.select(group, fold, *(v.alias(n) for n, v in values.items()))

    def scaled(name: str) -> Column:
        spread = F.stddev_pop(name).over(one_group)
        return F.when(spread > 0, (F.col(name) - F.avg(name).over(one_group)) / spread).otherwise(0.0)

    vector = [F.lit(1.0), *map(scaled, values)]
    out: dict[int, dict[int, np.ndarray]] = {}
    for row in gram_sums(projected, vector, group, fold):
        out.setdefault(row[group], {})[row[fold]] = gram_from_row(row, len(vector))
    return out


def ridge_path(gram: np.ndarray, penalties: Sequence[float]) -> list[np.ndarray]:
    """For each penalty, [intercept, coefficients] that minimize squared error + penalty * squared coefficients.

    ``gram`` holds the sums of products of [1, terms, label] over the rows to
    fit. The penalty applies to coefficients of terms with deviation 1 over
    these rows, not to the intercept; the result is on the terms' own scale.
    """
    n, means = gram[0, 0], gram[0, 1:] / gram[0, 0]
    centred = gram[1:, 1:] - n * np.outer(means, means)
    spread = np.sqrt(np.maximum(np.diag(centred)[:-1] / n, 0))
    scale = np.where(spread > _CONSTANT, 1 / np.where(spread > _CONSTANT, spread, 1), 0)
    values, vectors = np.linalg.eigh(centred[:-1, :-1] * np.outer(scale, scale))
    target = vectors.T @ (scale * centred[:-1, -1])
    usable = values > values.max(initial=0) * len(values) * np.finfo(float).eps
    path = []
    for penalty in penalties:
        solved = np.where(usable, target / np.where(usable, values + penalty, 1), 0)
        coefficients = scale * (vectors @ solved)
        path.append(np.concatenate([[means[-1] - coefficients @ means[:-1]], coefficients]))
    return path


def held_out_r2(gram: np.ndarray, solution: np.ndarray) -> float:
    """R² of a solution over the rows whose sums of products are ``gram``."""
    residual = np.append(solution, -1.0)
    return r2_value(residual @ gram @ residual, gram[-1, -1] - gram[0, -1] ** 2 / gram[0, 0])


def mean_fold_r2(folds: dict[int, np.ndarray], penalties: Sequence[float]) -> list[float]:
    """For each penalty, the mean R² over folds that the fit had not seen."""
    total = sum(folds.values())
    scores = [[held_out_r2(own, s) for s in ridge_path(total - own, penalties)] for own in folds.values()]
    return [float(x) for x in np.mean(scores, axis=0)]


def fit_ridge(rows: DataFrame, penalty: float, label: str = "revenue", degree: int = 2) -> LinearModel:
    """The penalized model over all ``rows``, in the units of its inputs."""
    terms = term_names(LISTED_CHANNELS, degree)
    cols = double_inputs(LISTED_CHANNELS)
    values = [*(term_column(t, cols) for t in terms), F.col(label).cast("double")]
    moments = rows.agg(*(f(v).alias(f"{n}{i}") for i, v in enumerate(values) for n, f in (("m", F.avg), ("s", F.stddev_pop)))).first()
    means = np.array([moments[f"m{i}"] for i in range(len(values))])
    spread = np.array([moments[f"s{i}"] or 1.0 for i in range(len(values))])
    scaled = [F.lit(1.0), *((v - float(m)) / float(s) for v, m, s in zip(values, means, spread))]
    solution = ridge_path(gram_from_row(gram_sums(rows, scaled)[0], len(scaled)), [penalty])[0]
    coefficients = solution[1:] * spread[-1] / spread[:-1]
    intercept = means[-1] + solution[0] * spread[-1] - coefficients @ means[:-1]
    return LinearModel(tuple(LISTED_CHANNELS), tuple(terms), tuple(map(float, coefficients)), float(intercept), degree)


def resampled_r2(rows: DataFrame, label: str, prediction: str, position: str, n: int, samples: int = 4000) -> DataFrame:
    """(sample, r2) for ``samples`` draws of ``n`` rows with replacement from the ``n`` rows numbered by ``position``.

    Draws come from a hash of their number, so a rerun draws the same.
    """
    draws = rows.sparkSession.range(samples * n).select(
        F.floor(F.col("id") / n).alias("sample"), (F.pmod(F.xxhash64("id"), F.lit(n)) + 1).alias(position)
    )
    y, error = F.col(label), F.col(label) - F.col(prediction)
    sums = draws.join(F.broadcast(rows), position).groupBy("sample").agg(
        F.sum(error * error).alias("sse"), (F.var_pop(y) * n).alias("sst")
    )
    return sums.select("sample", F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))
