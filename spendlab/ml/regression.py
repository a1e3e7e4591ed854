"""Least-squares polynomial revenue model, fitted from distributed sums.

The fit needs only the cross-products of the standardized terms, the label and
a constant: one aggregate of (p + 2)(p + 3) / 2 sums (136 for the 14-term
model). Executors compute those sums with map-side partial aggregation; only
the small matrix reaches the driver, which solves the normal equations. This
is the normal-equation strategy of Spark ML's least-squares solver, written as
a DataFrame aggregate so that cross-validation can compute every fold's sums
in the same single pass (grouped by fold) and obtain each training set by
subtracting its fold from the total.

Terms are centred and scaled with the moments of all rows before the sums are
taken, which keeps the normal equations well conditioned; standardizing does
not change a least-squares fit with an intercept, and coefficients are mapped
back to raw dollar units. The solve uses a pseudo-inverse, so predictions are
unique even when terms are collinear.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlab.config import LISTED_CHANNELS
from spendlab.ml.features import double_inputs, term_column, term_names


@dataclass(frozen=True)
class LinearModel:
    """intercept + sum(coefficient * term), terms over raw (dollar) inputs."""

    inputs: tuple[str, ...]
    terms: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    degree: int = 2
    metrics: dict = field(default_factory=dict, compare=False)

    def prediction(self, inputs: Mapping[str, Column] | None = None) -> Column:
        """Prediction as a Column; ``inputs`` maps input names to double dollar columns."""
        cols = dict(inputs) if inputs is not None else double_inputs(self.inputs)
        out = F.lit(float(self.intercept))
        for term, coef in zip(self.terms, self.coefficients):
            out = out + F.lit(float(coef)) * term_column(term, cols)
        return out

    def part_of(self, name: str) -> Column:
        """What one input adds to the prediction; products with other inputs are shared equally.

        The intercept and the parts of all inputs add up to the prediction.
        """
        cols = double_inputs(self.inputs)
        out = F.lit(0.0)
        for term, coef in zip(self.terms, self.coefficients):
            factors = term.split("*")
            if name in factors:
                share = factors.count(name) / len(factors)
                out = out + F.lit(float(coef) * share) * term_column(term, cols)
        return out

    def sql_expression(self, argument_names: Sequence[str] | None = None) -> str:
        """The same prediction as Spark SQL text over named double arguments."""
        names = dict(zip(self.inputs, argument_names or self.inputs))
        parts = [repr(float(self.intercept)) + "D"]
        for term, coef in zip(self.terms, self.coefficients):
            factors = " * ".join(f"CAST({names[f]} AS DOUBLE)" for f in term.split("*"))
            parts.append(f"({float(coef)!r}D) * {factors}")
        return " + ".join(parts)

    def as_dict(self) -> dict:
        return {
            "inputs": list(self.inputs),
            "terms": list(self.terms),
            "coefficients": [float(c) for c in self.coefficients],
            "intercept": float(self.intercept),
            "degree": int(self.degree),
        }

    def to_json(self) -> str:
        return json.dumps(self.as_dict())


class TooFewRowsError(ValueError):
    """Fewer training rows than parameters to fit."""


@dataclass
class _Scaling:
    names: list[str]
    means: np.ndarray
    sds: np.ndarray  # 0 marks a constant term, which standardizes to 0
    label_mean: float
    label_sd: float
    rows: int


def _term_columns(inputs: Sequence[str], degree: int, input_scale: float = 1.0) -> dict[str, Column]:
    cols = double_inputs(inputs, input_scale)
    return {t: term_column(t, cols) for t in term_names(inputs, degree)}


def term_moments(
    df: DataFrame,
    inputs: Sequence[str] = LISTED_CHANNELS,
    label: str = "revenue",
    degree: int = 2,
    input_scale: float = 1.0,
) -> _Scaling:
    """Row count and the mean and population sd of every term and the label (one aggregate).

    Any fixed centring and scaling leaves a least-squares fit with intercept
    unchanged, so one set of moments can serve several fits over subsets.
    """
    return _scaling(df, _term_columns(inputs, degree, input_scale), label)


def _scaling(df: DataFrame, terms: Mapping[str, Column], label: str) -> _Scaling:
    names = list(terms)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(label).alias("ym"), F.stddev_pop(label).alias("ys")]
    for i, t in enumerate(names):
        aggs += [F.avg(terms[t]).alias(f"m{i}"), F.stddev_pop(terms[t]).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise TooFewRowsError("no rows to fit")
    means = np.array([row[f"m{i}"] for i in range(len(names))], dtype=float)
    sds = np.array([row[f"s{i}"] for i in range(len(names))], dtype=float)
    sds = np.where(np.isfinite(sds) & (sds > 0), sds, 0.0)
    ysd = float(row["ys"]) if row["ys"] and row["ys"] > 0 else 1.0
    return _Scaling(names, means, sds, float(row["ym"]), ysd, n)


def standardized(terms: Mapping[str, Column], label: str, sc: _Scaling) -> list[Column]:
    """[1, z_1..z_p, y_std] as columns."""
    out = [F.lit(1.0)]
    for i, t in enumerate(sc.names):
        if sc.sds[i] > 0:
            out.append((terms[t] - F.lit(float(sc.means[i]))) / F.lit(float(sc.sds[i])))
        else:
            out.append(F.lit(0.0))
    out.append((F.col(label).cast("double") - F.lit(sc.label_mean)) / F.lit(sc.label_sd))
    return out


def _gram_aggs(vec: list[Column]) -> list[Column]:
    m = len(vec)
    return [
        F.sum(vec[i] * vec[j]).alias(f"g_{i}_{j}") for i in range(m) for j in range(i, m)
    ]


def gram_sums(df: DataFrame, vec: list[Column], *groups: str) -> list:
    """Rows of ``_n`` and the upper-triangle sums of products, overall or per combination of ``groups``.

    The standardized vector is projected once so every product is of two plain
    columns, which keeps the generated aggregate small.
    """
    z = df.select(*groups, *[v.alias(f"_z{i}") for i, v in enumerate(vec)])
    cols = [F.col(f"_z{i}") for i in range(len(vec))]
    aggs = [F.count(F.lit(1)).alias("_n"), *_gram_aggs(cols)]
    return (z.groupBy(*groups).agg(*aggs) if groups else z.agg(*aggs)).collect()


def gram_from_row(row, m: int) -> np.ndarray:
    g = np.zeros((m, m))
    for i in range(m):
        for j in range(i, m):
            v = row[f"g_{i}_{j}"]
            g[i, j] = g[j, i] = 0.0 if v is None else float(v)
    return g


def least_squares(gram: np.ndarray, n_params: int) -> np.ndarray:
    """Minimum-norm least-squares solution from the augmented Gram matrix."""
    a = gram[:n_params, :n_params]
    b = gram[:n_params, n_params]
    w, v = np.linalg.eigh(a)
    cutoff = max(w.max(), 0.0) * a.shape[0] * np.finfo(float).eps
    inv = np.where(w > cutoff, 1.0 / np.where(w > cutoff, w, 1.0), 0.0)
    return v @ (inv * (v.T @ b))


def to_raw_units(beta: np.ndarray, sc: _Scaling) -> tuple[list[float], float]:
    coefs = []
    shift = 0.0
    for i in range(len(sc.names)):
        if sc.sds[i] > 0:
            c = beta[i + 1] * sc.label_sd / sc.sds[i]
            shift += c * sc.means[i]
        else:
            c = 0.0
        coefs.append(float(c))
    intercept = sc.label_mean + beta[0] * sc.label_sd - shift
    return coefs, float(intercept)


def fit_linear_model(
    df: DataFrame,
    inputs: Sequence[str] = LISTED_CHANNELS,
    label: str = "revenue",
    degree: int = 2,
    input_scale: float = 1.0,
    scaling: _Scaling | None = None,
) -> LinearModel:
    """Least-squares fit with intercept and no penalty of ``label`` on the polynomial terms.

    Two aggregate passes over ``df`` (moments, then sums of products), or one
    when ``scaling`` is given; callers that pass a computed frame should
    materialize it first.
    """
    terms = _term_columns(inputs, degree, input_scale)
    sc = scaling or _scaling(df, terms, label)
    n_params = len(terms) + 1
    vec = standardized(terms, label, sc)
    row = gram_sums(df, vec)[0]
    if int(row["_n"]) < n_params:
        raise TooFewRowsError(f"{int(row['_n'])} rows cannot fit {n_params} parameters")
    beta = least_squares(gram_from_row(row, len(vec)), n_params)
    coefs, intercept = to_raw_units(beta, sc)
    return LinearModel(tuple(inputs), tuple(terms), tuple(coefs), intercept, degree)


def fold_models(
    df: DataFrame,
    fold_col: str,
    folds: Sequence[int],
    inputs: Sequence[str] = LISTED_CHANNELS,
    label: str = "revenue",
    degree: int = 2,
    scaling: _Scaling | None = None,
) -> tuple[dict[int, LinearModel], LinearModel, LinearModel]:
    """Models from one grouped pass of sums over ``df`` grouped by ``fold_col``.

    Returns (per fold k the model fitted on the other listed folds, the model
    fitted on all listed folds, the model fitted on every row of ``df``). Rows
    whose fold is not listed (for example a NULL fold for held-out rows) only
    enter the last model. Each training set's sums are the listed folds' total
    minus fold k's own. With barely enough rows for the model, a fold's training
    set may have too few; its model is then the smallest that fits them, and
    its fold scores accordingly.
    """
    terms = _term_columns(inputs, degree)
    sc = scaling or _scaling(df, terms, label)
    n_params = len(terms) + 1
    vec = standardized(terms, label, sc)
    groups = gram_sums(df, vec, fold_col)
    listed = set(folds)
    per_fold = {int(r[fold_col]): r for r in groups if r[fold_col] is not None and int(r[fold_col]) in listed}
    grams = {k: gram_from_row(r, len(vec)) for k, r in per_fold.items()}
    size = np.zeros((len(vec), len(vec)))
    train_total = sum(grams.values(), size)
    every = sum((gram_from_row(r, len(vec)) for r in groups), size)
    rows = sum(int(r["_n"]) for r in per_fold.values())

    if rows < n_params:
        raise TooFewRowsError(f"{rows} rows cannot fit {n_params} parameters")

    def model_from(gram: np.ndarray) -> LinearModel:
        coefs, intercept = to_raw_units(least_squares(gram, n_params), sc)
        return LinearModel(tuple(inputs), tuple(terms), tuple(coefs), intercept, degree)

    per_training_set = {k: model_from(train_total - grams.get(k, size)) for k in folds}
    return per_training_set, model_from(train_total), model_from(every)


def fold_prediction(models: Mapping[int, LinearModel], fold_col: str) -> Column:
    """Each row's prediction from the model of its own fold."""
    out = None
    for k, model in sorted(models.items()):
        branch = model.prediction()
        out = F.when(F.col(fold_col) == F.lit(k), branch) if out is None else out.when(
            F.col(fold_col) == F.lit(k), branch
        )
    return out


def r2_columns(label: str | Column, prediction: str | Column) -> list[Column]:
    """Aggregates giving rows, SSE and the total sum of squares (n * population variance)."""
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    ]


def r2_from(sse: Column, sst: Column) -> Column:
    """1 - SSE / SST; NaN when SST is 0 (or there are no rows)."""
    return F.when(F.coalesce(sst, F.lit(0.0)) == 0, F.lit(float("nan"))).otherwise(
        F.lit(1.0) - sse / sst
    )


def r2_value(sse: float | None, sst: float | None) -> float:
    """1 - SSE / SST on driver-side sums; NaN when SST is 0 or missing."""
    if sse is None or not sst:
        return float("nan")
    return 1.0 - float(sse) / float(sst)


def r2_score(df: DataFrame, label: str, prediction: str | Column) -> float:
    """Coefficient of determination of ``prediction`` over ``df``."""
    row = df.agg(*r2_columns(label, prediction)).select(r2_from(F.col("sse"), F.col("sst")).alias("r2")).first()
    return float(row["r2"])
