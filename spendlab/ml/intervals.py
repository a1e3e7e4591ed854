"""Prediction intervals of the revenue model, from the sums that fit it."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlab.config import LISTED_CHANNELS
from spendlab.ml.features import double_inputs, term_column, term_names
from spendlab.ml.regression import (
    LinearModel,
    TooFewRowsError,
    gram_from_row,
    gram_sums,
    least_squares,
    standardized,
    term_moments,
    to_raw_units,
)


def student_t_quantile(probability: float, freedom: int) -> float:
    """The t for which a Student variable with a whole number of degrees of freedom lies within -t and t so often."""

    def within(t: float) -> float:
        angle = math.atan2(t, math.sqrt(freedom))
        factor, total, term = math.cos(angle) ** 2, 0.0, 1.0 if freedom % 2 == 0 else math.cos(angle)
        for k in range(2 + freedom % 2, freedom + 1, 2):
            total += term
            term *= factor * (k - 1) / k
        return total * math.sin(angle) if freedom % 2 == 0 else 2 / math.pi * (angle + total * math.sin(angle))

    low, high = 0.0, 1.0
    while within(high) < probability:
        high *= 2
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if within(middle) < probability else (low, middle)
    return (low + high) / 2


@dataclass(frozen=True)
class IntervalModel:
    """A least-squares model that knows how far a new month may lie from its prediction."""

    model: LinearModel
    means: tuple[float, ...]
    deviations: tuple[float, ...]  # 0 marks a term that was constant over the fitted rows
    factor: np.ndarray  # its product with its transpose inverts the sums of products of [1, scaled terms]
    error_deviation: float
    freedom: int

    def with_interval(self, df: DataFrame, inputs: Mapping[str, Column], probability: float = 0.95) -> DataFrame:
        """``df`` with predicted_revenue, low and high; NULL where an input is."""
        terms = [term_column(t, inputs) for t in self.model.terms]
        scaled = {
            f"_z{i}": (t - m) / d if d else F.lit(0.0)
            for i, (t, m, d) in enumerate(zip(terms, self.means, self.deviations))
        }
        vector = [F.lit(1.0), *map(F.col, scaled)]
        leverage = F.lit(0.0)
        for column in self.factor.T:
            part = sum((v * float(f) for v, f in zip(vector, column)), F.lit(0.0))
            leverage = leverage + part * part
        reach = student_t_quantile(probability, self.freedom) * self.error_deviation
        width = F.sqrt(1 + leverage) * reach
        predicted = df.withColumns({"predicted_revenue": self.model.prediction(inputs), **scaled})
        found = predicted.withColumn("_width", width)
        return found.withColumns(
            {"low": F.col("predicted_revenue") - F.col("_width"), "high": F.col("predicted_revenue") + F.col("_width")}
        ).drop("_width", *scaled)


def fit_interval_model(
    rows: DataFrame, inputs: Sequence[str] = LISTED_CHANNELS, label: str = "revenue", degree: int = 2
) -> IntervalModel:
    """Fit ``label`` by least squares; there must be more rows than coefficients."""
    scaling = term_moments(rows, inputs, label, degree)
    cols = double_inputs(inputs)
    terms = {t: term_column(t, cols) for t in term_names(inputs, degree)}
    freedom = scaling.rows - len(terms) - 1
    if freedom < 1:
        raise TooFewRowsError(f"{scaling.rows} rows leave no error to measure")
    vector = standardized(terms, label, scaling)
    gram = gram_from_row(gram_sums(rows, vector)[0], len(vector))
    solution = least_squares(gram, len(vector) - 1)
    residual = np.append(solution, -1.0)
    error = math.sqrt(max(residual @ gram @ residual, 0.0) / freedom) * scaling.label_sd
    values, vectors = np.linalg.eigh(gram[:-1, :-1])
    usable = values > values.max() * len(values) * np.finfo(float).eps
    factor = vectors * np.where(usable, 1 / np.sqrt(np.where(usable, values, 1)), 0)
    coefficients, intercept = to_raw_units(solution, scaling)
    model = LinearModel(tuple(inputs), tuple(terms), tuple(coefficients), intercept, degree)
    return IntervalModel(model, tuple(map(float, scaling.means)), tuple(map(float, scaling.sds)), factor, error, freedom)
