"""Least squares by orthogonal reduction, for spends that nearly follow each other.

Sums of products square the condition of the terms, which costs half of the
digits when channels rise and fall together. Here each task reduces its rows to
one small triangle with the same products, by Householder reflections, and the
triangles are reduced again until one is left. No digits are lost on the way,
and the triangle also tells how well each coefficient is determined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlab.config import LISTED_CHANNELS
from spendlab.ml.features import double_inputs, term_column, term_names
from spendlab.ml.regression import TooFewRowsError, standardized, term_moments

#: This many tasks merge the triangles of all others; theirs are merged on the driver.
MERGING_TASKS = 16


def _reduced(triangle: np.ndarray | None, rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows if triangle is None else np.vstack([triangle, rows]), mode="r")


def _reduce_rows(width: int):
    """Turn rows of ``width`` numbers into the rows of one triangle per task, whatever their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = None
        for batch in batches:
            if batch.num_rows:
                triangle = _reduced(triangle, np.asarray(batch.column(0).flatten()).reshape(-1, width))
        if triangle is not None:
            yield pa.RecordBatch.from_arrays([pa.array(triangle.tolist(), pa.list_(pa.float64()))], ["row"])

    return run


def triangle_of(rows: DataFrame, vector: Sequence[Column]) -> np.ndarray:
    """A square upper triangle R with R'R equal to the sums of products of ``vector`` over all ``rows``."""
    width = len(vector)
    row = rows.select(F.array(*vector).alias("row"))
    merged = row.mapInArrow(_reduce_rows(width), row.schema).repartition(MERGING_TASKS).mapInArrow(_reduce_rows(width), row.schema)
    found = np.array([r["row"] for r in merged.collect()], dtype=float).reshape(-1, width)
    # Rows of zeros make the triangle square where there are few rows.
    return _reduced(None, np.vstack([found, np.zeros((width, width))]))


def coefficient_report(
    rows: DataFrame, inputs: Sequence[str] = LISTED_CHANNELS, label: str = "revenue", degree: int = 2
) -> DataFrame:
    """(term, coefficient, standard_error, variance_inflation) of the least-squares model with intercept.

    ``variance_inflation`` says how many times the other terms raise the
    coefficient's variance: 1 for a term that is independent of them, above 10
    for one whose effect can hardly be told from theirs. A term that is
    constant over the rows has NULLs, and so have all terms if they are
    linearly dependent.
    """
    scaling = term_moments(rows, inputs, label, degree)
    cols = double_inputs(inputs)
    terms = {t: term_column(t, cols) for t in term_names(inputs, degree)}
    used = [i for i, s in enumerate(scaling.sds) if s > 0]
    freedom = scaling.rows - len(terms) - 1
    if freedom < 1:
        raise TooFewRowsError(f"{scaling.rows} rows leave no error to measure")
    vector = standardized(terms, label, scaling)
    triangle = triangle_of(rows, [vector[0], *(vector[i + 1] for i in used), vector[-1]])
    design, target = triangle[:-1, :-1], triangle[:-1, -1]
    found: dict[int, tuple[float, float, float]] = {}
    if np.linalg.matrix_rank(design) == len(design):
        inverse = np.linalg.inv(design)
        solution = np.linalg.solve(design, target)
        error = abs(triangle[-1, -1]) / np.sqrt(freedom)
        lengths = np.linalg.norm(inverse, axis=1)
        for place, i in enumerate(used, start=1):
            unit = scaling.label_sd / scaling.sds[i]
            found[i] = (
                float(solution[place] * unit), float(lengths[place] * error * unit), float(scaling.rows * lengths[place] ** 2)
            )
    return rows.sparkSession.createDataFrame(
        [(term, *found.get(i, (None,) * 3)) for i, term in enumerate(terms)],
        "term string, coefficient double, standard_error double, variance_inflation double",
    )
