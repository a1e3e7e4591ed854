"""Coefficients of nearly collinear spends, made up so that the true ones are known."""

import numpy as np
import pytest

from conftest import SF
from spendlab.config import LISTED_CHANNELS
from spendlab.ml.orthogonal import coefficient_report
from spendlab.ml.regression import TooFewRowsError, fit_linear_model
from spendlab.plans import training, tuning


def spends(spark, closeness, noise=0.0, n=400):
    rng = np.random.default_rng(17)
    x = rng.uniform(0, 100, (n, 4))
    x[:, 3] = x[:, 2] + closeness * rng.normal(size=n)
    true = np.array([3.0, -2.0, 5.0, 7.0])
    y = 10 + x @ true + noise * rng.normal(size=n)
    rows = [(*map(float, r), float(v)) for r, v in zip(x, y)]
    return x, y, true, spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*LISTED_CHANNELS, "revenue"])).repartition(7)


def test_keeps_digits_that_sums_of_products_lose(spark):
    _, _, true, rows = spends(spark, 1e-6)
    found = np.array([r.coefficient for r in coefficient_report(rows, degree=1).collect()])
    by_sums = np.array(fit_linear_model(rows, degree=1).coefficients)
    assert np.abs(found - true).max() < 1e-5
    assert np.abs(by_sums - true).max() > 100 * np.abs(found - true).max()


def test_errors_and_inflation(spark):
    x, y, _, rows = spends(spark, 20, noise=5)
    design = np.column_stack([np.ones(len(y)), x])
    beta, (sse,), *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(sse / (len(y) - 5) * np.diag(np.linalg.inv(design.T @ design)))
    for i, row in enumerate(coefficient_report(rows, degree=1).collect()):
        others = np.delete(design, i + 1, axis=1)
        left = x[:, i] - others @ np.linalg.lstsq(others, x[:, i], rcond=None)[0]
        inflation = x[:, i].var() / left.var()
        assert list(row) == [LISTED_CHANNELS[i], *map(pytest.approx, (beta[i + 1], errors[i + 1], inflation))]


def test_dependent_constant_and_few(spark):
    _, _, _, rows = spends(spark, 0.0)
    assert all(r.coefficient is None for r in coefficient_report(rows, degree=1).collect())
    constant = rows.selectExpr("search_engine", "social_media", "video", "1.0 AS email", "revenue")
    found = {r.term: r.coefficient for r in coefficient_report(constant, degree=1).collect()}
    assert found["email"] is None and found["search_engine"] == pytest.approx(3)
    with pytest.raises(TooFewRowsError):
        coefficient_report(rows.limit(5), degree=1)


def test_agrees_with_the_revenue_model(spark, root):
    fitted = {r.term: r.coefficient for r in training.fit_revenue_model(spark, SF, root=root).collect()}
    for row in tuning.coefficient_certainty(spark, SF).collect():
        assert row.coefficient == pytest.approx(fitted[row.term], rel=1e-6)
        assert row.standard_error > 0 and row.variance_inflation >= 1
