"""Forecasts that use only what was known before each month.

Every month gets its own least-squares fit on the complete months before it.
The rows are months, so their number follows the calendar and not the spend
table; the fits are independent and run in parallel, one group per month.
Each fit solves the least-squares problem on standardized spends directly,
because the first months have barely more rows than coefficients, where sums of
products would lose too many digits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlab.config import DEFAULT_DEGREE, LISTED_CHANNELS
from spendlab.ml.features import term_names

FORECAST_SCHEMA = "year bigint, month bigint, revenue double, train_months bigint, forecast_revenue double"


def fit_and_predict(known: np.ndarray, labels: np.ndarray, new: np.ndarray, degree: int) -> float:
    """Prediction for the inputs ``new`` of the polynomial fitted on ``known`` and ``labels``."""
    mean, sd = known.mean(axis=0), known.std(axis=0)
    sd[sd == 0] = 1.0
    names = [str(i) for i in range(known.shape[1])]

    def design(x: np.ndarray) -> np.ndarray:
        z = (x - mean) / sd
        terms = [np.prod([z[:, int(f)] for f in t.split("*")], axis=0) for t in term_names(names, degree)]
        return np.column_stack([np.ones(len(z)), *terms])

    beta = np.linalg.lstsq(design(known), labels, rcond=None)[0]
    return float((design(new[None, :]) @ beta)[0])


def forecast_from_earlier_months(
    months: DataFrame, inputs: Sequence[str] = LISTED_CHANNELS, degree: int = DEFAULT_DEGREE
) -> DataFrame:
    """Each month's revenue as forecast by a model fitted on the complete months before it.

    ``months`` has one row per year and month, with ``revenue`` NULL or NaN
    while it is unknown. Months with fewer complete months before them than the
    model has coefficients get no row.
    """
    inputs = list(inputs)
    needed = len(term_names(inputs, degree)) + 1
    numbered = months.withColumn("_at", F.col("year") * 12 + F.col("month"))
    last = numbered.agg(F.max("_at")).scalar()
    known = numbered.where(F.col("revenue").isNotNull() & ~F.isnan("revenue") & (F.col("_at") < last)).select(
        F.explode(F.sequence(F.col("_at") + 1, last)).alias("_at"),
        F.col("revenue").alias("_label"), *[F.col(c).alias(f"_known_{c}") for c in inputs],
    )

    def forecast(group: pd.DataFrame) -> pd.DataFrame:
        head = group.iloc[:1][["year", "month", "revenue"]]
        if len(group) < needed:
            return head.iloc[:0].assign(train_months=0, forecast_revenue=0.0)
        value = fit_and_predict(
            group[[f"_known_{c}" for c in inputs]].to_numpy(float), group["_label"].to_numpy(float),
            group[inputs].iloc[0].to_numpy(float), degree,
        )
        return head.assign(train_months=len(group), forecast_revenue=value)

    return numbered.join(known, "_at").groupBy("_at").applyInPandas(forecast, FORECAST_SCHEMA)
