"""The revenue model as a Spark ML pipeline, and its conversion to registry form.

``revenue_pipeline`` assembles the spend columns, expands them to all
monomials up to the degree, centres and scales them, and fits least squares
with an intercept and no penalty: the same model as
``spendlab.ml.regression.fit_linear_model``, for teams that train with Spark ML
(for example inside ``CrossValidator``).

``to_linear_model`` turns the fitted pipeline into a ``LinearModel`` over raw
dollar inputs, so it can be registered, saved, scored as an expression or
exported as a SQL function. The order in which ``PolynomialExpansion`` emits
its terms is read off the stage itself: one row of distinct primes is
expanded and every output value is factorized into the inputs it multiplies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from spendlab.config import LISTED_CHANNELS
from spendlab.ml.features import term_names
from spendlab.ml.regression import LinearModel

_PRIMES = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37)


def revenue_pipeline(
    inputs: Sequence[str] = LISTED_CHANNELS, label: str = "revenue", degree: int = 2
) -> Pipeline:
    """Unfitted pipeline: assemble, expand, standardize, least squares (normal equations)."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(inputs), outputCol="_inputs", handleInvalid="error"),
            PolynomialExpansion(degree=degree, inputCol="_inputs", outputCol="_terms"),
            StandardScaler(withMean=True, withStd=True, inputCol="_terms", outputCol="_scaled"),
            LinearRegression(
                featuresCol="_scaled", labelCol=label, predictionCol="prediction",
                regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal",
                standardization=False,
            ),
        ]
    )


def _expansion_terms(spark: SparkSession, expansion, inputs: Sequence[str]) -> list[str]:
    """Term name of each output slot of a polynomial expansion stage."""
    if len(inputs) > len(_PRIMES):
        raise ValueError("too many inputs to identify expansion terms")
    primes = _PRIMES[: len(inputs)]
    probe = spark.createDataFrame([tuple(float(p) for p in primes)], [f"x{i}" for i in range(len(inputs))])
    assembled = VectorAssembler(inputCols=probe.columns, outputCol="_inputs").transform(probe)
    values = expansion.transform(assembled)
    out = []
    for value in values.first()["_terms"].toArray():
        rest = int(round(value))
        factors = []
        for name, p in zip(inputs, primes):
            while rest % p == 0:
                factors.append(name)
                rest //= p
        if rest != 1:
            raise ValueError(f"cannot identify expansion term with value {value}")
        out.append("*".join(factors))
    return out


def to_linear_model(
    spark: SparkSession, fitted: PipelineModel, inputs: Sequence[str] = LISTED_CHANNELS, degree: int = 2
) -> LinearModel:
    """The fitted pipeline as intercept + coefficient * term over raw inputs, in registry term order."""
    _, expansion, scaler, regression = fitted.stages
    slots = _expansion_terms(spark, expansion, inputs)
    mean = scaler.mean.toArray()
    std = scaler.std.toArray()
    weights = regression.coefficients.toArray()
    raw = {}
    intercept = float(regression.intercept)
    for slot, term in enumerate(slots):
        if std[slot] > 0:
            c = weights[slot] / std[slot]
            raw[term] = raw.get(term, 0.0) + c
            intercept -= c * mean[slot]
    terms = term_names(inputs, degree)
    return LinearModel(tuple(inputs), tuple(terms), tuple(raw.get(t, 0.0) for t in terms), intercept, degree)


def fit_pipeline(
    rows: DataFrame, inputs: Sequence[str] = LISTED_CHANNELS, label: str = "revenue", degree: int = 2
) -> PipelineModel:
    """Fit the pipeline; raises when there are fewer rows than parameters."""
    n_params = len(term_names(inputs, degree)) + 1
    n = rows.count()
    if n < n_params:
        raise ValueError(f"{n} rows cannot fit {n_params} parameters")
    return revenue_pipeline(inputs, label, degree).fit(rows)
