"""Training, evaluation and registry jobs for the revenue model.

The training table has one row per complete month, so it stays small however
large the spend input grows; it is still never collected. Each job computes
the table once (a checkpoint in the shared folder, which also cuts the long
lineage back to the spend scan) and runs a handful of aggregate passes over
it. Only moments, 16 x 16 sums of products and fitted coefficients travel to
the driver.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlab.config import (
    DEFAULT_DEGREE,
    DEFAULT_FOLDS,
    DEFAULT_TEST_FRACTION,
    DEFAULT_TEST_THRESHOLD,
    DEFAULT_TRAIN_THRESHOLD,
    HOLDOUT_SEED,
    LISTED_CHANNELS,
    WEIGHTED_SPLIT_SEED,
)
from spendlab.functions.columns import passes_gate
from spendlab.ml import registry as reg
from spendlab.ml.features import (
    polynomial_features as expand,
    product_column_name,
    standard_scale as scale,
    term_names,
)
from spendlab.ml.forecast import forecast_from_earlier_months
from spendlab.ml.regression import (
    LinearModel,
    TooFewRowsError,
    fit_linear_model,
    fold_models,
    fold_prediction,
    r2_columns,
    r2_from,
    r2_value,
    term_moments,
)
from spendlab.ml.split import (
    assign_folds,
    holdout_split as holdout,
    holdout_with_folds,
    weighted_split as weighted,
)
from spendlab.operators.metrics import revenue_per_campaign
from spendlab.operators.ordering import materialize
from spendlab.plans import monthly
from spendlab.session import fresh_workspace, workspace
from spendlab.sources.store import append_rows, current_location, publish_table, write_version
from spendlab.sources.tables import SourceTables

FEATURE_COLUMNS = [*LISTED_CHANNELS, "revenue"]


def _root(spark: SparkSession, root: str | None) -> str:
    return root or workspace(spark)


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(monthly.features(spark, folder))


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(monthly.complete_spend_and_revenue(spark, folder))


# ------------------------------------------------------------ expansion


def polynomial_features(spark: SparkSession, folder: str) -> DataFrame:
    """Degree-2 terms of the four monthly spends for every complete month."""
    return expand(monthly.complete_spend_and_revenue(spark, folder))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The expanded terms centred and scaled to population sd 1 (constants become 0)."""
    expanded = materialize(polynomial_features(spark, folder))
    columns = [product_column_name(t) for t in term_names(LISTED_CHANNELS, DEFAULT_DEGREE)]
    return scale(expanded, columns)


# ------------------------------------------------------------ fitting


def linear_regression_fit(spark: SparkSession, folder: str, degree: int = DEFAULT_DEGREE) -> DataFrame:
    """Fitted revenue per complete month from the model fitted on all of them."""
    rows = _complete(spark, folder)
    model = fit_linear_model(rows, LISTED_CHANNELS, "revenue", degree)
    return rows.select("year", "month", "revenue", model.prediction().alias("fitted_revenue"))


def fit_pipeline(spark: SparkSession, folder: str, degree: int = DEFAULT_DEGREE) -> DataFrame:
    """Fitted revenue per complete month from the Spark ML pipeline fitted on all of them."""
    from spendlab.ml.spark_ml import fit_pipeline as fit_ml

    rows = _complete(spark, folder)
    fitted = fit_ml(rows, LISTED_CHANNELS, "revenue", degree)
    return fitted.transform(rows).select("year", "month", "revenue", F.col("prediction").alias("fitted_revenue"))


def channel_contribution_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete month's fitted revenue, split into a base and a part per channel."""
    rows = _complete(spark, folder)
    model = fit_linear_model(rows, LISTED_CHANNELS, "revenue", DEFAULT_DEGREE)
    return rows.select(
        "year", "month", "revenue", F.lit(model.intercept).alias("base_revenue"),
        *[model.part_of(c).alias(f"{c}_part") for c in LISTED_CHANNELS],
    )


def campaign_return(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue that each campaign brought in per dollar spent, by its share of each channel's monthly part."""
    parts = materialize(channel_contribution_per_month(spark, folder))
    return revenue_per_campaign(SourceTables(spark, folder).campaign_spend, parts)


def forecast_next_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue forecast from its spend, with a model of the earlier months only.

    Months whose revenue is not posted yet are forecast too.
    """
    return forecast_from_earlier_months(materialize(monthly.spend_with_known_revenue(spark, folder)))


def coefficient_rows(spark: SparkSession, model: LinearModel) -> DataFrame:
    rows = [("intercept", float(model.intercept))] + [
        (t, float(c)) for t, c in zip(model.terms, model.coefficients)
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_revenue_model(
    spark: SparkSession, folder: str, root: str | None = None, degree: int = DEFAULT_DEGREE
) -> DataFrame:
    """Fit on all complete months, keep the model as the current artifact, list its coefficients."""
    model = fit_linear_model(_features(spark, folder), LISTED_CHANNELS, "revenue", degree)
    reg.save_model(spark, model, _root(spark, root), "revenue_model")
    return coefficient_rows(spark, model)


def save_model(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Fit, replace the saved model, read it back and score every complete month with the copy."""
    rows = _complete(spark, folder)
    model = fit_linear_model(rows, LISTED_CHANNELS, "revenue", DEFAULT_DEGREE)
    path = reg.save_model(spark, model, _root(spark, root), "revenue_model")
    reloaded = reg.load_model(spark, path)
    return rows.select("year", "month", reloaded.prediction().alias("predicted_revenue"))


# ------------------------------------------------------------ splits and folds


def weighted_split(spark: SparkSession, folder: str, seed: int = WEIGHTED_SPLIT_SEED) -> DataFrame:
    """About 80/20 train/test, drawn per distinct spend combination."""
    return weighted(monthly.features(spark, folder), list(LISTED_CHANNELS), (0.8, 0.2), seed)


def holdout_split(spark: SparkSession, folder: str, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Exactly ceil(0.2 n) test rows, chosen by a seeded hash of each row's values."""
    return holdout(_features(spark, folder), FEATURE_COLUMNS, DEFAULT_TEST_FRACTION, seed)


def cross_validated(
    rows: DataFrame, folds: int = DEFAULT_FOLDS, degree: int = DEFAULT_DEGREE, seed: int = HOLDOUT_SEED
) -> tuple[DataFrame, LinearModel]:
    """Rows with their fold and the prediction of the model fitted without that fold.

    Also returns the model fitted on all rows, which the same sums give.
    """
    with_folds = assign_folds(rows, FEATURE_COLUMNS, folds, seed)
    sizes = with_folds.groupBy("fold").count().collect()
    if len(sizes) < folds or min(r["count"] for r in sizes) < 2:
        raise TooFewRowsError(f"cannot fill {folds} folds of at least two rows")
    models, full, _ = fold_models(with_folds, "fold", range(1, folds + 1), LISTED_CHANNELS, "revenue", degree)
    return with_folds.withColumn("cv_prediction", fold_prediction(models, "fold")), full


def fold_r2(cv_rows: DataFrame) -> DataFrame:
    """R² of each held-out fold."""
    return cv_rows.groupBy("fold").agg(*r2_columns("revenue", "cv_prediction")).select(
        "fold", r2_from(F.col("sse"), F.col("sst")).alias("r2")
    )


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-fold cross-validated predictions over the training rows."""
    cv, _ = cross_validated(_features(spark, folder))
    return cv.select(*FEATURE_COLUMNS, "fold", "cv_prediction")


def grid_search(
    spark: SparkSession,
    folder: str,
    param_grid: Sequence[Mapping[str, int]] = ({},),
    folds: int = DEFAULT_FOLDS,
    root: str | None = None,
) -> DataFrame:
    """Mean 10-fold R² of each parameter set; the best is refitted on all rows and kept.

    The only tunable parameter is ``degree``; an empty set means the default.
    """
    rows = _features(spark, folder)
    results = []
    for i, params in enumerate(param_grid or ({},), start=1):
        unknown = set(params) - {"degree"}
        if unknown:
            raise ValueError(f"unknown parameters {sorted(unknown)}")
        degree = int(params.get("degree", DEFAULT_DEGREE))
        cv, full = cross_validated(rows, folds, degree)
        mean_r2 = fold_r2(cv).agg(F.avg("r2")).first()[0]
        results.append((i, json.dumps(dict(params), sort_keys=True), float(mean_r2), full))
    best = max(results, key=lambda r: (r[2] if r[2] == r[2] else float("-inf"), -r[0]))
    # The sums behind cross-validation also give the refit of the best candidate on all rows.
    reg.save_model(spark, best[3], _root(spark, root), "revenue_model_grid_search")
    out = [(c, p, r, c == best[0]) for c, p, r, _ in results]
    return spark.createDataFrame(out, "candidate int, params string, mean_cv_r2 double, is_best boolean")


# ------------------------------------------------------------ train and gate


@dataclass
class TrainingReport:
    train_r2: float
    train_r2_threshold: float
    test_r2: float
    test_r2_threshold: float
    model_saved: str
    model: LinearModel  # fitted on the training rows; the one that is gated and saved
    mean_cv_r2: float

    def as_dict(self) -> dict:
        def num(x: float):
            return None if x is None or x != x else x

        return {
            "R2 score on Train": num(self.train_r2),
            "R2 threshold on Train": self.train_r2_threshold,
            "R2 score on Test": num(self.test_r2),
            "R2 threshold on Test": self.test_r2_threshold,
            "Model saved": self.model_saved,
        }

    def to_json(self) -> str:
        return json.dumps(self.as_dict())

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.train_r2, self.train_r2_threshold, self.test_r2, self.test_r2_threshold, self.model_saved)],
            "train_r2 double, train_r2_threshold double, test_r2 double, test_r2_threshold double, model_saved string",
        )


def train_and_gate_rows(
    spark: SparkSession,
    features: DataFrame,
    root: str,
    folds: int = DEFAULT_FOLDS,
    degree: int = DEFAULT_DEGREE,
    train_threshold: float = DEFAULT_TRAIN_THRESHOLD,
    test_threshold: float = DEFAULT_TEST_THRESHOLD,
    save: bool = True,
    model_name: str = "revenue_model",
) -> TrainingReport:
    """Split, cross-validate on train, fit on train, score both sets, gate, maybe save.

    One ranking pass gives the holdout flag and the training folds; one moments
    pass and one grouped sums pass give every fold model and the final model;
    one rollup gives the per-fold, train and test scores.
    """
    split, n, k = holdout_with_folds(features, FEATURE_COLUMNS, DEFAULT_TEST_FRACTION, folds, HOLDOUT_SEED)
    n_params = len(term_names(LISTED_CHANNELS, degree)) + 1
    if n - k < n_params:
        raise TooFewRowsError(f"{n - k} training rows cannot fit {n_params} parameters")
    train = split.where(~F.col("is_test"))
    scaling = term_moments(train, LISTED_CHANNELS, "revenue", degree)
    # Held-out rows have no fold, so no model sees them.
    models, model, _ = fold_models(
        split, "fold", range(1, folds + 1), LISTED_CHANNELS, "revenue", degree, scaling
    )
    y = F.col("revenue")
    scored = split.withColumn("_cv", fold_prediction(models, "fold")).withColumn("_fit", model.prediction())
    stats = scored.rollup("is_test", "fold").agg(
        F.grouping("fold").alias("_all_folds"),
        F.count(F.lit(1)).alias("rows"),
        F.sum((y - F.col("_cv")) * (y - F.col("_cv"))).alias("sse_cv"),
        F.sum((y - F.col("_fit")) * (y - F.col("_fit"))).alias("sse_fit"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    ).where(F.col("is_test").isNotNull()).collect()
    fold_scores = [r2_value(r["sse_cv"], r["sst"]) for r in stats if not r["is_test"] and not r["_all_folds"]]
    sides = {r["is_test"]: r for r in stats if r["_all_folds"]}
    train_r2 = r2_value(sides[False]["sse_fit"], sides[False]["sst"]) if False in sides else float("nan")
    test_r2 = r2_value(sides[True]["sse_fit"], sides[True]["sst"]) if True in sides else float("nan")
    mean_cv = sum(fold_scores) / len(fold_scores) if fold_scores else float("nan")
    passed = save and _passes(train_r2, train_threshold) and _passes(test_r2, test_threshold)
    if passed:
        reg.save_model(spark, model, root, model_name)
    report = TrainingReport(
        train_r2, float(train_threshold), test_r2, float(test_threshold),
        "True" if passed else "False", model, mean_cv,
    )
    reports = spark.createDataFrame([(report.to_json(),)], "report string")
    write_version(reports.coalesce(1), f"{root}/reports", "train_and_gate", database=None)
    return report


def _passes(score: float | None, threshold: float) -> bool:
    return score is not None and score == score and score >= threshold


def train_and_gate(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Default training run over the features computed from the source tables."""
    report = train_and_gate_rows(spark, _features(spark, folder), _root(spark, root))
    return report.frame(spark)


def refresh_and_retrain(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Scheduled entry point: rebuild the three derived tables in order, then retrain.

    Each step reads the table the step before published; any error propagates.
    Tables are published as complete new versions, so a stopped run leaves the
    previous versions readable and a rerun rebuilds the same contents.
    """
    base = _root(spark, root)
    tables = f"{base}/tables"
    spend_monthly = monthly.spend_per_month(spark, folder, tables)
    joined = monthly.spend_and_revenue_per_month(spark, folder, tables, spend_monthly=spend_monthly)
    features = monthly.budget_features(spark, folder, tables, spend_and_revenue=joined)
    return train_and_gate_rows(spark, features, base).frame(spark)


# ------------------------------------------------------------ registry jobs


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return SourceTables(spark, folder).model_versions


def r2_score(
    spark: SparkSession, folder: str, model_name: str = "revenue_model", version_name: str = "v2"
) -> DataFrame:
    """R² of one registered version over all complete months."""
    model = reg.load_version(_registry(spark, folder), model_name, version_name)
    return reg.score_versions(
        monthly.complete_spend_and_revenue(spark, folder), [(model_name, version_name, model, None)]
    ).select("model_name", "version_name", "rows", "r2")


def rescore_registered_models(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_TEST_THRESHOLD
) -> DataFrame:
    """Every registered version scored on the current complete months."""
    scored = reg.score_registry(_complete(spark, folder), _registry(spark, folder))
    return scored.select(
        "model_name", "version_name", "rows", "r2", "recorded_test_r2",
        passes_gate("r2", threshold).alias("still_passes"),
    )


def model_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Actual minus predicted revenue of every registered version for every complete month."""
    preds = reg.version_predictions(monthly.complete_spend_and_revenue(spark, folder), _registry(spark, folder))
    return preds.select(
        "year", "month", "model_name", "version_name", "revenue", "predicted_revenue",
        (F.col("revenue") - F.col("predicted_revenue")).alias("residual"),
    )


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    return reg.quality_gate(_registry(spark, folder))


def report_json(spark: SparkSession, folder: str) -> DataFrame:
    return reg.report_json(_registry(spark, folder))


def current_model_version(spark: SparkSession, folder: str) -> DataFrame:
    return reg.current_model_version(_registry(spark, folder))


def list_models(spark: SparkSession, folder: str) -> DataFrame:
    return reg.list_models(_registry(spark, folder))


def _working_registry(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The registry kept under ``root``, copied from the source the first time."""
    location = current_location(spark, f"{root}/tables", "model_versions")
    if location is None:
        return publish_table(_registry(spark, folder), f"{root}/tables", "model_versions")
    return spark.read.parquet(location)


def log_model_version(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    model_name: str = "revenue_model",
    version_name: str = "v6",
    comment: str = "degree 2, ten folds, fitted on the training months",
) -> DataFrame:
    """Fit and score a new version, save its artifact and append it to the registry.

    The logged model is the one that the logged scores belong to: it is fitted
    on the training months and scored on them and on the test months.
    A name and version that are already registered make the job fail before
    anything is written. Versions logged under one ``root`` add up; without
    ``root`` the job works on a new copy of the registry.
    """
    base = root or fresh_workspace(spark)
    registry = _working_registry(spark, folder, base)
    if reg.version_exists(registry, model_name, version_name):
        raise reg.ModelVersionExists(f"{model_name} {version_name} is already registered")
    features = _features(spark, folder)
    report = train_and_gate_rows(spark, features, base, save=False)
    model = report.model
    reg.save_version_artifact(spark, model, base, model_name, version_name)
    row = reg.registry_row(spark, model, model_name, version_name, report.train_r2, report.test_r2, comment)
    return append_rows(row, f"{base}/tables", "model_versions")


def next_version_name(registry: DataFrame, model_name: str) -> str:
    """``v`` and the number after the greatest that this model's versions have."""
    number = F.regexp_extract("version_name", r"\Av([0-9]{1,9})\z", 1)
    last = registry.where((F.col("model_name") == model_name) & (number != "")).agg(
        F.max(number.cast("bigint"))
    ).first()[0]
    return f"v{(last or 0) + 1}"


def retrain_and_log(
    spark: SparkSession, folder: str, root: str, model_name: str = "revenue_model"
) -> str:
    """Train and gate a model; log it under ``root`` if it passes. Returns the version now current.

    When the new model fails the gate, the registry is unchanged and its latest
    passing version stays current; having none is an error.
    """
    registry = _working_registry(spark, folder, root)
    report = train_and_gate_rows(spark, _features(spark, folder), root, model_name=model_name)
    if report.model_saved == "True":
        version = next_version_name(registry, model_name)
        row = reg.registry_row(
            spark, report.model, model_name, version, report.train_r2, report.test_r2, "scheduled retraining"
        )
        append_rows(row, f"{root}/tables", "model_versions")
        return version
    current = reg.current_model_version(registry).where(F.col("model_name") == model_name).first()
    if current is None:
        raise reg.ModelVersionNotFound(f"no version of {model_name} passes the gate")
    return current["version_name"]


def delete_model(
    spark: SparkSession, folder: str, root: str | None = None, model_name: str = "mix_model"
) -> DataFrame:
    """Rewrite the registry without one model and remove its artifacts written by this run.

    A model deleted under one ``root`` stays deleted there; without ``root``
    the job works on a new copy of the registry.
    """
    base = root or fresh_workspace(spark)
    registry = _working_registry(spark, folder, base)
    kept = publish_table(reg.without_model(registry, model_name), f"{base}/tables", "model_versions")
    reg.remove_artifacts_written(spark, base, model_name)
    return kept


def score_sample_budgets(
    spark: SparkSession, folder: str, model_name: str = "revenue_model", version_name: str = "v2"
) -> DataFrame:
    """Score the three sample budgets (in dollars) with a registered version."""
    model = reg.load_version(_registry(spark, folder), model_name, version_name)
    # Sample inputs in dollars, in channel order: search engine, social media, video, email.
    samples = spark.createDataFrame(
        [
            (1, 250000, 250000, 200000, 450000),
            (2, 500000, 500000, 500000, 500000),
            (3, 8500, 9500, 2000, 500),
        ],
        "sample int, search_engine bigint, social_media bigint, video bigint, email bigint",
    )
    return samples.withColumn("predicted_revenue", model.prediction())
