"""What-if jobs: score budgets with a registered model against the budget history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlab.config import BASELINE_MONTH, BUDGET_COLUMNS, BUDGET_UNIT, CHANNELS, SCENARIO_MONTH
from spendlab.ml import registry as reg
from spendlab.ml.regression import LinearModel
from spendlab.operators import history as hist
from spendlab.operators import reallocation
from spendlab.operators import scenarios as ops
from spendlab.operators.as_of import join_as_of
from spendlab.plans import training
from spendlab.session import fresh_workspace, workspace
from spendlab.sources.store import append_rows, current_location, insert_values, point_table, publish_table
from spendlab.sources.tables import SourceTables

DEFAULT_MODEL = ("revenue_model", "v2")


def registered_model(
    spark: SparkSession, folder: str, version: tuple[str, str] = DEFAULT_MODEL, root: str | None = None
) -> LinearModel:
    """A version from the registry that training keeps under ``root``, else from the source registry."""
    location = current_location(spark, f"{root}/tables", "model_versions") if root else None
    registry = spark.read.parquet(location) if location else SourceTables(spark, folder).model_versions
    return reg.load_version(registry, *version)


def long_history(spark: SparkSession, folder: str, scenario_month: str = SCENARIO_MONTH) -> DataFrame:
    return hist.budget_history(SourceTables(spark, folder).budget_allocations_and_roi, scenario_month)


def unpivot_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Every history row's budgets as (month, channel, budget, roi) rows; NULL budgets give none."""
    wide = SourceTables(spark, folder).budget_allocations_and_roi
    return hist.unpivot_budgets(wide, ["month", "roi"]).select("month", "channel", "budget", "roi")


def budget_history(spark: SparkSession, folder: str) -> DataFrame:
    """Budget history in long form without the scenario month."""
    return long_history(spark, folder)


def roi_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return hist.roi_per_month(long_history(spark, folder))


def baseline_allocations(spark: SparkSession, folder: str, month: str = BASELINE_MONTH) -> DataFrame:
    return hist.baseline_allocations(long_history(spark, folder), month)


def latest_roi(spark: SparkSession, folder: str) -> DataFrame:
    return hist.latest_roi(long_history(spark, folder))


def scored(
    spark: SparkSession, folder: str, version: tuple[str, str] = DEFAULT_MODEL, root: str | None = None
) -> DataFrame:
    """Every scenario with its prediction, predicted ROI and change against the baseline.

    With ``root``, the version may be one that training logged there.
    """
    src = SourceTables(spark, folder)
    model = registered_model(spark, folder, version, root)
    baseline = hist.latest_roi(long_history(spark, folder)).select("roi").scalar()
    return ops.score(src.budget_scenarios, model, baseline)


def score_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted revenue, ROI and % change against the baseline for every what-if budget."""
    return scored(spark, folder).select("scenario_id", "predicted_revenue", "predicted_roi", "change_pct")


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Signed predicted revenue of the registered version for every scenario."""
    src = SourceTables(spark, folder)
    model = registered_model(spark, folder)
    return src.budget_scenarios.select("scenario_id", ops.predicted_revenue(model).alias("predicted_revenue"))


def sql_model_function(
    spark: SparkSession, folder: str, function_name: str = "predict_revenue_model_v2"
) -> DataFrame:
    """Register the version as a SQL function and call it from SQL on every scenario."""
    src = SourceTables(spark, folder)
    reg.register_sql_function(spark, registered_model(spark, folder), function_name)
    return spark.sql(
        f"SELECT scenario_id, {function_name}(searchengine * 1000, socialmedia * 1000, "
        f"video * 1000, email * 1000) AS prediction FROM {{scenarios}}",
        scenarios=src.budget_scenarios,
    )


def prediction_field(
    spark: SparkSession, folder: str, function_name: str = "predict_revenue_model_v2"
) -> DataFrame:
    """Whole, unsigned predicted dollars, read in SQL from the struct that the model function returns."""
    src = SourceTables(spark, folder)
    reg.register_sql_function(spark, registered_model(spark, folder), function_name)
    return spark.sql(
        f"SELECT scenario_id, CAST(abs(round({function_name}(searchengine * 1000, socialmedia * 1000, "
        f"video * 1000, email * 1000).predicted_revenue)) AS BIGINT) AS predicted_revenue FROM {{scenarios}}",
        scenarios=src.budget_scenarios,
    )


def next_budget_step(spark: SparkSession, folder: str) -> DataFrame:
    """The channel of each scenario whose budget is best raised by a step, and what that adds."""
    return ops.next_budget_step(SourceTables(spark, folder).budget_scenarios, registered_model(spark, folder))


def retrain_and_score_scenarios(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Retrain the revenue model, then score every scenario with the version that is current.

    A new model is logged and used only if it passes the quality gate. Versions
    logged under one ``root`` add up; without it the job works on a new copy of
    the registry.
    """
    base = root or fresh_workspace(spark)
    version = training.retrain_and_log(spark, folder, base)
    return scored(spark, folder, ("revenue_model", version), base).select(
        "scenario_id", F.lit(version).alias("version_name"), "predicted_revenue", "predicted_roi", "change_pct"
    )


def format_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ops.format_metrics(scored(spark, folder))


def planner_scenario_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.planner_scenario_summary(scored(spark, folder))


def best_scenario_per_planner(spark: SparkSession, folder: str) -> DataFrame:
    return ops.best_scenario_per_planner(scored(spark, folder))


def validate_scenarios(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Flag scenarios the sliders could not produce and quarantine them; return the flags."""
    return quarantine_scenarios(spark, folder, root)


def quarantine_scenarios(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the flagged scenarios as a quarantine table before scoring; return them."""
    flagged = ops.validate_scenarios(SourceTables(spark, folder).budget_scenarios)
    return publish_table(flagged, f"{root or workspace(spark)}/tables", "scenario_quarantine")


def score_valid_scenarios(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Quarantine scenarios the sliders could not produce, then score the rest.

    The flagged scenarios are published first; the valid ones are the rows
    without a reason, so no join is needed.
    """
    quarantine_scenarios(spark, folder, root)
    valid = scored(spark, folder).where(ops.validation_reason().isNull())
    return valid.select("scenario_id", "predicted_revenue", "predicted_roi", "change_pct")


def resubmitted_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return ops.resubmitted_scenarios(SourceTables(spark, folder).budget_scenarios)


def scenario_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The full slider grid scored with the registered version."""
    return ops.scenario_grid(spark, registered_model(spark, folder))


def best_budget_per_total(spark: SparkSession, folder: str) -> DataFrame:
    return ops.best_budget_per_total(scenario_grid(spark, folder))


def budget_timeline(spark: SparkSession, folder: str, scenario_id: int | None = None) -> DataFrame:
    """Chart rows for one scenario: history plus its budgets as the scenario month.

    Without an id, the scenario with the smallest id is charted.
    """
    all_scored = scored(spark, folder)
    if scenario_id is None:
        chosen = all_scored.where(
            F.col("scenario_id") == SourceTables(spark, folder).budget_scenarios.agg(F.min("scenario_id")).scalar()
        )
    else:
        chosen = all_scored.where(F.col("scenario_id") == F.lit(scenario_id))
    return hist.budget_timeline(long_history(spark, folder), chosen)


def _working_history(spark: SparkSession, folder: str, tables: str) -> DataFrame:
    """The budget history kept under ``tables``, copied from the source the first time."""
    location = current_location(spark, tables, "budget_allocations_and_roi")
    if location is None:
        return publish_table(SourceTables(spark, folder).budget_allocations_and_roi, tables, "budget_allocations_and_roi")
    return spark.read.parquet(location)


#: Budgets in thousands per channel and ROI of the first half-year.
STARTING_BUDGETS = [
    ("January", 35, 50, 35, 85, 8.22),
    ("February", 75, 50, 35, 85, 13.90),
    ("March", 15, 50, 35, 15, 7.34),
    ("April", 25, 80, 40, 90, 13.23),
    ("May", 95, 95, 10, 95, 6.246),
    ("June", 35, 50, 35, 85, 8.22),
]


def insert_starting_budgets(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Insert the starting budgets as literal rows into the working budget history."""
    base = f"{root or fresh_workspace(spark)}/tables"
    _working_history(spark, folder, base)
    location = current_location(spark, base, "budget_allocations_and_roi")
    point_table(spark, base, "budget_allocations_and_roi", location)
    columns = ["month", "searchengine", "socialmedia", "video", "email", "roi"]
    insert_values(spark, "budget_allocations_and_roi", columns, STARTING_BUDGETS)
    return spark.read.parquet(location)


def save_scenario(
    spark: SparkSession,
    folder: str,
    scenario_ids: Sequence[int] | DataFrame | None = None,
    root: str | None = None,
) -> DataFrame:
    """Append chosen scenarios with their predicted ROI to a working budget history.

    ``scenario_ids`` is a list of ids or a frame with a ``scenario_id`` column.
    Without it, the three scenarios with the highest predicted revenue are
    saved (ties by id). Ids that are not found add nothing. Saves under one
    ``root`` add up; without ``root`` the job works on a new copy of the history.
    """
    base = f"{root or fresh_workspace(spark)}/tables"
    history = _working_history(spark, folder, base)
    all_scored = scored(spark, folder)
    if scenario_ids is None:
        chosen = all_scored.where(F.col("predicted_revenue").isNotNull()).orderBy(
            F.col("predicted_revenue").desc(), F.col("scenario_id")
        ).limit(3)
    elif isinstance(scenario_ids, DataFrame):
        chosen = all_scored.join(scenario_ids.select("scenario_id"), "scenario_id", "left_semi")
    else:
        chosen = all_scored.where(F.col("scenario_id").isin([int(i) for i in scenario_ids]))
    rows = hist.scenario_rows(chosen, SCENARIO_MONTH)
    appended = append_rows(rows, base, "budget_allocations_and_roi")
    return appended.select(*history.columns)


def reallocate_budget(spark: SparkSession, folder: str, version: tuple[str, str] = DEFAULT_MODEL) -> DataFrame:
    """For every what-if budget, the split of the same total that brings the highest predicted revenue."""
    model = registered_model(spark, folder, version)
    return reallocation.reallocate(SourceTables(spark, folder).budget_scenarios, model)


def score_as_submitted(spark: SparkSession, folder: str, model_name: str = "revenue_model") -> DataFrame:
    """Every what-if budget scored by the model version that was current when it was submitted."""
    src = SourceTables(spark, folder)
    versions = reg.passing_versions(src.model_versions, model_name).select(
        "version_name", "logged_at", "terms", "coefficients", "intercept"
    )
    # Term names are bounded by the products of the inputs, however many versions there are.
    terms = sorted(r["term"] for r in versions.select(F.explode("terms").alias("term")).distinct().collect())
    budgets = {c.spend_value: F.col(c.budget_column).cast("double") * BUDGET_UNIT for c in CHANNELS}
    submitted = src.budget_scenarios.select("scenario_id", *BUDGET_COLUMNS, "submitted_at")
    found = join_as_of(submitted, versions, "submitted_at", "logged_at", ties=["version_name"])
    predicted = reg.prediction_by(F.col("change"), terms, budgets)
    return found.select(
        "scenario_id", "change.version_name", "change.logged_at",
        F.when(ops.all_budgets_present(), predicted).alias("predicted_revenue"),
    )
