"""What-if budgets: scoring, checks and summaries.

A scenario is four channel budgets in thousands. Scoring binds each budget to
the model input of the same channel by name, converts it to dollars and
evaluates the model's polynomial as a generated expression: a narrow
projection that runs inside whole-stage code generation with no shuffle, so
it scales linearly with the scenario table. The baseline ROI is a one-row
scalar subquery, evaluated once and inlined, never a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlab.config import (
    BUDGET_COLUMNS,
    BUDGET_UNIT,
    CHANNELS,
    LISTED_CHANNELS,
    ROI_UNIT,
    SLIDER_MAX,
    SLIDER_MIN,
    SLIDER_STEP,
)
from spendlab.functions.columns import (
    change_text,
    money_millions_text,
    percent_change,
    predicted_roi,
)
from spendlab.ml.registry import budget_inputs
from spendlab.operators.ordering import with_positions
from spendlab.ml.regression import LinearModel

# Model input name for each budget column, bound by channel name.
BUDGET_BINDING = {c.spend_value: c.budget_column for c in CHANNELS}


def all_budgets_present(columns=BUDGET_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def predicted_revenue(model: LinearModel, unit: float = BUDGET_UNIT) -> Column:
    """Signed predicted revenue of budget columns; NULL when any budget is NULL."""
    pred = model.prediction(budget_inputs(model, BUDGET_BINDING, unit))
    return F.when(all_budgets_present(), pred)


def score(
    scenarios: DataFrame,
    model: LinearModel,
    baseline_roi: Column | None = None,
    roi_unit: int = ROI_UNIT,
    budget_unit: float = BUDGET_UNIT,
) -> DataFrame:
    """Add predicted_revenue (signed), predicted_roi and change_pct (against ``baseline_roi``).

    Budgets are multiplied by ``budget_unit`` to give dollars; the ROI is the
    absolute rounded prediction in units of ``roi_unit`` dollars.
    """
    out = scenarios.withColumn("predicted_revenue", predicted_revenue(model, budget_unit))
    out = out.withColumn("predicted_roi", predicted_roi("predicted_revenue", roi_unit))
    if baseline_roi is not None:
        # Bound once, so a scalar-subquery baseline is evaluated once.
        out = out.withColumn("_baseline", baseline_roi)
        out = out.withColumn("change_pct", percent_change("predicted_roi", "_baseline")).drop("_baseline")
    return out


def score_scenarios(scenarios: DataFrame, model: LinearModel, latest_roi: DataFrame) -> DataFrame:
    """Per scenario: predicted revenue, predicted ROI and % change against the baseline ROI."""
    baseline = latest_roi.select("roi").scalar()
    return score(scenarios, model, baseline).select(
        "scenario_id", "predicted_revenue", "predicted_roi", "change_pct"
    )


def next_budget_step(scenarios: DataFrame, model: LinearModel, tie: float = 0.001) -> DataFrame:
    """The slider whose next step adds most predicted revenue, with the dollars it adds.

    Only steps that end within the slider's range count. Steps within ``tie``
    dollars of the best are equal; the first in channel order is taken. Both
    columns are NULL when a budget is NULL or no slider can move up.
    """
    dollars = budget_inputs(model, BUDGET_BINDING, BUDGET_UNIT)
    after = []
    for c in CHANNELS:
        budget = F.col(c.budget_column) + F.lit(SLIDER_STEP)
        raised = dollars | {c.spend_value: budget.cast("double") * F.lit(float(BUDGET_UNIT))}
        possible = all_budgets_present() & budget.between(SLIDER_MIN, SLIDER_MAX)
        after.append(F.when(possible, model.prediction(raised)).alias(f"_{c.spend_value}"))
    predicted = scenarios.select("scenario_id", predicted_revenue(model).alias("_now"), *after)
    gains = predicted.select("scenario_id", *[(F.col(f"_{c}") - F.col("_now")).alias(c) for c in LISTED_CHANNELS])
    best = F.greatest(*LISTED_CHANNELS) - F.lit(tie)
    chosen = F.coalesce(*[
        F.when(F.col(c) >= best, F.struct(F.lit(c).alias("channel"), F.col(c).alias("gain"))) for c in LISTED_CHANNELS
    ])
    return gains.select("scenario_id", chosen.alias("_step")).select("scenario_id", "_step.channel", "_step.gain")


def format_metrics(scored: DataFrame) -> DataFrame:
    """Display text per scenario: revenue in millions and % change vs last month."""
    return scored.select(
        "scenario_id",
        F.when(F.col("predicted_revenue").isNotNull(), money_millions_text("predicted_revenue")).alias(
            "revenue_text"
        ),
        F.when(F.col("change_pct").isNotNull(), change_text("change_pct")).alias("change_text"),
    )


def slider_grid(
    spark: SparkSession, low: int = SLIDER_MIN, high: int = SLIDER_MAX, step: int = SLIDER_STEP
) -> DataFrame:
    """Every combination of slider positions for the four channels.

    Generated from ``spark.range`` by reading each row number as base-k digits,
    so the rows are produced in parallel across tasks.
    """
    k = (high - low) // step + 1
    n = k ** len(BUDGET_COLUMNS)
    ids = spark.range(n)
    cols = []
    for i, c in enumerate(BUDGET_COLUMNS):
        digit = F.floor(F.col("id") / F.lit(k ** (len(BUDGET_COLUMNS) - 1 - i))) % F.lit(k)
        cols.append((F.lit(low) + digit * F.lit(step)).cast("bigint").alias(c))
    return ids.select(*cols)


def scenario_grid(spark: SparkSession, model: LinearModel) -> DataFrame:
    """The full slider grid scored with the model."""
    return score(slider_grid(spark), model).select(
        *BUDGET_COLUMNS, "predicted_revenue", "predicted_roi"
    )


def best_budget_per_total(grid: DataFrame, relative_tie: float = 1e-12) -> DataFrame:
    """For each total budget, the allocation with the highest predicted revenue.

    Predictions within ``relative_tie`` of the best count as ties, resolved to
    the smallest allocation in channel order. The per-total maxima are one row
    per total (81 for the slider grid), joined back as a broadcast.
    """
    total = sum((F.col(c) for c in BUDGET_COLUMNS[1:]), F.col(BUDGET_COLUMNS[0]))
    scored = grid.withColumn("total_budget", total.cast("bigint"))
    best = scored.groupBy("total_budget").agg(F.max("predicted_revenue").alias("_best"))
    near = scored.join(F.broadcast(best), "total_budget").where(
        F.col("predicted_revenue")
        >= F.col("_best") - F.abs(F.col("_best")) * F.lit(relative_tie)
    )
    pick = near.groupBy("total_budget").agg(
        F.min(F.struct(*BUDGET_COLUMNS, "predicted_revenue")).alias("_pick")
    )
    return pick.select(
        "total_budget", *[F.col(f"_pick.{c}").alias(c) for c in BUDGET_COLUMNS],
        F.col("_pick.predicted_revenue").alias("predicted_revenue"),
    )


def validation_reason(
    low: int = SLIDER_MIN, high: int = SLIDER_MAX, step: int = SLIDER_STEP
) -> Column:
    """Why a scenario's budgets are impossible on the sliders, or NULL when they are valid."""
    cols = [F.col(c) for c in BUDGET_COLUMNS]
    any_null = F.lit(False)
    out_of_range = F.lit(False)
    off_step = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
        out_of_range = out_of_range | (c < F.lit(low)) | (c > F.lit(high))
        off_step = off_step | (F.pmod(c - F.lit(low), F.lit(step)) != 0)
    return (
        F.when(any_null, F.lit("null_budget"))
        .when(out_of_range, F.lit("out_of_range"))
        .when(off_step, F.lit("off_step"))
    )


def validate_scenarios(scenarios: DataFrame) -> DataFrame:
    """Scenarios the sliders could not have produced, with the reason."""
    return scenarios.select("scenario_id", validation_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def resubmitted_scenarios(scenarios: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Scenarios repeating the latest earlier submission with the same planner and budgets.

    Submissions are ranked in the total order (planner, budgets, submitted_at,
    scenario_id) with a distributed sort; a row's latest earlier match, if any,
    is the row ranked just before it, so an equi-join on the rank finds it.
    Ranks are unique, so neither a planner with a large share of all rows nor
    many identical submissions in the same second can gather in one task.
    """
    keys = ["planner", *BUDGET_COLUMNS]
    order = [F.col(k).asc_nulls_first() for k in keys] + [
        F.col("submitted_at").asc(), F.col("scenario_id").asc()
    ]
    ranked = with_positions(scenarios.select(*keys, "submitted_at", "scenario_id"), order, "_rank")
    previous = ranked.select(
        (F.col("_rank") + 1).alias("_rank"),
        *[F.col(k).alias(f"_prev_{k}") for k in keys],
        F.col("scenario_id").alias("_prev_id"),
        F.col("submitted_at").alias("_prev_at"),
    )
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_prev_{k}"))
    gap = F.unix_micros(F.col("submitted_at")) - F.unix_micros(F.col("_prev_at"))
    return ranked.join(previous, "_rank").where(
        same_key & (gap <= F.lit(within_seconds * 1_000_000))
    ).select("scenario_id", F.col("_prev_id").alias("repeats_scenario_id"))


def best_scenario_per_planner(scored_with_planner: DataFrame) -> DataFrame:
    """Each planner's valid scenario with the highest predicted revenue (ties: smallest id).

    One aggregate keeps, per planner, the maximum of (prediction, -scenario_id);
    a planner submitting a large share of all rows is folded map-side first.
    """
    valid = scored_with_planner.where(validation_reason().isNull())
    best = valid.groupBy("planner").agg(
        F.max(F.struct(F.col("predicted_revenue"), (-F.col("scenario_id")).alias("_neg_id"),
                       *[F.col(c) for c in BUDGET_COLUMNS], F.col("predicted_roi"), F.col("change_pct")))
        .alias("_best")
    )
    return best.select(
        "planner", (-F.col("_best._neg_id")).alias("scenario_id"),
        *[F.col(f"_best.{c}").alias(c) for c in BUDGET_COLUMNS],
        F.col("_best.predicted_revenue").alias("predicted_revenue"),
        F.col("_best.predicted_roi").alias("predicted_roi"),
        F.col("_best.change_pct").alias("change_pct"),
    )


def planner_scenario_summary(scored_with_planner: DataFrame) -> DataFrame:
    """Per planner: scenarios, how many scored, mean prediction, and how many beat the baseline."""
    return scored_with_planner.groupBy("planner").agg(
        F.count(F.lit(1)).alias("scenarios"),
        F.count("predicted_revenue").alias("scored"),
        F.avg("predicted_revenue").alias("mean_predicted_revenue"),
        F.count(F.when(F.col("change_pct") > 0, F.lit(1))).alias("above_baseline"),
    )


VALIDATE_SCENARIOS_SQL = """
SELECT scenario_id, reason FROM (
  SELECT scenario_id,
    CASE WHEN searchengine IS NULL OR socialmedia IS NULL OR video IS NULL OR email IS NULL THEN 'null_budget'
         WHEN searchengine < 0 OR searchengine > 100 OR socialmedia < 0 OR socialmedia > 100
           OR video < 0 OR video > 100 OR email < 0 OR email > 100 THEN 'out_of_range'
         WHEN searchengine % 5 <> 0 OR socialmedia % 5 <> 0 OR video % 5 <> 0 OR email % 5 <> 0 THEN 'off_step'
    END AS reason
  FROM budget_scenarios) t
WHERE reason IS NOT NULL
"""

RESUBMITTED_SCENARIOS_SQL = """
WITH ordered AS (
  SELECT scenario_id, submitted_at,
         lag(scenario_id) OVER w AS prev_id, lag(submitted_at) OVER w AS prev_at
  FROM budget_scenarios
  WINDOW w AS (PARTITION BY planner, searchengine, socialmedia, video, email
               ORDER BY submitted_at, scenario_id)
)
SELECT scenario_id, prev_id AS repeats_scenario_id FROM ordered
WHERE prev_id IS NOT NULL AND epoch_us(submitted_at) - epoch_us(prev_at) <= 60000000
"""
