"""Jobs that tune the revenue model, gate it with confidence, and score budgets with a range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlab.config import BUDGET_UNIT, CHANNELS, DEFAULT_FOLDS, DEFAULT_TEST_THRESHOLD, LISTED_CHANNELS
from spendlab.functions.columns import passes_gate
from spendlab.ml import registry as reg
from spendlab.ml import tuning
from spendlab.ml.intervals import fit_interval_model
from spendlab.ml.orthogonal import coefficient_report
from spendlab.ml.regression import TooFewRowsError, fit_linear_model, fold_models, fold_prediction, r2_score
from spendlab.ml.split import consecutive_folds
from spendlab.operators import spend as spend_ops
from spendlab.operators.ordering import materialize
from spendlab.operators.scenarios import BUDGET_BINDING
from spendlab.plans import monthly
from spendlab.session import workspace
from spendlab.sources.store import publish_table
from spendlab.sources.tables import SourceTables

#: Shares of a month's spend, in percent, that still work a month later; and weights of the penalty.
DECAY_PERCENTS = tuple(range(0, 100, 10))
PENALTIES = (0, 1, 10, 100)
LEAST_MONTHS = 20


def _months_in_folds(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    months = monthly.complete_spend_and_revenue(spark, folder)
    in_folds, n = consecutive_folds(months, [F.col("year"), F.col("month")], DEFAULT_FOLDS)
    if n < LEAST_MONTHS:
        raise TooFewRowsError(f"{n} complete months; at least {LEAST_MONTHS} are needed")
    return in_folds, n


def tune_revenue_model(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Score every carry-over rate with every penalty on months that the fit had not seen.

    The best pair is refitted on all months and saved as ``revenue_model_tuned``;
    its monthly features are published as ``carried_spend_features``. Scores
    within 1e-9 count as equal, and then less carry-over and a smaller penalty win.
    """
    base = root or workspace(spark)
    months, _ = _months_in_folds(spark, folder)
    spend = spend_ops.spend_per_month(SourceTables(spark, folder).campaign_spend)
    carried = materialize(tuning.carried_spend(months, spend, DECAY_PERCENTS))
    sums = tuning.fold_sums(carried, "decay_percent", "fold")
    scores = {
        (decay, penalty): score
        for decay in DECAY_PERCENTS
        for penalty, score in zip(PENALTIES, tuning.mean_fold_r2(sums[decay], PENALTIES))
    }
    top = max((s for s in scores.values() if s == s), default=None)
    best = min(pair for pair, s in scores.items() if top is None or s >= top - 1e-9)
    chosen = carried.where(F.col("decay_percent") == best[0]).select("year", "month", *LISTED_CHANNELS, "revenue")
    features = publish_table(
        chosen, f"{base}/tables", "carried_spend_features", comment=f"Spend with {best[0]} % carried over into the next month"
    )
    reg.save_model(spark, tuning.fit_ridge(features, best[1]), base, "revenue_model_tuned")
    rows = [(decay, penalty, score, (decay, penalty) == best) for (decay, penalty), score in scores.items()]
    return spark.createDataFrame(rows, "decay_percent int, penalty int, mean_cv_r2 double, is_best boolean")


def gate_with_confidence(
    spark: SparkSession, folder: str, root: str | None = None, threshold: float = DEFAULT_TEST_THRESHOLD
) -> DataFrame:
    """R² on unseen months with a lower bound, and whether that bound reaches ``threshold``.

    Each month is predicted by the model fitted without its fold. The bound is
    the R² that 95% of random redraws of the months exceed. Only a model that
    passes is fitted on all months and saved as ``revenue_model_confident``.
    Scores are rounded to 10 digits, beyond which the order of rows shows.
    """
    months, n = _months_in_folds(spark, folder)
    models, _, _ = fold_models(months, "fold", range(1, DEFAULT_FOLDS + 1))
    held_out = materialize(months.select("position", "revenue", fold_prediction(models, "fold").alias("predicted")))
    r2 = round(r2_score(held_out, "revenue", "predicted"), 10)
    redrawn = tuning.resampled_r2(held_out, "revenue", "predicted", "position", n)
    low = F.round(F.percentile("r2", F.lit(0.05)), 10)
    found = materialize(
        redrawn.agg(low.alias("r2_low")).select(
            F.lit(n).cast("bigint").alias("rows"), F.lit(r2).alias("r2"), "r2_low", passes_gate("r2_low", threshold).alias("passes")
        )
    )
    if found.first()["passes"]:
        reg.save_model(spark, fit_linear_model(months), root or workspace(spark), "revenue_model_confident")
    return found


def score_with_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted revenue of every what-if budget with a 95% range, and whether its spends are within those seen."""
    features = materialize(monthly.features(spark, folder))
    fitted = fit_interval_model(features)
    seen = features.agg(*(f(c).alias(f"{n}_{c}") for c in LISTED_CHANNELS for n, f in (("least", F.min), ("most", F.max)))).first()
    inputs = reg.budget_inputs(fitted.model, BUDGET_BINDING, BUDGET_UNIT)
    in_range = F.lit(True)
    for channel in CHANNELS:
        spent = F.col(channel.budget_column) * BUDGET_UNIT
        # NULL has to win over false, which AND would not let it.
        within = spent.between(seen[f"least_{channel.spend_value}"], seen[f"most_{channel.spend_value}"])
        in_range = F.when(in_range.isNotNull() & within.isNotNull(), in_range & within)
    scenarios = SourceTables(spark, folder).budget_scenarios
    return fitted.with_interval(scenarios, inputs).select(
        "scenario_id", "predicted_revenue", "low", "high", in_range.alias("in_range")
    )


def coefficient_certainty(spark: SparkSession, folder: str) -> DataFrame:
    """How well the complete months determine each coefficient of the revenue model."""
    return coefficient_report(materialize(monthly.features(spark, folder)))
