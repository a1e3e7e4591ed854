import numpy as np
import pytest

from conftest import ODD, SF
from oracle import assert_same_rows, duck
from spendlab.ml import registry as reg
from spendlab.ml.forecast import forecast_from_earlier_months
from spendlab.ml.regression import LinearModel
from spendlab.operators import scenarios as ops
from spendlab.operators.spend import SPEND_AND_REVENUE_PER_MONTH_SQL, sql_is_nan
from spendlab.plans import monthly, scenarios, training

CHANNELS = ["search_engine", "social_media", "video", "email"]
MONTHS = "year bigint, month bigint, search_engine bigint, social_media bigint, video bigint, email bigint, revenue double"
BUDGETS = "scenario_id bigint, searchengine bigint, socialmedia bigint, video bigint, email bigint"


def quadratic(x):
    return 5000.0 + 3 * x[0] + 2 * x[1] - x[2] + 0.5 * x[3] + 0.001 * x[0] * x[1] - 0.0005 * x[3] ** 2


def test_forecast_recovers_a_quadratic_and_ignores_later_months(spark):
    draws = np.random.default_rng(1).integers(10_000, 90_000, (30, 4)).tolist()
    rows = [(2020 + i // 12, i % 12 + 1, *x, quadratic(x)) for i, x in enumerate(draws)]
    rows[4] = (*rows[4][:6], float("nan"))
    rows[29] = (*rows[29][:6], None)
    del rows[7]

    def forecasts(table):
        return {(r["year"], r["month"]): r for r in
                forecast_from_earlier_months(spark.createDataFrame(table, MONTHS)).collect()}

    found = forecasts(rows)
    assert [found[k]["train_months"] for k in sorted(found)] == list(range(15, 28))
    assert found[(2022, 6)]["revenue"] is None
    for year, month, *x, _ in rows[16:]:
        assert found[(year, month)]["forecast_revenue"] == pytest.approx(quadratic(x), rel=1e-6)
    changed = list(rows)
    changed[20] = (*rows[20][:6], 1.0)
    again = forecasts(changed)
    at = rows[20][:2]
    assert all(again[k]["forecast_revenue"] == found[k]["forecast_revenue"] for k in found if k <= at)
    assert all(again[k]["forecast_revenue"] != found[k]["forecast_revenue"] for k in found if k > at)
    assert forecasts(rows[:10]) == {} and forecasts([]) == {}


def test_forecast_covers_months_without_revenue(spark):
    found = {(r["year"], r["month"]): r for r in training.forecast_next_month(spark, SF).collect()}
    assert found[(2024, 12)]["revenue"] is None and found[(2024, 12)]["forecast_revenue"] is not None
    assert found[(2024, 12)]["train_months"] == monthly.features(spark, SF).count()


def test_channel_parts_add_up_to_the_fitted_revenue(spark):
    fitted = {(r["year"], r["month"]): r["fitted_revenue"] for r in training.linear_regression_fit(spark, SF).collect()}
    parts = training.channel_contribution_per_month(spark, SF).collect()
    assert len(parts) == len(fitted)
    for r in parts:
        total = r["base_revenue"] + sum(r[f"{c}_part"] for c in CHANNELS)
        assert total == pytest.approx(fitted[(r["year"], r["month"])], rel=1e-9)


def test_products_are_shared_between_their_channels(spark):
    model = LinearModel(tuple(CHANNELS), ("video", "video*video", "video*email"), (2.0, 3.0, 4.0), 1.0)
    row = spark.createDataFrame([(0, 0, 10, 5)], "search_engine int, social_media int, video int, email int")
    assert tuple(row.select(*[model.part_of(c) for c in CHANNELS]).first()) == (0.0, 0.0, 420.0, 100.0)


@pytest.mark.parametrize("folder", [SF, ODD])
def test_budget_history_from_actuals_matches_sql(spark, folder, root):
    budgets = ", ".join(f"CAST(round({c} / 1000) AS BIGINT)" for c in CHANNELS)
    sql = f"""SELECT year, monthname(make_date(year, month, 1)), {budgets}, revenue / 100000
              FROM ({SPEND_AND_REVENUE_PER_MONTH_SQL}) m
              WHERE {" AND ".join(f"{c} IS NOT NULL" for c in [*CHANNELS, "revenue"])} AND NOT {sql_is_nan("revenue")}
              ORDER BY year DESC, month DESC LIMIT 6"""
    assert_same_rows(monthly.budget_history_from_actuals(spark, folder, root=root), duck(folder), sql)


def test_next_step_takes_the_first_of_equal_gains_within_the_slider(spark):
    model = LinearModel(tuple(CHANNELS), tuple(CHANNELS), (1.0, 2.0, 2.0, -1.0), 0.0, 1)
    rows = [(1, 0, 0, 0, 0), (2, 0, 96, 95, 0), (3, 0, 100, 100, 0), (4, 100, 100, 100, -5), (5, 100, 96, 400, 98),
            (6, None, 0, 0, 0), (7, -6, 100, 100, 100)]
    found = {r["scenario_id"]: (r["channel"], r["gain"])
             for r in ops.next_budget_step(spark.createDataFrame(rows, BUDGETS), model).collect()}
    assert found == {1: ("social_media", 10000.0), 2: ("video", 10000.0), 3: ("search_engine", 5000.0),
                     4: ("email", -5000.0), 5: (None, None), 6: (None, None), 7: (None, None)}


def test_prediction_field_is_the_predicted_roi_in_dollars(spark):
    roi = {r["scenario_id"]: r["predicted_roi"] for r in scenarios.score_scenarios(spark, ODD).collect()}
    found = scenarios.prediction_field(spark, ODD).collect()
    assert len(found) == len(roi)
    for r in found:
        value = r["predicted_revenue"]
        assert roi[r["scenario_id"]] == (None if value is None else value / 100000)


def test_retraining_logs_passing_models_and_scores_with_them(spark, root):
    first = scenarios.retrain_and_score_scenarios(spark, SF, root)
    (version,) = {r["version_name"] for r in first.select("version_name").distinct().collect()}
    source = spark.read.parquet(f"{SF}/model_versions.parquet")
    registry = training._working_registry(spark, SF, root)
    if reg.version_exists(source, "revenue_model", version):
        assert registry.count() == source.count()
        return
    assert registry.count() == source.count() + 1
    again = scenarios.retrain_and_score_scenarios(spark, SF, root).first()["version_name"]
    assert int(again[1:]) == int(version[1:]) + 1
    logged = reg.load_version(registry, "revenue_model", version)
    scored = spark.read.parquet(f"{SF}/budget_scenarios.parquet").select("scenario_id", ops.predicted_revenue(logged).alias("p"))
    assert first.join(scored, "scenario_id").where("NOT predicted_revenue <=> p").count() == 0


def test_retraining_that_fails_the_gate_keeps_the_current_version(spark, root, monkeypatch):
    gate = training.train_and_gate_rows
    monkeypatch.setattr(training, "train_and_gate_rows", lambda *a, **k: gate(*a, **k, test_threshold=2.0))
    current = training.current_model_version(spark, SF).where("model_name = 'revenue_model'").first()["version_name"]
    assert training.retrain_and_log(spark, SF, root) == current
    assert training._working_registry(spark, SF, root).count() == spark.read.parquet(f"{SF}/model_versions.parquet").count()
