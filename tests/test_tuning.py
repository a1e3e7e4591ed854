"""Tuning, confidence, ranges and splits against plain NumPy on the same tables."""

import itertools
import math

import numpy as np
import pytest

from conftest import ODD, SF
from oracle import assert_same_rows, duck
from spendlab.config import BUDGET_COLUMNS, LISTED_CHANNELS
from spendlab.ml import registry as reg
from spendlab.ml.features import term_names
from spendlab.ml.intervals import student_t_quantile
from spendlab.ml.regression import LinearModel, TooFewRowsError
from spendlab.operators import reallocation, repair
from spendlab.operators.as_of import join_as_of
from spendlab.plans import monthly, quality, scenarios, training, tuning
from spendlab.sources.store import current_location


def terms_of(spends):
    names = term_names(LISTED_CHANNELS, 2)
    place = {c: i for i, c in enumerate(LISTED_CHANNELS)}
    return np.column_stack([np.prod([spends[:, place[f]] for f in t.split("*")], axis=0) for t in names])


def ridge_fit(x, y, penalty):
    """A function that predicts by the penalized fit, solved as one least-squares system."""
    mean, spread = x.mean(0), x.std(0)
    z = (x - mean) / spread
    stacked = np.vstack([z, math.sqrt(penalty) * np.eye(z.shape[1])])
    beta = np.linalg.lstsq(stacked, np.concatenate([y - y.mean(), np.zeros(z.shape[1])]), rcond=None)[0]
    return lambda new: y.mean() + (new - mean) / spread @ beta


def held_out_predictions(x, y, penalty):
    out = np.empty_like(y)
    for held in np.array_split(np.arange(len(y)), 10):
        rest = np.setdiff1d(np.arange(len(y)), held)
        out[held] = ridge_fit(x[rest], y[rest], penalty)(x[held])
    return out


def r2(y, predicted):
    return 1 - ((y - predicted) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_carry_over_and_penalties(spark, root):
    rows = monthly.complete_spend_and_revenue(spark, SF).toPandas().sort_values(["year", "month"])
    every = monthly.spend_per_month(spark, SF, root).toPandas().fillna(0)
    spend = {(r.year, r.month): np.array([float(r[c]) for c in LISTED_CHANNELS]) for _, r in every.iterrows() if r.year >= 2000}
    y = rows.revenue.to_numpy(float)
    found = {(r.decay_percent, r.penalty): r for r in tuning.tune_revenue_model(spark, SF, root).collect()}
    assert len(found) == 40
    carried_by = {}
    for decay in range(0, 100, 10):
        carried, state, (year, month) = {}, np.zeros(4), min(spend)
        while (year, month) <= max(spend):
            state = spend.get((year, month), np.zeros(4)) + decay / 100 * state
            carried[year, month] = state
            year, month = (year, month + 1) if month < 12 else (year + 1, 1)
        carried_by[decay] = np.array([carried[k] for k in zip(rows.year, rows.month)])
        for penalty in (0, 1, 10, 100):
            predicted = held_out_predictions(terms_of(carried_by[decay]), y, penalty)
            score = np.mean([r2(y[f], predicted[f]) for f in np.array_split(np.arange(len(y)), 10)])
            assert found[decay, penalty].mean_cv_r2 == pytest.approx(score, rel=1e-6, abs=1e-7)
    (best,) = (pair for pair, r in found.items() if r.is_best)
    assert found[best].mean_cv_r2 == max(r.mean_cv_r2 for r in found.values())
    stored = spark.read.parquet(current_location(spark, f"{root}/tables", "carried_spend_features")).toPandas()
    stored = stored.sort_values(["year", "month"])
    assert np.allclose(stored[list(LISTED_CHANNELS)], carried_by[best[0]])
    model = reg.load_current_model(spark, "revenue_model_tuned")
    x = terms_of(carried_by[best[0]])
    assert np.allclose(model.intercept + x @ model.coefficients, ridge_fit(x, y, best[1])(x), rtol=1e-7)


def test_gate_allows_for_luck(spark, root, monkeypatch):
    rows = monthly.complete_spend_and_revenue(spark, SF).toPandas().sort_values(["year", "month"])
    y = rows.revenue.to_numpy(float)
    predicted = held_out_predictions(terms_of(rows[list(LISTED_CHANNELS)].to_numpy(float)), y, 0)
    drawn = np.random.default_rng(5).integers(0, len(y), (20_000, len(y)))
    redrawn = [r2(y[i], predicted[i]) for i in drawn]
    found = tuning.gate_with_confidence(spark, SF, root).first()
    assert found.rows == len(y) and found.r2 == pytest.approx(r2(y, predicted), rel=1e-7)
    assert np.quantile(redrawn, 0.03) <= found.r2_low <= np.quantile(redrawn, 0.07)
    assert found.passes == (found.r2_low >= 0.85)
    assert (current_location(spark, f"{root}/models", "revenue_model_confident") is not None) == found.passes
    assert tuning.gate_with_confidence(spark, SF, root, threshold=found.r2_low + 1e-6).first().passes is False
    monkeypatch.setattr(tuning, "LEAST_MONTHS", 10**6)
    with pytest.raises(TooFewRowsError):
        tuning.gate_with_confidence(spark, SF, root)


def test_intervals(spark):
    # Quantiles from printed tables.
    for freedom, t in ((1, 12.7062), (2, 4.30265), (7, 2.36462), (20, 2.08596), (57, 2.00247)):
        assert student_t_quantile(0.95, freedom) == pytest.approx(t, rel=1e-5)
    rows = monthly.features(spark, SF).toPandas()
    spends, y = rows[list(LISTED_CHANNELS)].to_numpy(float), rows.revenue.to_numpy(float)
    x = terms_of(spends)
    mean, spread = x.mean(0), x.std(0)
    design = np.column_stack([np.ones(len(y)), (x - mean) / spread])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    freedom = len(y) - 15
    error = math.sqrt(((y - design @ beta) ** 2).sum() / freedom)
    inverse = np.linalg.inv(design.T @ design)
    budgets = {r.scenario_id: [r[c] for c in BUDGET_COLUMNS] for r in spark.read.parquet(f"{SF}/budget_scenarios.parquet").collect()}
    found = tuning.score_with_interval(spark, SF).collect()
    assert len(found) == len(budgets)
    for row in found[:: max(1, len(found) // 400)]:
        if None in budgets[row.scenario_id]:
            assert list(row)[1:] == [None] * 4
            continue
        new = np.array([budgets[row.scenario_id]], float) * 1000
        at = np.append(1, (terms_of(new)[0] - mean) / spread)
        reach = student_t_quantile(0.95, freedom) * error * math.sqrt(1 + at @ inverse @ at)
        assert row.predicted_revenue == pytest.approx(at @ beta, rel=1e-6)
        assert (row.high - row.low) / 2 == pytest.approx(reach, rel=1e-5)
        assert row.in_range == bool(((spends.min(0) <= new) & (new <= spends.max(0))).all())


def made_up_model(rng):
    terms = term_names(LISTED_CHANNELS, 2)
    scale = [10.0 if "*" not in t else 1e-4 for t in terms]
    return LinearModel(LISTED_CHANNELS, tuple(terms), tuple(float(s * rng.normal()) for s in scale), 5.0, 2)


def test_best_split_beats_every_grid_split(spark):
    rng = np.random.default_rng(8)
    models = [made_up_model(rng) for _ in range(4)]
    flat = LinearModel(LISTED_CHANNELS, ("video", "email"), (2.0, 2.0), 0.0, 2)
    grid = np.array(list(itertools.product(range(0, 101, 10), repeat=4)), float)
    totals = spark.createDataFrame([(t,) for t in (-1, 0, 1, 130, 200, 390, 400, 401)], "total long")
    for model in [*models, flat]:

        def predict(budgets, model=model):
            place = dict(zip(LISTED_CHANNELS, (np.asarray(budgets) * 1000).T))
            return model.intercept + sum(c * np.prod([place[f] for f in t.split("*")], axis=0) for t, c in zip(model.terms, model.coefficients))

        found = {r.total: r for r in reallocation.best_splits(totals, model).collect()}
        assert found.keys() == {0, 1, 130, 200, 390, 400}
        for total, row in found.items():
            split = np.array([row[c] for c in BUDGET_COLUMNS])
            assert split.sum() == pytest.approx(total, abs=1e-6) and split.min() >= 0 and split.max() <= 100
            assert predict(split[None])[0] == pytest.approx(row.best_revenue, rel=1e-9, abs=1e-6)
            near = split + rng.normal(scale=rng.choice([0.01, 1, 30], 4000)[:, None], size=(4000, 4))
            near[:, 3] = total - near[:, :3].sum(1)
            allowed = np.vstack([near[((near >= 0) & (near <= 100)).all(1)], grid[grid.sum(1) == total]])
            assert (predict(allowed) <= row.best_revenue + 1e-3).all()


def test_reallocated_scenarios(spark):
    found = {r.scenario_id: r for r in scenarios.reallocate_budget(spark, SF).collect()}
    grid = {r.total_budget: r.predicted_revenue for r in scenarios.best_budget_per_total(spark, SF).collect()}
    for row in scenarios.batch_predict(spark, SF).collect():
        own = found.pop(row.scenario_id)
        assert own.submitted_revenue == row.predicted_revenue
        if own.best_revenue is not None:
            total = round(sum(own[c] for c in BUDGET_COLUMNS))
            assert own.best_revenue >= grid.get(total, -math.inf) - 1e-3
    assert not found


def test_latest_change_applies(spark):
    rng = np.random.default_rng(9)
    changes = [(int(t), f"v{i}") for i, t in enumerate(rng.integers(5, 60, 40))] + [(None, "never")]
    rows = [(i, int(t)) for i, t in enumerate(rng.integers(0, 70, 500))] + [(500 + i, 30) for i in range(3000)] + [(9999, None)]
    found = join_as_of(
        spark.createDataFrame(rows, "id int, time int").repartition(7), spark.createDataFrame(changes, "at int, name string"),
        "time", "at", ties=["name"],
    ).collect()
    assert len(found) == len(rows)
    for row in found:
        known = [c for c in changes if c[0] is not None and row.time is not None and c[0] <= row.time]
        assert (tuple(row.change) if row.change else None) == max(known, default=None)


def test_scores_as_submitted(spark):
    versions = [r for r in spark.read.parquet(f"{SF}/model_versions.parquet").collect() if r.model_name == "revenue_model"]
    passing = [r for r in versions if all(s is not None and s >= 0.85 for s in (r.train_r2, r.test_r2))]
    submitted = {r.scenario_id: r for r in spark.read.parquet(f"{SF}/budget_scenarios.parquet").collect()}
    found = scenarios.score_as_submitted(spark, SF).collect()
    assert len(found) == len(submitted)
    for row in found:
        own = submitted[row.scenario_id]
        version = max((v for v in passing if v.logged_at <= own.submitted_at), key=lambda v: (v.logged_at, v.version_name), default=None)
        assert (row.version_name, row.logged_at) == ((version.version_name, version.logged_at) if version else (None, None))
        if version is None or None in [own[c] for c in BUDGET_COLUMNS]:
            assert row.predicted_revenue is None
        else:
            spend = dict(zip(LISTED_CHANNELS, (own[c] * 1000.0 for c in BUDGET_COLUMNS)))
            expected = version.intercept + sum(c * math.prod(spend[f] for f in t.split("*")) for t, c in zip(version.terms, version.coefficients))
            assert row.predicted_revenue == pytest.approx(expected, rel=1e-9)


def test_campaign_returns_add_up(spark):
    parts = training.channel_contribution_per_month(spark, SF).toPandas()
    found = training.campaign_return(spark, SF).toPandas()
    assert found.revenue.sum() == pytest.approx(parts[[f"{c}_part" for c in LISTED_CHANNELS]].to_numpy().sum(), rel=1e-9)
    spend = spark.read.parquet(f"{SF}/campaign_spend.parquet").dropna(subset=["date", "total_cost"]).toPandas()
    spend = spend[spend.channel.isin(LISTED_CHANNELS)]
    spend["year"], spend["month"] = (spend.date.map(lambda d: d.year), spend.date.map(lambda d: d.month))
    long = parts.melt(["year", "month"], [f"{c}_part" for c in LISTED_CHANNELS], "channel", "part")
    long["channel"] = long.channel.str.removesuffix("_part")
    merged = spend.merge(long, on=["year", "month", "channel"])
    merged["credit"] = merged.part * merged.total_cost / merged.groupby(["year", "month", "channel"]).total_cost.transform("sum")
    expected = merged.groupby("campaign", dropna=False).agg(spend=("total_cost", "sum"), revenue=("credit", "sum"))
    assert len(expected) == len(found)
    for campaign, row in expected.iterrows():
        own = found[found.campaign.isna() if campaign != campaign or campaign is None else found.campaign == campaign].iloc[0]
        assert own.spend == row.spend and own.revenue == pytest.approx(row.revenue, rel=1e-8, abs=1e-3)


@pytest.mark.parametrize("folder", [SF, ODD])
def test_repaired_spend(spark, root, folder):
    assert_same_rows(quality.repaired_spend_per_month(spark, folder, root), duck(folder), repair.REPAIRED_SPEND_PER_MONTH_SQL)
