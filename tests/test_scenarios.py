import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from conftest import ODD, SF
from oracle import assert_same_rows, canonical, duck
from spendlab.ml import registry as reg
from spendlab.ml.regression import LinearModel
from spendlab.operators import scenarios
from spendlab.plans import scenarios as jobs
from spendlab.plans import training

HISTORY_DDL = "month string, searchengine bigint, socialmedia bigint, video bigint, email bigint, roi double"
SCENARIO_DDL = ("scenario_id bigint, planner string, searchengine bigint, socialmedia bigint, video bigint, "
                "email bigint, submitted_at timestamp, note string")


def v2(spark, folder=SF):
    return reg.load_version(spark.read.parquet(f"{folder}/model_versions.parquet"), "revenue_model", "v2")


def polynomial_sql(model: LinearModel, names):
    parts = [repr(model.intercept)]
    for t, c in zip(model.terms, model.coefficients):
        parts.append(f"({c!r}) * " + " * ".join(f"(CAST({names[f]} AS DOUBLE) * 1000)" for f in t.split("*")))
    return " + ".join(parts)


NAMES = {"search_engine": "searchengine", "social_media": "socialmedia", "video": "video", "email": "email"}


def test_sql_function_equals_expression(spark):
    via_sql = {r["scenario_id"]: r["prediction"]["predicted_revenue"] for r in jobs.sql_model_function(spark, SF).collect()}
    direct = {r["scenario_id"]: r["predicted_revenue"] for r in jobs.batch_predict(spark, SF).collect()}
    assert via_sql.keys() == direct.keys()
    for k, v in direct.items():
        assert (v is None and via_sql[k] is None) or via_sql[k] == pytest.approx(v, rel=1e-12)


def test_rounding_absolute_value_and_zero_baseline(spark):
    model = LinearModel(("search_engine", "social_media", "video", "email"), ("search_engine",), (1.0,), 0.0, 1)
    rows = [(1, "p", 0, 0, 0, 0), (2, "p", 1, 0, 0, 0), (3, "p", 2, 0, 0, 0), (4, "p", None, 1, 1, 1)]
    df = spark.createDataFrame(rows, "scenario_id bigint, planner string, searchengine bigint, socialmedia bigint, video bigint, email bigint")
    shifted = LinearModel(model.inputs, model.terms, (0.0025,), -2.5, 1)
    out = {r["scenario_id"]: r for r in scenarios.score(df, shifted, F.lit(0.0)).collect()}
    assert out[1]["predicted_revenue"] == -2.5 and out[1]["predicted_roi"] == 3 / 100000
    assert out[3]["predicted_revenue"] == 2.5 and out[3]["predicted_roi"] == 3 / 100000
    assert out[1]["change_pct"] is None
    assert out[4]["predicted_revenue"] is None and out[4]["predicted_roi"] is None
    big = LinearModel(model.inputs, ("search_engine",), (3e6,), 0.0, 1)
    r = scenarios.score(df.where("scenario_id = 2"), big, F.lit(8.0)).first()
    assert r["predicted_roi"] == 30000.0 and r["change_pct"] == pytest.approx(374900.0)


def test_format_metrics_text(spark):
    df = spark.createDataFrame([(1, 1234500.0, -3.04), (2, -1234549.5, 0.0), (3, None, None), (4, 99.0, -0.0)],
                               "scenario_id bigint, predicted_revenue double, change_pct double")
    out = {r["scenario_id"]: r for r in scenarios.format_metrics(df).collect()}
    assert out[1]["revenue_text"] == "$ 12.35 million"
    assert out[2]["revenue_text"] == "$ 12.35 million"
    assert out[1]["change_text"] == "-3.0 % vs last month"
    assert out[2]["change_text"] == "0.0 % vs last month"
    assert out[4]["change_text"] == "0.0 % vs last month" and out[4]["revenue_text"] == "$ 0.00 million"
    assert out[3]["revenue_text"] is None and out[3]["change_text"] is None


def test_grid_and_best_budget_against_brute_force(spark):
    grid = jobs.scenario_grid(spark, SF)
    assert grid.count() == 21 ** 4
    pdf = grid.toPandas()
    pdf["total"] = pdf.searchengine + pdf.socialmedia + pdf.video + pdf.email
    best = {r["total_budget"]: r for r in jobs.best_budget_per_total(spark, SF).collect()}
    assert sorted(best) == list(range(0, 405, 5))
    for total, g in pdf.groupby("total"):
        top = g.predicted_revenue.max()
        near = g[g.predicted_revenue >= top - abs(top) * 1e-12]
        pick = min(near[["searchengine", "socialmedia", "video", "email"]].itertuples(index=False))
        got = best[total]
        assert (got["searchengine"], got["socialmedia"], got["video"], got["email"]) == tuple(pick)


def test_validate_and_resubmitted_match_sql(spark):
    assert_same_rows(jobs.validate_scenarios(spark, SF), duck(SF), scenarios.VALIDATE_SCENARIOS_SQL)
    assert_same_rows(jobs.resubmitted_scenarios(spark, SF), duck(SF), scenarios.RESUBMITTED_SCENARIOS_SQL)
    assert_same_rows(jobs.resubmitted_scenarios(spark, ODD), duck(ODD), scenarios.RESUBMITTED_SCENARIOS_SQL)


def test_resubmission_across_bucket_edges(spark):
    # Made-up submissions around one-minute bucket edges.
    t0 = dt.datetime(2024, 7, 1, 0, 0, 59, tzinfo=dt.timezone.utc)
    rows = [
        (1, "p", 5, 5, 5, None, t0, None),
        (2, "p", 5, 5, 5, None, t0 + dt.timedelta(seconds=2), None),
        (3, "p", 5, 5, 5, None, t0 + dt.timedelta(seconds=62), None),
        (4, "p", 5, 5, 5, None, t0 + dt.timedelta(seconds=200), None),
        (5, "q", 5, 5, 5, None, t0 + dt.timedelta(seconds=201), None),
        (7, "p", 5, 5, 5, None, t0 + dt.timedelta(seconds=200), None),
        (6, "p", 5, 5, 5, 0, t0 + dt.timedelta(seconds=201), None),
    ]
    df = spark.createDataFrame(rows, SCENARIO_DDL)
    got = sorted((r[0], r[1]) for r in scenarios.resubmitted_scenarios(df).collect())
    assert got == [(2, 1), (3, 2), (7, 4)]


def test_planner_summary(spark):
    out = {r["planner"]: r for r in jobs.planner_scenario_summary(spark, SF).collect()}
    scored = jobs.scored(spark, SF).toPandas()
    for planner, g in scored.groupby("planner"):
        r = out[planner]
        assert r["scenarios"] == len(g) and r["scored"] == g.predicted_revenue.notna().sum()
        assert r["above_baseline"] == (g.change_pct > 0).sum()


def test_save_scenario_appends_by_name(spark, root):
    ids = [r[0] for r in spark.read.parquet(f"{SF}/budget_scenarios.parquet").orderBy("scenario_id").limit(2).collect()]
    out = jobs.save_scenario(spark, SF, ids + [-1], root=root)
    before = spark.read.parquet(f"{SF}/budget_allocations_and_roi.parquet")
    assert out.count() == before.count() + 2
    again = jobs.save_scenario(spark, SF, ids[:1], root=root)
    assert again.count() == before.count() + 3
    scored = {r["scenario_id"]: r["predicted_roi"] for r in jobs.scored(spark, SF).where(F.col("scenario_id").isin(ids)).collect()}
    new = [r for r in out.collect() if r not in before.collect()]
    assert sorted(r["roi"] for r in new) == sorted(scored.values())
    assert all(r["month"] == "July" for r in new)


def test_registry_views(spark):
    registry = spark.read.parquet(f"{SF}/model_versions.parquet")
    gate = {(r[0], r[1]): r["passes"] for r in reg.quality_gate(registry).collect()}
    assert len(gate) == registry.dropDuplicates(["model_name", "version_name"]).count()
    rows = {(r["model_name"], r["version_name"]): r for r in registry.collect()}
    for key, passes in gate.items():
        r = rows[key]
        ok = all(v is not None and not math.isnan(v) and v >= 0.85 for v in (r["train_r2"], r["test_r2"]))
        assert passes == ok
    for r in reg.report_json(registry).collect():
        report = json.loads(r["report"])
        src = rows[(r["model_name"], r["version_name"])]
        assert list(report) == ["R2 score on Train", "R2 threshold on Train", "R2 score on Test",
                                "R2 threshold on Test", "Model saved"]
        assert report["Model saved"] == ("True" if gate[(r[0], r[1])] else "False")
        for k, col in (("R2 score on Train", "train_r2"), ("R2 score on Test", "test_r2")):
            v = src[col]
            assert report[k] == (None if v is None or math.isnan(v) else v)
    latest = {r["model_name"]: r["latest_version"] for r in reg.list_models(registry).collect()}
    for name, version in latest.items():
        mine = [r for r in rows.values() if r["model_name"] == name]
        assert version == max(mine, key=lambda r: (r["logged_at"], r["version_name"]))["version_name"]
    current = {r["model_name"]: r["version_name"] for r in reg.current_model_version(registry).collect()}
    for name, version in current.items():
        passing = [r for k, r in rows.items() if k[0] == name and gate[k]]
        assert version == max(passing, key=lambda r: (r["logged_at"], r["version_name"]))["version_name"]


def test_gate_edges(spark):
    df = spark.createDataFrame(
        [("m", "a", 0.85, 0.85), ("m", "b", float("nan"), 0.9), ("m", "c", None, 0.9), ("m", "d", 0.9, 0.8499)],
        "model_name string, version_name string, train_r2 double, test_r2 double")
    got = {r["version_name"]: r["passes"] for r in reg.quality_gate(df).collect()}
    assert got == {"a": True, "b": False, "c": False, "d": False}


def test_log_and_delete_versions(spark, root):
    logged = training.log_model_version(spark, SF, root=root)
    registry = spark.read.parquet(f"{SF}/model_versions.parquet")
    assert logged.count() == registry.count() + 1
    new = logged.where("version_name = 'v6'").first()
    assert new["model_name"] == "revenue_model" and len(new["coefficients"]) == 14 and new["logged_at"] is not None
    # The logged coefficients give the logged scores on the months they were fitted on and on the others.
    months = training.holdout_split(spark, SF).toPandas()
    for is_test, logged_r2 in ((False, new["train_r2"]), (True, new["test_r2"])):
        side = months[months.is_test == is_test]
        predicted = new["intercept"] + sum(
            c * math.prod(side[f] for f in t.split("*")) for t, c in zip(new["terms"], new["coefficients"])
        )
        error, spread = ((side.revenue - predicted) ** 2).sum(), ((side.revenue - side.revenue.mean()) ** 2).sum()
        assert 1 - error / spread == pytest.approx(logged_r2, rel=1e-9)
    with pytest.raises(reg.ModelVersionExists):
        training.log_model_version(spark, SF, root=root, version_name="v2")
    with pytest.raises(reg.ModelVersionExists):
        training.log_model_version(spark, SF, root=root)
    from_log = jobs.scored(spark, SF, ("revenue_model", "v6"), root=root)
    assert from_log.where("predicted_revenue is not null").count() > 0
    kept = training.delete_model(spark, SF, root=root).where("version_name <> 'v6'")
    assert canonical(kept.collect()) == canonical(registry.where("model_name <> 'mix_model'").collect())
    absent = training.delete_model(spark, SF, root=root, model_name="no such model")
    assert absent.count() == kept.count() + 1


def test_rescore_and_r2(spark):
    r2 = training.r2_score(spark, SF).first()
    model = v2(spark)
    months = training._complete(spark, SF).toPandas()
    pred = [sum([model.intercept] + [c * math.prod(row[f] for f in t.split("*")) for t, c in zip(model.terms, model.coefficients)])
            for _, row in months.iterrows()]
    y = months.revenue
    want = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r2["rows"] == len(months) and r2["r2"] == pytest.approx(want, rel=1e-9)
    again = {(r[0], r[1]): r for r in training.rescore_registered_models(spark, SF).collect()}
    assert again[("revenue_model", "v2")]["r2"] == pytest.approx(want, rel=1e-9)
    assert again[("revenue_model", "v2")]["still_passes"] == bool(want >= 0.85)


def test_sample_budgets(spark):
    out = {r["sample"]: r["predicted_revenue"] for r in training.score_sample_budgets(spark, SF).collect()}
    model = v2(spark)
    x = {"search_engine": 500000, "social_media": 500000, "video": 500000, "email": 500000}
    want = model.intercept + sum(c * math.prod(x[f] for f in t.split("*")) for t, c in zip(model.terms, model.coefficients))
    assert out[2] == pytest.approx(want, rel=1e-12)


def test_valid_scenarios_exclude_quarantined(spark, root):
    valid = {r["scenario_id"] for r in jobs.score_valid_scenarios(spark, SF, root=root).collect()}
    flagged = {r["scenario_id"] for r in jobs.validate_scenarios(spark, SF).collect()}
    every = {r[0] for r in spark.read.parquet(f"{SF}/budget_scenarios.parquet").select("scenario_id").collect()}
    assert valid == every - flagged and not valid & flagged


def test_scoring_binds_budgets_by_name(spark):
    model = v2(spark)
    df = spark.createDataFrame([(1, 10, 20, 30, 40)],
                               "scenario_id bigint, searchengine bigint, socialmedia bigint, video bigint, email bigint")
    reordered = df.select("email", "video", "scenario_id", "socialmedia", "searchengine")
    a = scenarios.score(df, model).first()["predicted_revenue"]
    b = scenarios.score(reordered, model).first()["predicted_revenue"]
    x = {"search_engine": 10000, "social_media": 20000, "video": 30000, "email": 40000}
    want = model.intercept + sum(c * math.prod(x[f] for f in t.split("*")) for t, c in zip(model.terms, model.coefficients))
    assert a == b == pytest.approx(want, rel=1e-12)


def test_best_scenario_per_planner_against_brute_force(spark):
    got = {r["planner"]: r for r in jobs.best_scenario_per_planner(spark, SF).collect()}
    pdf = jobs.scored(spark, SF).toPandas()
    cols = ["searchengine", "socialmedia", "video", "email"]
    ok = pdf[cols].notna().all(axis=1) & pdf[cols].ge(0).all(axis=1) & pdf[cols].le(100).all(axis=1) \
        & (pdf[cols].fillna(1) % 5 == 0).all(axis=1)
    valid = pdf[ok]
    assert set(got) == set(valid.planner)
    for planner, g in valid.groupby("planner"):
        top = g.sort_values(["predicted_revenue", "scenario_id"], ascending=[False, True]).iloc[0]
        assert got[planner]["scenario_id"] == top.scenario_id


def test_model_residuals(spark):
    rows = {(r["year"], r["month"], r["model_name"], r["version_name"]): r for r in training.model_residuals(spark, SF).collect()}
    months = training._complete(spark, SF).count()
    versions = spark.read.parquet(f"{SF}/model_versions.parquet").dropDuplicates(["model_name", "version_name"]).count()
    assert len(rows) == months * versions
    model = v2(spark)
    sample = next(r for k, r in rows.items() if k[2:] == ("revenue_model", "v2"))
    assert sample["residual"] == pytest.approx(sample["revenue"] - sample["predicted_revenue"])
    ss = sum(r["residual"] ** 2 for k, r in rows.items() if k[2:] == ("revenue_model", "v2"))
    r2 = training.r2_score(spark, SF).first()
    assert model.terms and ss > 0 and r2["rows"] == months


def test_distributed_registry_scoring_matches_expressions(spark):
    registry = spark.read.parquet(f"{SF}/model_versions.parquet")
    rows = training._complete(spark, SF)
    versions = [(r["model_name"], r["version_name"], reg.model_from_row(r), r["test_r2"])
                for r in reg.distinct_versions(registry).collect()]
    direct = {(r[0], r[1]): r for r in reg.score_versions(rows, versions).collect()}
    joined = {(r[0], r[1]): r for r in reg.score_registry(rows, registry).collect()}
    assert direct.keys() == joined.keys()
    for key, r in direct.items():
        assert joined[key]["rows"] == r["rows"]
        assert joined[key]["r2"] == pytest.approx(r["r2"], rel=1e-9)


@pytest.mark.parametrize("folder", [SF, ODD])
def test_registry_views_match_sql(spark, folder, root):
    con = duck(folder)
    registry = spark.read.parquet(f"{folder}/model_versions.parquet")
    assert_same_rows(reg.quality_gate(registry), con, reg.QUALITY_GATE_SQL)
    assert_same_rows(reg.current_model_version(registry), con, reg.CURRENT_MODEL_VERSION_SQL)
    assert_same_rows(reg.list_models(registry), con, reg.LIST_MODELS_SQL)
    assert_same_rows(training.delete_model(spark, folder, root=root), con, reg.DELETE_MODEL_SQL)


def test_resubmissions_with_one_heavy_group_of_copies(spark):
    # Made-up submissions: one planner repeats the same budgets 3000 times within two seconds.
    t0 = dt.datetime(2024, 8, 1, 9, 0, 0, tzinfo=dt.timezone.utc)
    heavy = [(i, "hot", 5, 5, 5, 5, t0 + dt.timedelta(milliseconds=i % 2000), None) for i in range(3000)]
    other = [(10_000 + i, f"p{i % 7}", i % 21 * 5, 5, 5, None, t0 + dt.timedelta(seconds=i), None) for i in range(500)]
    df = spark.createDataFrame(heavy + other, SCENARIO_DDL).repartition(5)
    got = sorted((r[0], r[1]) for r in scenarios.resubmitted_scenarios(df).collect())
    rows = sorted(heavy + other, key=lambda r: (r[1], r[2], r[3], r[4], -1 if r[5] is None else r[5], r[6], r[0]))
    want = []
    for a, b in zip(rows, rows[1:]):
        if a[1:6] == b[1:6] and (b[6] - a[6]).total_seconds() <= 60:
            want.append((b[0], a[0]))
    assert got == sorted(want)
