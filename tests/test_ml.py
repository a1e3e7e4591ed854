import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import SF
from oracle import assert_same_rows, duck
from spendlab.ml.features import POLYNOMIAL_FEATURES_SQL, standard_scale, term_names
from spendlab.ml.regression import TooFewRowsError, fit_linear_model
from spendlab.plans import training

INPUTS = ["search_engine", "social_media", "video", "email"]
COLS = [*INPUTS, "revenue"]


def design(x, terms):
    cols = {n: x[:, i] for i, n in enumerate(INPUTS)}
    out = [np.ones(len(x))]
    for t in terms:
        v = np.ones(len(x))
        for f in t.split("*"):
            v = v * cols[f]
        out.append(v)
    return np.column_stack(out)


def features(spark):
    return training._features(spark, SF)


def arrays(rows):
    x = np.array([[r[c] for c in INPUTS] for r in rows], dtype=float)
    y = np.array([r["revenue"] for r in rows], dtype=float)
    return x, y


def test_term_names_follow_registry_order():
    terms = term_names(INPUTS, 2)
    assert len(terms) == 14 and terms[:4] == INPUTS
    assert terms[4:8] == ["search_engine*search_engine", "search_engine*social_media",
                          "search_engine*video", "search_engine*email"]
    assert terms[-1] == "email*email"


def test_polynomial_features_match_sql(spark):
    assert_same_rows(training.polynomial_features(spark, SF), duck(SF), POLYNOMIAL_FEATURES_SQL)


def test_fit_matches_numpy_least_squares(spark):
    rows = features(spark).collect()
    x, y = arrays(rows)
    a = design(x, term_names(INPUTS, 2))
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    fitted = {(r["year"], r["month"]): r["fitted_revenue"] for r in training.linear_regression_fit(spark, SF).collect()}
    want = a @ beta
    got = np.array(sorted(fitted.values()))
    assert np.allclose(got, np.sort(want), rtol=1e-8, atol=1e-6)
    coef = {r["term"]: r["coefficient"] for r in training.coefficient_rows(spark, fit_linear_model(features(spark))).collect()}
    assert len(coef) == 15
    mine = np.array([coef["intercept"]] + [coef[t] for t in term_names(INPUTS, 2)])
    assert np.allclose(a @ mine, want, rtol=1e-8)


def test_collinear_terms_still_give_unique_predictions(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(1000, 5000, size=(40, 2)).astype(float)
    rows = [(float(a), float(b), float(a), 100.0, float(3 * a + 2 * b + 5)) for a, b in base]
    df = spark.createDataFrame(rows, "search_engine double, social_media double, video double, email double, revenue double")
    model = fit_linear_model(df, INPUTS, "revenue", 2)
    x, y = arrays([dict(zip(COLS, r)) for r in rows])
    a = design(x, term_names(INPUTS, 2))
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    got = np.array([r[0] for r in df.select(model.prediction()).collect()])
    assert np.allclose(got, a @ beta, rtol=1e-7)


def test_too_few_rows_is_an_error(spark):
    df = features(spark).limit(8)
    with pytest.raises(TooFewRowsError):
        fit_linear_model(df, INPUTS, "revenue", 2)


def test_cross_validation_matches_refits_per_fold(spark):
    cv = training.cross_validate(spark, SF).collect()
    sizes = {}
    for r in cv:
        sizes[r["fold"]] = sizes.get(r["fold"], 0) + 1
    assert sorted(sizes) == list(range(1, 11)) and min(sizes.values()) >= 2
    assert max(sizes.values()) - min(sizes.values()) <= 1
    x, y = arrays(cv)
    folds = np.array([r["fold"] for r in cv])
    a = design(x, term_names(INPUTS, 2))
    want = np.zeros(len(y))
    for k in range(1, 11):
        b, *_ = np.linalg.lstsq(a[folds != k], y[folds != k], rcond=None)
        want[folds == k] = a[folds == k] @ b
    assert np.allclose([r["cv_prediction"] for r in cv], want, rtol=1e-7)


def test_grid_search_reports_mean_fold_r2(spark, root):
    out = training.grid_search(spark, SF, root=root).collect()
    assert len(out) == 1 and out[0]["params"] == "{}" and out[0]["is_best"]
    cv = training.cross_validate(spark, SF).toPandas()
    r2 = []
    for _, g in cv.groupby("fold"):
        r2.append(1 - ((g.revenue - g.cv_prediction) ** 2).sum() / ((g.revenue - g.revenue.mean()) ** 2).sum())
    assert out[0]["mean_cv_r2"] == pytest.approx(np.mean(r2), rel=1e-9)


def test_standard_scale_laws(spark):
    scaled = training.standard_scale(spark, SF)
    cols = [c for c in scaled.columns if c not in ("year", "month", "revenue")]
    assert len(cols) == 14
    stats = scaled.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    for c in cols:
        assert abs(stats[f"m_{c}"]) < 1e-9 and stats[f"s_{c}"] == pytest.approx(1.0, rel=1e-9)
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = standard_scale(const, ["a", "b"]).collect()
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0]
    assert [round(r["a"], 9) for r in out] == [round(-1.224744871, 9), 0.0, round(1.224744871, 9)]


def test_train_and_gate_report(spark, root):
    report = training.train_and_gate_rows(spark, features(spark), root)
    assert report.model_saved == ("True" if report.train_r2 >= 0.85 and report.test_r2 >= 0.85 else "False")
    import json
    assert list(json.loads(report.to_json())) == [
        "R2 score on Train", "R2 threshold on Train", "R2 score on Test", "R2 threshold on Test", "Model saved"]
    strict = training.train_and_gate_rows(spark, features(spark), root, train_threshold=1.5)
    assert strict.model_saved == "False"
    off = training.train_and_gate_rows(spark, features(spark), root, save=False)
    assert off.model_saved == "False"


def test_refresh_and_retrain_reruns_to_same_result(spark, root):
    first = training.refresh_and_retrain(spark, SF, root=root).collect()
    second = training.refresh_and_retrain(spark, SF, root=root).collect()
    assert first == second
    assert spark.table("spendlab.marketing_budgets_features").count() == features(spark).count()


def test_saved_model_scores_like_the_fit(spark, root):
    saved = {(r["year"], r["month"]): r["predicted_revenue"] for r in training.save_model(spark, SF, root=root).collect()}
    fitted = {(r["year"], r["month"]): r["fitted_revenue"] for r in training.linear_regression_fit(spark, SF).collect()}
    assert saved.keys() == fitted.keys()
    assert all(saved[k] == pytest.approx(fitted[k], rel=1e-9) for k in saved)


def test_spark_ml_pipeline_matches_and_converts(spark):
    from spendlab.ml.spark_ml import fit_pipeline, to_linear_model

    rows = training._complete(spark, SF)
    fitted = fit_pipeline(rows)
    via_ml = {(r["year"], r["month"]): r["prediction"] for r in fitted.transform(rows).collect()}
    mine = fit_linear_model(rows)
    direct = {(r["year"], r["month"]): r["p"] for r in rows.select("year", "month", mine.prediction().alias("p")).collect()}
    assert via_ml.keys() == direct.keys()
    assert all(via_ml[k] == pytest.approx(direct[k], rel=1e-8) for k in via_ml)
    converted = to_linear_model(spark, fitted)
    assert converted.terms == tuple(term_names(INPUTS, 2))
    again = {(r["year"], r["month"]): r["p"] for r in rows.select("year", "month", converted.prediction().alias("p")).collect()}
    assert all(again[k] == pytest.approx(via_ml[k], rel=1e-9) for k in via_ml)


def test_cross_validator_agrees_with_fold_sums(spark):
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    from spendlab.ml.spark_ml import revenue_pipeline

    cv_rows, _ = training.cross_validated(features(spark))
    mine = training.fold_r2(cv_rows).agg(F.avg("r2")).first()[0]
    data = cv_rows.withColumn("fold0", F.col("fold") - 1).drop("cv_prediction")
    validator = CrossValidator(
        estimator=revenue_pipeline(), estimatorParamMaps=ParamGridBuilder().build(),
        evaluator=RegressionEvaluator(labelCol="revenue", metricName="r2"), numFolds=10, foldCol="fold0")
    assert validator.fit(data).avgMetrics[0] == pytest.approx(mine, rel=1e-7)


def test_training_works_with_as_many_rows_as_coefficients(spark, root):
    draws = np.random.default_rng(3).integers(1_000, 90_000, (19, 5)).tolist()
    table = spark.createDataFrame(draws, "search_engine bigint, social_media bigint, video bigint, email bigint, revenue bigint")
    report = training.train_and_gate_rows(spark, table.withColumn("revenue", F.col("revenue").cast("double")), root)
    assert report.train_r2 == pytest.approx(1.0, abs=1e-6)
    with pytest.raises(TooFewRowsError):
        training.train_and_gate_rows(spark, table.limit(18), root)
