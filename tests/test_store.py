from spendlab.ml import registry as reg
from spendlab.ml.regression import LinearModel
from spendlab.sources.store import append_rows, current_location, current_table, insert_values, publish_table


def test_publish_swaps_versions_and_pins_readers(spark, root):
    first = publish_table(spark.range(3), root, "store_test")
    second = publish_table(spark.range(5), root, "store_test")
    assert first.count() == 3 and second.count() == 5
    assert current_table(spark, "store_test").count() == 5
    assert current_location(spark, root, "store_test") != first.inputFiles()[0].rsplit("/", 1)[0]


def test_append_matches_columns_by_name(spark, root):
    publish_table(spark.createDataFrame([(1, "a")], "n bigint, s string"), root, "store_append")
    out = append_rows(spark.createDataFrame([("b", 2)], "s string, n bigint"), root, "store_append")
    assert sorted((r["n"], r["s"]) for r in out.collect()) == [(1, "a"), (2, "b")]


def test_model_artifact_round_trip(spark, root):
    model = LinearModel(("a", "b"), ("a", "a*b"), (1.5, -2e-5), 10.0, 2)
    path = reg.save_model(spark, model, root, "round_trip")
    assert reg.load_model(spark, path) == model
    newer = LinearModel(("a", "b"), ("a",), (3.0,), 1.0, 1)
    reg.save_model(spark, newer, root, "round_trip")
    assert reg.load_current_model(spark, "round_trip") == newer
    removed = reg.remove_artifacts_written(spark, root, "round_trip")
    assert len(removed) == 2


def test_comment_and_parameterized_insert(spark, root):
    # Made-up history rows for the test; one value carries a quote.
    publish_table(spark.createDataFrame([("June", 35, 8.22)], "month string, searchengine bigint, roi double"),
                  root, "store_insert", comment="budget history")
    out = insert_values(spark, "store_insert", ["roi", "month", "searchengine"], [(9.5, "Ju'ly", 40), (1.0, "May", None)])
    assert sorted((r["month"], r["searchengine"], r["roi"]) for r in out.collect()) == sorted([
        ("June", 35, 8.22), ("Ju'ly", 40, 9.5), ("May", None, 1.0)])
    comment = spark.sql("DESCRIBE TABLE EXTENDED spendlab.store_insert").where("col_name = 'Comment'").first()
    assert comment["data_type"] == "budget history"
