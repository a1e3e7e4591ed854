import datetime as dt

from pyspark.sql import functions as F

from conftest import SF
from oracle import canonical
from spendlab.ml import registry as reg
from spendlab.operators import scenarios, spend
from spendlab.sources.store import current_location
from spendlab.streaming.jobs import (
    LANDING_MONTH,
    SCENARIO_SCHEMA,
    SPEND_SCHEMA,
    StreamRun,
    clean_spend,
    possible_repeats,
    run_dedup_spend,
    run_score_scenarios,
    run_spend_per_month,
)

UTC = dt.timezone.utc


def spend_batch(spark, rows):
    return spark.createDataFrame(rows, SPEND_SCHEMA)


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def rows_part(day):
    """Made-up spend rows landed on one day of January 2024."""
    loaded = dt.datetime(2024, 1, day, 12, tzinfo=UTC)
    return [
        ("a", "video", dt.date(2024, 1, day - 1), 1, 10 * day, 5, loaded),
        ("a", "email", dt.date(2024, 1, day - 1), 1, None, 5, loaded),
        ("b", "display", dt.date(2023, 12, 5), 1, 7, 5, loaded),
        ("c", "video", None, 1, 3, 5, loaded),
    ]


def test_monthly_stream_restarts_without_loss(spark, tmp_path):
    landing, ckpt, root = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "tables")
    first = rows_part(3) + rows_part(3)
    land(spend_batch(spark, first), landing)
    run = StreamRun(landing, ckpt, files_per_batch=1)
    run_spend_per_month(spark, run, root, table="stream_test_spend")
    # A late row for an old month and a repeated row arrive after the restart.
    later = rows_part(9) + [("d", "video", dt.date(2019, 3, 1), 1, 4, 5, dt.datetime(2024, 1, 9, tzinfo=UTC))]
    land(spend_batch(spark, later), landing)
    land(spend_batch(spark, rows_part(9)[:1]), landing)
    spark.sql("DROP TABLE spendlab.stream_test_spend")  # a new process has an empty catalog
    run_spend_per_month(spark, run, root, table="stream_test_spend")
    got = spark.read.parquet(current_location(spark, root, "stream_test_spend"))
    want = spend.spend_per_month(spend_batch(spark, first + later + rows_part(9)[:1]))
    assert canonical(got.collect()) == canonical(want.collect())


def test_dedup_stream_keeps_each_row_once(spark, tmp_path):
    landing, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "clean")
    a = rows_part(3)
    land(spend_batch(spark, a + a[:2]), landing)
    run = StreamRun(landing, ckpt, files_per_batch=1)
    run_dedup_spend(spark, run, out)
    b = rows_part(4)
    land(spend_batch(spark, b + a[:1]), landing)
    land(spend_batch(spark, b[:1]), landing)
    run_dedup_spend(spark, run, out)
    got = spark.read.parquet(out).drop("loaded_month")
    assert canonical(got.collect()) == canonical(spend_batch(spark, a + b).distinct().collect())


def test_dedup_stream_over_the_spend_table(spark, tmp_path):
    landing, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "clean")
    src = spark.read.parquet(f"{SF}/campaign_spend.parquet")
    days = [r[0] for r in src.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]
    cut = days[len(days) // 2]
    land(src.where(F.to_date("loaded_at") < F.lit(cut)), landing)
    run = StreamRun(landing, ckpt, files_per_batch=1)
    run_dedup_spend(spark, run, out)
    land(src.where(F.to_date("loaded_at") >= F.lit(cut)), landing)
    run_dedup_spend(spark, run, out)
    assert spark.read.parquet(out).count() == src.distinct().count()


def test_scoring_stream_writes_each_scenario_once(spark, tmp_path):
    landing, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "scored")
    src = spark.read.parquet(f"{SF}/budget_scenarios.parquet").select(*[f.name for f in SCENARIO_SCHEMA.fields])
    model = reg.load_version(spark.read.parquet(f"{SF}/model_versions.parquet"), "revenue_model", "v2")
    first = src.where(F.col("submitted_at") < F.lit(dt.datetime(2024, 9, 1, tzinfo=UTC)))
    land(first, landing)
    run = StreamRun(landing, ckpt, files_per_batch=1)
    run_score_scenarios(spark, run, out, model, 8.0)
    land(src.subtract(first), landing)
    run_score_scenarios(spark, run, out, model, 8.0)
    got = spark.read.parquet(out)
    assert got.count() == src.count() == got.select("scenario_id").distinct().count()
    want = scenarios.score(src, model, F.lit(8.0)).select(*got.columns)
    assert canonical(got.collect()) == canonical(want.collect())


def test_dedup_stream_keeps_late_rows(spark, tmp_path):
    landing, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "clean")
    run = StreamRun(landing, ckpt, files_per_batch=1)
    land(spend_batch(spark, rows_part(20)), landing)
    land(spend_batch(spark, rows_part(21)), landing)
    run_dedup_spend(spark, run, out)
    land(spend_batch(spark, rows_part(10) + rows_part(20)[:1]), landing)  # ten days late, and a repeat
    run_dedup_spend(spark, run, out)
    want = spend_batch(spark, rows_part(10) + rows_part(20) + rows_part(21)).distinct()
    assert canonical(spark.read.parquet(out).drop("loaded_month").collect()) == canonical(want.collect())


def test_dedup_stream_without_rows(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "clean")
    land(spend_batch(spark, []), landing)
    run = StreamRun(landing, str(tmp_path / "ckpt"), files_per_batch=1)
    run_dedup_spend(spark, run, out)
    assert clean_spend(spark, out).schema == SPEND_SCHEMA and clean_spend(spark, out).count() == 0
    land(spend_batch(spark, rows_part(3)), landing)
    run_dedup_spend(spark, run, out)
    assert canonical(clean_spend(spark, out).collect()) == canonical(spend_batch(spark, rows_part(3)).collect())


def test_batch_is_compared_only_with_rows_loaded_in_its_span(spark):
    """Made-up rows: of the same month, only those loaded in the batch's span can be repeated."""

    def dated(rows):
        return spend_batch(spark, rows).withColumn(LANDING_MONTH, F.date_format("loaded_at", "yyyyMM").cast("int"))

    undated = [("u", "video", None, 1, 3, 5, None)]
    clean = dated(rows_part(3) + rows_part(10) + rows_part(12) + rows_part(20) + undated)
    found = possible_repeats(clean, dated(rows_part(10) + rows_part(12)))
    assert canonical(found.collect()) == canonical(dated(rows_part(10) + rows_part(12)).collect())
    found = possible_repeats(clean, dated(rows_part(20) + undated))
    assert canonical(found.collect()) == canonical(dated(rows_part(20) + undated).collect())
    assert canonical(possible_repeats(clean, dated(undated)).collect()) == canonical(dated(undated).collect())
