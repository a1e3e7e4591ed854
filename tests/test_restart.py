import pytest
from pyspark.sql import functions as F

from conftest import SF
from oracle import canonical
from spendlab.operators import spend
from spendlab.plans import training
from spendlab.sources.store import current_location


def test_failed_write_leaves_previous_version_and_rerun_recovers(spark, root, monkeypatch):
    first = training.refresh_and_retrain(spark, SF, root=root).collect()
    before_location = current_location(spark, f"{root}/tables", "marketing_budgets_features")
    before_rows = canonical(spark.read.parquet(before_location).collect())

    real = spend.budget_features

    def failing(spend_and_revenue, *args, **kwargs):
        # Fails inside the write job, after some tasks may have written files.
        rows = real(spend_and_revenue, *args, **kwargs)
        return rows.withColumn("revenue", F.when(F.col("revenue") > 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("revenue")))

    monkeypatch.setattr(spend, "budget_features", failing)
    with pytest.raises(Exception):
        training.refresh_and_retrain(spark, SF, root=root)
    assert current_location(spark, f"{root}/tables", "marketing_budgets_features") == before_location
    assert canonical(spark.table("spendlab.marketing_budgets_features").collect()) == before_rows

    monkeypatch.setattr(spend, "budget_features", real)
    again = training.refresh_and_retrain(spark, SF, root=root).collect()
    assert again == first
    assert current_location(spark, f"{root}/tables", "marketing_budgets_features") != before_location
    assert canonical(spark.table("spendlab.marketing_budgets_features").collect()) == before_rows
