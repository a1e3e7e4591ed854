import json

import pytest

from conftest import SF
from spendlab.__main__ import main


def test_score_command_writes_every_scenario(spark, tmp_path):
    out = str(tmp_path / "scores")
    assert main(["score", "--data", SF, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == spark.read.parquet(f"{SF}/budget_scenarios.parquet").count()
    assert written.columns == ["scenario_id", "predicted_revenue", "predicted_roi", "change_pct"]


@pytest.mark.parametrize("options", [[], ["--changed-only"]])
def test_refresh_command_prints_the_report(spark, tmp_path, capsys, options):
    assert main(["refresh", "--data", SF, "--root", str(tmp_path / "work"), *options]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(report) == {"train_r2", "train_r2_threshold", "test_r2", "test_r2_threshold", "model_saved"}
