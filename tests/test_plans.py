"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io
import re

from conftest import SF
from spendlab.operators import spend
from spendlab.plans import metrics as metrics_jobs
from spendlab.plans import monthly, scenarios
from spendlab.sources import landed_csv as lc


def exchanges(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.M))


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas")


def test_monthly_pivot_reads_three_columns_and_shuffles_once(spark):
    plan = plan_of(spend.spend_per_month(spark.read.parquet(f"{SF}/campaign_spend.parquet")))
    assert "ReadSchema: struct<channel:string,date:date,total_cost:bigint>" in plan
    assert exchanges(plan) == 1
    assert "partial_sum" in plan
    assert not PYTHON_NODES.search(plan)


def test_listed_channel_filter_reaches_the_scan(spark):
    plan = plan_of(metrics_jobs.channel_efficiency_per_month(spark, SF))
    assert re.search(r"PushedFilters: \[.*In\(channel, \[", plan)


def test_scoring_is_a_projection_without_python(spark):
    plan = plan_of(scenarios.batch_predict(spark, SF))
    assert exchanges(plan) == 0 and not PYTHON_NODES.search(plan)
    assert re.search(r"Project \[codegen id : \d+\]", plan)
    assert "ReadSchema: struct<scenario_id:bigint,searchengine:bigint,socialmedia:bigint,video:bigint,email:bigint>" in plan


def test_flagship_join_is_between_month_grain_aggregates(spark):
    plan = plan_of(monthly.join_on_month(spark, SF))
    assert re.search(r"BroadcastHashJoin|SortMergeJoin", plan)
    assert plan.count("HashAggregate") >= 4
    assert not PYTHON_NODES.search(plan)


def test_csv_parse_runs_in_the_jvm(spark):
    lines = spark.read.parquet(f"{SF}/landed_csv_lines.parquet")
    assert not PYTHON_NODES.search(plan_of(lc.bad_lines(lines)))


def test_resubmissions_join_on_rank_without_windows_over_groups(spark):
    plan = plan_of(scenarios.resubmitted_scenarios(spark, SF))
    # The only window is over per-partition row counts inside the ranking.
    assert "windowspecdefinition(planner" not in plan
    assert re.search(r"SortMergeJoin|ShuffledHashJoin|BroadcastHashJoin", plan)
    assert not PYTHON_NODES.search(plan)


def test_best_budget_broadcasts_the_per_total_maxima(spark):
    plan = plan_of(scenarios.best_budget_per_total(spark, SF))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
    assert not PYTHON_NODES.search(plan)
