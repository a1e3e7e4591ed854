"""Scheduled refresh that rebuilds only the months whose source rows changed.

Each derived table is stored with digests of the rows it was built from
(``sources.month_digests``). A run compares them with the sources, recomputes
the stale months, and goes on to the next step only with what really changed:
late spend of a channel that is not listed restates its month, but as no sum
moves, the model is not trained again. The result equals a full rebuild.

Digests are taken before the rows are read again, so rows that land in between
make their month stale for the next run instead of being missed. A run stopped
before a step's digests are written repeats that step.
"""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlab.config import LISTED_CHANNELS
from spendlab.functions.columns import month_of, year_of
from spendlab.operators import spend as ops
from spendlab.plans.incremental import DEFAULT_CUTOFF
from spendlab.plans.training import train_and_gate_rows
from spendlab.session import fresh_workspace
from spendlab.sources.month_digests import collect_digests, digest_months, stale_months, store_digests, stored_digests
from spendlab.sources.store import current_location, publish_table
from spendlab.sources.tables import SourceTables

JOINED, FEATURES, MODEL = "spend_and_revenue_per_month", "marketing_budgets_features", "train_and_gate"

Stale = dict[tuple[int, int], str]


def _month_rows(rows: DataFrame, months: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(months), ops.MONTH_KEYS, "left_semi")


def _refresh_joined(spark: SparkSession, spend: DataFrame, revenue: DataFrame, tables: str) -> Stale:
    dated = spend.withColumns({"year": year_of("date"), "month": month_of("date")})
    new = collect_digests(
        digest_months(dated, ["channel", "total_cost"], "spend"), digest_months(revenue, ["revenue"], "revenue")
    )
    old = stored_digests(spark, tables, JOINED)
    stale = stale_months(old, new)
    if old is not None and not stale:
        return stale
    # One row per calendar month, whatever the size of the sources.
    months = spark.createDataFrame(list(stale), "year bigint, month bigint")
    if stale:
        # A plain range of dates reaches the scan and skips files and row groups outside it.
        (y, m), (last_y, last_m) = min(stale), max(stale)
        after = date(last_y + last_m // 12, last_m % 12 + 1, 1)
        dated = dated.where((F.col("date") >= F.lit(date(y, m, 1))) & (F.col("date") < F.lit(after)))
    restated = ops.spend_and_revenue_per_month(
        _month_rows(dated, months).drop(*ops.MONTH_KEYS), _month_rows(revenue, months)
    )
    if old is not None:
        current = spark.read.parquet(current_location(spark, tables, JOINED))
        kept = current.join(F.broadcast(months), ops.MONTH_KEYS, "left_anti")
        restated = kept.unionByName(restated)
    publish_table(restated, tables, JOINED, comment="Monthly spend per listed channel with the month's revenue")
    store_digests(spark, tables, JOINED, new)
    return stale


def refresh_changed(spark: SparkSession, spend: DataFrame, revenue: DataFrame, root: str) -> dict[str, Stale]:
    """Bring the monthly table, the training rows and the model under ``root`` up to date.

    Returns, per step, the months that it had to take in anew and why
    (``added``, ``changed`` or ``removed``); a step without any did nothing.
    """
    tables, reports = f"{root}/tables", f"{root}/reports"
    done = {JOINED: _refresh_joined(spark, spend, revenue, tables)}
    joined = spark.read.parquet(current_location(spark, tables, JOINED))
    complete = collect_digests(digest_months(ops.complete_months(joined), [*LISTED_CHANNELS, "revenue"]))
    old = stored_digests(spark, tables, FEATURES)
    done[FEATURES] = stale_months(old, complete)
    if old is None or done[FEATURES]:
        publish_table(
            ops.budget_features(joined), tables, FEATURES,
            comment="Complete months of channel spend and revenue for training the revenue model",
        )
        store_digests(spark, tables, FEATURES, complete)
    old = stored_digests(spark, reports, MODEL)
    done[MODEL] = stale_months(old, complete)
    if old is None or done[MODEL]:
        train_and_gate_rows(spark, spark.read.parquet(current_location(spark, tables, FEATURES)), root)
        store_digests(spark, reports, MODEL, complete)
    return done


def current_report(spark: SparkSession, root: str) -> dict:
    """The latest training run under ``root``, with the columns of ``refresh_and_retrain`` as keys."""
    saved = json.loads(spark.read.parquet(current_location(spark, f"{root}/reports", MODEL)).first()[0])
    return {
        "train_r2": saved["R2 score on Train"],
        "train_r2_threshold": saved["R2 threshold on Train"],
        "test_r2": saved["R2 score on Test"],
        "test_r2_threshold": saved["R2 threshold on Test"],
        "model_saved": saved["Model saved"],
    }


def refresh_stale_months(
    spark: SparkSession, folder: str, root: str | None = None, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """(step, year, month, change): what spend loaded since ``cutoff`` made each step rebuild.

    Tables and model are first built from the spend loaded before ``cutoff``,
    then refreshed with all of it. Without ``root`` the job works in a new
    folder; with one, tables already there are taken as they are.
    """
    base = root or fresh_workspace(spark)
    src = SourceTables(spark, folder)
    if current_location(spark, f"{base}/tables", JOINED) is None:
        before = src.campaign_spend.where(F.col("loaded_at") < F.timestamp_seconds(F.lit(int(cutoff.timestamp()))))
        refresh_changed(spark, before, src.monthly_revenue, base)
    done = refresh_changed(spark, src.campaign_spend, src.monthly_revenue, base)
    rows = [(step, *month, change) for step, stale in done.items() for month, change in sorted(stale.items())]
    return spark.createDataFrame(rows, "step string, year bigint, month bigint, change string")


# Reference SQL (DuckDB dialect) over the source tables, used by the tests.

_EARLIER = "(SELECT * FROM campaign_spend WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')"
_COMPLETE = f"""
SELECT * FROM ({ops.SPEND_AND_REVENUE_PER_MONTH_SQL}) j
WHERE search_engine IS NOT NULL AND social_media IS NOT NULL AND video IS NOT NULL
  AND email IS NOT NULL AND revenue IS NOT NULL AND NOT {ops.sql_is_nan("revenue")}
"""

REFRESH_STALE_MONTHS_SQL = f"""
WITH late AS (
  SELECT DISTINCT year(date) AS year, month(date) AS month FROM campaign_spend
  WHERE date IS NOT NULL AND (loaded_at IS NULL OR loaded_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00')
), known AS (
  SELECT year(date) AS year, month(date) AS month FROM {_EARLIER} e
  UNION SELECT year, month FROM monthly_revenue
), old AS ({_COMPLETE.replace("FROM campaign_spend", f"FROM {_EARLIER} e")}), new AS ({_COMPLETE}),
moved AS (
  SELECT n.year, n.month, CASE WHEN o.year IS NULL THEN 'added' ELSE 'changed' END AS change
  FROM new n LEFT JOIN old o ON n.year = o.year AND n.month = o.month
  WHERE (n.search_engine, n.social_media, n.video, n.email)
        IS DISTINCT FROM (o.search_engine, o.social_media, o.video, o.email)
)
SELECT '{JOINED}' AS step, l.year, l.month, CASE WHEN k.year IS NULL THEN 'added' ELSE 'changed' END AS change
FROM late l LEFT JOIN known k ON l.year = k.year AND l.month = k.month
UNION ALL SELECT '{FEATURES}', year, month, change FROM moved
UNION ALL SELECT '{MODEL}', year, month, change FROM moved
"""
