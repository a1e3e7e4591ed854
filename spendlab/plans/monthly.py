"""Jobs that rebuild the monthly tables from the source tables.

Each job reads the source folder, computes with the operators, publishes its
table as a new version (see ``spendlab.sources.store``) and returns the rows
written. ``root`` is the folder that holds derived tables; it defaults to the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlab.config import LISTED_CHANNELS
from spendlab.operators import spend as ops
from spendlab.operators.history import budgets_and_roi
from spendlab.operators.ordering import with_positions
from spendlab.session import workspace
from spendlab.sources.store import publish_table
from spendlab.sources.tables import SourceTables


def _root(spark: SparkSession, root: str | None) -> str:
    return root or f"{workspace(spark)}/tables"


def table_scan(spark: SparkSession, folder: str, name: str = "campaign_spend") -> DataFrame:
    """A source table as it is stored (lazy; later projections and filters reach the scan)."""
    return SourceTables(spark, folder).get(name)


def pivot_sum(spark: SparkSession, folder: str) -> DataFrame:
    """The wide monthly spend table through Spark's own ``pivot`` with the listed values.

    Same rows as ``spend_per_month``; it costs one more shuffle than the
    conditional-sum form the jobs use, because the pivot aggregates the
    (month, channel) sums again.
    """
    by_channel = ops.spend_by_month_channel(SourceTables(spark, folder).campaign_spend)
    return by_channel.groupBy("year", "month").pivot("channel", list(LISTED_CHANNELS)).sum("total_cost")


def join_on_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend joined with monthly revenue on (year, month), without publishing."""
    src = SourceTables(spark, folder)
    return ops.join_on_month(ops.spend_per_month(src.campaign_spend), ops.revenue_by_month(src.monthly_revenue))


def spend_by_month_channel(spark: SparkSession, folder: str) -> DataFrame:
    return ops.spend_by_month_channel(SourceTables(spark, folder).campaign_spend)


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return ops.revenue_by_month(SourceTables(spark, folder).monthly_revenue)


def spend_per_month(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild and publish ``spend_per_month``."""
    src = SourceTables(spark, folder)
    return publish_table(
        ops.spend_per_month(src.campaign_spend), _root(spark, root), "spend_per_month",
        comment="Monthly spend per listed channel",
    )


def spend_and_revenue_per_month(
    spark: SparkSession, folder: str, root: str | None = None, spend_monthly: DataFrame | None = None
) -> DataFrame:
    """Rebuild and publish ``spend_and_revenue_per_month`` (the flagship table).

    When ``spend_monthly`` is given (the table the previous step wrote) it is
    joined instead of recomputing the spend aggregate.
    """
    src = SourceTables(spark, folder)
    if spend_monthly is None:
        spend_monthly = ops.spend_per_month(src.campaign_spend)
    table = ops.spend_and_revenue_from_monthly(spend_monthly, ops.revenue_by_month(src.monthly_revenue))
    return publish_table(
        table, _root(spark, root), "spend_and_revenue_per_month",
        comment="Monthly spend per listed channel with the month's revenue",
    )


def budget_features(
    spark: SparkSession, folder: str, root: str | None = None, spend_and_revenue: DataFrame | None = None
) -> DataFrame:
    """Rebuild and publish ``marketing_budgets_features``, the training table."""
    if spend_and_revenue is None:
        src = SourceTables(spark, folder)
        spend_and_revenue = ops.spend_and_revenue_per_month(src.campaign_spend, src.monthly_revenue)
    return publish_table(
        ops.budget_features(spend_and_revenue), _root(spark, root), "marketing_budgets_features",
        comment="Complete months of channel spend and revenue for training the revenue model",
    )


def spend_and_revenue_sql(spark: SparkSession, folder: str) -> DataFrame:
    src = SourceTables(spark, folder)
    return ops.spend_and_revenue_sql(src.campaign_spend, src.monthly_revenue)


def complete_spend_and_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Joined months with no NULL or NaN anywhere, keys kept (the modelling rows)."""
    src = SourceTables(spark, folder)
    return ops.complete_months(ops.spend_and_revenue_per_month(src.campaign_spend, src.monthly_revenue))


def features(spark: SparkSession, folder: str) -> DataFrame:
    """The training rows computed from the source tables, without publishing."""
    src = SourceTables(spark, folder)
    return ops.budget_features(ops.spend_and_revenue_per_month(src.campaign_spend, src.monthly_revenue))


def spend_with_known_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Months with spend on every channel, with their revenue where any is posted."""
    src = SourceTables(spark, folder)
    spend = ops.spend_per_month(src.campaign_spend).dropna()
    return spend.join(ops.revenue_by_month(src.monthly_revenue), ops.MONTH_KEYS, "left")


def budget_history_from_actuals(
    spark: SparkSession, folder: str, months: int = 6, root: str | None = None
) -> DataFrame:
    """Publish the budgets and ROI of the latest complete months as ``budget_history_from_actuals``."""
    latest = complete_spend_and_revenue(spark, folder).orderBy(F.desc("year"), F.desc("month")).limit(months)
    return publish_table(
        budgets_and_roi(latest), _root(spark, root), "budget_history_from_actuals",
        comment="Budgets in thousands and ROI of the latest complete months",
    )


def incomplete_months(spark: SparkSession, folder: str) -> DataFrame:
    src = SourceTables(spark, folder)
    return ops.incomplete_months(ops.spend_and_revenue_per_month(src.campaign_spend, src.monthly_revenue))


def unmatched_months(spark: SparkSession, folder: str) -> DataFrame:
    src = SourceTables(spark, folder)
    return ops.unmatched_months(
        ops.spend_per_month(src.campaign_spend), ops.revenue_by_month(src.monthly_revenue)
    )


def preview_spend(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First ``n`` rows of spend by month and channel, ordered with NULLs first.

    The limit is a top-n (each task keeps its best n, one task merges them),
    so only n rows per task move; positions are numbered on those n rows.
    """
    rows = spend_by_month_channel(spark, folder)
    order = [F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(), F.col("channel").asc_nulls_first()]
    top = rows.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "year", "month", "channel", "total_cost",
    ).orderBy("position")


def sort_spend_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """``spend_per_month`` in calendar order with an explicit 1-based position.

    Positions come from a distributed sort with per-partition offsets, not a
    single-task window.
    """
    wide = ops.spend_per_month(SourceTables(spark, folder).campaign_spend)
    order = [F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()]
    return with_positions(wide, order).select(
        F.col("position").cast("int").alias("position"),
        "year", "month", "search_engine", "social_media", "video", "email",
    ).orderBy("position")


# Reference SQL (DuckDB dialect) for the ordered views, used by the tests.
PREVIEW_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY year NULLS FIRST, month NULLS FIRST, channel NULLS FIRST) AS INTEGER)
         AS position, year, month, channel, total_cost
FROM (SELECT CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month, channel,
             CAST(SUM(total_cost) AS BIGINT) AS total_cost
      FROM campaign_spend GROUP BY 1, 2, 3) s
ORDER BY position LIMIT 10
"""

SORT_SPEND_PER_MONTH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year NULLS FIRST, month NULLS FIRST) AS INTEGER) AS position,
       year, month, search_engine, social_media, video, email
FROM ({ops.SPEND_PER_MONTH_SQL}) w
"""
