"""Spend metric jobs: per campaign, channel and month, and per joined month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlab.operators import metrics
from spendlab.operators import spend as spend_ops
from spendlab.sources.tables import SourceTables, row_counts as count_tables


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every source table of the project."""
    return count_tables(spark, folder)


def campaign_month_spend(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.campaign_month_spend(SourceTables(spark, folder).campaign_spend)


def channel_efficiency_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.channel_efficiency_per_month(SourceTables(spark, folder).campaign_spend)


def channel_mix_per_month(spark: SparkSession, folder: str) -> DataFrame:
    spend = SourceTables(spark, folder).campaign_spend
    return metrics.channel_mix_per_month(spend_ops.spend_per_month(spend))


def approx_active_campaigns_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_active_campaigns_per_month(SourceTables(spark, folder).campaign_spend)


def approx_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_cost_quantiles(SourceTables(spark, folder).campaign_spend)


def revenue_per_spend_dollar(spark: SparkSession, folder: str) -> DataFrame:
    src = SourceTables(spark, folder)
    return metrics.revenue_per_spend_dollar(
        spend_ops.spend_and_revenue_per_month(src.campaign_spend, src.monthly_revenue)
    )


def channel_spend_trend(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.channel_spend_trend(spend_ops.spend_per_month(SourceTables(spark, folder).campaign_spend))
