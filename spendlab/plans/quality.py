"""Data-quality jobs: audits of the spend and revenue inputs and their quarantines.

Jobs that set rows aside publish them as quarantine tables next to the other
derived tables and return the report the caller asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlab.operators import audit, repair
from spendlab.operators.ordering import materialize
from spendlab.session import workspace
from spendlab.sources.store import publish_table
from spendlab.sources.tables import SourceTables


def _tables(spark: SparkSession, root: str | None) -> str:
    return f"{root or workspace(spark)}/tables"


def channel_spelling_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.channel_spelling_audit(SourceTables(spark, folder).campaign_spend)


def unlisted_channel_spend(spark: SparkSession, folder: str) -> DataFrame:
    return audit.unlisted_channel_spend(SourceTables(spark, folder).campaign_spend)


def duplicate_spend_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_spend_rows(SourceTables(spark, folder).campaign_spend)


def late_arrivals_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_arrivals_per_month(SourceTables(spark, folder).campaign_spend)


def validate_campaign_spend(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Count failures per check; publish the quarantined rows and the passing rows."""
    spend = SourceTables(spark, folder).campaign_spend
    # The whole-row grouping is the expensive step; compute it once for all three outputs.
    copies = materialize(audit.row_copies(spend, audit.SPEND_COLUMNS))
    counts, quarantined, passing = audit.validate_spend_copies(copies)
    tables = _tables(spark, root)
    publish_table(quarantined, tables, "campaign_spend_quarantine")
    publish_table(passing, tables, "campaign_spend_clean")
    return counts


def validate_monthly_revenue(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Count failures per check; publish the quarantined postings."""
    counts, quarantined, _ = audit.validate_monthly_revenue(SourceTables(spark, folder).monthly_revenue)
    publish_table(quarantined, _tables(spark, root), "monthly_revenue_quarantine")
    return counts


def repaired_spend_per_month(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish campaign spend with channels and repeats repaired, and show what this does to each month's spend."""
    repaired = repair.repaired_spend(SourceTables(spark, folder).campaign_spend)
    stored = publish_table(repaired, _tables(spark, root), "campaign_spend_repaired")
    return repair.repair_per_month(stored)
