"""Incremental upkeep of the monthly spend-and-revenue table.

Instead of rebuilding the whole table when late or new spend lands, the merge
restates only the months the new rows touch: it recomputes those months from
the source rows (old and new) and replaces exactly those rows. Recomputing a
month, rather than adding deltas to it, makes the merge idempotent: merging
the same rows again yields the same table. When the spend table is stored
partitioned by month, the touched-month filter prunes the scan to those
months.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlab.functions.columns import month_of, year_of
from spendlab.operators import spend as ops
from spendlab.session import workspace
from spendlab.sources.store import publish_table
from spendlab.sources.tables import SourceTables

DEFAULT_CUTOFF = datetime(2024, 7, 1, tzinfo=timezone.utc)


def touched_months(new_spend: DataFrame) -> DataFrame:
    """Distinct (year, month) keys of new spend rows; NULL dates never reach the table."""
    return (
        new_spend.select(year_of("date").alias("year"), month_of("date").alias("month"))
        .where(F.col("year").isNotNull())
        .distinct()
    )


def merge_spend(
    table: DataFrame, new_spend: DataFrame, all_spend: DataFrame, revenue: DataFrame
) -> DataFrame:
    """The table with every month touched by ``new_spend`` recomputed from ``all_spend``.

    ``all_spend`` is the spend source after the new rows landed. Months that
    newly match revenue are inserted; untouched months are kept as they are.
    The touched months, one per calendar month, are listed on the driver.
    """
    months = [tuple(r) for r in touched_months(new_spend).collect()]
    touched = F.broadcast(table.sparkSession.createDataFrame(months, "year bigint, month bigint"))
    if not set(ops.MONTH_KEYS) <= set(all_spend.columns):
        all_spend = all_spend.withColumn("year", year_of("date")).withColumn("month", month_of("date"))
    # Stored year and month partitions are used as they are, so the filter prunes the scan.
    number = F.col("year") * 100 + F.col("month")
    spend_rows = all_spend.where(number.isin([y * 100 + m for y, m in months])).drop("year", "month")
    revenue_rows = revenue.join(touched, ops.MONTH_KEYS, "left_semi")
    restated = ops.spend_and_revenue_per_month(spend_rows, revenue_rows)
    kept = table.join(touched, ops.MONTH_KEYS, "left_anti")
    return kept.unionByName(restated.select(*table.columns))


def upsert_spend_and_revenue(
    spark: SparkSession, folder: str, root: str | None = None, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the table from spend loaded before ``cutoff``, then merge the rest into it."""
    src = SourceTables(spark, folder)
    spend, revenue = src.campaign_spend, src.monthly_revenue
    cut = F.timestamp_seconds(F.lit(int(cutoff.timestamp())))
    tables = f"{root or workspace(spark)}/tables"
    initial = publish_table(
        ops.spend_and_revenue_per_month(spend.where(F.col("loaded_at") < cut), revenue),
        tables, "spend_and_revenue_upserted",
    )
    merged = merge_spend(initial, spend.where(F.col("loaded_at") >= cut), spend, revenue)
    return publish_table(merged, tables, "spend_and_revenue_upserted")
