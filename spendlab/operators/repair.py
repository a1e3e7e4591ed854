"""Campaign spend with channels spelled as listed and repeated rows dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlab.config import LISTED_CHANNELS
from spendlab.functions.columns import channel_code, is_listed, month_of, year_of


def repaired_spend(spend: DataFrame) -> DataFrame:
    """One row per distinct dated row of a listed channel, however that is spelled.

    ``stored_channel`` keeps the spelling found and ``copies`` how often the
    row was there. Rows are repeats if all their columns are equal as stored.
    """
    channel = F.lower(channel_code("channel"))
    listed = spend.where(F.col("date").isNotNull() & channel.isin(list(LISTED_CHANNELS)))
    return (
        listed.groupBy(*spend.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("stored_channel", F.col("channel"))
        .withColumn("channel", channel)
    )


def repair_per_month(repaired: DataFrame) -> DataFrame:
    """What the repair does to each month's spend per channel: repaired = counted + misspelled - repeated."""
    cost, stored = F.coalesce("total_cost", F.lit(0)), F.col("total_cost") * F.col("copies")
    as_listed = is_listed("stored_channel")
    sums = {
        "counted_spend": F.when(as_listed, stored),
        "misspelled_spend": F.when(~as_listed, stored),
        "repeated_spend": F.col("total_cost") * (F.col("copies") - 1),
        "repaired_spend": cost,
    }
    return repaired.groupBy(year_of("date").alias("year"), month_of("date").alias("month"), "channel").agg(
        *(F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items())
    )


# Reference SQL (DuckDB dialect), used by the tests.
REPAIRED_SPEND_PER_MONTH_SQL = """
WITH found AS (
  SELECT *, lower(replace(channel, ' ', '')) AS repaired,
         row_number() OVER (PARTITION BY campaign, channel, date, total_clicks, total_cost, ads_served, loaded_at) AS copy
  FROM campaign_spend
  WHERE date IS NOT NULL AND lower(replace(channel, ' ', '')) IN ('search_engine', 'social_media', 'video', 'email')
)
SELECT year(date) AS year, month(date) AS month, repaired AS channel,
       coalesce(sum(total_cost) FILTER (channel = repaired), 0) AS counted_spend,
       coalesce(sum(total_cost) FILTER (channel <> repaired), 0) AS misspelled_spend,
       coalesce(sum(total_cost) FILTER (copy > 1), 0) AS repeated_spend,
       coalesce(sum(total_cost) FILTER (copy = 1), 0) AS repaired_spend
FROM found GROUP BY ALL
"""
