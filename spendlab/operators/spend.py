"""Monthly spend and revenue: from daily spend rows to the training table.

Daily spend rows are summed by calendar month and channel, spread into one
column per listed channel, joined with the month's revenue, and reduced to the
complete months the revenue model trains on.

Plan shape: each aggregate is a partial (map-side) hash aggregate, one shuffle
on (year, month), and a final aggregate; the channel spread is a conditional
sum inside the same aggregate, so there is no separate pivot shuffle and no
pivot-value discovery job. The join is between two month-grain results (a few
hundred rows whatever the input size), which adaptive execution broadcasts.
The hot campaign and hot channels do not matter here: partial aggregation
collapses them before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlab.config import LISTED_CHANNELS
from spendlab.functions.columns import month_of, year_of

MONTH_KEYS = ["year", "month"]


def spend_by_month_channel(spend: DataFrame) -> DataFrame:
    """Total cost by calendar year, month and the channel exactly as stored.

    NULL dates give NULL year and month; a NULL channel is its own group; the
    total is NULL when a group has no non-NULL cost. Negative costs count.
    """
    return spend.groupBy(
        year_of("date").alias("year"), month_of("date").alias("month"), F.col("channel")
    ).agg(F.sum("total_cost").alias("total_cost"))


def spend_per_month(spend: DataFrame, channels: Sequence[str] = LISTED_CHANNELS) -> DataFrame:
    """Wide monthly spend: one summed cost column per listed channel.

    Every (year, month) of any row gets a row, including the NULL month of NULL
    dates and months that only have unlisted channels (all columns NULL).
    Channel matching is exact; no zero filling. This is ``pivot(channel,
    channels).sum(total_cost)`` written as conditional sums so the pivot costs
    no extra shuffle.
    """
    return spend.groupBy(
        year_of("date").alias("year"), month_of("date").alias("month")
    ).agg(
        *[
            F.sum(F.when(F.col("channel") == F.lit(c), F.col("total_cost"))).alias(c)
            for c in channels
        ]
    )


def revenue_by_month(revenue: DataFrame) -> DataFrame:
    """Total revenue per (year, month) as stored; NaN propagates, all-NULL is NULL."""
    return revenue.groupBy("year", "month").agg(F.sum("revenue").alias("revenue"))


def join_on_month(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner equi-join on year and month, each key emitted once; NULL keys never match."""
    return left.join(right, MONTH_KEYS, "inner")


def spend_and_revenue_per_month(
    spend: DataFrame, revenue: DataFrame, channels: Sequence[str] = LISTED_CHANNELS
) -> DataFrame:
    """Monthly spend per listed channel joined with monthly revenue."""
    return spend_and_revenue_from_monthly(spend_per_month(spend, channels), revenue_by_month(revenue))


def spend_and_revenue_from_monthly(spend_monthly: DataFrame, revenue_monthly: DataFrame) -> DataFrame:
    return join_on_month(spend_monthly, revenue_monthly)


def complete_months(
    spend_and_revenue: DataFrame, channels: Sequence[str] = LISTED_CHANNELS
) -> DataFrame:
    """Months with no NULL or NaN among the channel columns and revenue."""
    return spend_and_revenue.dropna(how="any", subset=[*channels, "revenue"])


def budget_features(
    spend_and_revenue: DataFrame, channels: Sequence[str] = LISTED_CHANNELS
) -> DataFrame:
    """Training rows: complete months without their month keys (no key remains)."""
    return complete_months(spend_and_revenue, channels).drop(*MONTH_KEYS)


def incomplete_months(
    spend_and_revenue: DataFrame, channels: Sequence[str] = LISTED_CHANNELS
) -> DataFrame:
    """Joined months the training table drops, with the missing columns in order."""
    names = [*channels, "revenue"]
    flags = [
        F.when(F.col(n).isNull() | F.isnan(F.col(n)), F.lit(n)) for n in names
    ]
    return (
        spend_and_revenue.select(*MONTH_KEYS, F.array_compact(F.array(*flags)).alias("missing"))
        .where(F.size("missing") > 0)
    )


def unmatched_months(spend_monthly: DataFrame, revenue_monthly: DataFrame) -> DataFrame:
    """Month keys present on exactly one side of the spend-revenue join."""
    s = spend_monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        *MONTH_KEYS, F.lit(True).alias("in_spend")
    ).distinct()
    r = revenue_monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        *MONTH_KEYS, F.lit(True).alias("in_revenue")
    ).distinct()
    joined = s.join(r, MONTH_KEYS, "full_outer")
    return joined.where(F.col("in_spend").isNull() | F.col("in_revenue").isNull()).select(
        *MONTH_KEYS,
        F.when(F.col("in_revenue").isNull(), F.lit("spend_only"))
        .otherwise(F.lit("revenue_only"))
        .alias("side"),
    )


# Spark SQL for the same table, with the channel names bound as parameters.
SPEND_AND_REVENUE_PARAMETERIZED_SQL = """
WITH spend AS (
  SELECT CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
         SUM(CASE WHEN channel = :search_engine THEN total_cost END) AS search_engine,
         SUM(CASE WHEN channel = :social_media THEN total_cost END) AS social_media,
         SUM(CASE WHEN channel = :video THEN total_cost END) AS video,
         SUM(CASE WHEN channel = :email THEN total_cost END) AS email
  FROM {campaign_spend}
  GROUP BY 1, 2
), revenue AS (
  SELECT year, month, SUM(revenue) AS revenue FROM {monthly_revenue} GROUP BY year, month
)
SELECT s.year, s.month, s.search_engine, s.social_media, s.video, s.email, r.revenue
FROM spend s JOIN revenue r ON s.year = r.year AND s.month = r.month
"""


def spend_and_revenue_sql(
    spend: DataFrame, revenue: DataFrame, channels: Sequence[str] = LISTED_CHANNELS
) -> DataFrame:
    """The flagship table from one SQL statement with the channel names bound.

    The names travel as named parameters, never pasted into the text, so a
    value holding quotes or SQL is compared as a plain string.
    """
    names = ["search_engine", "social_media", "video", "email"]
    if len(channels) != len(names):
        raise ValueError("the SQL form takes exactly four channels")
    args = dict(zip(names, channels))
    return spend.sparkSession.sql(
        SPEND_AND_REVENUE_PARAMETERIZED_SQL, args=args, campaign_spend=spend, monthly_revenue=revenue
    )


# Reference SQL (DuckDB dialect) over the source tables, used by the tests.


def sql_is_nan(column: str) -> str:
    """NaN test for the reference SQL that DuckDB cannot fold away from Parquet
    statistics, which leave NaN out of a column's min and max."""
    return f"(lower(CAST({column} AS VARCHAR)) = 'nan')"


SPEND_BY_MONTH_CHANNEL_SQL = """
SELECT CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month, channel,
       CAST(SUM(total_cost) AS BIGINT) AS total_cost
FROM campaign_spend GROUP BY 1, 2, 3
"""

SPEND_PER_MONTH_SQL = """
SELECT CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
       CAST(SUM(total_cost) FILTER (WHERE channel = 'search_engine') AS BIGINT) AS search_engine,
       CAST(SUM(total_cost) FILTER (WHERE channel = 'social_media') AS BIGINT) AS social_media,
       CAST(SUM(total_cost) FILTER (WHERE channel = 'video') AS BIGINT) AS video,
       CAST(SUM(total_cost) FILTER (WHERE channel = 'email') AS BIGINT) AS email
FROM campaign_spend GROUP BY 1, 2
"""

REVENUE_BY_MONTH_SQL = f"""
SELECT year, month,
       CASE WHEN bool_or({sql_is_nan("revenue")}) THEN CAST('NaN' AS DOUBLE) ELSE SUM(revenue) END AS revenue
FROM monthly_revenue GROUP BY 1, 2
"""

SPEND_AND_REVENUE_PER_MONTH_SQL = f"""
WITH s AS ({SPEND_PER_MONTH_SQL}), r AS ({REVENUE_BY_MONTH_SQL})
SELECT s.year, s.month, s.search_engine, s.social_media, s.video, s.email, r.revenue
FROM s JOIN r ON s.year = r.year AND s.month = r.month
"""

BUDGET_FEATURES_SQL = f"""
SELECT search_engine, social_media, video, email, revenue
FROM ({SPEND_AND_REVENUE_PER_MONTH_SQL}) j
WHERE search_engine IS NOT NULL AND social_media IS NOT NULL AND video IS NOT NULL
  AND email IS NOT NULL AND revenue IS NOT NULL AND NOT {sql_is_nan("revenue")}
"""

INCOMPLETE_MONTHS_SQL = f"""
SELECT year, month,
       list_filter([CASE WHEN search_engine IS NULL THEN 'search_engine' END,
                    CASE WHEN social_media IS NULL THEN 'social_media' END,
                    CASE WHEN video IS NULL THEN 'video' END,
                    CASE WHEN email IS NULL THEN 'email' END,
                    CASE WHEN revenue IS NULL OR {sql_is_nan("revenue")} THEN 'revenue' END], lambda x: x IS NOT NULL) AS missing
FROM ({SPEND_AND_REVENUE_PER_MONTH_SQL}) j
WHERE search_engine IS NULL OR social_media IS NULL OR video IS NULL OR email IS NULL
   OR revenue IS NULL OR {sql_is_nan("revenue")}
"""

UNMATCHED_MONTHS_SQL = f"""
WITH s AS (SELECT DISTINCT year, month FROM ({SPEND_PER_MONTH_SQL}) a
           WHERE year IS NOT NULL AND month IS NOT NULL),
     r AS (SELECT DISTINCT year, month FROM monthly_revenue
           WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT year, month, 'spend_only' AS side FROM (SELECT * FROM s EXCEPT SELECT * FROM r) x
UNION ALL
SELECT year, month, 'revenue_only' AS side FROM (SELECT * FROM r EXCEPT SELECT * FROM s) y
"""
