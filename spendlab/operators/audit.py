"""Data-quality checks on the spend and revenue inputs.

Row checks are flags on each row, summed in one aggregate. Repeat detection
groups by the whole row: map-side partial aggregation folds copies together
before the shuffle, so a row repeated many times costs one shuffled record per
task, and quarantined repeats keep their copy count instead of being
materialized one by one in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlab.config import LISTED_CHANNELS
from spendlab.functions.columns import channel_code, is_listed, month_of, year_of
from spendlab.operators.spend import sql_is_nan

SPEND_COLUMNS = ["campaign", "channel", "date", "total_clicks", "total_cost", "ads_served", "loaded_at"]
REVENUE_COLUMNS = ["year", "month", "revenue"]


def channel_spelling_audit(spend: DataFrame, channels: Sequence[str] = LISTED_CHANNELS) -> DataFrame:
    """Every raw channel value with its volume, normalized code and whether it is counted."""
    return spend.groupBy("channel").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_cost").alias("total_cost")
    ).select(
        "channel",
        channel_code("channel").alias("code"),
        "rows",
        "total_cost",
        is_listed("channel", channels).alias("counted"),
    )


def unlisted_channel_spend(spend: DataFrame, channels: Sequence[str] = LISTED_CHANNELS) -> DataFrame:
    """Per month: cost of listed channels, cost left out, and the share left out."""
    listed = is_listed("channel", channels)
    sums = spend.where(F.col("date").isNotNull()).groupBy(
        year_of("date").alias("year"), month_of("date").alias("month")
    ).agg(
        F.coalesce(F.sum(F.when(listed, F.col("total_cost"))), F.lit(0)).alias("listed_cost"),
        F.coalesce(F.sum(F.when(~listed, F.col("total_cost"))), F.lit(0)).alias("unlisted_cost"),
    )
    total = F.col("listed_cost") + F.col("unlisted_cost")
    return sums.withColumn(
        "unlisted_share",
        F.try_divide(F.col("unlisted_cost").cast("double"), F.when(total != 0, total.cast("double"))),
    )


def row_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows with their number of occurrences (NULLs and NaNs compare equal)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_spend_rows(spend: DataFrame) -> DataFrame:
    """Spend rows occurring more than once, with how often."""
    return row_copies(spend, SPEND_COLUMNS).where(F.col("copies") >= 2)


def spend_checks(channels: Sequence[str] = LISTED_CHANNELS) -> list[tuple[str, Column]]:
    """Row-level spend checks, in report order (repeated_row is counted separately)."""
    return [
        ("null_campaign", F.col("campaign").isNull()),
        ("null_channel", F.col("channel").isNull()),
        ("unlisted_channel", F.col("channel").isNotNull() & ~is_listed("channel", channels)),
        ("null_date", F.col("date").isNull()),
        ("null_total_cost", F.col("total_cost").isNull()),
        ("negative_total_cost", F.coalesce(F.col("total_cost") < 0, F.lit(False))),
        ("null_total_clicks", F.col("total_clicks").isNull()),
        ("null_ads_served", F.col("ads_served").isNull()),
    ]


def revenue_checks() -> list[tuple[str, Column]]:
    return [
        ("null_year", F.col("year").isNull()),
        ("null_month", F.col("month").isNull()),
        ("month_out_of_range", F.coalesce((F.col("month") < 1) | (F.col("month") > 12), F.lit(False))),
        ("null_revenue", F.col("revenue").isNull()),
        ("nan_revenue", F.coalesce(F.isnan("revenue"), F.lit(False))),
        ("negative_revenue", F.coalesce(F.col("revenue") < 0, F.lit(False))),
    ]


def _check_counts(copies: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per check with its failing row count (repeats counted), plus repeated_row."""
    aggs = [
        F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("bigint").alias(name)
        for name, cond in checks
    ]
    aggs.append(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("repeated_row"))
    names = [n for n, _ in checks] + ["repeated_row"]
    totals = copies.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failing_rows")) for n in names])
    return totals.select(F.inline(pairs))


def _failed_checks(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failing checks of a row, in check order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def validate_campaign_spend(
    spend: DataFrame, channels: Sequence[str] = LISTED_CHANNELS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(failure counts per check, quarantined rows, passing rows).

    Rows failing any check except ``unlisted_channel`` are quarantined with
    their check names; copies beyond the first of a row are quarantined as
    ``repeated_row``. Quarantined rows are distinct rows with a ``copies``
    count of the copies set aside, so a row repeated millions of times is one
    record, not millions gathered in one task. The passing rows are the other
    distinct rows, once each; an unlisted channel alone does not block a row.
    """
    return validate_spend_copies(row_copies(spend, SPEND_COLUMNS), channels)


def validate_spend_copies(
    copies: DataFrame, channels: Sequence[str] = LISTED_CHANNELS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``validate_campaign_spend`` from precomputed distinct rows with their ``copies``.

    Lets a job compute the whole-row grouping once and derive all three
    outputs from it.
    """
    checks = spend_checks(channels)
    counts = _check_counts(copies, checks)
    blocking = _failed_checks([(n, c) for n, c in checks if n != "unlisted_channel"])
    flagged = copies.withColumn("_failed", blocking)
    clean = F.size("_failed") == 0
    quarantined = flagged.select(
        *SPEND_COLUMNS,
        F.when(F.col("copies") > 1, F.array_union("_failed", F.array(F.lit("repeated_row"))))
        .otherwise(F.col("_failed"))
        .alias("check_names"),
        F.when(clean, F.col("copies") - 1).otherwise(F.col("copies")).alias("copies"),
    ).where(F.col("copies") > 0)
    passing = flagged.where(clean).select(*SPEND_COLUMNS)
    return counts, quarantined, passing


def validate_monthly_revenue(revenue: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(failure counts per check, quarantined rows, passing rows).

    Negative revenue (adjustments) and repeated rows are counted but kept;
    rows failing any other check are set aside with their check names.
    """
    checks = revenue_checks()
    counts = _check_counts(row_copies(revenue, REVENUE_COLUMNS), checks)
    blocking = _failed_checks([(n, c) for n, c in checks if n != "negative_revenue"])
    flagged = revenue.withColumn("check_names", blocking)
    quarantined = flagged.where(F.size("check_names") > 0)
    passing = flagged.where(F.size("check_names") == 0).drop("check_names")
    return counts, quarantined, passing


def late_arrivals_per_month(spend: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per spend month: rows, rows landing more than ``late_after_days`` late, and the longest delay.

    Delay is loaded_at minus midnight UTC of the spend date, in whole days
    rounded down, computed from epoch seconds so the session time zone does
    not matter.
    """
    delay = F.floor(
        (F.unix_seconds("loaded_at") - F.unix_date("date").cast("bigint") * F.lit(86400)) / F.lit(86400)
    ).cast("bigint")
    return spend.where(F.col("date").isNotNull()).withColumn("_delay", delay).groupBy(
        year_of("date").alias("year"), month_of("date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > late_after_days, F.lit(1))).alias("late_rows"),
        F.max("_delay").alias("max_delay_days"),
    )



CHANNEL_SPELLING_AUDIT_SQL = """
SELECT channel, upper(replace(channel, ' ', '')) AS code, count(*) AS rows,
       CAST(sum(total_cost) AS BIGINT) AS total_cost,
       coalesce(channel IN ('search_engine', 'social_media', 'video', 'email'), false) AS counted
FROM campaign_spend GROUP BY channel
"""

UNLISTED_CHANNEL_SPEND_SQL = """
WITH s AS (
  SELECT CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
         CAST(coalesce(sum(total_cost) FILTER (WHERE channel IN ('search_engine','social_media','video','email')), 0) AS BIGINT) AS listed_cost,
         CAST(coalesce(sum(total_cost) FILTER (WHERE channel IS NULL OR channel NOT IN ('search_engine','social_media','video','email')), 0) AS BIGINT) AS unlisted_cost
  FROM campaign_spend WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT year, month, listed_cost, unlisted_cost,
       CASE WHEN listed_cost + unlisted_cost = 0 THEN NULL
            ELSE CAST(unlisted_cost AS DOUBLE) / (listed_cost + unlisted_cost) END AS unlisted_share
FROM s
"""

DUPLICATE_SPEND_ROWS_SQL = """
SELECT campaign, channel, date, total_clicks, total_cost, ads_served, loaded_at, count(*) AS copies
FROM campaign_spend GROUP BY ALL HAVING count(*) >= 2
"""

LATE_ARRIVALS_PER_MONTH_SQL = """
WITH d AS (
  SELECT date, CAST(floor((epoch(loaded_at) - epoch(CAST(date AS TIMESTAMP))) / 86400) AS BIGINT) AS delay
  FROM campaign_spend WHERE date IS NOT NULL)
SELECT CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month, count(*) AS rows,
       count(*) FILTER (WHERE delay > 7) AS late_rows, max(delay) AS max_delay_days
FROM d GROUP BY 1, 2
"""

VALIDATE_CAMPAIGN_SPEND_SQL = """
WITH c AS (SELECT *, count(*) AS copies FROM campaign_spend GROUP BY ALL)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows FROM (
  SELECT 'null_campaign' AS check_name, coalesce(sum(copies) FILTER (WHERE campaign IS NULL), 0) AS failing_rows FROM c
  UNION ALL SELECT 'null_channel', coalesce(sum(copies) FILTER (WHERE channel IS NULL), 0) FROM c
  UNION ALL SELECT 'unlisted_channel', coalesce(sum(copies) FILTER (WHERE channel NOT IN ('search_engine','social_media','video','email')), 0) FROM c
  UNION ALL SELECT 'null_date', coalesce(sum(copies) FILTER (WHERE date IS NULL), 0) FROM c
  UNION ALL SELECT 'null_total_cost', coalesce(sum(copies) FILTER (WHERE total_cost IS NULL), 0) FROM c
  UNION ALL SELECT 'negative_total_cost', coalesce(sum(copies) FILTER (WHERE total_cost < 0), 0) FROM c
  UNION ALL SELECT 'null_total_clicks', coalesce(sum(copies) FILTER (WHERE total_clicks IS NULL), 0) FROM c
  UNION ALL SELECT 'null_ads_served', coalesce(sum(copies) FILTER (WHERE ads_served IS NULL), 0) FROM c
  UNION ALL SELECT 'repeated_row', coalesce(sum(copies - 1), 0) FROM c) t
"""

VALIDATE_MONTHLY_REVENUE_SQL = f"""
WITH c AS (SELECT *, count(*) AS copies FROM monthly_revenue GROUP BY ALL)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows FROM (
  SELECT 'null_year' AS check_name, coalesce(sum(copies) FILTER (WHERE year IS NULL), 0) AS failing_rows FROM c
  UNION ALL SELECT 'null_month', coalesce(sum(copies) FILTER (WHERE month IS NULL), 0) FROM c
  UNION ALL SELECT 'month_out_of_range', coalesce(sum(copies) FILTER (WHERE month < 1 OR month > 12), 0) FROM c
  UNION ALL SELECT 'null_revenue', coalesce(sum(copies) FILTER (WHERE revenue IS NULL), 0) FROM c
  UNION ALL SELECT 'nan_revenue', coalesce(sum(copies) FILTER (WHERE {sql_is_nan("revenue")}), 0) FROM c
  UNION ALL SELECT 'negative_revenue', coalesce(sum(copies) FILTER (WHERE revenue < 0), 0) FROM c
  UNION ALL SELECT 'repeated_row', coalesce(sum(copies - 1), 0) FROM c) t
"""
