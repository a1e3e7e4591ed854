"""Spend metrics per campaign, channel and month.

All are single hash aggregates with map-side partial aggregation. The hot
``brand_always_on_all_channels`` campaign (a tenth of all rows) therefore
reaches the shuffle as one partial row per task and month, not as its raw
rows, so no reducer receives a skewed share of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlab.config import LISTED_CHANNELS
from spendlab.functions.columns import month_of, safe_ratio, year_of


def listed_rows(spend: DataFrame, channels: Sequence[str] = LISTED_CHANNELS) -> DataFrame:
    """Rows whose channel is one of the listed values exactly (pushed into the scan)."""
    return spend.where(F.col("channel").isin(list(channels)))


def campaign_month_spend(spend: DataFrame) -> DataFrame:
    """Rows, cost, clicks and impressions per campaign and calendar month."""
    return spend.groupBy(
        F.col("campaign"), year_of("date").alias("year"), month_of("date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("total_clicks").alias("total_clicks"),
        F.sum("ads_served").alias("ads_served"),
    )


def revenue_per_campaign(
    spend: DataFrame, parts: DataFrame, channels: Sequence[str] = LISTED_CHANNELS
) -> DataFrame:
    """Spend, credited revenue and revenue per dollar of each campaign; NULL is one campaign.

    ``parts`` has a row per month with each channel's part of the revenue in
    ``<channel>_part``. The part is shared out over the channel's rows of that
    month by cost; a channel without net spend credits nothing.
    """
    keys = ["year", "month", "channel"]
    costs = (
        listed_rows(spend, channels)
        .where(F.col("total_cost").isNotNull() & F.col("date").isNotNull())
        .groupBy("campaign", year_of("date").alias("year"), month_of("date").alias("month"), "channel")
        .agg(F.sum("total_cost").alias("cost"))
    )
    by_channel = F.inline(F.array(*(F.struct(F.lit(c).alias("channel"), F.col(f"{c}_part").alias("part")) for c in channels)))
    totals = costs.groupBy(*keys).agg(F.sum("cost").alias("channel_cost"))
    # One row per month and channel, however many campaigns there are.
    rates = parts.select("year", "month", by_channel).join(totals, keys).select(
        *keys, F.coalesce(safe_ratio("part", "channel_cost"), F.lit(0.0)).alias("rate")
    )
    return costs.join(F.broadcast(rates), keys).groupBy("campaign").agg(
        F.sum("cost").alias("spend"), F.sum(F.col("rate") * F.col("cost")).alias("revenue")
    ).select("campaign", "spend", "revenue", safe_ratio("revenue", "spend").alias("revenue_per_dollar"))


def channel_efficiency_per_month(spend: DataFrame, channels: Sequence[str] = LISTED_CHANNELS) -> DataFrame:
    """Cost per click and clicks per thousand impressions per listed channel and month."""
    sums = listed_rows(spend, channels).where(F.col("date").isNotNull()).groupBy(
        year_of("date").alias("year"), month_of("date").alias("month"), F.col("channel")
    ).agg(
        F.sum("total_cost").alias("total_cost"),
        F.sum("total_clicks").alias("total_clicks"),
        F.sum("ads_served").alias("ads_served"),
    )
    return sums.select(
        "year", "month", "channel", "total_cost", "total_clicks", "ads_served",
        safe_ratio("total_cost", "total_clicks").alias("cost_per_click"),
        safe_ratio(F.col("total_clicks") * F.lit(1000), "ads_served").alias("clicks_per_thousand_ads"),
    )


def channel_mix_per_month(spend_monthly: DataFrame, channels: Sequence[str] = LISTED_CHANNELS) -> DataFrame:
    """Each listed channel's share of the month's listed spend (a NULL sum counts as 0)."""
    filled = {c: F.coalesce(F.col(c), F.lit(0)) for c in channels}
    total = sum((filled[c] for c in channels[1:]), filled[channels[0]])
    keyed = spend_monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    return keyed.select(
        "year", "month", total.cast("bigint").alias("total"),
        *[safe_ratio(filled[c], total).alias(f"{c}_share") for c in channels],
    )


def approx_active_campaigns_per_month(
    spend: DataFrame, channels: Sequence[str] = LISTED_CHANNELS, relative_sd: float = 0.01
) -> DataFrame:
    """Approximate distinct campaigns per month and listed channel (HyperLogLog++).

    The sketches merge map-side, so memory per group is fixed by the relative
    error, not by the number of campaigns. Spark keeps the registers dense, so
    each map task ships about 12 KB per group at 1%; halving the error
    quadruples that shuffle. At 1% a 5% miss is a five-sigma event.
    """
    rows = listed_rows(spend, channels).where(F.col("date").isNotNull() & F.col("campaign").isNotNull())
    return rows.groupBy(
        year_of("date").alias("year"), month_of("date").alias("month"), F.col("channel")
    ).agg(F.approx_count_distinct("campaign", relative_sd).alias("campaigns"))


def approx_cost_quantiles(
    spend: DataFrame,
    channels: Sequence[str] = LISTED_CHANNELS,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Exact row count and approximate p50, p90, p99 of daily row cost per listed channel.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most n / ``accuracy``.
    """
    rows = listed_rows(spend, channels).where(F.col("total_cost").isNotNull())
    q = rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("total_cost", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{round(x * 100)}" for x in quantiles]
    return q.select("channel", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def revenue_per_spend_dollar(
    spend_and_revenue: DataFrame, channels: Sequence[str] = LISTED_CHANNELS
) -> DataFrame:
    """Per joined month: listed spend (NULL sums count as 0), revenue, and revenue per dollar spent."""
    filled = [F.coalesce(F.col(c), F.lit(0)) for c in channels]
    total = sum(filled[1:], filled[0])
    return spend_and_revenue.select(
        "year", "month", total.cast("bigint").alias("total_spend"), "revenue",
        safe_ratio("revenue", total).alias("revenue_per_dollar"),
    )


def channel_spend_trend(spend_monthly: DataFrame, channels: Sequence[str] = LISTED_CHANNELS) -> DataFrame:
    """Per listed channel and month: spend, the previous calendar month's spend and the % change.

    The wide table is unpivoted to (channel, month) rows and compared with the
    previous row of the same channel; that row only counts when it is the
    previous calendar month. Windows are partitioned by channel over month-grain
    rows, so each holds one row per month.
    """
    long = spend_monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull()).unpivot(
        ["year", "month"], list(channels), "channel", "spend"
    )
    index = F.col("year") * 12 + F.col("month") - 1
    w = Window.partitionBy("channel").orderBy("year", "month")
    prev_index = F.lag(index).over(w)
    prev_spend = F.lag("spend").over(w)
    out = long.select(
        "year", "month", "channel", "spend",
        F.when(prev_index == index - 1, prev_spend).alias("previous_spend"),
    )
    change = F.try_divide(
        (F.col("spend") - F.col("previous_spend")).cast("double"),
        F.when(F.col("previous_spend") != 0, F.col("previous_spend").cast("double")),
    ) * F.lit(100.0)
    return out.withColumn("change_pct", change)


CAMPAIGN_MONTH_SPEND_SQL = """
SELECT campaign, CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
       count(*) AS rows, CAST(sum(total_cost) AS BIGINT) AS total_cost,
       CAST(sum(total_clicks) AS BIGINT) AS total_clicks, CAST(sum(ads_served) AS BIGINT) AS ads_served
FROM campaign_spend GROUP BY 1, 2, 3
"""

CHANNEL_EFFICIENCY_PER_MONTH_SQL = """
WITH s AS (
  SELECT CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month, channel,
         CAST(sum(total_cost) AS BIGINT) AS total_cost, CAST(sum(total_clicks) AS BIGINT) AS total_clicks,
         CAST(sum(ads_served) AS BIGINT) AS ads_served
  FROM campaign_spend
  WHERE date IS NOT NULL AND channel IN ('search_engine', 'social_media', 'video', 'email')
  GROUP BY 1, 2, 3)
SELECT *, CASE WHEN total_clicks = 0 THEN NULL ELSE CAST(total_cost AS DOUBLE) / total_clicks END AS cost_per_click,
       CASE WHEN ads_served = 0 THEN NULL ELSE 1000.0 * total_clicks / ads_served END AS clicks_per_thousand_ads
FROM s
"""


def _channel_mix_sql() -> str:
    from spendlab.operators.spend import SPEND_PER_MONTH_SQL

    return f"""
WITH s AS (SELECT year, month, coalesce(search_engine, 0) AS a, coalesce(social_media, 0) AS b,
                  coalesce(video, 0) AS c, coalesce(email, 0) AS d
           FROM ({SPEND_PER_MONTH_SQL}) w WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT year, month, CAST(a + b + c + d AS BIGINT) AS total,
       CASE WHEN a + b + c + d = 0 THEN NULL ELSE CAST(a AS DOUBLE) / (a + b + c + d) END AS search_engine_share,
       CASE WHEN a + b + c + d = 0 THEN NULL ELSE CAST(b AS DOUBLE) / (a + b + c + d) END AS social_media_share,
       CASE WHEN a + b + c + d = 0 THEN NULL ELSE CAST(c AS DOUBLE) / (a + b + c + d) END AS video_share,
       CASE WHEN a + b + c + d = 0 THEN NULL ELSE CAST(d AS DOUBLE) / (a + b + c + d) END AS email_share
FROM s
"""


CHANNEL_MIX_PER_MONTH_SQL = _channel_mix_sql()


def _revenue_per_dollar_sql() -> str:
    from spendlab.operators.spend import SPEND_AND_REVENUE_PER_MONTH_SQL

    return f"""
WITH j AS ({SPEND_AND_REVENUE_PER_MONTH_SQL}),
t AS (SELECT year, month, revenue,
             coalesce(search_engine, 0) + coalesce(social_media, 0) + coalesce(video, 0) + coalesce(email, 0) AS s
      FROM j)
SELECT year, month, CAST(s AS BIGINT) AS total_spend, revenue,
       CASE WHEN s = 0 THEN NULL ELSE revenue / s END AS revenue_per_dollar
FROM t
"""


def _channel_trend_sql() -> str:
    from spendlab.operators.spend import SPEND_PER_MONTH_SQL

    return f"""
WITH w AS ({SPEND_PER_MONTH_SQL}),
l AS (UNPIVOT (SELECT * FROM w WHERE year IS NOT NULL AND month IS NOT NULL)
      ON search_engine, social_media, video, email INTO NAME channel VALUE spend),
p AS (SELECT year, month, channel, spend,
             lag(year * 12 + month - 1) OVER (PARTITION BY channel ORDER BY year, month) AS prev_index,
             lag(spend) OVER (PARTITION BY channel ORDER BY year, month) AS prev_spend
      FROM l)
SELECT year, month, channel, spend,
       CASE WHEN prev_index = year * 12 + month - 2 THEN prev_spend END AS previous_spend,
       CASE WHEN prev_index = year * 12 + month - 2 AND prev_spend <> 0
            THEN CAST(spend - prev_spend AS DOUBLE) / prev_spend * 100 END AS change_pct
FROM p
"""


REVENUE_PER_SPEND_DOLLAR_SQL = _revenue_per_dollar_sql()
CHANNEL_SPEND_TREND_SQL = _channel_trend_sql()
