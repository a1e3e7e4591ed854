import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, canonical, duck
from conftest import ODD, SF
from spendlab.operators import audit, metrics, spend
from spendlab.sources import tables
from spendlab.plans import incremental, loads, monthly, quality
from spendlab.plans import metrics as metrics_jobs

FOLDERS = [SF, ODD]

QUERIES = {
    "spend_by_month_channel": (monthly.spend_by_month_channel, spend.SPEND_BY_MONTH_CHANNEL_SQL),
    "revenue_by_month": (monthly.revenue_by_month, spend.REVENUE_BY_MONTH_SQL),
    "spend_and_revenue_sql": (monthly.spend_and_revenue_sql, spend.SPEND_AND_REVENUE_PER_MONTH_SQL),
    "incomplete_months": (monthly.incomplete_months, spend.INCOMPLETE_MONTHS_SQL),
    "unmatched_months": (monthly.unmatched_months, spend.UNMATCHED_MONTHS_SQL),
    "campaign_month_spend": (metrics_jobs.campaign_month_spend, metrics.CAMPAIGN_MONTH_SPEND_SQL),
    "channel_efficiency_per_month": (metrics_jobs.channel_efficiency_per_month, metrics.CHANNEL_EFFICIENCY_PER_MONTH_SQL),
    "channel_mix_per_month": (metrics_jobs.channel_mix_per_month, metrics.CHANNEL_MIX_PER_MONTH_SQL),
    "channel_spelling_audit": (quality.channel_spelling_audit, audit.CHANNEL_SPELLING_AUDIT_SQL),
    "unlisted_channel_spend": (quality.unlisted_channel_spend, audit.UNLISTED_CHANNEL_SPEND_SQL),
    "duplicate_spend_rows": (quality.duplicate_spend_rows, audit.DUPLICATE_SPEND_ROWS_SQL),
    "late_arrivals_per_month": (quality.late_arrivals_per_month, audit.LATE_ARRIVALS_PER_MONTH_SQL),
    "revenue_per_spend_dollar": (metrics_jobs.revenue_per_spend_dollar, metrics.REVENUE_PER_SPEND_DOLLAR_SQL),
    "channel_spend_trend": (metrics_jobs.channel_spend_trend, metrics.CHANNEL_SPEND_TREND_SQL),
    "row_counts": (metrics_jobs.row_counts, tables.ROW_COUNTS_SQL),
    "preview_spend": (monthly.preview_spend, monthly.PREVIEW_SPEND_SQL),
    "sort_spend_per_month": (monthly.sort_spend_per_month, monthly.SORT_SPEND_PER_MONTH_SQL),
}

WRITING = {
    "spend_per_month": (monthly.spend_per_month, spend.SPEND_PER_MONTH_SQL),
    "spend_and_revenue_per_month": (monthly.spend_and_revenue_per_month, spend.SPEND_AND_REVENUE_PER_MONTH_SQL),
    "budget_features": (monthly.budget_features, spend.BUDGET_FEATURES_SQL),
    "validate_campaign_spend": (quality.validate_campaign_spend, audit.VALIDATE_CAMPAIGN_SPEND_SQL),
    "validate_monthly_revenue": (quality.validate_monthly_revenue, audit.VALIDATE_MONTHLY_REVENUE_SQL),
    "export_features_parquet": (loads.export_features_parquet, spend.BUDGET_FEATURES_SQL),
    "upsert_spend_and_revenue": (incremental.upsert_spend_and_revenue, spend.SPEND_AND_REVENUE_PER_MONTH_SQL),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, folder, name):
    fn, sql = QUERIES[name]
    assert_same_rows(fn(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(WRITING))
def test_writing_jobs_match_reference_sql(spark, folder, name, root):
    fn, sql = WRITING[name]
    assert_same_rows(fn(spark, folder, root=root), duck(folder), sql)


SPEND_DDL = (
    "campaign string, channel string, date date, total_clicks bigint, total_cost bigint, "
    "ads_served bigint, loaded_at timestamp"
)


def spend_rows(spark, rows):
    """Spend rows made up for a test, all landed at the same time."""
    loaded = dt.datetime(2024, 1, 5, 10, 0, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(*r, loaded) for r in rows], SPEND_DDL)


def test_pivot_keeps_months_without_listed_channels(spark):
    rows = [
        ("a", "display", dt.date(2024, 1, 3), 1, 10, 5),
        ("a", "Video", dt.date(2024, 2, 3), 1, 20, 5),
        ("a", "video", dt.date(2024, 3, 3), 1, None, 5),
        ("a", "video", dt.date(2024, 3, 4), 1, -7, 5),
        ("a", None, None, 1, 30, 5),
        ("a", "email", dt.date(2024, 3, 9), 1, 4, 5),
    ]
    got = {(r["year"], r["month"]): r for r in spend.spend_per_month(spend_rows(spark, rows)).collect()}
    assert set(got) == {(2024, 1), (2024, 2), (2024, 3), (None, None)}
    assert got[(2024, 1)]["video"] is None and got[(2024, 2)]["video"] is None
    assert got[(2024, 3)]["video"] == -7 and got[(2024, 3)]["email"] == 4
    assert got[(2024, 3)]["search_engine"] is None
    assert all(got[(None, None)][c] is None for c in ("search_engine", "social_media", "video", "email"))


def test_pivot_totals_equal_listed_totals(spark):
    src = spark.read.parquet(f"{SF}/campaign_spend.parquet")
    wide = spend.spend_per_month(src).agg(*[F.sum(c).alias(c) for c in ("search_engine", "social_media", "video", "email")]).first()
    long = src.where(F.col("channel").isin("search_engine", "social_media", "video", "email")).groupBy("channel").agg(F.sum("total_cost").alias("t"))
    assert {r["channel"]: r["t"] for r in long.collect()} == wide.asDict()


def test_join_drops_null_and_one_sided_months(spark):
    spend_df = spend_rows(spark, [("a", "video", dt.date(2024, 1, 3), 1, 10, 5), ("a", "video", None, 1, 3, 5),
                                   ("a", "email", dt.date(2024, 2, 3), 1, 2, 5)])
    revenue = spark.createDataFrame([(2024, 1, 5.0), (2024, 1, 2.5), (None, None, 9.0), (2023, 12, 1.0)],
                                    "year bigint, month bigint, revenue double")
    rows = spend.spend_and_revenue_per_month(spend_df, revenue).collect()
    assert [(r["year"], r["month"], r["video"], r["revenue"]) for r in rows] == [(2024, 1, 10, 7.5)]


def test_revenue_sum_keeps_nan_and_all_null(spark):
    revenue = spark.createDataFrame(
        [(2024, 1, 1.0), (2024, 1, float("nan")), (2024, 2, None), (2024, 13, 4.0)],
        "year bigint, month bigint, revenue double")
    got = {(r["year"], r["month"]): r["revenue"] for r in spend.revenue_by_month(revenue).collect()}
    assert got[(2024, 1)] != got[(2024, 1)] and got[(2024, 2)] is None and got[(2024, 13)] == 4.0


def test_features_drop_incomplete_and_nan_months(spark):
    joined = spark.createDataFrame(
        [(2024, 1, 1, 2, 3, 4, 5.0), (2024, 2, None, 2, 3, 4, 5.0), (2024, 3, 1, 2, 3, 4, float("nan")),
         (2024, 4, 1, 2, 3, 4, 5.0)],
        "year bigint, month bigint, search_engine bigint, social_media bigint, video bigint, email bigint, revenue double")
    feats = spend.budget_features(joined).collect()
    assert len(feats) == 2 and feats[0] == feats[1] and "year" not in feats[0].asDict()
    missing = {r["month"]: r["missing"] for r in spend.incomplete_months(joined).collect()}
    assert missing == {2: ["search_engine"], 3: ["revenue"]}


def test_parameterized_sql_treats_values_as_text(spark):
    src = spend_rows(spark, [("a", "x' OR '1'='1", dt.date(2024, 1, 3), 1, 10, 5),
                             ("a", "video", dt.date(2024, 1, 4), 1, 3, 5)])
    revenue = spark.createDataFrame([(2024, 1, 5.0)], "year bigint, month bigint, revenue double")
    rows = spend.spend_and_revenue_sql(src, revenue, ["x' OR '1'='1", "social_media", "video", "email"]).collect()
    assert rows[0]["search_engine"] == 10 and rows[0]["video"] == 3


def test_preview_and_sorted_positions(spark):
    preview = monthly.preview_spend(spark, SF).collect()
    assert [r["position"] for r in preview] == list(range(1, 11))
    keys = [(r["year"] is not None, r["year"], r["month"], r["channel"] or "") for r in preview]
    assert keys == sorted(keys)
    ordered = monthly.sort_spend_per_month(spark, SF).collect()
    assert [r["position"] for r in ordered] == list(range(1, len(ordered) + 1))
    assert ordered[0]["year"] is None
    years = [(r["year"], r["month"]) for r in ordered[1:]]
    assert years == sorted(years)


def test_upsert_merge_is_idempotent(spark, root):
    src = spark.read.parquet(f"{SF}/campaign_spend.parquet")
    revenue = spark.read.parquet(f"{SF}/monthly_revenue.parquet")
    cut = F.timestamp_seconds(F.lit(int(incremental.DEFAULT_CUTOFF.timestamp())))
    table = spend.spend_and_revenue_per_month(src.where(F.col("loaded_at") < cut), revenue)
    late = src.where(F.col("loaded_at") >= cut)
    once = incremental.merge_spend(table, late, src, revenue)
    twice = incremental.merge_spend(once, late, src, revenue)
    full = spend.spend_and_revenue_per_month(src, revenue)
    assert canonical(once.collect()) == canonical(full.collect()) == canonical(twice.collect())


def test_approximate_metrics_stay_within_bounds(spark):
    src = spark.read.parquet(f"{SF}/campaign_spend.parquet")
    listed = src.where(F.col("channel").isin("search_engine", "social_media", "video", "email"))
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in listed.where(F.col("date").isNotNull() & F.col("campaign").isNotNull())
        .groupBy(F.year("date"), F.month("date"), "channel").agg(F.countDistinct("campaign")).collect()
    }
    for r in metrics_jobs.approx_active_campaigns_per_month(spark, SF).collect():
        e = exact[(r["year"], r["month"], r["channel"])]
        assert abs(r["campaigns"] - e) <= 0.05 * e
    costs = {}
    for r in listed.where(F.col("total_cost").isNotNull()).select("channel", "total_cost").collect():
        costs.setdefault(r[0], []).append(r[1])
    for r in metrics_jobs.approx_cost_quantiles(spark, SF).collect():
        values = sorted(costs[r["channel"]])
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_row_counts(spark):
    got = {r["table_name"]: r["row_count"] for r in metrics_jobs.row_counts(spark, SF).collect()}
    con = duck(SF)
    for name, count in got.items():
        assert count == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]


def test_trend_only_compares_consecutive_months(spark):
    wide = spark.createDataFrame(
        [(2023, 12, 100, None, 1, 0), (2024, 1, 150, 5, 1, 7), (2024, 3, 30, 5, 2, 7)],
        "year bigint, month bigint, search_engine bigint, social_media bigint, video bigint, email bigint")
    got = {(r["channel"], r["year"], r["month"]): r for r in metrics.channel_spend_trend(wide).collect()}
    assert got[("search_engine", 2024, 1)]["change_pct"] == 50.0
    assert got[("search_engine", 2024, 3)]["previous_spend"] is None
    assert got[("social_media", 2024, 1)]["previous_spend"] is None
    assert got[("email", 2024, 1)]["previous_spend"] == 0 and got[("email", 2024, 1)]["change_pct"] is None


def test_monthly_pivot_matches_brute_force_on_random_rows(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    channels = st.sampled_from(["search_engine", "social_media", "video", "email", "Video", " email", "display", None])
    dates = st.one_of(st.none(), st.dates(min_value=dt.date(2023, 11, 1), max_value=dt.date(2024, 2, 28)))
    costs = st.one_of(st.none(), st.integers(min_value=-50, max_value=500))
    row = st.tuples(st.sampled_from(["a", "b", None]), channels, dates, costs)

    @settings(max_examples=8, deadline=None)
    @given(st.lists(row, min_size=1, max_size=60))
    def check(rows):
        df = spend_rows(spark, [(c, ch, d, 1, cost, 1) for c, ch, d, cost in rows])
        got = {(r["year"], r["month"]): tuple(r[c] for c in ("search_engine", "social_media", "video", "email"))
               for r in spend.spend_per_month(df).collect()}
        want = {}
        for _, ch, d, cost in rows:
            key = (d.year, d.month) if d else (None, None)
            sums = want.setdefault(key, [None] * 4)
            if ch in ("search_engine", "social_media", "video", "email") and cost is not None:
                i = ("search_engine", "social_media", "video", "email").index(ch)
                sums[i] = (sums[i] or 0) + cost
        assert got == {k: tuple(v) for k, v in want.items()}

    check()
