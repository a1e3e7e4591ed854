"""Compare Spark results with DuckDB over the same Parquet tables."""

import math

import duckdb

TABLES = (
    "campaign_spend", "monthly_revenue", "budget_allocations_and_roi",
    "budget_scenarios", "model_versions", "landed_csv_lines",
)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return round(v, digits - 1 - int(math.floor(math.log10(abs(v)))))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def canonical(rows, digits=10):
    """Rows as a sorted list of tuples, floats rounded to ``digits`` significant digits."""
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, con, sql, digits=10):
    got = canonical(spark_df.collect(), digits)
    want = canonical(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]
