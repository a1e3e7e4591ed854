import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import ODD, SF
from spendlab.plans import loads
from spendlab.sources import landed_csv as lc
from spendlab.sources import stage_tables
from spendlab.sources.store import current_location

LINES_DDL = "stage string, file_name string, line_no bigint, line string"


def brute_force(stage, line):
    """Reference check written with Python's csv module and the same field rules."""
    field = r'"(?:[^"]|"")*"|[^,"]*'
    if not re.fullmatch(f"(?:{field})(?:,(?:{field}))*", line):
        return "field_count", None
    fields = next(csv.reader([line], strict=True))
    kinds = [f.kind for f in lc.STAGES[stage].fields]
    if len(fields) != len(kinds):
        return "field_count", None
    out = []
    for f, k in zip(fields, kinds):
        if f == "":
            out.append(None)
        elif k == "date":
            try:
                ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f) and dt.date.fromisoformat(f)
            except ValueError:
                ok = None
            if not ok:
                return "bad_date", None
            out.append(ok)
        elif k == "integer":
            if not re.fullmatch(r"-?[0-9]+", f) or not -(2 ** 63) <= int(f) < 2 ** 63:
                return "bad_integer", None
            out.append(int(f))
        elif k == "number":
            if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", f):
                return "bad_number", None
            out.append(float(f))
        else:
            out.append(f)
    return None, tuple(out)


@pytest.mark.parametrize("folder", [SF, ODD])
def test_loads_and_quarantine_match_brute_force(spark, folder, root):
    lines = pq.read_table(f"{folder}/landed_csv_lines.parquet").to_pylist()
    want_bad, want_good = {}, {}
    for r in lines:
        if r["line_no"] == 1 or r["line"] == "" or r["stage"] not in lc.STAGES:
            continue
        reason, values = brute_force(r["stage"], r["line"])
        key = (r["file_name"], r["line_no"])
        if reason:
            want_bad[key] = reason
        else:
            want_good[key] = values
    got_bad = {(r["file_name"], r["line_no"]): r["reason"] for r in loads.csv_bad_lines(spark, folder, root=root).collect()}
    assert got_bad == want_bad
    got_good = {}
    for job in (loads.load_campaign_spend_csv, loads.load_monthly_revenue_csv):
        for r in job(spark, folder, root=root).collect():
            values = tuple(r)[2:]
            got_good[(r["file_name"], r["line_no"])] = values
    assert got_good == want_good


# Made-up landed lines for the test, covering each rule.
EDGE_LINES = [
    ("campaign_spend", "f1", 1, "CAMPAIGN,CHANNEL,DATE,TOTAL_CLICKS,TOTAL_COST,ADS_SERVED"),
    ("campaign_spend", "f1", 2, '"brand, ""big"" push",video,2024-02-29,1,-2,3'),
    ("campaign_spend", "f1", 3, ""),
    ("campaign_spend", "f1", 4, "a,video,2021-02-30,1,2,3"),
    ("campaign_spend", "f1", 5, "a,video,2021-02-03,1,2.5,3"),
    ("campaign_spend", "f1", 6, "a,video,2021-02-03,1,1,234.50,3"),
    ("campaign_spend", "f1", 7, '"unbalanced,video,2021-02-03,1,2,3'),
    ("campaign_spend", "f1", 8, " a ,,,,,"),
    ("campaign_spend", "f1", 9, "a,video,2021-2-3,n/a,2,3"),
    ("campaign_spend", "f1", 10, "a,video,2021-02-03,99999999999999999999,2,3"),
    ("campaign_spend", "f1", 11, "a,video,2021-02-03, 1,2,3"),
    ("monthly_revenue", "f2", 1, "YEAR,MONTH,REVENUE"),
    ("monthly_revenue", "f2", 2, "2024,13,-10.25"),
    ("monthly_revenue", "f2", 3, "2024,March,1.0"),
    ("monthly_revenue", "f2", 4, "2024,3,1."),
    ("monthly_revenue", "f2", 5, ",,"),
    ("monthly_revenue", "f2", 6, "2024,3,1e5"),
]


def test_edge_lines(spark):
    lines = spark.createDataFrame(EDGE_LINES, LINES_DDL)
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in lc.bad_lines(lines).collect()}
    assert bad == {
        ("f1", 4): "bad_date", ("f1", 5): "bad_integer", ("f1", 6): "field_count", ("f1", 7): "field_count",
        ("f1", 9): "bad_date", ("f1", 10): "bad_integer", ("f1", 11): "bad_integer",
        ("f2", 3): "bad_integer", ("f2", 4): "bad_number", ("f2", 6): "bad_number",
    }
    good = {r["line_no"]: r for r in lc.valid_rows(lines, lc.CAMPAIGN_SPEND_STAGE).collect()}
    assert good[2]["campaign"] == 'brand, "big" push' and good[2]["date"] == dt.date(2024, 2, 29)
    assert good[2]["total_cost"] == -2
    assert good[8]["campaign"] == " a " and good[8]["channel"] is None and good[8]["date"] is None
    rev = {r["line_no"]: r for r in lc.valid_rows(lines, lc.MONTHLY_REVENUE_STAGE).collect()}
    assert rev[2]["month"] == 13 and rev[2]["revenue"] == -10.25
    assert rev[5]["year"] is None and rev[5]["revenue"] is None
    status = {r["stage"]: r for r in lc.stage_status(lines).collect()}
    assert status["campaign_spend"]["data_lines"] == 9 and status["campaign_spend"]["bad_lines"] == 7
    assert not status["campaign_spend"]["loaded"] and status["monthly_revenue"]["loaded_rows"] == 0


def test_strict_load_leaves_tables_unchanged_on_abort(spark, root):
    status = {r["stage"]: r for r in loads.csv_strict_load_status(spark, SF, root=root).collect()}
    for stage, r in status.items():
        rows = stage_tables.stored(spark, f"{root}/tables", lc.STAGES[stage], stage_tables.ROWS).count()
        if r["loaded"]:
            assert rows == r["data_lines"] == r["loaded_rows"]
        else:
            assert rows == 0
            assert r["loaded_rows"] == 0 and r["bad_lines"] > 0


def landed(spark, folder, lines):
    """A made-up landing of one revenue file."""
    rows = [("monthly_revenue", "monthly_revenue/a.csv", i, line) for i, line in enumerate(["YEAR,MONTH,REVENUE", *lines], 1)]
    spark.createDataFrame(rows, LINES_DDL).write.parquet(f"{folder}/landed_csv_lines.parquet")
    return str(folder)


def test_landings_and_roots_do_not_mix(spark, tmp_path):
    one = landed(spark, tmp_path / "one", ["2024,1,1.5", "2024,2,2.5"])
    two = landed(spark, tmp_path / "two", ["2024,3,3.5"])
    counts = []
    for landing, root in ((one, "a"), (one, "a"), (two, "a"), (two, "b")):
        loads.csv_strict_load_status(spark, landing, root=str(tmp_path / root))
        loads.load_monthly_revenue_csv(spark, landing, root=str(tmp_path / root))
        counts.append(stage_tables.stored(spark, str(tmp_path / root / "tables"), lc.MONTHLY_REVENUE_STAGE, stage_tables.ROWS).count())
    assert counts == [2, 2, 3, 1]


def test_odd_lines(spark):
    lines = ["2024,3,1.5\r", '"","",""', "," * 200_000, "2024,3,1.5"]
    frame = spark.createDataFrame([("monthly_revenue", "f", i, x) for i, x in enumerate(lines, 2)], LINES_DDL)
    assert {r.line_no: r.reason for r in lc.bad_lines(frame).collect()} == {2: "bad_number", 4: "field_count"}
    empty = {r.line_no: r for r in lc.valid_rows(frame, lc.MONTHLY_REVENUE_STAGE).collect()}[3]
    assert (empty.year, empty.month, empty.revenue) == (None, None, None)


def test_monthly_tables_from_landed_files(spark, root):
    out = loads.csv_to_spend_and_revenue(spark, SF, root=root)
    stored = {n: spark.read.parquet(current_location(spark, f"{root}/tables", f"{n}_rebuilt")) for n in lc.STAGES}
    months = {(r.year, r.month): r.revenue for r in stored["monthly_revenue"].groupBy("year", "month").agg(F.sum("revenue").alias("revenue")).collect()}
    assert out.count() > 0
    assert all(r.revenue == pytest.approx(months[r.year, r.month]) for r in out.collect())


def test_exchange_files_keep_every_value(spark, tmp_path):
    texts = ['a,"b"', "back\\slash\\", 'q\\"', "line\nbreak\r\n", "  blanks ", "", None, "null", '""', "é🙂", "#x", "\r"]
    frame = spark.createDataFrame([(t, i, None) for i, t in enumerate(texts)] * 2, "t string, n long, d date")
    lc.write_exchange_files(frame, str(tmp_path / "x"))
    back = lc.read_exchange_files(spark, str(tmp_path / "x"), frame.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, frame.collect()))
    (tmp_path / "bad.csv").write_text("t,n,d\na,1.5,\n")
    with pytest.raises(Exception):
        lc.read_exchange_files(spark, str(tmp_path / "bad.csv"), frame.schema).select("t").collect()


def test_exchange_files_stay_small(spark, tmp_path):
    rows = spark.range(2 * lc.RECORDS_PER_FILE + 1).coalesce(1)
    lc.write_exchange_files(rows, str(tmp_path / "x"))
    back = lc.read_exchange_files(spark, str(tmp_path / "x"), rows.schema)
    per_file = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sorted(per_file) == [1, lc.RECORDS_PER_FILE, lc.RECORDS_PER_FILE]


def test_csv_files_read_with_schema_and_failfast(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.csv").write_text("YEAR,MONTH,REVENUE\n2024,1,10.5\n2024,2,\n")
    rows = lc.read_csv_files(spark, str(good), lc.MONTHLY_REVENUE_STAGE).collect()
    assert [(r["year"], r["month"], r["revenue"]) for r in rows] == [(2024, 1, 10.5), (2024, 2, None)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "b.csv").write_text("YEAR,MONTH,REVENUE\n2024,March,1.0\n")
    with pytest.raises(Exception):
        lc.read_csv_files(spark, str(bad), lc.MONTHLY_REVENUE_STAGE).collect()


def test_quoted_fields_round_trip(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    import io

    text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n"), max_size=12)
    rows_strategy = st.lists(st.tuples(text, text), min_size=1, max_size=40)

    @settings(max_examples=8, deadline=None)
    @given(rows_strategy)
    def check(rows):
        lines = []
        for i, (campaign, channel) in enumerate(rows, start=2):
            buf = io.StringIO()
            csv.writer(buf, lineterminator="").writerow([campaign, channel, "2024-01-31", "1", "-2", "3"])
            lines.append(("campaign_spend", "f", i, buf.getvalue()))
        df = spark.createDataFrame(lines, LINES_DDL)
        got = {r["line_no"]: (r["campaign"], r["channel"]) for r in lc.valid_rows(df, lc.CAMPAIGN_SPEND_STAGE).collect()}
        assert lc.bad_lines(df).count() == 0
        # The writer leaves an empty field unquoted, which reads back as NULL.
        for i, (campaign, channel) in enumerate(rows, start=2):
            assert got[i] == (campaign or None, channel or None)

    check()


def test_reloading_skips_files_already_loaded(spark, root):
    from spendlab.sources.store import current_table

    first = loads.load_monthly_revenue_csv(spark, SF, root=root).count()
    loaded = current_table(spark, "monthly_revenue").count()
    again = loads.load_monthly_revenue_csv(spark, SF, root=root).count()
    assert first == again == loaded
    assert current_table(spark, "monthly_revenue").count() == loaded


def test_csv_files_with_another_delimiter(spark, tmp_path):
    folder = tmp_path / "semicolon"
    folder.mkdir()
    # Made-up landed file using semicolons; a quoted field keeps its semicolon.
    (folder / "c.csv").write_text(
        'CAMPAIGN;CHANNEL;DATE;TOTAL_CLICKS;TOTAL_COST;ADS_SERVED\n"spring; promo";video;2024-03-01;5;70;900\n'
    )
    rows = lc.read_csv_files(spark, str(folder), lc.CAMPAIGN_SPEND_STAGE, sep=";").collect()
    assert [(r["campaign"], r["channel"], r["total_cost"]) for r in rows] == [("spring; promo", "video", 70)]
