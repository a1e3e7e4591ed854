"""Loading folders of CSV files, written here with made-up revenue lines."""

import os

import pytest

from spendlab.plans import loads
from spendlab.sources import stage_tables
from spendlab.sources.landed_csv import MONTHLY_REVENUE_STAGE as REVENUE
from spendlab.sources.store import current_table

HEADER = "YEAR,MONTH,REVENUE"


def put(folder, name, *lines, end="\n"):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(end.join(lines).encode())


def load(spark, folder, root):
    """(data lines, bad lines, loaded rows) by file name."""
    report = loads.load_csv_folder(spark, str(folder), REVENUE, root).collect()
    assert len({r.file_name for r in report}) == len(report)
    return {os.path.basename(r.file_name): (r.data_lines, r.bad_lines, r.loaded_rows) for r in report}


def months(spark, root):
    return sorted(r.month for r in stage_tables.stored(spark, f"{root}/tables", REVENUE, stage_tables.ROWS).collect())


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "landing"
    put(folder, "a.csv", HEADER, "2024,1,1.5", "", "2024,x,1", HEADER, "2024,2,-3", "2024,2,-3", "")
    put(folder, "more/b 1.csv", HEADER, "2024,3,7", end="\r\n")
    put(folder, "header only.csv", HEADER)
    put(folder, "nothing.csv", "")
    put(folder, "all bad.csv", HEADER, "1,234.50,2,3", " ")
    return folder


EXPECTED = {"a.csv": (5, 2, 3), "b%201.csv": (1, 0, 1), "header%20only.csv": (0, 0, 0), "all%20bad.csv": (2, 2, 0)}


def test_each_file_is_loaded_once(spark, landing, root):
    assert load(spark, landing, root) == EXPECTED
    assert load(spark, landing, root) == EXPECTED
    put(landing, "c.csv", HEADER, "2024,9,1")
    assert load(spark, landing, root) == EXPECTED | {"c.csv": (1, 0, 1)}
    assert months(spark, root) == [1, 2, 2, 3, 9]
    assert current_table(spark, "monthly_revenue").columns == ["year", "month", "revenue", "loaded_at"]
    assert current_table(spark, "monthly_revenue").count() == 5
    bad = stage_tables.stored(spark, f"{root}/tables", REVENUE, stage_tables.BAD_LINES).collect()
    assert sorted((os.path.basename(r.file_name), r.line, r.reason) for r in bad) == [
        ("a.csv", "2024,x,1", "bad_integer"), ("a.csv", HEADER, "bad_integer"),
        ("all%20bad.csv", " ", "field_count"), ("all%20bad.csv", "1,234.50,2,3", "field_count"),
    ]


def test_stopped_loads_lose_and_double_nothing(spark, landing, root, monkeypatch):
    put(landing, "c.csv", HEADER, "2024,9,1")

    def stop(*args):
        raise RuntimeError("stopped")

    publish, rename = stage_tables.publish_stage, stage_tables._rename
    # The first load is stopped after its rows are in place, the second before.
    monkeypatch.setattr(stage_tables, "publish_stage", stop)
    with pytest.raises(RuntimeError):
        load(spark, landing, root)
    monkeypatch.setattr(stage_tables, "publish_stage", publish)
    assert load(spark, landing, root) == EXPECTED | {"c.csv": (1, 0, 1)}
    put(landing, "d.csv", HEADER, "2024,10,1")
    monkeypatch.setattr(stage_tables, "_rename", stop)
    with pytest.raises(RuntimeError):
        load(spark, landing, root)
    assert months(spark, root) == [1, 2, 2, 3, 9]
    monkeypatch.setattr(stage_tables, "_rename", rename)
    assert load(spark, landing, root)["d.csv"] == (1, 0, 1)
    assert months(spark, root) == [1, 2, 2, 3, 9, 10]


def test_large_files_are_split(spark, tmp_path, root):
    folder = tmp_path / "large"
    lines = [f"2024,{1 + i % 12},{i}" for i in range(5000)]
    put(folder, "a.csv", HEADER, *lines)
    put(folder, "b.csv", lines[0], *lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 7000)
    try:
        assert load(spark, folder, root) == {"a.csv": (5000, 0, 5000), "b.csv": (5000, 0, 5000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
