import random
from datetime import date

import pytest

from conftest import ODD, SF
from oracle import assert_same_rows, canonical, duck
from spendlab.operators import spend as ops
from spendlab.plans import refresh
from spendlab.sources.month_digests import collect_digests, digest_months, stale_months
from spendlab.sources.store import current_location

CHANNELS = ["search_engine", "social_media", "video", "email"]


def spend_rows(months, seed=1):
    rng = random.Random(seed)
    return [(date(2020 + m // 12, m % 12 + 1, 1 + i), c, rng.randrange(1000, 90000)) for m in range(months) for i, c in enumerate(CHANNELS)]


def revenue_rows(months):
    return [(2020 + m // 12, m % 12 + 1, float(5000 + 37 * m * m)) for m in range(months)]


def frames(spark, spend, revenue):
    return (
        spark.createDataFrame(spend, "date date, channel string, total_cost bigint"),
        spark.createDataFrame(revenue, "year bigint, month bigint, revenue double"),
    )


def test_only_changed_months_are_rebuilt_and_equal_a_full_rebuild(spark, root):
    spend, revenue = spend_rows(40), revenue_rows(40)

    def run():
        frame, posted = frames(spark, spend, revenue)
        done = refresh.refresh_changed(spark, frame, posted, root)
        table = spark.read.parquet(current_location(spark, f"{root}/tables", refresh.JOINED))
        assert canonical(table.collect()) == canonical(ops.spend_and_revenue_per_month(frame, posted).collect())
        features = spark.read.parquet(current_location(spark, f"{root}/tables", refresh.FEATURES))
        assert canonical(features.collect()) == canonical(ops.budget_features(table).collect())
        return [done[step] for step in (refresh.JOINED, refresh.FEATURES, refresh.MODEL)]

    def versions():
        return [
            current_location(spark, f"{root}/{kind}", name)
            for kind, name in (("tables", refresh.JOINED), ("tables", refresh.FEATURES), ("reports", refresh.MODEL))
        ]

    assert [len(x) for x in run()] == [40, 40, 40]
    first = versions()
    random.Random(2).shuffle(spend)
    assert run() == [{}, {}, {}]
    assert versions() == first

    # A channel that is not listed restates its month; no sum moves, so the later steps rest.
    spend.append((date(2021, 3, 9), "billboard", 700))
    assert run() == [{(2021, 3): "changed"}, {}, {}]
    assert versions()[1:] == first[1:]

    spend[:] = [x for x in spend if (x[0].year, x[0].month) != (2020, 2)] + [(date(2023, 12, 31), c, 5) for c in CHANNELS]
    revenue.append((2023, 12, 1.0))
    expected = {(2020, 2): "removed", (2023, 12): "added"}
    assert run() == [expected | {(2020, 2): "changed"}, expected, expected]
    assert refresh.current_report(spark, root)["test_r2"] is not None


def test_stopped_run_trains_next_time(spark, root, monkeypatch):
    spend, revenue = frames(spark, spend_rows(40), revenue_rows(40))
    train = refresh.train_and_gate_rows

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh, "train_and_gate_rows", stopped)
    with pytest.raises(RuntimeError):
        refresh.refresh_changed(spark, spend, revenue, root)
    monkeypatch.setattr(refresh, "train_and_gate_rows", train)
    done = refresh.refresh_changed(spark, spend, revenue, root)
    assert [len(done[s]) for s in (refresh.JOINED, refresh.FEATURES, refresh.MODEL)] == [0, 0, 40]


def test_digests_see_moved_values_and_repeats(spark):
    def digests(*rows):
        return collect_digests(digest_months(spark.createDataFrame(rows, "year int, month int, a string, b string"), ["a", "b"]))

    base = digests((2020, 1, "x", None), (2020, 1, None, "y"), (None, 1, "x", "x"))
    assert base == digests((2020, 1, None, "y"), (2020, 1, "x", None))
    assert stale_months(base, digests((2020, 1, None, "x"), (2020, 1, None, "y"))) == {(2020, 1): "changed"}
    assert stale_months(base, digests((2020, 1, None, "y"), (2020, 1, None, "y"))) == {(2020, 1): "changed"}


@pytest.mark.parametrize("folder", [SF, ODD])
def test_late_spend_names_its_months(spark, folder):
    assert_same_rows(refresh.refresh_stale_months(spark, folder), duck(folder), refresh.REFRESH_STALE_MONTHS_SQL)
