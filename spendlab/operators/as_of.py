"""Join each row with the latest row of another table at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlab.operators.ordering import materialize


def join_as_of(rows: DataFrame, changes: DataFrame, time: str, changed_at: str, ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with a last column ``change``: the latest row of ``changes`` at or before ``time``, as a struct.

    Of changes at the same moment, the greatest in ``ties`` counts. A row
    before the first change, or without a time, gets NULL; changes without a
    time never apply. Both tables are sorted by time together, over range
    partitions, and the latest change is carried forward inside each partition
    and from one to the next. No row is compared with more than one change, and
    rows of the same moment may spread over several partitions.
    """
    change = F.struct(*(changes[c] for c in changes.columns))
    row = F.struct(*(rows[c] for c in rows.columns))
    early = changes.where(F.col(changed_at).isNotNull()).select(
        F.col(changed_at).alias("at"), F.lit(0).alias("kind"), F.struct(*(F.col(t) for t in ties or [changed_at])).alias("tie"), change.alias("change")
    )
    late = rows.select(F.col(time).alias("at"), F.lit(1).alias("kind"), row.alias("row"))
    events = early.unionByName(late, allowMissingColumns=True).orderBy("at", "kind", "tie", F.rand(0))
    placed = materialize(
        events.drop("tie").withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    )
    latest = F.last("change", ignorenulls=True)
    # One row per partition of the sort.
    carried = placed.groupBy("part").agg(F.max_by("change", F.when(F.col("kind") == 0, F.col("place"))).alias("own"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("part", F.last("own", ignorenulls=True).over(before).alias("carried"))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    found = placed.withColumn("change", latest.over(inside)).where("kind = 1").join(F.broadcast(carried), "part")
    applies = F.when(F.col("at").isNotNull(), F.coalesce("change", "carried"))
    return found.select("row.*", applies.alias("change"))
