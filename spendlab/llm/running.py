"""Running totals over a global order without moving all rows to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlab.operators.ordering import materialize


def with_running_totals(
    df: DataFrame, order: Sequence[Column], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add one BIGINT column per entry of ``amounts``: its sum up to and including each row.

    The rows are sorted across range partitions and checkpointed once, so that
    both later passes see the same partitions. Each row then adds the running
    sum inside its partition to the total of the partitions before it. Only
    one row per partition is ever ordered in a single task. Make ``order``
    total up to identical rows; many equal keys would share one partition.
    """
    placed = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_part").agg(*(F.sum(v).alias(f"_before_{k}") for k, v in amounts.items()))
    # One row per partition of the sort, so its size is the partition count.
    offsets = sums.select(
        "_part", *(F.coalesce(F.sum(f"_before_{k}").over(before), F.lit(0)).alias(f"_before_{k}") for k in amounts)
    )
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    local = placed.withColumns({k: F.sum(v).over(inside) for k, v in amounts.items()})
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumns({k: F.col(k) + F.col(f"_before_{k}") for k in amounts})
        .drop("_part", "_row", *(f"_before_{k}" for k in amounts))
    )
