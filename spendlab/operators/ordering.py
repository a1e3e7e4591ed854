"""Global row positions without moving all rows to one task.

``row_number()`` over an unpartitioned window sends every row through a single
task. ``with_positions`` instead range-partitions and sorts the rows (a normal
distributed sort), counts the rows of each sorted partition, turns those
counts into starting offsets (one row per partition, so a tiny frame), and
adds each row's index within its partition to its partition's offset.

The sorted, tagged rows are checkpointed to the shared checkpoint folder once,
so the counting pass and the numbering pass see the same partitions even if a
recomputation would sample different range boundaries. A seeded random value
breaks ties last, so many rows with equal keys still spread over several range
partitions; callers make the order total up to identical rows, which are
interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlab.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based BIGINT position following ``order`` (make it total for stable ties)."""
    tagged = materialize(
        df.orderBy(*order, F.rand(0))
        .withColumn("_pos_part", F.spark_partition_id())
        .withColumn("_pos_id", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id puts the partition index in the upper bits and
    # the row's index within the partition in the lower 33 bits.
    local_index = F.col("_pos_id").bitwiseAND(F.lit((1 << 33) - 1))
    offsets = (
        tagged.groupBy("_pos_part")
        .agg(F.count(F.lit(1)).alias("_pos_rows"))
        .select(
            "_pos_part",
            (
                F.sum("_pos_rows").over(
                    Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
                )
            ).alias("_pos_offset"),
        )
    )
    # One row per partition of the sort: bounded by the partition count.
    return (
        tagged.join(F.broadcast(offsets), "_pos_part")
        .withColumn(name, F.coalesce(F.col("_pos_offset"), F.lit(0)) + local_index + F.lit(1))
        .drop("_pos_part", "_pos_id", "_pos_offset")
    )
