"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlab.operators.ordering import materialize


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free hash sum: equal for equal sets of links."""
    hashed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link, where root is its component's smallest node.

    ``links`` holds two columns of one orderable type; direction, repeats and
    self-links do not matter. Each step reattaches neighbours to the smallest
    node they can see (Kiveris et al., 2014), so the table never outgrows the
    links it started from and a few steps suffice. Every step is checkpointed.
    """
    a, b = (F.col(c) for c in links.columns)
    current = materialize(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where("high <> low")
        .distinct()
    )
    seen = _fingerprint(current)
    while seen[0]:
        both = current.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            current.select("low", "high")
        )
        nearest = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (
            both.join(nearest, "node")
            .where("other > node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .distinct()
        )
        lowest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = (
            large.join(lowest, "high")
            .where("low <> root")
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
            .union(lowest)
            .distinct()
        )
        current = materialize(small)
        last, seen = seen, _fingerprint(current)
        if last == seen:
            break
    leaves = current.select(F.col("high").alias("node"), F.col("low").alias("root"))
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return leaves.union(roots)
