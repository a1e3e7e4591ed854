"""Digests of source rows per month, stored with each version of a derived table.

A digest does not depend on the order of rows, so it stays the same when files
are compacted or rewritten, and changes when a row is added, removed or edited.
Comparing the digests of today's sources with those stored beside a table tells
which of its months are stale, without sorting or joining source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlab.sources.store import current_location, path_exists

#: (year, month) -> (number of rows, sum of their hashes)
Digests = dict[tuple[int, int], tuple[int, int]]

_SCHEMA = "year bigint, month bigint, rows bigint, digest decimal(38,0)"


def digest_months(rows: DataFrame, columns: list[str], source: str = "") -> DataFrame:
    """(year, month, rows, digest) over the named columns; rows without a month are left out.

    ``rows`` has ``year`` and ``month``. Spark's hash skips NULLs, so whether a
    column is NULL is hashed too. ``source`` tells equal rows of two tables apart.
    """
    parts = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return (
        rows.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy(F.col("year").cast("bigint").alias("year"), F.col("month").cast("bigint").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.xxhash64(F.lit(source), *parts).cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest"),
        )
    )


def collect_digests(*digests: DataFrame) -> Digests:
    """The digests of one or more sources added up: one entry per calendar month."""
    found: Digests = {}
    for frame in digests:
        for year, month, rows, digest in frame.collect():
            n, total = found.get((year, month), (0, 0))
            found[year, month] = (n + rows, total + int(digest))
    return found


def _beside(root: str, name: str, location: str) -> str:
    return f"{root.rstrip('/')}/{name}_inputs/{location.rstrip('/').rsplit('/', 1)[-1]}"


def store_digests(spark: SparkSession, root: str, name: str, digests: Digests) -> None:
    """Keep the digests that the current version of table ``name`` was built from."""
    location = current_location(spark, root, name)
    rows = [(*month, n, digest) for month, (n, digest) in sorted(digests.items())]
    # Spark takes decimals from Python only as Decimal, so they travel as text.
    frame = spark.createDataFrame([(y, m, n, str(d)) for y, m, n, d in rows], "year long, month long, rows long, digest string")
    frame.withColumn("digest", F.col("digest").cast("decimal(38,0)")).coalesce(1).write.parquet(_beside(root, name, location))


def stored_digests(spark: SparkSession, root: str, name: str) -> Digests | None:
    """What the current version was built from; None without a version or where a run stopped before saying so."""
    location = current_location(spark, root, name)
    if location is None or not path_exists(spark, f"{_beside(root, name, location)}/_SUCCESS"):
        return None
    return collect_digests(spark.read.schema(_SCHEMA).parquet(_beside(root, name, location)))


def stale_months(old: Digests | None, new: Digests) -> dict[tuple[int, int], str]:
    """Months whose source rows were ``added``, ``changed`` or ``removed`` since ``old``."""
    old = old or {}
    found = {m: "changed" if m in old else "added" for m in new if new[m] != old.get(m)}
    return found | {m: "removed" for m in old if m not in new}
