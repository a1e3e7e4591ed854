"""Reading the source tables.

Source tables are Parquet, one folder or file per table under a data folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan, so a
job that touches three of seven columns reads three.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlab.config import SOURCE_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one source table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


class SourceTables:
    """The project's source tables under one folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def row_counts(spark: SparkSession, folder: str, names: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Row count of each named table, repeated rows and rows with nulls included.

    Each count is a separate scan whose aggregate Spark answers from Parquet
    footers where it can; the union runs them as one job.
    """
    parts = [
        read_table(spark, folder, name)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


def row_count(df: DataFrame) -> DataFrame:
    """Row count as a one-row frame (lazy, unlike ``DataFrame.count``)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


# Reference SQL (DuckDB dialect): the same counts, used by the tests.
ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in SOURCE_TABLES
)
