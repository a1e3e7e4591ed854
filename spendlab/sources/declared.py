"""Tables with declared column types, text lengths and a comment.

The catalog keeps the declaration, so an ``INSERT`` with too long a text fails.
Spark itself would cut blanks at the end to make a text fit; writes through
this module fail on those too, and ``split_by_length`` finds such rows first.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlab.config import BUDGET_COLUMNS
from spendlab.sources.store import ensure_database, new_version_path, sql_text


@dataclass(frozen=True)
class Declaration:
    name: str
    columns: Mapping[str, str]  # SQL type by column name
    comment: str | None = None

    @property
    def text_limits(self) -> dict[str, int]:
        found = {name: re.fullmatch(r"VARCHAR\((\d+)\)", kind) for name, kind in self.columns.items()}
        return {name: int(m[1]) for name, m in found.items() if m}

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {kind}" for name, kind in self.columns.items())


BASE_TABLES = (
    Declaration(
        "campaign_spend",
        {
            "campaign": "VARCHAR(60)",
            "channel": "VARCHAR(60)",
            "date": "DATE",
            "total_clicks": "BIGINT",
            "total_cost": "BIGINT",
            "ads_served": "BIGINT",
        },
        "Daily spend per campaign and channel",
    ),
    Declaration(
        "monthly_revenue",
        {"year": "BIGINT", "month": "BIGINT", "revenue": "DOUBLE"},
        "Revenue postings per month",
    ),
    Declaration(
        "budget_allocations_and_roi",
        {"month": "VARCHAR(30)", **{c: "BIGINT" for c in BUDGET_COLUMNS}, "roi": "DOUBLE"},
        "Budgets in thousands of dollars and ROI of the last six months",
    ),
)


def too_long(table: Declaration) -> Column:
    """Whether a row has a text over its limit, in code points, blanks at the end included."""
    over = [F.char_length(c) > limit for c, limit in table.text_limits.items()]
    return F.coalesce(F.greatest(F.lit(False), F.lit(False), *over), F.lit(False))


def split_by_length(df: DataFrame, table: Declaration) -> tuple[DataFrame, DataFrame]:
    """The rows whose texts fit, with the declared columns only, and the others as they are."""
    return df.where(~too_long(table)).select(*table.columns), df.where(too_long(table))


def replace_table(df: DataFrame, root: str, table: Declaration, database: str) -> DataFrame:
    """Create ``database.table`` as declared, or replace its rows, with the rows of ``df``.

    Rows are written to a new folder, and the table is pointed there once they
    are complete. A text over its limit or a value that does not fit its type
    fails the write and leaves the table as it was.
    """
    spark = df.sparkSession
    checked = df.select(
        *(
            F.when(F.char_length(c) > table.text_limits[c], F.raise_error(F.lit(f"{table.name}.{c} is too long"))).otherwise(F.col(c)).alias(c)
            if c in table.text_limits
            else F.col(c).cast(kind).alias(c)
            for c, kind in table.columns.items()
        )
    )
    path = new_version_path(root, table.name)
    checked.write.parquet(path)
    ensure_database(spark, root, database)
    name = f"{database}.{table.name}"
    if spark.catalog.tableExists(name) and declared_types(spark, name) == {c: k.lower() for c, k in table.columns.items()}:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(path)}")
        spark.sql(f"COMMENT ON TABLE {name} IS {sql_text(table.comment or '')}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        comment = f" COMMENT {sql_text(table.comment)}" if table.comment else ""
        spark.sql(f"CREATE TABLE {name} ({table.ddl}) USING parquet LOCATION {sql_text(path)}{comment}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def declared_types(spark: SparkSession, name: str) -> dict[str, str]:
    """SQL type by column as declared, text lengths included."""
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE {name}").collect()}


def table_comment(spark: SparkSession, name: str) -> str | None:
    return spark.catalog.getTable(name).description
