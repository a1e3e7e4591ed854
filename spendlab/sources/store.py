"""Writing derived tables so that readers never see a half-written one.

Plain Parquet tables cannot be replaced in place: an overwrite deletes the old
files before the new ones are committed, and a table cannot be overwritten
while a query reads it. Every replace here therefore writes a complete new
version folder ``<root>/<table>/<version>`` and only then points the catalog
table at it (``ALTER TABLE ... SET LOCATION`` is a single metadata update).
A job stopped half-way leaves an unreferenced folder and the previous version
in place; rerunning it writes a fresh version. One writer per table at a time.

Older version folders are kept; retention is left to the storage's own policy.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "spendlab"


def sql_text(text: str) -> str:
    """``text`` as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def new_version_path(root: str, name: str) -> str:
    """A fresh, time-ordered folder for the next version of a table."""
    token = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{root.rstrip('/')}/{name}/{token}"


def ensure_database(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> None:
    location = f"{root.rstrip('/')}/_catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_text(location)}")


def point_table(
    spark: SparkSession,
    root: str,
    name: str,
    path: str,
    database: str = DEFAULT_DATABASE,
    comment: str | None = None,
) -> None:
    """Make catalog table ``database.name`` read the Parquet folder ``path``."""
    ensure_database(spark, root, database)
    qualified = f"{database}.{name}"
    if spark.catalog.tableExists(qualified):
        current = spark.table(qualified).schema
        fresh = spark.read.parquet(path).schema
        if current.simpleString() == fresh.simpleString():
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION {sql_text(path)}")
            if comment is not None:
                spark.sql(f"COMMENT ON TABLE {qualified} IS {sql_text(comment)}")
            spark.catalog.refreshTable(qualified)
            return
        # A changed schema cannot be swapped by location alone.
        spark.sql(f"DROP TABLE {qualified}")
    described = f" COMMENT {sql_text(comment)}" if comment is not None else ""
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION {sql_text(path)}{described}")


def publish_table(
    df: DataFrame,
    root: str,
    name: str,
    database: str | None = DEFAULT_DATABASE,
    comment: str | None = None,
) -> DataFrame:
    """Replace table ``name`` with the rows of ``df``; return the written version.

    The returned frame reads exactly the version just written, so later
    replacements do not change it.
    """
    path = write_version(df, root, name, database, comment)
    return df.sparkSession.read.parquet(path)


def write_version(
    df: DataFrame,
    root: str,
    name: str,
    database: str | None = DEFAULT_DATABASE,
    comment: str | None = None,
) -> str:
    """Write ``df`` as a new version of table ``name``, publish it, return its folder."""
    path = new_version_path(root, name)
    df.write.parquet(path)
    if database:
        point_table(df.sparkSession, root, name, path, database, comment)
    return path


def current_table(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The published version of a table."""
    return spark.table(f"{database}.{name}")


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def current_location(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest complete version of a table under ``root``, or None.

    The folders themselves say which version is current, so a new process
    finds it too, and tables under different roots never mix.
    """
    jvm = spark._jvm.org.apache.hadoop.fs.Path
    folder = jvm(f"{root.rstrip('/')}/{name}")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    versions = [s.getPath() for s in files.listStatus(folder) if s.isDirectory()]
    complete = [v for v in versions if re.match(r"v\d{20}-", v.getName()) and files.exists(jvm(v, "_SUCCESS"))]
    return max((v.toString() for v in complete), default=None)


def append_rows(
    df: DataFrame, root: str, name: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Append ``df`` to table ``name`` matching columns by name; return the table.

    The rows go into the current version folder in one write job. Its commit
    moves the new files one by one, so a reader at that moment may see some of
    them. A table that ``root`` does not have yet is created from ``df``.
    """
    spark = df.sparkSession
    location = current_location(spark, root, name)
    if location is None:
        return publish_table(df, root, name, database)
    target = spark.read.parquet(location)
    missing = [c for c in target.columns if c not in df.columns]
    if missing:
        raise ValueError(f"rows to append lack columns {missing} of table {name}")
    aligned = df.select(*[df[c].cast(target.schema[c].dataType).alias(c) for c in target.columns])
    aligned.write.mode("append").parquet(location)
    point_table(spark, root, name, location, database)
    return spark.read.parquet(location)


def insert_values(
    spark: SparkSession,
    name: str,
    columns: list[str],
    rows: list[tuple],
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """``INSERT INTO database.name (columns) VALUES ...`` with every value bound as a parameter.

    Values never become SQL text, so quotes in them are plain characters; the
    column list matches values to columns by name.
    """
    if not rows:
        return current_table(spark, name, database)
    args = {}
    tuples = []
    for i, row in enumerate(rows):
        if len(row) != len(columns):
            raise ValueError(f"row {i} has {len(row)} values for {len(columns)} columns")
        marks = []
        for j, value in enumerate(row):
            key = f"v{i}_{j}"
            args[key] = value
            marks.append(f":{key}")
        tuples.append("(" + ", ".join(marks) + ")")
    spark.sql(
        f"INSERT INTO {database}.{name} ({', '.join(columns)}) VALUES {', '.join(tuples)}", args=args
    )
    return current_table(spark, name, database)
