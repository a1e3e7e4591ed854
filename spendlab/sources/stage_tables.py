"""Tables that grow by whole loads, each of which readers see complete or not at all.

A load writes its valid rows, its bad lines and the names of its files into one
folder of the stage's table, and a single rename makes all three visible. A
load that stops before the rename leaves only a hidden folder, so the next run
takes the same files again; after it, their names keep them from being taken
twice. This relies on a storage that renames folders in one step, as HDFS does.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlab.sources.landed_csv import Stage
from spendlab.sources.store import DEFAULT_DATABASE, current_location, ensure_database, new_version_path

#: What a load holds: typed rows, quarantined lines with their reason, and the loaded files.
ROWS, BAD_LINES, FILES = "rows", "bad_lines", "files"
FILE_KEYS = ["landing", "file_name"]


def _schema(stage: Stage) -> str:
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in stage.schema]
    return ", ".join([*fields, "landing string", "file_name string", "line_no bigint", "line string", "reason string", "loaded_at timestamp"])


def loads_table(stage: Stage) -> str:
    return f"{stage.name}_loads"


def stored(spark: SparkSession, root: str, stage: Stage, part: str) -> DataFrame:
    """One part of everything loaded into a stage's table so far; empty before the first load."""
    location = current_location(spark, root, loads_table(stage))
    schema = f"{_schema(stage)}, load string, part string"
    if location is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(location).where(F.col("part") == part)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(old).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.rename(path(old), path(new)):
        raise OSError(f"could not rename {old}")


def append_load(parsed: DataFrame, files: DataFrame, root: str, stage: Stage, landing: str) -> None:
    """Append parsed lines (see ``parse_lines``) and the names of their files as one load.

    Without files there is nothing to load, and the table stays as it is.
    """
    spark = parsed.sparkSession
    if files.isEmpty():
        return
    valid = F.col("reason").isNull()
    kinds = [
        parsed.where(valid).drop("stage", "line").withColumn("part", F.lit(ROWS)),
        parsed.where(~valid).select("file_name", "line_no", "line", "reason", F.lit(BAD_LINES).alias("part")),
        files.select("file_name", F.lit(FILES).alias("part")),
    ]
    batch = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kinds)
    batch = batch.withColumns({"landing": F.lit(landing), "loaded_at": F.current_timestamp()})
    token = uuid.uuid4().hex
    location = current_location(spark, root, loads_table(stage))
    if location is None:
        # The first load commits the table's folder as a whole.
        location = new_version_path(root, loads_table(stage))
        batch.withColumn("load", F.lit(token)).write.partitionBy("load", "part").parquet(location)
    else:
        batch.write.partitionBy("part").parquet(f"{location}/_load-{token}")
        _rename(spark, f"{location}/_load-{token}", f"{location}/load={token}")
    publish_stage(spark, root, stage)


def publish_stage(spark: SparkSession, root: str, stage: Stage, database: str = DEFAULT_DATABASE) -> None:
    """Name the stage's valid rows in the catalog: a view over the table's folder with the stage's own columns."""
    ensure_database(spark, root, database)
    name = f"{database}.{stage.name}"
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join([*(f"`{f.name}`" for f in stage.fields), "loaded_at"])
    folder = current_location(spark, root, loads_table(stage)).replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{folder}` WHERE part = '{ROWS}'")


def new_files(files: DataFrame, root: str, stage: Stage, landing: str) -> DataFrame:
    """The rows of ``files`` (file_name, ...) whose file is not loaded from this landing yet."""
    done = stored(files.sparkSession, root, stage, FILES).where(F.col("landing") == landing)
    return files.join(done.select("file_name"), "file_name", "left_anti")


def load_report(spark: SparkSession, root: str, stage: Stage, landing: str) -> DataFrame:
    """(stage, file_name, data_lines, bad_lines, loaded_rows) for every file loaded from a landing, read from the table."""

    def per_file(part: str, name: str) -> DataFrame:
        rows = stored(spark, root, stage, part).where(F.col("landing") == landing)
        return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias(name))

    counts = per_file(FILES, "loads").join(per_file(BAD_LINES, "bad"), "file_name", "left")
    counts = counts.join(per_file(ROWS, "good"), "file_name", "left").fillna(0, ["bad", "good"])
    return counts.select(
        F.lit(stage.name).alias("stage"),
        "file_name",
        (F.col("bad") + F.col("good")).alias("data_lines"),
        F.col("bad").alias("bad_lines"),
        F.col("good").alias("loaded_rows"),
    )
