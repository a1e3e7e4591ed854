"""Loading jobs: landed CSV files into typed tables, and Parquet exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlab.operators import spend as spend_ops
from spendlab.operators.ordering import materialize
from spendlab.session import workspace
from spendlab.sources import declared
from spendlab.sources import landed_csv as csv
from spendlab.sources.stage_tables import append_load, load_report, new_files
from spendlab.sources.store import new_version_path, publish_table
from spendlab.sources.tables import SourceTables


def _tables(spark: SparkSession, root: str | None) -> str:
    return f"{root or workspace(spark)}/tables"


def _append(parsed: DataFrame, files: DataFrame, stage: csv.Stage, tables: str, landing: str) -> None:
    """Load the parsed lines of those files that this landing has not loaded yet, as one commit."""
    fresh = materialize(new_files(files, tables, stage, landing))
    append_load(parsed.join(fresh.select("file_name"), "file_name", "left_semi"), fresh, tables, stage, landing)


def _load_stage(spark: SparkSession, folder: str, stage: csv.Stage, root: str | None) -> DataFrame:
    """Validate a stage's landed lines, then load the files not loaded before.

    Returns every valid data line of the landing. Valid rows, bad lines and the
    names of the files enter the stage's table together, so a stopped load
    loses nothing and a rerun repeats nothing.
    """
    lines = SourceTables(spark, folder).landed_csv_lines
    parsed = materialize(csv.parse_stage_lines(lines, stage))
    _append(parsed, _files_of(lines, stage), stage, _tables(spark, root), folder)
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *[f.name for f in stage.fields])


def _files_of(lines: DataFrame, stage: csv.Stage) -> DataFrame:
    return lines.where(F.col("stage") == stage.name).select("file_name").distinct()


def load_csv_folder(spark: SparkSession, folder: str, stage: csv.Stage, root: str | None = None) -> DataFrame:
    """Load the CSV files below ``folder`` that are new, and report on every file loaded from there so far.

    Each file is loaded exactly once, however often the job runs or wherever it
    stops. Bad lines are set aside with their file and reason, and do not stop
    the load. Only the names of new files reach the driver, which also lists
    them for Spark's reader.
    """
    tables = _tables(spark, root)
    fresh = materialize(new_files(csv.list_files(spark, folder), tables, stage, folder))
    paths = [row["path"] for row in fresh.select("path").collect()]
    if paths:
        parsed = csv.parse_lines(csv.data_lines_of_files(spark, paths, stage), stage)
        append_load(materialize(parsed), fresh, tables, stage, folder)
    return load_report(spark, tables, stage, folder)


def load_campaign_spend_csv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validate landed campaign-spend lines, quarantine the bad ones, append the valid rows."""
    return _load_stage(spark, folder, csv.CAMPAIGN_SPEND_STAGE, root)


def load_monthly_revenue_csv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validate landed revenue lines, quarantine the bad ones, append the valid rows."""
    return _load_stage(spark, folder, csv.MONTHLY_REVENUE_STAGE, root)


def csv_bad_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every bad landed data line with its reason, published as the quarantine table."""
    bad = csv.bad_lines(SourceTables(spark, folder).landed_csv_lines)
    return publish_table(bad, _tables(spark, root), "csv_bad_lines")


def csv_strict_load_status(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load each stage all-or-nothing: a stage with any bad line leaves its table untouched.

    The per-stage status is a two-row aggregate; each stage that passes is
    appended to its table in one commit. Files that were loaded before
    are not loaded again.
    """
    lines = SourceTables(spark, folder).landed_csv_lines
    stages = list(csv.STAGES.values())
    # Each stage is parsed once; its status and its rows both come from that parse.
    parsed = {s.name: materialize(csv.parse_stage_lines(lines, s)) for s in stages}
    status = materialize(csv.status_of(lines, list(parsed.values())))
    tables = _tables(spark, root)
    for row in status.where(F.col("loaded")).collect():
        stage = csv.STAGES.get(row["stage"])
        if stage is None:
            continue
        _append(parsed[stage.name], _files_of(lines, stage), stage, tables, folder)
    return status


def csv_to_spend_and_revenue(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Monthly spend and revenue of the landed files: typed tables first, then the join of what they hold.

    The typed tables are rebuilt from all landed lines, so a rerun gives the
    same rows. Bad lines go to the quarantine table with their reason.
    """
    lines = SourceTables(spark, folder).landed_csv_lines
    tables = _tables(spark, root)
    publish_table(csv.bad_lines(lines), tables, "csv_bad_lines")
    spend, revenue = (
        publish_table(csv.valid_rows(lines, stage).drop("file_name", "line_no"), tables, f"{stage.name}_rebuilt")
        for stage in (csv.CAMPAIGN_SPEND_STAGE, csv.MONTHLY_REVENUE_STAGE)
    )
    return publish_table(spend_ops.spend_and_revenue_per_month(spend, revenue), tables, "spend_and_revenue_from_csv")


def exchange_campaign_spend(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write campaign spend to CSV files and read them back unchanged."""
    spend = SourceTables(spark, folder).campaign_spend
    path = new_version_path(f"{root or workspace(spark)}/exports", "campaign_spend_csv")
    csv.write_exchange_files(spend, path)
    return csv.read_exchange_files(spark, path, spend.schema)


def export_features_parquet(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the training rows as a Parquet export and read the export back.

    Each export is a new folder under ``<root>/exports``; the catalog table
    ``spendlab_exports.marketing_budgets_features`` points at the latest one.
    """
    src = SourceTables(spark, folder)
    features = spend_ops.budget_features(
        spend_ops.spend_and_revenue_per_month(src.campaign_spend, src.monthly_revenue)
    ).select(
        F.col("search_engine").cast("bigint"), F.col("social_media").cast("bigint"),
        F.col("video").cast("bigint"), F.col("email").cast("bigint"), F.col("revenue").cast("double"),
    )
    base = root or workspace(spark)
    return publish_table(features, f"{base}/exports", "marketing_budgets_features", database="spendlab_exports")


def create_base_tables(
    spark: SparkSession, folder: str, root: str | None = None, database: str = "spendlab_base"
) -> DataFrame:
    """Create the base tables with declared types, fill them, and count the rows of each.

    Rows with too long a text go to the table ``<name>_too_long``, whole.
    """
    tables = _tables(spark, root)
    counts = []
    for table in declared.BASE_TABLES:
        rows, long_rows = declared.split_by_length(SourceTables(spark, folder).get(table.name), table)
        stored = declared.replace_table(rows, tables, table, database)
        set_aside = publish_table(long_rows, tables, f"{table.name}_too_long", database)
        count = F.count(F.lit(1))
        counts.append(
            stored.agg(count.alias("rows"))
            .crossJoin(set_aside.agg(count.alias("too_long_rows")))
            .select(F.lit(table.name).alias("table_name"), "rows", "too_long_rows")
        )
    return reduce(DataFrame.union, counts)


# Reference SQL (DuckDB dialect) for ``create_base_tables``, used by the tests.
CREATE_BASE_TABLES_SQL = """
SELECT 'campaign_spend' AS table_name, count(*) - count_if(length(campaign) > 60 OR length(channel) > 60) AS rows,
       count_if(length(campaign) > 60 OR length(channel) > 60) AS too_long_rows FROM campaign_spend
UNION ALL SELECT 'monthly_revenue', count(*), 0 FROM monthly_revenue
UNION ALL SELECT 'budget_allocations_and_roi', count(*) - count_if(length(month) > 30), count_if(length(month) > 30)
FROM budget_allocations_and_roi
"""
