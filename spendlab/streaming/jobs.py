"""Structured Streaming jobs over landed files.

Each job reads a folder that landed files keep arriving in, keeps its progress
in a checkpoint folder, and can be stopped and restarted at any point without
losing or double counting rows:

* ``run_spend_per_month`` keeps the wide monthly spend table current. It is a
  streaming aggregation with no watermark, so a row landing however late still
  updates its month; the state holds one row per calendar month, which stays
  small however much spend arrives. Each micro-batch's changed months replace
  their rows in the result table, published as a new version. Replaying a
  batch after a failure writes the same values again, so the upsert is
  idempotent.
* ``run_dedup_spend`` drops exact repeated rows. Each micro-batch is made
  distinct and compared with the clean rows of the same landing months, which
  are partitions of the clean table, and of these only with rows loaded between
  the batch's first and last: repeats share ``loaded_at``. There is no
  watermark, so a row that arrives late is kept, and a replayed batch adds
  nothing that is already there.
* ``run_score_scenarios`` scores what-if budgets as they are submitted. It is
  a stateless projection with the model and baseline ROI fixed at start, and
  also writes through the exactly-once file sink.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlab.ml.regression import LinearModel
from spendlab.operators import scenarios as scenario_ops
from spendlab.operators import spend as spend_ops
from spendlab.operators.ordering import materialize
from spendlab.sources.store import current_location, path_exists, publish_table

#: Partition column of the clean spend table.
LANDING_MONTH = "loaded_month"

SPEND_SCHEMA = T.StructType(
    [
        T.StructField("campaign", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("total_clicks", T.LongType()),
        T.StructField("total_cost", T.LongType()),
        T.StructField("ads_served", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("planner", T.StringType()),
        T.StructField("searchengine", T.LongType()),
        T.StructField("socialmedia", T.LongType()),
        T.StructField("video", T.LongType()),
        T.StructField("email", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)


@dataclass
class StreamRun:
    """Where a streaming job keeps its progress and how much it reads per batch."""

    source: str
    checkpoint: str
    files_per_batch: int = 1
    available_now: bool = True  # process what has landed, then stop
    processing_time: str | None = None  # or keep running on this interval


def _read(spark: SparkSession, run: StreamRun, schema: T.StructType) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", run.files_per_batch)
        .parquet(run.source)
    )


def _start(writer, run: StreamRun):
    writer = writer.option("checkpointLocation", run.checkpoint)
    if run.available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=run.processing_time or "1 minute").start()


def _months_equal(left: DataFrame, right: DataFrame):
    return left["year"].eqNullSafe(right["year"]) & left["month"].eqNullSafe(right["month"])


def upsert_months(spark: SparkSession, changed: DataFrame, root: str, table: str) -> DataFrame:
    """Replace the rows of the changed months in ``table`` and publish the result."""
    location = current_location(spark, root, table)
    if location is None:
        merged = changed
    else:
        current = spark.read.parquet(location)
        kept = current.join(changed, _months_equal(current, changed), "left_anti")
        merged = kept.unionByName(changed)
    return publish_table(merged, root, table)


def run_spend_per_month(
    spark: SparkSession, run: StreamRun, root: str, table: str = "streaming_spend_per_month"
):
    """Maintain ``table`` as spend_per_month over every spend row landed so far.

    ``table`` names the result in the catalog; a stream and its checkpoint own
    that name, so a new stream over other files needs a new name.
    """
    monthly = spend_ops.spend_per_month(_read(spark, run, SPEND_SCHEMA))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # One row per month; the merge uses it twice.
        upsert_months(batch.sparkSession, materialize(batch), root, table)

    return _start(monthly.writeStream.outputMode("update").foreachBatch(apply), run)


def possible_repeats(clean: DataFrame, fresh: DataFrame) -> DataFrame:
    """The rows of ``clean`` that rows of ``fresh`` may repeat: same landing months, and loaded in the same span."""
    at = F.unix_micros("loaded_at")
    # One row per calendar month of the batch, so that only those partitions are read.
    spans = fresh.groupBy(LANDING_MONTH).agg(F.min(at).alias("first"), F.max(at).alias("last")).collect()
    dated = [s for s in spans if s[LANDING_MONTH] is not None]
    wanted = F.col(LANDING_MONTH).isNull() if len(dated) < len(spans) else F.lit(False)
    if dated:
        first, last = min(s["first"] for s in dated), max(s["last"] for s in dated)
        in_span = F.col("loaded_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        wanted = wanted | (F.col(LANDING_MONTH).isin([s[LANDING_MONTH] for s in dated]) & in_span)
    return clean.where(wanted)


def append_unseen(batch: DataFrame, output: str) -> None:
    """Append the distinct rows of ``batch`` that the clean table at ``output`` does not have."""
    spark, columns = batch.sparkSession, batch.columns
    fresh = materialize(batch.distinct().withColumn(LANDING_MONTH, F.year("loaded_at") * 100 + F.month("loaded_at")))
    if fresh.isEmpty():
        return
    if path_exists(spark, output):
        clean = possible_repeats(spark.read.schema(fresh.schema).parquet(output), fresh)
        same = reduce(and_, (fresh[c].eqNullSafe(clean[c]) for c in columns))
        fresh = fresh.join(clean, same, "left_anti")
    fresh.hint("rebalance", LANDING_MONTH).write.mode("append").partitionBy(LANDING_MONTH).parquet(output)


def clean_spend(spark: SparkSession, output: str) -> DataFrame:
    """The distinct spend rows that ``run_dedup_spend`` has written; none if no row has landed yet."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], SPEND_SCHEMA)
    return spark.read.schema(SPEND_SCHEMA).parquet(output).drop(LANDING_MONTH)


def run_dedup_spend(spark: SparkSession, run: StreamRun, output: str):
    """Write each distinct spend row once to ``output``, partitioned by landing month."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_unseen(batch, output)

    return _start(_read(spark, run, SPEND_SCHEMA).writeStream.foreachBatch(apply), run)


def run_score_scenarios(
    spark: SparkSession,
    run: StreamRun,
    output: str,
    model: LinearModel,
    baseline_roi: float | None,
):
    """Append each submitted scenario's prediction to the Parquet folder ``output``."""
    scenarios = _read(spark, run, SCENARIO_SCHEMA)
    baseline = F.lit(baseline_roi).cast("double")
    scored = scenario_ops.score(scenarios, model, baseline).select(
        "scenario_id", "predicted_revenue", "predicted_roi", "change_pct"
    )
    return _start(scored.writeStream.outputMode("append").format("parquet").option("path", output), run)
