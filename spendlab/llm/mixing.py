"""Mix sources to target weights under a limit on how often a document may repeat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlab.llm.running import with_running_totals
from spendlab.operators.ordering import materialize

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SEED = 42
#: The plan goes to every task if it has no more sources than this.
BROADCAST_SOURCES = 100_000


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of sources (``source_size``, ``weight``; one row per source).

    The budget is shared by weight, but no target exceeds ``max_epochs`` times
    its source's size; what such sources leave goes to the others by weight.
    Sources reach their limit in order of limit per weight, so running sums in
    that order give the final water level at once. A source that fills up
    takes its limit; every other takes weight times the level.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.lit(float(budget)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    leveled = sources.withColumn("_cap", cap).withColumn("_level", level)
    full = F.col("_cap") <= F.col("weight") * F.col("_level")
    final = F.max(F.when(~full, F.col("_level"))).over(Window.partitionBy())
    return leveled.withColumn(
        "target", F.when(full, F.col("_cap")).otherwise(F.col("weight") * final)
    ).drop("_cap", "_level")


def mixing_plan(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    source_col: str,
    weights: Sequence[float],
    share: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """One row per source: its size, target, whole repetitions, and the last draw of the part taken once more."""
    rows = materialize(
        docs.select(
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            F.xxhash64(F.lit(seed), id_col, text_col).alias("draw"),
        )
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn(
        "weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), place % len(weights))
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    targets = water_fill(weighted, share * total, max_epochs)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = materialize(targets.withColumn("whole", F.floor(ratio)))
    ordered = with_running_totals(
        rows, [F.col("source"), F.col("draw")], {"to": F.col("size")}
    )
    starts = targets.select(
        F.col("source").alias("_source"),
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("part"),
        F.coalesce(
            F.sum("source_size").over(
                Window.orderBy(F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("start"),
    )
    # A row belongs to the part if its middle lies before the part's end.
    inside = F.col("to") - F.col("start") - F.col("size") / 2 < F.col("part")
    last = (
        ordered.join(starts, F.col("source").eqNullSafe(F.col("_source")))
        .where(inside)
        .groupBy("_source")
        .agg(F.max("draw").alias("last_draw"))
    )
    return targets.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` inside a struct ``doc``, with ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes count words (0 for a NULL text). The mix takes ``share`` times the
    words of all sources. Sources sorted by name, NULL last, get the
    ``weights`` in turn, repeating; see ``water_fill`` for the limit. Each
    document is taken as often as its source's target holds the whole source,
    and once more if a seeded draw puts it into the remaining part, so a
    source's words miss its target by half a document at most. Reruns draw
    alike. Rows with the same id and text are drawn alike too, so where such
    rows repeat, the miss is up to half the words of all of them. Documents without words count
    nothing and follow their source's whole repetitions and draw.
    """
    plan = mixing_plan(docs, id_col, text_col, source_col, weights, share, max_epochs, seed)
    plan = materialize(plan.withColumnRenamed("source", "_source"))
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    own = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
        docs[source_col].alias("_of"),
        F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]).alias("_draw"),
    )
    once_more = F.coalesce((F.col("_draw") <= F.col("last_draw")).cast("int"), F.lit(0))
    return own.join(plan, F.col("_of").eqNullSafe(F.col("_source"))).select(
        "doc", "size", "source_size", "target", (F.col("whole") + once_more).cast("int").alias("copies")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it."""
    taken = mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("doc.*")
