"""Cut an ordered corpus into shards of near-equal bytes that keep equal texts together."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlab.llm.running import with_running_totals
from spendlab.operators.ordering import materialize

#: Capacities tried per round of the search; each round divides the range by this number plus one.
TRIED_AT_ONCE = 63


def text_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes; NULL texts share the empty digest, which no text has."""
    return F.coalesce(F.unhex(F.sha2(text.cast("binary"), 256)), F.lit(b""))


def _reach(groups: DataFrame, largest: int, limits: list[int]) -> list[int]:
    """For each limit, the last group end at or before it (0 if there is none), in one job."""
    steps = sorted(set(limits))
    near = groups.where(F.col("end") > steps[0] - largest).where(F.col("end") <= steps[-1])
    # The limits go in as one array, so that every job of the search runs the same compiled code.
    below = F.size(F.filter(F.lit(steps), lambda x: x < F.col("end")))
    found = dict(near.groupBy(below.alias("step")).agg(F.max("end")).collect())
    last = dict(zip(steps, accumulate((found.get(i, 0) for i in range(len(steps))), max), strict=True))
    return [last[x] for x in limits]


def _cuts(groups: DataFrame, total: int, largest: int, capacities: list[int], shards: int) -> list[list[int]]:
    """Where greedy filling ends each shard but the last: one row of ends per capacity.

    Once the corpus is used up, the remaining shards end at ``total`` too.
    """
    ends = [[0] * len(capacities)]
    for _ in range(shards - 1):
        limits = [min(e + c, total) for e, c in zip(ends[-1], capacities, strict=True)]
        ends.append(_reach(groups, largest, limits))
    return [list(x) for x in zip(*ends[1:], strict=True)] or [[] for _ in capacities]


def shard_ends(groups: DataFrame, shards: int) -> list[int]:
    """Group ends after which to cut so that the largest shard is as small as possible.

    ``groups`` has one row per atomic group: ``size`` and ``end``, the running
    total of sizes in corpus order. A capacity is feasible if filling shards
    greedily needs no more than ``shards`` of them. Feasibility only turns from
    no to yes as capacity grows, so the range is searched by division, with
    several capacities tested by the same jobs. Only ends at the tested cuts
    reach the driver.
    """
    total, largest = groups.agg(F.max("end"), F.max("size")).first()
    if not total:
        return [0] * (shards - 1)
    share = -(-total // shards)
    low, high = max(share, largest) - 1, share + largest
    while high - low > 1:
        step = max(1, (high - low) // (TRIED_AT_ONCE + 1))
        tried = list(range(low + step, high, step))[: TRIED_AT_ONCE + 1]
        ends = _cuts(groups, total, largest, tried, shards)
        feasible = [total - (e[-1] if e else 0) <= c for e, c in zip(ends, tried, strict=True)]
        first = feasible.index(True) if True in feasible else len(tried)
        low, high = (tried[first - 1] if first else low), (tried[first] if first < len(tried) else high)
    return _cuts(groups, total, largest, [high], shards)[0]


def place_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8
) -> DataFrame:
    """(id, size, text_crc32, digest, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one. Documents with equal texts
    form one atomic group; groups follow each other by their smallest id, and
    contiguous runs of them become shards whose largest is as small as the
    groups allow. ``slot`` numbers a shard's rows from 0 without gaps. A NULL
    text has size 1 and the checksum of no bytes; NULL texts are one group.
    Repeated rows each get a slot. With fewer groups than shards, some shards
    stay empty.
    """
    text = F.col(text_col)
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            text_digest(text).alias("digest"),
        )
    )
    repeated = (
        rows.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    grouped = rows.join(repeated.drop("n"), "digest", "left").withColumn("first", F.coalesce("first", "id"))
    ordered = with_running_totals(
        grouped,
        [F.col("first"), F.col("digest"), F.col("id")],
        {"end": F.col("size"), "row": F.lit(1)},
    )
    ordered = materialize(ordered)
    groups = materialize(
        ordered.groupBy("first", "digest").agg(
            F.max("end").alias("end"), F.max("row").alias("row"), F.sum("size").alias("size")
        )
    )
    ends = shard_ends(groups, shards)
    known = groups.agg(F.lit(0), *(F.max(F.when(F.col("end") <= e, F.col("row"))) for e in ends)).first()
    starts = F.array(*(F.lit(x or 0).cast("bigint") for x in known))
    shard = sum((F.when(F.col("end") > e, 1).otherwise(0) for e in ends), F.lit(0)).cast("int")
    return (
        ordered.withColumn("shard", shard)
        .withColumn("slot", F.col("row") - 1 - F.get(starts, F.col("shard")))
        .select(F.col("id").alias(id_col), "size", "text_crc32", "digest", "shard", "slot")
    )


def shard_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8, name: str = "shard"
) -> DataFrame:
    """``docs`` with their shard number in column ``name`` (see ``place_documents``).

    The shard follows from the text, so rows with repeated or NULL ids get theirs too.
    """
    placed = place_documents(docs, id_col, text_col, shards)
    by_text = placed.groupBy("digest").agg(F.first("shard").alias("_shard"))
    own = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_doc"), text_digest(docs[text_col]).alias("digest"))
    joined = own.join(by_text, "digest")
    kept = [F.col("_doc").getField(c).alias(c) for c in docs.columns if c != name]
    return joined.select(*kept, F.col("_shard").alias(name))
