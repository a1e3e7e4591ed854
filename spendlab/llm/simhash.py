"""Near-duplicate documents by SimHash fingerprints and Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlab.llm.components import connected_components
from spendlab.llm.golay import fingerprint_keys
from spendlab.llm.names import free_name
from spendlab.operators.ordering import materialize

SEED = 42
#: Shingles whose bits are counted at once, so a very long text needs no more memory.
BLOCK = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, repeats included.

    Words are runs without ASCII white space, A-Z in lower case. A bit is set
    if more than half of the shingles' XXH64 values have it. A text of fewer
    words than a shingle counts as one; without words the value is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :], strict=False)
    total = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s : e - 1], SEED) for s, e in spans), np.uint64, total)
    set_bits = np.zeros(64, np.int64)
    for i in range(0, total, BLOCK):
        octets = hashes[i : i + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<u8")[0])


def _signing(text_at: int, kept: list[str], name: str, shingle_words: int) -> object:
    """An Arrow function that emits the first columns, named ``kept``, and each text's fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).cast(pa.binary())
            values = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            own = pa.array(values.view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], own], [*kept, name])

    return run


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint BIGINT) for every row, computed where the text is read."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_signing(1, ["id"], "fingerprint", shingle_words), f"id {kind}, fingerprint bigint")


def _pairs(name: str, make) -> object:
    """An Arrow function that emits (name, fingerprint) for each value ``make`` derives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for i in range(0, len(own), BLOCK):
                values = make(own[i : i + BLOCK].view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.reshape(-1)), pa.array(np.repeat(own[i : i + BLOCK], values.shape[1]))],
                    [name, "fingerprint"],
                )

    return run


def _one_bit_away(own: np.ndarray) -> np.ndarray:
    flips = np.concatenate([[np.uint64(0)], np.uint64(1) << np.arange(64, dtype=np.uint64)])
    return (own[:, None] ^ flips).view(np.int64)


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (low, high) that connect all distinct fingerprints within ``max_distance`` (at most 2).

    Fingerprints meet on their Golay keys. A key shared by just two is checked
    directly. Where more share a key, comparing them pair by pair would grow
    with the square of the group, so its members meet once more on every value
    one bit away from them: two fingerprints have such a value in common
    exactly if they differ in at most two bits, and at most 65 can share it.
    Linking each to the smallest there keeps every component whole.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("Golay keys find fingerprints that differ in at most 2 bits")
    keys = distinct.mapInArrow(_pairs("key", fingerprint_keys), "key bigint, fingerprint bigint").distinct()
    shared = (
        keys.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("n > 1")
    )
    shared = materialize(shared)
    near = F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_distance
    direct = shared.where(F.col("n") == 2).where(near).select("low", "high")
    crowded = keys.join(shared.where("n > 2").select("key"), "key", "left_semi").select("fingerprint").distinct()
    met = (
        crowded.mapInArrow(_pairs("middle", _one_bit_away), "middle bigint, fingerprint bigint")
        .groupBy("middle")
        .agg(F.collect_list("fingerprint").alias("own"))
        .where(F.size("own") > 1)
    )
    if max_distance == 2:
        hub = F.array_min("own")
    else:
        met = met.where(F.array_contains("own", F.col("middle")))
        hub = F.col("middle")
    through = met.select(hub.alias("low"), F.explode("own").alias("high"))
    through = through.where("low <> high" if max_distance else "false")
    return direct.union(through).distinct()


def _components(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """(id, fingerprint, component_id, root) for every row; ``root`` is one fingerprint of the component."""
    signed = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = signed.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = materialize(
        rooted.where("n > 1 or root is not null").withColumn("root", F.coalesce("root", "fingerprint"))
    )
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    found = grouped.join(smallest, "root").select("fingerprint", "component_id", "root")
    return signed.join(found, "fingerprint", "left").select(
        "id",
        "fingerprint",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("root", "fingerprint").alias("root"),
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Documents link if their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id reachable over such links, the
    row's own included. Copies share a fingerprint, so each fingerprint enters
    the search once however many documents have it. A NULL or empty text has
    fingerprint 0. Repeated rows each give a row; rows with a NULL id take the
    smallest id of their component, or NULL if it has none.
    """
    found = _components(docs, id_col, text_col, shingle_words, max_distance)
    return found.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Exactly one row of each component stays, also where ids are NULL or repeat,
    within a component or across unrelated texts. A row without an id stays
    only if nothing else of its component has one.
    """
    groups = _components(docs, id_col, text_col, shingle_words, max_distance)
    kept_id, kept_print = free_name(docs, "kept_id"), free_name(docs, "kept_print")
    smallest = F.col("id").eqNullSafe(F.col("component_id"))
    per_id = materialize(
        groups.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max(smallest).alias("smallest")).where("smallest")
    )
    known = per_id.where("n = 1 and id is not null").select(F.col("id").alias(kept_id))
    alone = docs.join(known, F.col(id_col) == F.col(kept_id), "left_semi")
    unclear = per_id.where("n > 1 or id is null")
    if unclear.isEmpty():
        return alone
    # These ids do not tell rows apart, so one fingerprint of each component does.
    # Rows without an id take no part in the join, where they would all meet in one task.
    repeated = groups.where(smallest).join(unclear.select("id"), "id", "left_semi")
    chosen = (
        repeated.union(groups.where(smallest).where("id is null").select(*repeated.columns))
        .groupBy("root")
        .agg(F.min("id").alias(kept_id), F.min("fingerprint").alias(kept_print))
    )
    own_print = free_name(docs, "own_print")
    signed = docs.mapInArrow(
        _signing(docs.columns.index(text_col), docs.columns, own_print, shingle_words),
        docs.withColumn(own_print, F.lit(0).cast("bigint")).schema,
    )
    same = (F.col(own_print) == F.col(kept_print)) & F.col(id_col).eqNullSafe(F.col(kept_id))
    return alone.union(signed.join(chosen, same, "left_semi").dropDuplicates([own_print]).drop(own_print))
