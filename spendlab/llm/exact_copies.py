"""Find documents with the same text, white space aside, and the one of each group that stays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlab.llm.radix_trie import RadixTrie
from spendlab.llm.shared_keys import join_groups
from spendlab.operators.ordering import materialize

_TO_SPACE = bytes(0x20 if b in b"\t\n\v\f\r" else b for b in range(256))
#: A task passes its heaviest subtrees on when its trie holds more bytes than this.
TRIE_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20


def single_spaced(text: bytes) -> bytes:
    """``text`` with each run of ASCII white space replaced by one space."""
    text = text.translate(_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _batches(found: Iterable[tuple], schema: pa.Schema, digest: bool) -> Iterator[pa.RecordBatch]:
    """Rows from a trie in batches of bounded size, texts as SHA-256 if ``digest``."""
    rows, size = [], 0
    for text, *counts in found:
        text = hashlib.sha256(text).digest() if digest else text
        rows.append((text, *counts))
        size += len(text) + 100
        if size > _BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _owners(rows: DataFrame, trie_bytes: int, digest: bool) -> DataFrame:
    """Rows (text, owner, ties, n) merged by text in a trie per task, which passes on subtrees when it grows too large."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, schema = RadixTrie(), None
        for batch in batches:
            schema = schema or batch.schema
            for text, *counts in zip(*batch.columns):
                trie.insert(single_spaced(text.as_py()), *(c.as_py() for c in counts))
                if trie.held > trie_bytes:
                    yield from _batches(trie.take(leave=trie_bytes // 2), schema, digest)
        if schema:
            yield from _batches(trie.take(), schema, digest)

    return rows.mapInArrow(run, rows.schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (single_spaced(t.as_py()) for t in batch.column(1))
        digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), digests], names=["id", "digest"])


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """(id, digest, keep_id, group_size, kept) for every row of ``docs``.

    Texts are equal if they are the same bytes after each run of white space
    has become one space; ``digest`` is the SHA-256 of that form. Exactly one
    row of equal texts is ``kept``, one with the smallest id, ``keep_id``. A
    row without an id is kept only if no copy has one; then ``keep_id`` is
    NULL. A NULL text counts as empty.

    Each task first merges its own copies in a trie, so a text that fills a
    third of the table is shuffled about once per task. Texts of one length
    and hash then meet in one task, whose trie holds the smallest id of each.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    one = F.lit(1).cast("bigint")
    local = _owners(rows.select("text", F.col("id").alias("owner"), one.alias("ties"), one.alias("n")), trie_bytes, False)
    met = local.repartition(F.octet_length("text"), F.xxhash64("text"))
    groups = materialize(
        _owners(met, trie_bytes, True)
        .groupBy(F.col("text").alias("digest"))
        .agg(F.min("owner").alias("owner"), F.sum("ties").alias("ties"), F.sum("n").alias("group_size"))
        .where("group_size > 1")
    )
    signed = rows.mapInArrow(_digests, rows.select("id", F.col("text").alias("digest")).schema)
    found = join_groups(signed, groups, "digest", "group_size").select(
        F.col("id").alias(id_col),
        "digest",
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("owner")).alias("keep_id"),
        F.coalesce("group_size", one).alias("group_size"),
    )
    found = found.withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
    if groups.where("ties > 1").isEmpty():
        return found
    # Several copies share the smallest id. The first of them in this table stays.
    placed = materialize(found.withColumn("place", F.monotonically_increasing_id()))
    first = placed.where("kept").groupBy("digest").agg(F.min("place").alias("place"))
    chosen = first.select("place", F.lit(True).alias("chosen"))
    return placed.join(chosen, "place", "left").select(
        *(F.coalesce("chosen", F.lit(False)).alias(c) if c == "kept" else c for c in found.columns)
    )
