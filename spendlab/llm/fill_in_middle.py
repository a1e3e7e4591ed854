"""Rearrange documents so that a model learns to fill in a missing middle part.

A document is cut into prefix, middle and suffix at random token ends. It is
then written as prefix, suffix, middle (``psm``) or suffix, prefix, middle
(``spm``), each part behind its sentinel, or stays as it is (``plain``).
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlab.llm.names import free_name
from spendlab.llm.piece_table import PieceTable

#: What stands before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
#: Pieces are prefix 0, middle 1, suffix 2, and the three sentinels 3 to 5.
ORDERS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
MARKS = "struct<n_tokens: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, sha256: string>"

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def code_point_starts(text: bytes) -> np.ndarray:
    """For each byte of UTF-8 text, whether a code point begins there."""
    return np.frombuffer(text, np.uint8) & 0xC0 != 0x80


def token_ends(text: bytes) -> np.ndarray:
    """0 and the byte at which each token ends. A token is a run of ASCII letters or any other code point."""
    letter = _LETTER[np.frombuffer(text, np.uint8)]
    starts = code_point_starts(text)
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.append(np.flatnonzero(starts), len(text))


def draws(seed: int, row_id: object) -> tuple[int, int, int, int]:
    """Four random numbers of 32 bits that depend on the seed and the row's id only."""
    name = f"{seed}:{'' if row_id is None else row_id}"
    return struct.unpack(">4I", hashlib.sha256(name.encode()).digest()[:16])


def _arranged(text: bytes, sentinels: list[bytes], random: tuple, plain_percent: int, spm_percent: int):
    """The piece table of one document's new text, with its marks."""
    table = PieceTable(text, *sentinels)
    ends = token_ends(text)
    n = len(ends) - 1
    if not text or any(s in text for s in sentinels) or random[2] % 100 >= 100 - plain_percent:
        return table, (n, "plain", None, None)
    first, second = (int(ends[k]) for k in sorted(r % (n + 1) for r in random[:2]))
    table.cut(second)
    table.cut(first)
    for buffer in (1, 2, 3):
        table.add(buffer)
    form = "spm" if random[3] % 100 < spm_percent else "psm"
    table.arrange(ORDERS[form])
    starts = code_point_starts(text)
    return table, (n, form, int(starts[:first].sum()), int(starts[first:second].sum()))


def _restored(text: bytes, form: str | None, sentinels: list[bytes]) -> bytes:
    if form not in ORDERS:
        return text
    order, edges = ORDERS[form], [0]
    for sentinel in (sentinels[i - 3] for i in order[::2]):
        start = text.index(sentinel, edges[-1])
        edges += [start, start + len(sentinel)]
    table = PieceTable(text)
    for edge in reversed(edges[2:]):
        table.cut(edge)
    table.undo(order)
    del table.pieces[3:]
    return table.text()


def _binary(column: pa.Array) -> Iterator[bytes]:
    return (x.as_py() or b"" for x in column.cast(pa.binary()))


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    spm_percent: int = 20,
    sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """``docs`` with rearranged texts and a last column ``fim`` that says how each was made.

    Both cuts fall on token ends, drawn from the row's id, so reruns agree and
    rows with one id are cut alike. ``plain_percent`` of the rows keep their
    text, as do empty texts and those that hold a sentinel; ``spm_percent`` of
    the others put the suffix first. ``fim`` has the token count, the form,
    the length of prefix and middle in code points (NULL if plain), and the
    SHA-256 of the new text. It gets underscores in front if ``docs`` has such
    a column. A NULL text is an empty one, and a NULL id an empty name. Every
    row is made from its own text alone, so nothing is shuffled.
    """
    marks = [name.encode() for name in sentinels]
    id_at, text_at = docs.columns.index(id_col), docs.columns.index(text_col)
    out = docs.withColumn(free_name(docs, "fim"), F.lit(None).cast(MARKS))
    schema = out.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, empty = batch.columns
            texts, found = [], []
            for row_id, text in zip(columns[id_at], _binary(columns[text_at])):
                table, how = _arranged(text, marks, draws(seed, row_id.as_py()), plain_percent, spm_percent)
                texts.append(table.text())
                found.append((*how, table.sha256()))
            columns[text_at] = pa.array(texts, pa.binary()).cast(columns[text_at].type)
            fields = [pa.array(values, f.type) for values, f in zip(zip(*found), empty.type)]
            columns.append(pa.StructArray.from_arrays(fields, fields=list(empty.type)) if found else empty)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return out.mapInArrow(run, schema)


def restore(
    docs: DataFrame, form: Column, text_col: str = "text", sentinels: tuple[str, str, str] = SENTINELS
) -> DataFrame:
    """``docs`` with the texts that ``fill_in_middle`` started from, found from the new text and its form alone."""
    marks = [name.encode() for name in sentinels]
    text_at, name = docs.columns.index(text_col), free_name(docs, "form")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, forms = batch.columns
            texts = [_restored(text, f.as_py(), marks) for text, f in zip(_binary(columns[text_at]), forms)]
            columns[text_at] = pa.array(texts, pa.binary()).cast(columns[text_at].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return docs.withColumn(name, form).mapInArrow(run, docs.schema)
