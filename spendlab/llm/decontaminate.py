"""Find and remove passages of benchmark items in documents."""

from __future__ import annotations

import pickle
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlab.llm.names import free_name
from spendlab.llm.suffix_automaton import SuffixAutomaton

WINDOW = 10
#: Items go into one automaton until they have this many words, which bounds what a worker holds.
BLOCK_WORDS = 200_000
#: With several blocks, a worker takes documents of about this many bytes through all of them at a time.
GROUP_BYTES = 64 << 20
#: A word is a run of digits, ASCII letters and non-ASCII characters; A-Z count as lower case.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMAL = bytes(b if WORD.match(bytes([b])) else 0x20 for b in range(256)).lower()


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The benchmark's items, read row by row and grouped into blocks of bounded size; at least one block."""
    block, size, any_left = [], 0, True
    for item, text in benchmark.select(item_col, text_col).toLocalIterator():
        words = normal_words((text or "").encode())
        if words:
            block.append((item, words))
            size += len(words)
        any_left = size < BLOCK_WORDS
        if not any_left:
            yield block
            block, size = [], 0
    if block or any_left:
        yield block


#: The automaton that a worker used last.
_WORKER: dict[tuple[str, int], SuffixAutomaton] = {}


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """Batches together until they have ``size`` bytes."""
    group: list[pa.RecordBatch] = []
    for batch in batches:
        group.append(batch)
        if sum(x.nbytes for x in group) >= size:
            yield group
            group = []
    if group:
        yield group


def _scan(blocks: list, text_at: int, window: int):
    """Fill the last three columns: word count, spans and items."""
    key = uuid.uuid4().hex

    def automaton(number: int) -> SuffixAutomaton:
        if (key, number) not in _WORKER:
            _WORKER.clear()
            _WORKER[key, number] = SuffixAutomaton(pickle.loads(zlib.decompress(blocks[number].value)), window)
        return _WORKER[key, number]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, GROUP_BYTES if len(blocks) > 1 else 0):
            counts = [[0] * batch.num_rows for batch in group]
            spans: dict[tuple[int, int], list[tuple[int, int]]] = {}
            items: dict[tuple[int, int], set] = {}
            # The block at hand comes first, so that its automaton is not built again.
            for number in sorted(range(len(blocks)), key=lambda n: (key, n) not in _WORKER):
                current = automaton(number)
                for b, batch in enumerate(group):
                    for i, text in enumerate(batch.column(text_at).cast(pa.binary())):
                        words = normal_words(text.as_py() or b"")
                        counts[b][i] = len(words)
                        own, found = current.occurrences(words)
                        if own:
                            spans.setdefault((b, i), []).extend(own)
                            items.setdefault((b, i), set()).update(found)
            for b, batch in enumerate(group):
                *kept, n_words, hit, names = batch.columns
                rows = range(batch.num_rows)
                new = [
                    pa.array(counts[b], n_words.type),
                    pa.array([_merged(spans.get((b, i), [])) for i in rows], hit.type),
                    pa.array([list(items.get((b, i), ())) for i in rows], names.type),
                ]
                yield pa.RecordBatch.from_arrays([*kept, *new], names=batch.schema.names)

    return run


def mark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> tuple[DataFrame, str, str, str]:
    """``docs`` with three more columns, and their names: word count, hit spans, occurring items.

    A passage is ``window`` consecutive words of an item, or a whole shorter
    item. Every occurrence of a passage is hit; spans (start, end) count words
    from 0, end exclusive, and do not touch. Each block of items becomes a
    suffix automaton. A worker holds one automaton at a time, and takes its
    documents through block after block, so neither the benchmark nor a
    document has to meet a shuffle. The benchmark reaches the workers
    compressed, read by the driver one block at a time.
    NULL texts have no words; items without words never occur; repeated items
    count once per id.
    """
    item_type = benchmark.schema[item_col].dataType.simpleString()
    names = [free_name(docs, n) for n in ("n_words", "spans", "items")]
    marked = docs.withColumns(
        {
            names[0]: F.lit(0).cast("bigint"),
            names[1]: F.array().cast("array<struct<start:bigint,end:bigint>>"),
            names[2]: F.array().cast(f"array<{item_type}>"),
        }
    )
    context = docs.sparkSession.sparkContext
    blocks = [
        context.broadcast(zlib.compress(pickle.dumps(block), 1)) for block in _blocks(benchmark, item_col, item_text_col)
    ]
    return marked.mapInArrow(_scan(blocks, docs.columns.index(text_col), window), marked.schema), *names


def _without(text: bytes, spans: list[dict]) -> bytes:
    """``text`` without the characters from each span's first word to its last."""
    words = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for span in spans:
        out.append(text[at : words[span["start"]][0]])
        at = words[span["end"] - 1][1]
    return b"".join([*out, text[at:]])


def remove_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    max_coverage: float = 0.5,
) -> DataFrame:
    """``docs`` without benchmark passages, and without documents that are mostly such passages.

    Passages are cut out of the text, from their first word to their last; a
    document goes if more than ``max_coverage`` of its words are hit. Clean
    rows pass unchanged, those with NULL or empty texts too.
    """
    marked, n_words, spans, _ = mark_passages(docs, benchmark, text_col, item_col, item_text_col, window)
    hit = F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    kept = marked.where(hit <= F.lit(float(max_coverage)) * F.col(n_words)).select(*docs.columns, spans)
    text_at = docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, spans = batch.columns
            texts = columns[text_at]
            if any(map(len, own := spans.to_pylist())):
                raw = texts.cast(pa.binary()).to_pylist()
                new = [_without(t, s) if s else t for t, s in zip(raw, own, strict=True)]
                columns[text_at] = pa.array(new, pa.binary()).cast(texts.type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return kept.mapInArrow(cut, docs.schema)
