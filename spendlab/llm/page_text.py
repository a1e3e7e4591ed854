"""Main text of web pages, by comparing each page with its nearest neighbour on the same host."""

from __future__ import annotations

import heapq
import os.path
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlab.llm.html_lines import ARTICLE, OPEN, Line, common_positions, page_lines
from spendlab.operators.ordering import materialize, with_positions

#: Pages with lines to delete are sent to every task if there are no more of them than this.
BROADCAST_PAGES = 50_000

#: A page's undecided text is compared by the smallest hashes of its word triples, at most this many.
SKETCH = 128
#: Pages next to each other hold the same article if they share at least this part of their word triples.
SAME_ARTICLE = 0.7

#: Host, without user, port and "www.", and path of a URL.
HOST = r"(?i)^[^:/?#]+://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
PATH = r"^[^:/?#]+://[^/?#]*([^?#]*)"

_OUTLINE = "host string, key bigint, path string, lines array<bigint>, open array<int>, sketch array<bigint>"


def _part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _sketch(texts: list[str]) -> list[int]:
    words = " ".join(texts).split()
    triples = {" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    return heapq.nsmallest(SKETCH, {xxhash.xxh64_intdigest(x) >> 1 for x in triples})


def line_hashes(lines: list[Line]) -> list[int]:
    """A hash per line. Lines of a box are equal only if their whole boxes are."""
    boxes: dict[int, xxhash.xxh64] = {}
    for x in lines:
        if x.box:
            boxes.setdefault(x.box, xxhash.xxh64()).update(x.text + "\n")
    return [xxhash.xxh64_intdigest(x.text, boxes[x.box].intdigest() if x.box else 0) >> 1 for x in lines]


def undecided_lines(lines: list[Line]) -> tuple[list[int], list[str]]:
    """Positions of the lines that only a comparison can place, and the text that tells articles apart.

    Where the markup shows the article, these are the lines of its boxes whose
    names say nothing; elsewhere all lines that are not set aside.
    """
    if any(x.place == ARTICLE for x in lines):
        own = [i for i, x in enumerate(lines) if x.place == ARTICLE and x.box]
        return own, [x.text for x in lines if x.place == ARTICLE] if own else []
    own = [i for i, x in enumerate(lines) if x.place == OPEN]
    return own, [lines[i].text for i in own]


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash per text line of each page, the lines whose place the markup leaves open, and a sketch of its text."""
    for batch in batches:
        hashes, undecided, sketches = [], [], []
        for page in batch.column(3):
            lines = page_lines(page.as_py() or "")
            own, texts = undecided_lines(lines)
            hashes.append(line_hashes(lines))
            undecided.append(own)
            sketches.append(_sketch(texts))
        new = [
            pa.array(hashes, pa.list_(pa.int64())),
            pa.array(undecided, pa.list_(pa.int32())),
            pa.array(sketches, pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *new], ["host", "key", "path", "lines", "open", "sketch"])


def _with_neighbours(placed: DataFrame) -> DataFrame:
    """Add the positions ``before`` and ``after`` of the nearest pages that hold another article.

    Pages next to each other with nearly the same undecided text form a run,
    whose members all look past its two ends.
    """
    pages = placed.where(F.size("sketch") > 0).select("position", "host", "sketch")
    previous = pages.select((F.col("position") + 1).alias("position"), "host", F.col("sketch").alias("other"))
    smallest = F.slice(F.array_sort(F.array_union("sketch", "other")), 1, SKETCH)
    both = F.size(F.array_intersect(F.array_intersect(smallest, F.col("sketch")), F.col("other")))
    copies = materialize(
        pages.join(previous, ["position", "host"]).where(both >= SAME_ARTICLE * F.size(smallest)).select("position")
    )
    before, after = F.col("position") - 1, F.col("position") + 1
    if copies.isEmpty():
        return placed.withColumns({"before": before, "after": after})
    # Within a run, position and rank grow alike, so their difference names the run.
    ranked = with_positions(copies, [F.col("position")], "rank")
    ranked = materialize(ranked.select("position", (F.col("position") - F.col("rank")).alias("run")))
    runs = ranked.groupBy("run").agg((F.min("position") - 1).alias("first"), F.max("position").alias("last"))
    members = ranked.join(runs, "run").select("position", "first", "last")
    members = members.union(runs.select(F.col("first").alias("position"), "first", "last"))
    return placed.join(members, "position", "left").withColumns(
        {"before": F.coalesce(F.col("first") - 1, before), "after": F.coalesce(F.col("last") + 1, after)}
    )


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The undecided lines that each page shares with the neighbour whose path is most like its own."""
    for batch in batches:
        hosts, keys, deleted = [], [], []
        for row in batch.to_pylist():
            near = [
                (len(os.path.commonprefix([row["path"], row[f"{side}_path"]])), row[f"{side}_lines"])
                for side in ("before", "after")
                if row[f"{side}_lines"] is not None
            ]
            if not near:
                continue
            common = set(common_positions(row["lines"], max(near, key=lambda x: x[0])[1]))
            if own := [i for i in row["open"] if i in common]:
                hosts.append(row["host"])
                keys.append(row["key"])
                deleted.append(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(keys, pa.int64()), pa.array(deleted, pa.list_(pa.int32()))],
            ["host", "key", "deleted"],
        )


def main_lines(lines: list[Line], deleted: set[int]) -> list[str]:
    """The article's lines without deleted ones; where no markup shows one, all that are neither aside nor deleted.

    An article that would lose all its lines keeps them.
    """
    article = [i for i, x in enumerate(lines) if x.place == ARTICLE]
    if article:
        return [lines[i].text for i in article if i not in deleted] or [lines[i].text for i in article]
    return [x.text for i, x in enumerate(lines) if x.place == OPEN and i not in deleted]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            "\n\n".join(main_lines(page_lines(page.as_py() or ""), set(deleted.as_py() or ())))
            for page, deleted in zip(batch.column(2), batch.column(3), strict=True)
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) for every page: its main text, blocks joined by an empty line.

    The pages of a host are ordered by URL path, and each is aligned, line by
    line, with the neighbour whose path is most like its own. Lines they have
    in common are the site's template and go, unless the markup says that they
    belong to the article. Copies of a page on one host count as one page, and
    near copies are aligned with the nearest page of another article, so that
    they do not delete each other; without such a page they keep all lines.
    Parts that the markup sets aside (menus, headers, footers, sidebars,
    notices, adverts, forms, reader comments) go whether shared or not.

    Only line hashes are sorted and joined; the pages themselves stay in place.
    A NULL page is empty and has an empty text. Pages without a readable URL
    count as one host. Repeated rows are treated alike.
    """
    url, page = F.col(url_col), F.col(html_col)
    host = F.lower(_part(url, HOST))
    rows = pages.select(
        F.col(id_col).alias("id"), url.alias("url"), page.alias("html"), host.alias("host"), F.xxhash64(page).alias("key")
    )
    outlines = rows.select("host", "key", _part(F.col("url"), PATH).alias("path"), "html").mapInArrow(_outline, _OUTLINE)
    distinct = outlines.groupBy("host", "key").agg(
        F.min("path").alias("path"), F.first("lines").alias("lines"), F.first("open").alias("open"), F.first("sketch").alias("sketch")
    )
    placed = materialize(with_positions(distinct, [F.col("host"), F.col("path"), F.col("key")]))

    def neighbour(side: str) -> DataFrame:
        return placed.select(
            F.col("position").alias(side), "host", F.col("path").alias(f"{side}_path"), F.col("lines").alias(f"{side}_lines")
        )

    pairs = _with_neighbours(placed).drop("sketch")
    for side in ("before", "after"):
        pairs = pairs.join(neighbour(side), [side, "host"], "left")
    shared = materialize(pairs.mapInArrow(_shared, "host string, key bigint, deleted array<int>"))
    if shared.count() <= BROADCAST_PAGES:
        shared = F.broadcast(shared)
    kind = rows.schema["id"].dataType.simpleString()
    return (
        rows.join(shared, ["host", "key"], "left")
        .select("id", "url", "html", "deleted")
        .mapInArrow(_extract, f"id {kind}, url string, text string")
        .withColumnsRenamed({"id": id_col, "url": url_col})
    )
