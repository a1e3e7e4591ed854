"""Near-duplicate vectors by an exact range join around pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlab.llm.components import connected_components
from spendlab.operators.ordering import materialize

#: Vectors that one task compares with the others at once; larger cells are cut into blocks of about this size.
BLOCK = 4096
#: Pivots are kept in every worker, so their number is bounded; beyond it, cells get more blocks.
MAX_PIVOTS = 256
#: Others compared with a block at a time.
SLICE = 1024


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of length one in double precision; shorter vectors are padded by zeros."""
    offsets = np.asarray(vectors.offsets)
    values = np.asarray(vectors.values, dtype=np.float64)
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values[offsets[0] : offsets[-1]]
    out /= np.abs(out).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def _cells(pivots: np.ndarray, reach: float):
    """Send each vector to its nearest pivot's cell, and as a visitor to later cells it may reach into.

    A vector v in the cell of pivot p can only be within ``reach`` of one in
    the cell of q if it lies that close to the plane halfway between them:
    d(v,q)^2 - d(v,p)^2 <= 2 reach d(p,q). By the triangle inequality this is
    never looser than d(v,q) <= d(v,p) + 2 reach.
    """
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own, marks = _same_width(unit_rows(batch.column("vector")), pivots)
            squared = np.maximum(0, 2 - 2 * own @ marks.T)
            home = squared.argmin(axis=1)
            gap = squared - squared[np.arange(len(home)), home][:, None]
            reached = gap <= 2 * reach * between[home] + 1e-9
            reached &= np.arange(len(pivots)) > home[:, None]
            for cell in range(len(pivots)):
                for visitor, rows in ((False, home == cell), (True, reached[:, cell])):
                    if rows.any():
                        part = batch.filter(pa.array(rows))
                        new = [pa.array(np.full(part.num_rows, x)) for x in (np.int32(cell), visitor)]
                        yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, "cell", "visitor"])

    return run


def _local_roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest number that each side's rows reach over the links of one matrix."""
    most = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], most).min(axis=0))
        new_left = np.minimum(left, np.where(linked, new_right, most).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _compare(min_cosine: float):
    """Compare each block's members with each other and with the visitors that follow them.

    Rows arrive sorted by block, members first. Each comparison yields, per
    vector that has links there, their number and the smallest vector they
    lead to; no pair is written out.
    """

    def links(a: tuple, b: tuple, same: bool) -> Iterator[pa.RecordBatch]:
        left, right = _same_width(a[2], b[2])
        for i in range(0, len(right), SLICE):
            linked = left @ right[i : i + SLICE].T >= min_cosine
            if same:  # each pair once
                linked &= np.arange(len(left))[:, None] < np.arange(i, i + linked.shape[1])
            rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            if not len(rows):
                continue
            linked = linked[np.ix_(rows, columns)]
            sides = [(a[0][rows], a[1][rows]), (b[0][i + columns], b[1][i + columns])]
            roots = _local_roots(linked, sides[0][0], sides[1][0])
            counts = linked @ sides[1][1], sides[0][1] @ linked
            for (numbers, _), root, count in zip(sides, roots, counts, strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (numbers, count, root)], ["no", "links", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts = None, []
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(c)).astype(np.int64) for c in ("cell", "block", "visitor")], axis=1)
            cuts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                rows = (
                    np.asarray(part.column("no")),
                    np.asarray(part.column("n")),
                    unit_rows(part.column("vector")),
                )
                *key, visitor = keys[start].tolist()
                if key != block:
                    block, parts = key, []
                if not visitor:
                    for earlier in parts:
                        yield from links(earlier, rows, same=False)
                    yield from links(rows, rows, same=True)
                    parts.append(rows)
                else:
                    for own in parts:
                        yield from links(own, rows, same=False)

    return run


def link_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.9
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Two rows link if the cosine of their vectors, in double precision, is at
    least ``min_cosine`` (more than 0). ``n_links`` counts a row's direct
    links to other rows; ``component_id`` is the smallest id that links lead
    to, the row's own included; ``kept`` marks the row that has it. NULL, empty
    and zero vectors, and vectors that hold NULL or non-finite numbers, link
    with nothing. Equal vectors are compared once, with their number. Rows that
    repeat an id are rows of their own. A row without an id takes the smallest
    id of its component, or NULL if there is none.
    """
    vector = F.col("vector")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists(vector, lambda x: x != 0))
    classes = usable.groupBy("vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    classes = materialize(classes.withColumn("no", F.monotonically_increasing_id()))

    wanted = min(MAX_PIVOTS, classes.count() // BLOCK + 1)
    sample = classes.orderBy(F.xxhash64("vector"), "vector").limit(wanted).select("vector").toArrow()
    if not sample.num_rows:
        return rows.select(
            F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
        )
    pivots = unit_rows(sample.column("vector").combine_chunks())
    kind = classes.schema["vector"].dataType.simpleString()
    reach = float(np.sqrt(2 - 2 * min_cosine))
    placed = classes.select("no", "n", "vector").mapInArrow(
        _cells(pivots, reach), f"no bigint, n bigint, vector {kind}, cell int, visitor boolean"
    )
    # One row per pivot.
    blocks = placed.where("not visitor").groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("no"), "blocks").cast("int")
    spread = (
        placed.join(F.broadcast(blocks), "cell")
        .withColumn("first_block", F.when(F.col("visitor"), 0).otherwise(own))
        .withColumn("block", F.explode(F.sequence("first_block", F.col("blocks") - 1)))
        # A member also visits the later blocks of its own cell.
        .withColumn("visitor", F.col("visitor") | (F.col("block") > F.col("first_block")))
    )
    found = materialize(
        spread.select("no", "n", "vector", "cell", "block", "visitor")
        .repartition("cell", "block")
        .sortWithinPartitions("cell", "block", "visitor")
        .mapInArrow(_compare(min_cosine), "no bigint, links bigint, other bigint")
    )
    counts = found.groupBy("no").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("no", "other")).withColumnRenamed("node", "no")
    known = classes.join(counts, "no", "left").join(roots, "no", "left").withColumn("root", F.coalesce("root", "no"))
    known = materialize(known.where("n > 1 or links > 0"))
    smallest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    result = known.join(smallest, "root").select(
        "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")
    )
    component = F.coalesce("component_id", "id")
    return rows.join(result, "vector", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
