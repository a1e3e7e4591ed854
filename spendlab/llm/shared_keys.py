"""Join rows with a table of groups, of which a few may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlab.llm.names import free_name

#: A group is large if it has more than one in so many of the grouped rows; there are fewer such groups than this.
LARGE_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, NULL where no group has the row's ``key``.

    ``key`` is a binary column of both tables, unique in ``groups``, and
    ``size`` says how many rows a group has. Fewer than ``LARGE_SHARE`` groups
    can be large. They are broadcast, and their rows are spread over all tasks
    of the join that serves the others. ``groups`` is read several times.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    values = [c for c in groups.columns if c != key]
    is_large = F.col(size) * LARGE_SHARE > total
    own, large, small = free_name(rows, "own_key"), free_name(rows, "large"), free_name(rows, "small")
    found = F.struct(*values)
    known = rows.join(
        F.broadcast(groups.where(is_large).select(F.col(key).alias(own), found.alias(large))),
        F.col(key) == F.col(own),
        "left",
    )
    # No key looks like a row's number, so rows that have their group already find nothing here.
    number = F.encode(F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string")), "UTF-8")
    known = known.withColumn(own, F.when(F.col(large).isNull(), F.col(key)).otherwise(number))
    others = groups.where(~is_large).select(F.col(key).alias(own), found.alias(small))
    both = F.coalesce(large, small)
    return known.join(others, own, "left").select(*rows.columns, *(both.getField(c).alias(c) for c in values))
