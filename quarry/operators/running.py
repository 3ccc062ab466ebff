"""Running totals and gapless row numbers over groups of any size.

A window without partitions, or over one very large key, is a single task. Here each group is
cut into blocks that follow each other in the wanted order. Rows are totalled within their
block, the blocks' own totals are summed up in block order, and the two are added.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    rows: DataFrame, keys: Sequence[str], block: str, order: Sequence[Column], totals: Mapping[str, Column],
) -> DataFrame:
    """``rows`` with one column per entry of ``totals``: its sum from the group's first row to this one.

    ``keys`` name the group and may be empty. ``block`` is a column whose values sort like ``order`` does;
    neither may be null. A sum is null until the first value that is not.
    """
    keys = list(keys)
    inside = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, block).agg(*[F.sum(value).alias(f"_own_{name}") for name, value in totals.items()])
    offsets = sums.select(*keys, block, *[F.sum(f"_own_{name}").over(before).alias(f"_before_{name}") for name in totals])
    within = rows.select("*", *[F.sum(value).over(inside).alias(f"_within_{name}") for name, value in totals.items()])

    def added(name: str) -> Column:
        a, b = F.col(f"_before_{name}"), F.col(f"_within_{name}")
        return F.coalesce(a + b, a, b).alias(name)

    return within.join(offsets, [*keys, block]).select(*rows.columns, *map(added, totals))


def in_blocks(rows: DataFrame, order: Sequence[Column], blocks: int) -> DataFrame:
    """``rows`` dealt into ``blocks`` ranges of about equal size, numbered in ``order`` in a column ``block``.

    Range borders come from a sample, so write the result before it is read more than once.
    """
    return rows.repartitionByRange(blocks, *order).withColumn("block", F.spark_partition_id())
