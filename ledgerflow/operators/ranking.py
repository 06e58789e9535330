"""Skew-safe ordered numbering inside groups.

A window ``partitionBy(group).orderBy(...)`` puts a whole group in one task,
and one invoice may hold a large share of all lines. Here the rows are
range-partitioned on (group, order) instead, so a large group is spread over
many consecutive blocks. The block of every row is stored with it in a table
written to the shared folder, so that every later use of the block id agrees
even if executors are lost or adaptive execution re-plans. Each block numbers
its rows locally, block totals give every block its offset within the group,
and one join adds it back. The shuffles are keyed by (block, group), so no
task receives more than one block of any group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialize

BLOCK = "_blk"
LOCAL = "_local"
BLOCK_WEIGHT = "_block_weight"
BEFORE = "_before"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def prefix_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    weight: Column | None = None,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split a prefix sum into per-block parts.

    Returns ``(rows, blocks)``. ``rows`` is ``df`` plus ``_blk`` (its block)
    and ``_local`` (the weight of earlier rows of its group in its block).
    ``blocks`` holds one row per (block, group): ``_block_weight`` and
    ``_before``, the weight of the group's rows in earlier blocks. A row's
    exclusive prefix sum is ``_local + _before``. Group columns must not be
    null. Rows tied on every order column are numbered in any order, so ties
    should only occur between identical rows.

    The block count is fixed by ``partitions`` (the session's shuffle
    partitions by default).
    """
    group_cols = list(group_cols)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    w = (weight if weight is not None else F.lit(1)).cast("long")
    n = _partitions(df, partitions)
    ranged = df.withColumn("_w", w).repartitionByRange(n, *[F.col(c) for c in group_cols], *order)
    ranged = materialize(ranged.withColumn(BLOCK, F.spark_partition_id()), "blocks")
    in_block = Window.partitionBy(BLOCK, *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = ranged.withColumn(LOCAL, F.coalesce(F.sum("_w").over(in_block), F.lit(0).cast("long")))
    blocks = ranged.groupBy(BLOCK, *group_cols).agg(F.sum("_w").alias(BLOCK_WEIGHT))
    earlier = Window.partitionBy(*group_cols).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(BEFORE, F.coalesce(F.sum(BLOCK_WEIGHT).over(earlier), F.lit(0).cast("long")))
    return rows.drop("_w"), blocks


def exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out: str,
    weight: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``out``: the weight (1 by default) of earlier rows of the same group."""
    rows, blocks = prefix_blocks(df, group_cols, order_cols, weight, partitions)
    joined = rows.join(blocks.drop(BLOCK_WEIGHT), on=[BLOCK, *group_cols])
    return joined.withColumn(out, F.col(LOCAL) + F.col(BEFORE)).drop(BLOCK, LOCAL, BEFORE)


def row_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``out``: 1..n within each group in order, without gaps."""
    ranked = exclusive_prefix_sum(df, group_cols, order_cols, "_prefix", None, partitions)
    return ranked.withColumn(out, F.col("_prefix") + F.lit(1)).drop("_prefix")
