"""Neighbours, numbers and ranks of ordered rows, without sending a whole key or table to one task.

A window partitioned by the key alone puts every row of a key into one task, and one key may
hold a large share of the data. So keys with very many rows are cut into blocks, a block being a
release and a range of line numbers inside it, and each window partition is bounded. What crosses
the edge of a block comes from a summary with one row per block of these few keys. All other keys,
nearly always all there are, stay whole, and their rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_LINES = 1 << 20


def in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block_lines: int = DEFAULT_BLOCK_LINES,
    release_col: str = "release_id",
    line_col: str = "line_no",
) -> DataFrame:
    """Add ``block``: null for a key with at most ``block_lines`` rows, else a release and range of lines."""
    # At most one row per ``block_lines`` rows of the table.
    long = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > block_lines)
    block = F.struct(F.col(release_col), F.floor(F.col(line_col) / F.lit(block_lines)).alias("lines"))
    return df.join(F.broadcast(long), list(keys), "left").withColumn(
        "block", F.when(F.col("_rows").isNotNull(), block)).drop("_rows")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str],
    block_lines: int = DEFAULT_BLOCK_LINES,
    release_col: str = "release_id",
    line_col: str = "line_no",
) -> DataFrame:
    """Add ``has_previous`` and ``previous_<c>`` for each ``c`` in ``carry``.

    Order is (``release_col``, ``line_col``); rows that are equal in it should be copies. Rows that already
    have a ``block`` keep it, others are cut into blocks here.
    """
    if "block" not in df.columns:
        return with_previous(in_blocks(df, keys, block_lines, release_col, line_col), keys, carry, block_lines,
                             release_col, line_col).drop("block")
    payload, order = F.struct(*carry), F.struct(release_col, line_col)
    in_block = Window.partitionBy(*keys, "block").orderBy(release_col, line_col)
    lasts = df.where(F.col("block").isNotNull()).groupBy(*keys, "block").agg(F.max_by(payload, order).alias("_last"))
    carried = lasts.select(*keys, "block", F.lag("_last").over(Window.partitionBy(*keys).orderBy("block")).alias("_block_before"))
    out = df.withColumn("_before", F.lag(payload).over(in_block)).join(carried, [*keys, "block"], "left")
    before = F.coalesce("_before", "_block_before")
    return out.withColumns(
        {"has_previous": before.isNotNull(), **{f"previous_{c}": before[c] for c in carry}}).drop("_before", "_block_before")


def numbered_with_next(
    df: DataFrame,
    keys: Sequence[str],
    following: str,
    release_col: str = "release_id",
    line_col: str = "line_no",
) -> DataFrame:
    """Add ``number``, the row's place within its key from one, and ``next``, ``following`` of the key's next row.

    Rows have a ``block`` and are counted in it; a block starts at the running total of the key's earlier ones.
    """
    in_block = Window.partitionBy(*keys, "block").orderBy(release_col, line_col)
    by_block = Window.partitionBy(*keys).orderBy("block")
    blocks = df.where(F.col("block").isNotNull()).groupBy(*keys, "block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min_by(F.struct(following), F.struct(release_col, line_col)).alias("_first"))
    starts = blocks.select(
        *keys, "block", F.sum("_rows").over(by_block.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.lead("_first").over(by_block).alias("_next_block"))
    return (
        df.withColumns({"_place": F.row_number().over(in_block), "_next": F.lead(F.struct(following)).over(in_block)})
        .join(starts, [*keys, "block"], "left")
        .withColumns({"number": F.coalesce("_earlier", F.lit(0)) + F.col("_place"),
                      "next": F.coalesce("_next", "_next_block")[following]})
        .drop("_earlier", "_place", "_next", "_next_block")
    )


def global_ranks(df: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """Add ``rank``, the row's place in the whole table from zero, and ``rows``, their number.

    Rows are dealt into ranges of ``order`` and kept in ``folder``, ranked within their range, and moved
    on by the sizes of the ranges before. Give columns that tell rows apart, so that equal values don't
    share one range.
    """
    df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).write.parquet(folder)
    dealt = df.sparkSession.read.parquet(folder)
    # One row per range.
    every = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sizes = dealt.groupBy("range").agg(F.count(F.lit(1)).alias("size")).select(
        "range", F.sum("size").over(every).alias("rows"),
        (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    return dealt.withColumn("place", place).join(sizes, "range").withColumn(
        "rank", F.col("before") + F.col("place")).drop("range", "place", "before")
