"""Near-duplicate embedding vectors by counting collisions on one-dimensional projections.

Vectors with equal labels are compared. All vectors are projected on many random lines. On each line
the values are sorted, and a vector's window covers the others within a fixed distance of it. Two
vectors with the least similarity that counts lie in each other's window on most lines; pairs with
fewer common windows than all but one in ten thousand such pairs have are passed over, and the rest
are verified by their cosine in double precision.

So that the work doesn't grow with the square of a label, a vector is compared within cells: a cell
holds the vectors on the same side of zero on some further lines. Several independent sets of cells
make it near certain that a pair shares one; a pair that shares more is counted in the first only.

Equal vectors are compared once and counted as often as they occur, so a large group of copies costs
one entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.steps import pair_tiles, stored
from vulnlake.operators.graph import connected_components

MIN_COSINE = 0.93
LINES = 24
#: Half the width of a window, in standard deviations of the distance of a pair that just counts.
WINDOW = 2.0
#: Share of pairs that may be missed at the least similarity, by cells and by the count.
MISSED = 1e-3
#: Vectors that one task compares; larger cells are cut into tiles.
BLOCK_ROWS = 2_000


def least_collisions(lines: int = LINES, window: float = WINDOW, missed: float = 1e-4) -> int:
    """The largest count that all but a share ``missed`` of the pairs at the least similarity reach."""
    hit = math.erf(window / math.sqrt(2))
    below = 0.0
    for count in range(lines + 1):
        below += math.comb(lines, count) * hit**count * (1 - hit) ** (lines - count)
        if below > missed:
            return count
    return lines


def cell_plan(largest_label: int, min_cosine: float = MIN_COSINE) -> tuple[int, int]:
    """Sides per cell, and sets of cells, so that cells stay near ``BLOCK_ROWS`` rows."""
    sides = max(0, math.ceil(math.log2(max(1, largest_label) / BLOCK_ROWS)))
    together = (1 - math.acos(min_cosine) / math.pi) ** sides
    return sides, 1 if sides == 0 else math.ceil(math.log(MISSED) / math.log(1 - together))


def _lines(dimension: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).standard_normal((dimension, count))


def tile_links(vectors: np.ndarray, cells: np.ndarray, at: int, low: np.ndarray, high: np.ndarray,
               min_cosine: float) -> np.ndarray:
    """Which of the ``low`` rows are linked with which of the ``high`` rows (both row numbers)."""
    lines = vectors @ _lines(vectors.shape[1], LINES, seed=1)
    width = WINDOW * math.sqrt(2 - 2 * min_cosine)
    counts = np.zeros((len(low), len(high)), np.uint8)
    for line in lines.T:
        order = np.argsort(line[high], kind="stable")
        rank = np.empty(len(high), np.uint16)
        rank[order] = np.arange(len(high), dtype=np.uint16)
        ordered = line[high][order]
        first = np.searchsorted(ordered, line[low] - width).astype(np.uint16)
        size = np.searchsorted(ordered, line[low] + width, side="right").astype(np.uint16) - first
        counts += (rank[None, :] - first[:, None]) < size[:, None]
    passed = counts >= least_collisions()
    rows, columns = passed.any(axis=1).nonzero()[0], passed.any(axis=0).nonzero()[0]
    links = np.zeros(passed.shape, bool)
    cosines = vectors[low[rows]] @ vectors[high[columns]].T
    links[np.ix_(rows, columns)] = passed[np.ix_(rows, columns)] & (cosines >= min_cosine)
    for earlier in range(at):
        links &= cells[low, earlier][:, None] != cells[high, earlier][None, :]
    return links


def _smallest_reachable(links: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Per row the smallest id that links within the tile lead to."""
    smallest, none = ids.copy(), np.iinfo(np.int64).max
    while True:
        before = smallest.copy()
        smallest[low] = np.minimum(smallest[low], np.where(links, smallest[high][None, :], none).min(axis=1))
        smallest[high] = np.minimum(smallest[high], np.where(links, smallest[low][:, None], none).min(axis=0))
        if (smallest == before).all():
            return smallest


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding, label)``.

    Null labels, and vectors that are null, zero or hold null or non-finite components, link with
    nothing. Vectors of different length are never compared. A repeated row counts as another vector.
    """
    usable = (
        F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"),
                          F.col("embedding").cast("array<double>"), F.size("embedding").alias("dimension"))
    rows = rows.withColumns({"copy_a": F.when(usable, F.xxhash64("label", "embedding")),
                             "copy_b": F.when(usable, F.xxhash64("embedding", "label"))})
    known = stored(
        rows.where(usable).groupBy("label", "dimension", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    largest = known.groupBy("label", "dimension").count().agg(F.max("count")).first()[0] or 0
    sides, sets = cell_plan(largest, min_cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(sides, dtype=np.int64)
        for batch in batches:
            cells = []
            for values in batch.column("embedding"):
                vector = np.array(values.values.to_numpy())
                above = (vector @ _lines(len(vector), sides * sets, seed=2) > 0).reshape(sets, sides)
                cells.append((above @ weights).tolist())
            yield pa.record_batch(
                [*batch.columns, pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    placed = known.mapInArrow(
        place, "label string, dimension int, embedding array<double>, vec_id bigint, copies bigint, cells array<bigint>"
    )
    in_cells = placed.select("*", F.posexplode("cells").alias("set", "cell"))
    keys = ["label", "dimension", "set", "cell"]
    tiles = (
        pair_tiles(in_cells, keys, F.col("vec_id"), BLOCK_ROWS).groupBy(*keys, "tile_low", "tile_high")
        .agg(F.collect_list(F.struct("vec_id", "copies", "block", "cells", "embedding")).alias("members"))
        .where(F.size("members") > 1).select("set", "tile_low", "tile_high", "members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, low_block, high_block, members in zip(*(batch.column(i) for i in range(4)), strict=True):
                block, ids, copies, embedding, cells = (
                    members.values.field(c) for c in ("block", "vec_id", "copies", "embedding", "cells")
                )
                ids, copies, block = ids.to_numpy(), copies.to_numpy(), block.to_numpy()
                matrix = embedding.flatten().to_numpy().reshape(len(ids), -1)
                matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
                matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                cells = cells.flatten().to_numpy().reshape(len(ids), -1)
                low, high = (np.flatnonzero(block == b.as_py()) for b in (low_block, high_block))
                if not (len(low) and len(high)):
                    continue
                links = tile_links(matrix, cells, at.as_py(), low, high, min_cosine)
                counts = np.zeros(len(ids), np.int64)
                if low_block == high_block:
                    np.fill_diagonal(links, False)
                else:
                    counts[high] = copies[low] @ links
                counts[low] = links @ copies[high]
                found = counts > 0
                reach = _smallest_reachable(links, ids, low, high)
                yield pa.record_batch([ids[found], counts[found], reach[found]], ["vec_id", "n_links", "reach"])

    found = stored(tiles.mapInArrow(link, "vec_id bigint, n_links bigint, reach bigint"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    edges = found.select(F.col("vec_id").alias("src"), F.col("reach").alias("dst")).where("src <> dst").distinct()
    groups = connected_components(counts.select(F.col("vec_id").alias("node")), edges)
    linked = (
        known.select("vec_id", "copies", F.xxhash64("label", "embedding").alias("copy_a"),
                     F.xxhash64("embedding", "label").alias("copy_b"))
        .join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("copy_a", "copy_b", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("label", "vec_id").alias("component_id"))
    )
    return (
        rows.select("vec_id", "copy_a", "copy_b").join(linked, ["copy_a", "copy_b"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
