"""Bins that are open on the left and closed on the right, which ``Bucketizer`` is not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_closed_bins(col: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``col`` with the bin ``(edges[i], edges[i + 1]]`` it falls in, null outside them.

    ``edges`` has one more entry than ``labels``; ``float('inf')`` closes the last bin.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("edges must have exactly one more entry than labels")
    expr = None
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        cond = col > F.lit(low)
        if high != float("inf"):
            cond = cond & (col <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))
