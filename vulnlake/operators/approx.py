"""Sketch-based figures over the whole catalog: distinct counts, quantiles and heavy vendors.

Distinct counts use Spark's DataSketches HLL aggregate, whose state is one compact binary
sketch per task (the classic HyperLogLog++ aggregate expands every register word into its own
buffer field, which makes high precision very slow). Sketches and the quantile summary are
mergeable and of fixed size, so each figure is one pass with no shuffle of raw values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.functions import entry_key

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# log2 of the HLL sketch's register count: 2^16 registers give about 0.4% standard error.
HLL_LG_K = 16
# Quantile sketch accuracy: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: F.Column, lg_k: int = HLL_LG_K) -> F.Column:
    """Approximate count of distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_counts(bronze: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct vendors, products (by name) and entries (by entry key); nulls never count."""
    return bronze.agg(
        approx_distinct(F.col("vendorProject"), lg_k).alias("vendors"),
        approx_distinct(F.col("product"), lg_k).alias("products"),
        approx_distinct(entry_key(F.col("cveID")), lg_k).alias("entries"),
    )


def approx_quantiles(
    silver: DataFrame,
    metrics: Sequence[str] = ("days_to_due", "days_since_added"),
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """One row per (metric, q): a value the metric takes whose rank is within count/accuracy of q."""
    wide = silver.agg(
        *[F.percentile_approx(F.col(m), list(quantiles), accuracy).alias(m) for m in metrics]
    )
    rows = [
        F.struct(F.lit(m).alias("metric"), F.lit(q).alias("q"), F.col(m)[i].cast("int").alias("value"))
        for m in metrics
        for i, q in enumerate(quantiles)
    ]
    return wide.select(F.inline(F.array(*rows)))


def heavy_vendors(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Vendors holding at least ``share`` of all rows, with their row counts.

    Counting every vendor is itself a partially aggregated group-by whose output is one row per
    vendor, so the counts reported are exact; the threshold is a scalar subquery on the total.
    """
    total = bronze.agg(F.count(F.lit(1))).scalar()
    counts = bronze.where(F.col("vendorProject").isNotNull()).groupBy("vendorProject").agg(
        F.count(F.lit(1)).alias("approx_count")
    )
    return counts.where(F.col("approx_count") >= total * F.lit(share)).select(
        F.col("vendorProject").alias("vendor"), "approx_count"
    )
