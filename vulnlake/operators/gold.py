"""The six gold business views, each a plain aggregate over silver rows.

Every aggregate here is a single ``groupBy``/``agg`` (map-side partial aggregation before the
shuffle), so a vendor holding a third of all rows costs one pre-aggregated row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions import exact_pearson, exact_stddev_samp, percent_of, round_half_even
from vulnlake.operators.features import RISK_ORDER, explode_cwes

CORRELATION_METRICS = (
    "cvss_score", "days_to_due", "days_since_added", "cwe_count", "is_critical", "is_ransomware",
)


def top_k_by(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``key`` ascending (a total order)."""
    return df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)


def vendor_summary(silver: DataFrame) -> DataFrame:
    """Per non-null vendor: counts, score statistics, mean deadline and critical share."""
    agg = (
        silver.where(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(
            F.count("cve_id").alias("cve_id_count"),
            F.avg("cvss_score").alias("mean"),
            F.max("cvss_score").alias("max"),
            exact_stddev_samp("cvss_score", 1).alias("std"),
            F.count_if(F.col("is_critical")).alias("is_critical_sum"),
            F.count_if(F.col("is_ransomware")).alias("is_ransomware_sum"),
            F.avg("days_to_due").alias("due"),
        )
    )
    return agg.select(
        "vendor",
        "cve_id_count",
        round_half_even(F.col("mean"), 2).alias("cvss_score_mean"),
        round_half_even(F.col("max"), 2).alias("cvss_score_max"),
        round_half_even(F.col("std"), 2).alias("cvss_score_std"),
        "is_critical_sum",
        "is_ransomware_sum",
        round_half_even(F.col("due"), 2).alias("days_to_due_mean"),
        percent_of(F.col("is_critical_sum"), F.col("cve_id_count"), 1).alias("critical_percent"),
    ).orderBy(F.col("cve_id_count").desc(), F.col("vendor").asc())


def temporal_analysis(silver: DataFrame, levels: Sequence[str] = RISK_ORDER) -> DataFrame:
    """Rows per year added and risk level, zero-filled, with a ``Total`` column and row.

    Years are aggregated once; the ``Total`` row re-aggregates that small result, and both
    branches reuse the same shuffle.
    """
    ordered = sorted(levels)
    per_year = (
        silver.where(F.col("cve_id").isNotNull())
        .groupBy("year_added")
        .agg(*[F.count_if(F.col("risk_level") == F.lit(lv)).alias(lv) for lv in ordered])
    )
    years = per_year.select(
        F.col("year_added").cast("string").alias("year_added"),
        *[F.col(lv) for lv in ordered],
        sum((F.col(lv) for lv in ordered), F.lit(0).cast("bigint")).alias("Total"),
        F.lit(0).alias("_is_total"),
        F.col("year_added").alias("_year"),
    )
    total = per_year.agg(*[F.coalesce(F.sum(lv), F.lit(0)).cast("bigint").alias(lv) for lv in ordered]).select(
        F.lit("Total").alias("year_added"),
        *[F.col(lv) for lv in ordered],
        sum((F.col(lv) for lv in ordered), F.lit(0).cast("bigint")).alias("Total"),
        F.lit(1).alias("_is_total"),
        F.lit(None).cast("int").alias("_year"),
    )
    return years.unionByName(total).orderBy("_is_total", "_year").drop("_is_total", "_year")


def top_critical(silver: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` highest-scored critical rows; ties go to the row delivered first."""
    return (
        silver.where(F.col("is_critical"))
        .orderBy(F.col("cvss_score").desc(), F.col("release_id").asc(), F.col("line_no").asc())
        .limit(k)
        .select("cve_id", "vendor", "product", "vuln_name", "cvss_score", "days_since_added")
    )


def ransomware_analysis(silver: DataFrame, first_products: int = 3) -> DataFrame:
    """Per vendor, its ransomware rows: count, mean score, and the first products in delivery order.

    The first products come from a per-vendor ``row_number`` filter, which Spark runs as a
    group limit on both sides of the shuffle, so each map task sends at most
    ``first_products`` rows per vendor however large the vendor is.
    """
    rows = silver.where(F.col("is_ransomware") & F.col("vendor").isNotNull())
    stats = rows.groupBy("vendor").agg(
        F.count("cve_id").alias("cve_id"),
        round_half_even(F.avg("cvss_score"), 1).alias("cvss_score"),
    )
    order = Window.partitionBy("vendor").orderBy("release_id", "line_no")
    firsts = (
        rows.where(F.col("product").isNotNull())
        .select("vendor", "release_id", "line_no", "product", F.row_number().over(order).alias("rn"))
        .where(F.col("rn") <= first_products)
        .groupBy("vendor")
        .agg(F.sort_array(F.collect_list(F.struct("rn", "product"))).alias("firsts"))
        .select("vendor", F.array_join(F.transform("firsts", lambda x: x["product"]), ", ").alias("product"))
    )
    return (
        stats.join(firsts, "vendor", "left")
        .select("vendor", "cve_id", "cvss_score", F.coalesce(F.col("product"), F.lit("")).alias("product"))
        .orderBy(F.col("cve_id").desc(), F.col("vendor").asc())
    )


def correlation_matrix(silver: DataFrame, metrics: Sequence[str] = CORRELATION_METRICS) -> DataFrame:
    """Pairwise-complete Pearson correlations; null where either side is constant.

    Rows are first counted by their values, which repeat a lot; the sums of every pair are taken over
    these counts in a single pass. The one-row result is then reshaped into one row per metric.
    """
    counted = silver.groupBy(*metrics).agg(F.count(F.lit(1)).alias("rows"))
    values = {m: F.col(m).cast("double") for m in metrics}
    wide = counted.agg(*[
        exact_pearson(values[a], values[b], F.col("rows")).alias(f"{a}__{b}")
        for i, a in enumerate(metrics) for b in metrics[i:]
    ])

    def cell(a: str, b: str) -> F.Column:
        i, j = metrics.index(a), metrics.index(b)
        first, second = (a, b) if i <= j else (b, a)
        return F.col(f"{first}__{second}").cast("double")

    rows = [F.struct(F.lit(a).alias("metric"), *[cell(a, b).alias(b) for b in metrics]) for a in metrics]
    return wide.select(F.inline(F.array(*rows)))


def cwe_counts(df: DataFrame) -> DataFrame:
    """Rows per listed weakness token, null tokens left out."""
    return explode_cwes(df, keep=()).where(F.col("cwe").isNotNull()).groupBy("cwe").count()


def cwe_ranking(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most listed weakness tokens, ties by token ascending."""
    return top_k_by(cwe_counts(silver), "cwe", "count", k)


def gold_views(silver: DataFrame) -> dict[str, DataFrame]:
    """All six gold views by name."""
    return {
        "vendor_summary": vendor_summary(silver),
        "temporal_analysis": temporal_analysis(silver),
        "top_critical": top_critical(silver),
        "ransomware_analysis": ransomware_analysis(silver),
        "correlation_matrix": correlation_matrix(silver),
        "cwe_ranking": cwe_ranking(silver),
    }
