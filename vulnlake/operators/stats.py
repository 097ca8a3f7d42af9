"""Profiles, distributions and box-plot figures over the catalog.

Quantiles are exact (``percentile`` interpolates linearly between order statistics, as the
dashboard's definitions require). ``percentile`` keeps one counter per distinct value, which is
bounded here: scores take 11 values and deadlines and ages are whole days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions import exact_stddev_samp, percent_of, round_half_even

NUMERIC_METRICS = ("cvss_score", "days_to_due", "days_since_added", "cwe_count")
QUARTILES = (0.25, 0.5, 0.75)
WHISKER_IQR = 1.5


def ingest_summary(bronze: DataFrame) -> DataFrame:
    """Row count and the smallest and largest ``dateAdded`` text of a raw load."""
    return bronze.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("dateAdded").alias("first_date_added"),
        F.max("dateAdded").alias("last_date_added"),
    )


def column_profile(std: DataFrame) -> DataFrame:
    """Each column's type and non-null count, with the table's row count on every row."""
    counts = std.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(std.columns)],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(kind).alias("data_type"),
            F.col(f"__nn_{i}").alias("non_null"),
            F.col("__rows").alias("row_count"),
        )
        for i, (c, kind) in enumerate(std.dtypes)
    ]
    return counts.select(F.inline(F.array(*rows)))


def describe_numeric(silver: DataFrame, metrics: Sequence[str] = NUMERIC_METRICS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per metric, in one pass."""
    aggs = []
    for m in metrics:
        v = F.col(m).cast("double")
        aggs += [
            F.count(v).alias(f"{m}__count"),
            F.avg(v).alias(f"{m}__mean"),
            exact_stddev_samp(v, 1).alias(f"{m}__std"),
            F.min(v).alias(f"{m}__min"),
            F.percentile(v, list(QUARTILES)).alias(f"{m}__q"),
            F.max(v).alias(f"{m}__max"),
        ]
    wide = silver.agg(*aggs)
    rows = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"{m}__count").alias("count"),
            F.col(f"{m}__mean").alias("mean"),
            F.col(f"{m}__std").alias("std"),
            F.col(f"{m}__min").alias("min"),
            F.col(f"{m}__q")[0].alias("p25"),
            F.col(f"{m}__q")[1].alias("p50"),
            F.col(f"{m}__q")[2].alias("p75"),
            F.col(f"{m}__max").alias("max"),
        )
        for m in metrics
    ]
    return wide.select(F.inline(F.array(*rows)))


def risk_profile(silver: DataFrame) -> DataFrame:
    """Per risk level: rows with an id, score mean and max (2 places), distinct vendors, ransomware rows."""
    return silver.groupBy("risk_level").agg(
        F.count("cve_id").alias("cve_id_count"),
        round_half_even(F.avg("cvss_score"), 2).alias("cvss_score_mean"),
        round_half_even(F.max("cvss_score"), 2).alias("cvss_score_max"),
        F.count_distinct("vendor").alias("vendor_nunique"),
        F.count_if("is_ransomware").alias("is_ransomware_sum"),
    )


def vendor_profile(silver: DataFrame, vendor: str = "Nortamo Software") -> DataFrame:
    """Figures for one exactly named vendor; one row even when it has none."""
    return silver.where(F.col("vendor") == F.lit(vendor)).agg(
        F.lit(vendor).alias("vendor"),
        F.count(F.lit(1)).alias("rows"),
        round_half_even(F.avg("cvss_score"), 1).alias("mean_score"),
        F.count_if("is_critical").alias("critical_count"),
        F.count_if("is_ransomware").alias("ransomware_count"),
    )


def yearly_counts(silver: DataFrame) -> DataFrame:
    """Rows per year added, ascending; years without rows are absent."""
    return silver.groupBy("year_added").agg(F.count(F.lit(1)).alias("count")).orderBy("year_added")


def yearly_risk_counts(silver: DataFrame) -> DataFrame:
    """Rows per (year added, risk level) pair that occurs."""
    return silver.groupBy("year_added", "risk_level").agg(F.count(F.lit(1)).alias("count"))


def critical_vendor_scores(silver: DataFrame) -> DataFrame:
    """Per vendor, over critical rows: unrounded mean score and rows with an id."""
    return (
        silver.where(F.col("is_critical") & F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(F.avg("cvss_score").alias("avg_score"), F.count("cve_id").alias("vuln_count"))
    )


def year_over_year(silver: DataFrame) -> DataFrame:
    """Rows in the latest year present against the calendar year before it (0 when absent)."""
    yearly = silver.where(F.col("year_added").isNotNull()).groupBy("year_added").agg(
        F.count(F.lit(1)).alias("count")
    )
    latest = yearly.agg(F.max("year_added")).scalar()
    return yearly.agg(
        latest.cast("int").alias("latest_year"),
        F.sum(F.when(F.col("year_added") == latest, F.col("count"))).cast("bigint").alias("latest_count"),
        F.coalesce(F.sum(F.when(F.col("year_added") == latest - 1, F.col("count"))), F.lit(0))
        .cast("bigint")
        .alias("previous_count"),
    ).withColumn("change", F.col("latest_count") - F.col("previous_count"))


def facet_values(silver: DataFrame) -> DataFrame:
    """Distinct non-null years (as digits), risk levels and vendors offered by the filters."""
    pairs = F.array(
        F.struct(F.lit("year").alias("facet"), F.col("year_added").cast("string").alias("value")),
        F.struct(F.lit("risk_level").alias("facet"), F.col("risk_level").alias("value")),
        F.struct(F.lit("vendor").alias("facet"), F.col("vendor").alias("value")),
    )
    return silver.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()


def share_of_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows and percent share (1 place) per non-null ``key`` value; the total spans non-null keys."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(key, "count", percent_of(F.col("count"), total, 1).alias("percent"))


def risk_distribution(silver: DataFrame) -> DataFrame:
    return share_of_rows(silver, "risk_level")


def ransomware_distribution(silver: DataFrame) -> DataFrame:
    return share_of_rows(silver, "ransomware_known")


def score_histogram(silver: DataFrame, bins: int = 20, value: str = "cvss_score") -> DataFrame:
    """Equal-width histogram over [min, max], left-closed bins with the last closed, empty bins kept.

    A constant column is widened by 0.5 each way. The one-row bounds are computed first, each
    value's bin is found arithmetically, and the bin list is generated from the bounds.
    """
    v = F.col(value).cast("double")
    bounds = silver.agg(
        F.min(v).alias("mn"), F.max(v).alias("mx"), F.avg(v).alias("mean_score"), F.median(v).alias("median_score")
    ).where(F.col("mn").isNotNull()).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
        "mean_score",
        "median_score",
    )
    edges = bounds.select(F.struct("lo", "hi")).scalar()
    lo, hi = edges["lo"], edges["hi"]
    idx = F.floor((v - lo) * F.lit(float(bins)) / (hi - lo)).cast("int") + 1
    counts = (
        silver.where(v.isNotNull())
        .select(F.least(F.greatest(idx, F.lit(1)), F.lit(bins)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    all_bins = bounds.select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi", "mean_score", "median_score"
    ).select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
        "mean_score",
        "median_score",
    )
    return all_bins.join(counts, "bin", "left").select(
        F.col("bin").cast("int"),
        "lower",
        "upper",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean_score",
        "median_score",
    ).orderBy("bin")


def box_values(silver: DataFrame) -> DataFrame:
    """Long form of the box-plot inputs: deadline per risk level, and score over all rows."""
    pairs = F.array(
        F.struct(
            F.lit("days_to_due").alias("metric"),
            F.col("risk_level").alias("risk_level"),
            F.col("line_no"), F.col("cve_id"),
            F.col("days_to_due").cast("double").alias("value"),
        ),
        F.struct(
            F.lit("cvss_score").alias("metric"),
            F.lit(None).cast("string").alias("risk_level"),
            F.col("line_no"), F.col("cve_id"),
            F.col("cvss_score").cast("double").alias("value"),
        ),
    )
    return silver.select(F.inline(pairs)).where(F.col("value").isNotNull())


def box_fences(values: DataFrame) -> DataFrame:
    """Per box: size, exact quartiles and the 1.5 IQR fences."""
    q = values.groupBy("metric", "risk_level").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("value", list(QUARTILES)).alias("q")
    )
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "metric", "risk_level", "n",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    ).withColumns({"lo_fence": F.col("q1") - WHISKER_IQR * iqr, "hi_fence": F.col("q3") + WHISKER_IQR * iqr})


def _with_fences(values: DataFrame, fences: DataFrame) -> DataFrame:
    # One box per metric and risk level: at most a handful of rows, so broadcasting is safe.
    f = F.broadcast(fences.withColumnsRenamed({"metric": "f_metric", "risk_level": "f_risk"}))
    cond = (values["metric"] == f["f_metric"]) & values["risk_level"].eqNullSafe(f["f_risk"])
    return values.join(f, cond, "inner").drop("f_metric", "f_risk")


def box_summary(silver: DataFrame) -> DataFrame:
    """Quartiles and whiskers (the extreme values inside the fences) per box."""
    values = box_values(silver)
    fences = box_fences(values)
    inside = (F.col("value") >= F.col("lo_fence")) & (F.col("value") <= F.col("hi_fence"))
    whiskers = _with_fences(values, fences).groupBy("metric", "risk_level").agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
    )
    whiskers = whiskers.withColumnsRenamed({"metric": "w_metric", "risk_level": "w_risk"})
    cond = (fences["metric"] == whiskers["w_metric"]) & fences["risk_level"].eqNullSafe(whiskers["w_risk"])
    return fences.join(whiskers, cond, "left").select(
        "metric", "risk_level", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker"
    )


def box_outliers(silver: DataFrame) -> DataFrame:
    """Rows strictly outside their box's fences, one row per (metric, row)."""
    values = box_values(silver)
    joined = _with_fences(values, box_fences(values))
    return joined.where((F.col("value") < F.col("lo_fence")) | (F.col("value") > F.col("hi_fence"))).select(
        "metric", "risk_level", "line_no", "cve_id", "value"
    )


def vendor_year_trend(silver: DataFrame) -> DataFrame:
    """Per vendor and year added: rows, rows in the calendar year before (0 when none) and the change.

    The (vendor, year) counts are joined to themselves shifted by one year, so a gap year
    compares with zero rather than with the last year present.
    """
    counts = silver.where(F.col("vendor").isNotNull()).groupBy("vendor", "year_added").agg(
        F.count(F.lit(1)).alias("rows")
    )
    previous = counts.select(
        "vendor", (F.col("year_added") + 1).alias("year_added"), F.col("rows").alias("previous_rows")
    )
    return counts.join(previous, ["vendor", "year_added"], "left").select(
        "vendor",
        F.col("year_added").cast("int").alias("year_added"),
        "rows",
        F.coalesce(F.col("previous_rows"), F.lit(0)).cast("bigint").alias("previous_rows"),
        (F.col("rows") - F.coalesce(F.col("previous_rows"), F.lit(0))).cast("bigint").alias("change"),
    )
