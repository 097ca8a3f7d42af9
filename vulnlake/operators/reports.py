"""One-row reports over silver: executive, ransomware, compliance and headline figures.

Each report is one aggregate pass; figures that need their own grouping (top vendors, the
commonest weakness) are attached as scalar subqueries, so no one-row result is cross-joined.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake import DEFAULT_AS_OF
from vulnlake.functions import percent_of, round_half_even
from vulnlake.operators.gold import cwe_counts

COMPLIANCE_FRAMEWORK = "NIST CSF"


def ranked_counts_json(counts: DataFrame, key: str, k: int) -> DataFrame:
    """One row, one column: compact JSON mapping the ``k`` largest keys to their counts, in rank order."""
    top = counts.orderBy(F.col("count").desc(), F.col(key).asc()).limit(k)
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("neg"), F.col(key).alias("k"), F.col("count").alias("v"))))
    return top.agg(
        F.to_json(F.map_from_entries(F.transform(ordered, lambda e: F.struct(e["k"], e["v"])))).alias("json")
    )


def most_common(counts: DataFrame, key: str) -> DataFrame:
    """One row, one column: the key with the largest count, ties to the smallest key."""
    return counts.orderBy(F.col("count").desc(), F.col(key).asc()).limit(1).select(key)


def executive_report(silver: DataFrame, as_of: date = DEFAULT_AS_OF, top_vendors: int = 3) -> DataFrame:
    """One-row executive summary of the whole catalog on ``as_of``."""
    vendor_counts = silver.where(F.col("vendor").isNotNull()).groupBy("vendor").count()
    top_json = ranked_counts_json(vendor_counts, "vendor", top_vendors).scalar()
    top_cwe = most_common(cwe_counts(silver), "cwe").scalar()
    total = F.count(F.lit(1))
    return silver.agg(
        F.lit(as_of).alias("report_date"),
        total.alias("total_vulnerabilities"),
        F.count_distinct("vendor").alias("distinct_vendors"),
        F.count_distinct("product").alias("distinct_products"),
        F.count_if("is_critical").alias("critical_count"),
        percent_of(F.count_if("is_critical"), total, 1).alias("critical_percent"),
        F.count_if("is_ransomware").alias("ransomware_count"),
        percent_of(F.count_if("is_ransomware"), total, 1).alias("ransomware_percent"),
        round_half_even(F.avg("cvss_score"), 1).alias("mean_score"),
        round_half_even(F.median("cvss_score"), 1).alias("median_score"),
        F.max("cvss_score").cast("double").alias("max_score"),
        round_half_even(F.avg("days_to_due"), 0).alias("mean_days_to_due"),
        F.max("days_since_added").cast("int").alias("oldest_age_days"),
        F.count_if(F.col("year_added") == F.lit(as_of.year)).alias("current_year_count"),
    ).select(
        "report_date", "total_vulnerabilities", "distinct_vendors", "distinct_products",
        "critical_count", "critical_percent", "ransomware_count", "ransomware_percent",
        "mean_score", "median_score", "max_score", "mean_days_to_due", "oldest_age_days",
        top_json.alias("top_3_vendors"), top_cwe.alias("most_common_cwe"), "current_year_count",
    )


def _when_rw(col: str) -> Column:
    return F.when(F.col("is_ransomware"), F.col(col))


def ransomware_report(silver: DataFrame) -> DataFrame:
    """One-row summary of ransomware-linked rows; no row when there are none."""
    rw = F.count_if("is_ransomware")
    return (
        silver.agg(
            rw.alias("ransomware_count"),
            percent_of(rw, F.count(F.lit(1)), 1).alias("percent_of_total"),
            F.count_distinct(_when_rw("vendor")).alias("distinct_vendors"),
            round_half_even(F.avg(_when_rw("cvss_score")), 1).alias("mean_score"),
            F.max(_when_rw("cvss_score")).cast("double").alias("max_score"),
            F.count_if(F.col("is_ransomware") & F.col("is_critical")).alias("critical_count"),
            round_half_even(F.avg(_when_rw("days_to_due")), 0).alias("mean_days_to_due"),
        )
        .where(F.col("ransomware_count") > 0)
    )


def compliance_exposure(silver: DataFrame, as_of: date = DEFAULT_AS_OF, old_days: int = 365) -> DataFrame:
    """Open critical and high rows (every row counts as open), mean deadline and share older than a year."""
    return silver.agg(
        F.lit(COMPLIANCE_FRAMEWORK).alias("framework"),
        F.lit(as_of).alias("report_date"),
        F.count_if(F.col("risk_level") == "CRITICAL").alias("open_critical"),
        F.count_if(F.col("risk_level") == "HIGH").alias("open_high"),
        round_half_even(F.avg("days_to_due"), 0).alias("mean_days_to_due"),
        percent_of(F.count_if(F.col("days_since_added") > old_days), F.count(F.lit(1)), None).alias(
            "percent_older_than_year"
        ),
    )


def headline_kpis(silver: DataFrame) -> DataFrame:
    """Headline figures over the whole, unfiltered catalog."""
    total = F.count(F.lit(1))
    return silver.agg(
        total.alias("total_rows"),
        F.count_distinct("vendor").alias("distinct_vendors"),
        F.count_if("is_critical").alias("critical_count"),
        percent_of(F.count_if("is_critical"), total, 1).alias("critical_percent"),
        F.count_if("is_ransomware").alias("ransomware_count"),
        percent_of(F.count_if("is_ransomware"), total, 1).alias("ransomware_percent"),
        round_half_even(F.avg("cvss_score"), 1).alias("mean_score"),
    )


def top_ransomware_vendor_counts(silver: DataFrame, k: int = 10) -> DataFrame:
    """Vendors with the most ransomware-linked rows (the report's companion table)."""
    return (
        silver.where(F.col("is_ransomware") & F.col("vendor").isNotNull())
        .groupBy("vendor")
        .count()
        .orderBy(F.col("count").desc(), F.col("vendor").asc())
        .limit(k)
    )


def reports(silver: DataFrame, as_of: date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The four persisted reports by name."""
    return {
        "executive_report": executive_report(silver, as_of),
        "ransomware_report": ransomware_report(silver),
        "top_vendors_ransomware": top_ransomware_vendor_counts(silver),
        "compliance_report": compliance_exposure(silver, as_of),
    }
