"""One job per catalog question: ``job(spark, tables_dir, **params) -> DataFrame``.

``tables_dir`` is a folder holding the source tables as ``<name>.parquet`` (``vuln_feed``,
``releases``, ``saved_searches``, ``facet_views``). Every job reads the raw feed and derives
what it needs lazily, so Catalyst prunes the scan to the columns the question uses and a
question that needs no vendor-level feature never pays for its join. Parameters default to
the catalog's business rules.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake import DEFAULT_AS_OF
from vulnlake.functions import MISSING_MARKERS
from vulnlake.operators import approx, explore, features, gold, graph, history, model, releases, reports, stats, vendor, view_charts
from vulnlake.operators.features import standardize_columns
from vulnlake.operators.silver import build_silver, catalog_rows
from vulnlake.operators.vendor import with_vendor_features
from vulnlake.sources.catalog import (
    read_facet_views,
    read_feed,
    read_releases,
    read_saved_searches,
    table_path,
)
from vulnlake.sources.storage import new_work_dir


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows of the delivered feed: header names, missing markers nulled, every line kept."""
    return read_feed(spark, table_path(tables_dir, "vuln_feed"))


def standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardize_columns(feed(spark, tables_dir))


def rows(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Catalog rows with every row-level silver feature (no shuffle)."""
    return catalog_rows(feed(spark, tables_dir), as_of)


def silver(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The full silver table, vendor features included, computed from the feed."""
    return build_silver(feed(spark, tables_dir), as_of)


def release_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_releases(spark, table_path(tables_dir, "releases"))


def saved_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_saved_searches(spark, table_path(tables_dir, "saved_searches"))


def facet_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_facet_views(spark, table_path(tables_dir, "facet_views"))


# ---------------------------------------------------------------- row features

def standardize_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardized(spark, tables_dir)


def parse_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = features.parse_dates(standardized(spark, tables_dir))
    return df.select("line_no", "cve_id", "date_added", "due_date")


def calendar_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = features.calendar_features(features.parse_dates(standardized(spark, tables_dir)))
    return df.select("line_no", "cve_id", "date_added", "year_added", "month_added", "quarter_added",
                     "week_added", "day_of_week")


def day_intervals_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return rows(spark, tables_dir, as_of).select("line_no", "cve_id", "days_to_due", "days_since_added")


def cwe_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = features.cwe_features(standardized(spark, tables_dir))
    return df.select("line_no", "cve_id", "cwe_list", "primary_cwe", "cwe_count")


def classify_risk_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return rows(spark, tables_dir, as_of).select("line_no", "cve_id", "ransomware_known", "days_since_added",
                                                 "risk_level")


def age_bucket_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return rows(spark, tables_dir, as_of).select("line_no", "cve_id", "days_since_added", "time_category")


def status_flags_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return rows(spark, tables_dir, as_of).select("line_no", "cve_id", "is_critical", "is_ransomware", "is_recent")


def keyword_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = features.keyword_flags(standardized(spark, tables_dir))
    return df.select("line_no", "cve_id", *[f"has_{k}" for k in features.KEYWORDS])


def heuristic_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.heuristic_score(standardized(spark, tables_dir)).select("line_no", "cve_id", "cvss_score")


def severity_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = features.severity_bucket(features.heuristic_score(standardized(spark, tables_dir)))
    return df.select("line_no", "cve_id", "cvss_score", "cvss_severity")


def explode_cwes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.explode_cwes(standardized(spark, tables_dir))


def vendor_avg_deadline_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    df = with_vendor_features(rows(spark, tables_dir, as_of))
    return df.select("line_no", "cve_id", "vendor", "days_to_due", "avg_days_to_due_by_vendor")


def vendor_age_rank_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    df = with_vendor_features(rows(spark, tables_dir, as_of))
    return df.select("line_no", "cve_id", "vendor", "days_since_added", "rank_by_vendor")


# ---------------------------------------------------------------- gold views

def vendor_summary_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return gold.vendor_summary(rows(spark, tables_dir, as_of))


def temporal_analysis_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return gold.temporal_analysis(rows(spark, tables_dir, as_of))


def top_critical_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, k: int = 15) -> DataFrame:
    return gold.top_critical(rows(spark, tables_dir, as_of), k)


def ransomware_analysis_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return gold.ransomware_analysis(rows(spark, tables_dir, as_of))


def correlation_matrix_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return gold.correlation_matrix(rows(spark, tables_dir, as_of))


def cwe_ranking_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return gold.cwe_ranking(standardized(spark, tables_dir), k)


# ---------------------------------------------------------------- reports

def executive_report_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.executive_report(rows(spark, tables_dir, as_of), as_of)


def ransomware_report_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.ransomware_report(rows(spark, tables_dir, as_of))


def compliance_exposure_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.compliance_exposure(rows(spark, tables_dir, as_of), as_of)


def headline_kpis_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.headline_kpis(rows(spark, tables_dir, as_of))


# ---------------------------------------------------------------- dashboard

def facet_filter_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return explore.facet_filter(rows(spark, tables_dir, as_of), facet_views(spark, tables_dir))


def filtered_kpis_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return explore.filtered_kpis(rows(spark, tables_dir, as_of), facet_views(spark, tables_dir))


def facet_view_top_vendors_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                               k: int = 15) -> DataFrame:
    return explore.facet_view_top_vendors(rows(spark, tables_dir, as_of), facet_views(spark, tables_dir), k)


def latest_years_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    df = features.calendar_features(features.parse_dates(standardized(spark, tables_dir)))
    return explore.latest_years(df, n).select("line_no", "cve_id", "year_added")


def default_view_risk_mix_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                              n: int = 3) -> DataFrame:
    return explore.default_view_risk_mix(rows(spark, tables_dir, as_of), n)


def search_catalog_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return explore.search_catalog(rows(spark, tables_dir, as_of), saved_searches(spark, tables_dir))


def saved_search_hit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.saved_search_hit_counts(standardized(spark, tables_dir), saved_searches(spark, tables_dir))


def preview_rows_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, n: int = 100) -> DataFrame:
    return explore.preview_rows(rows(spark, tables_dir, as_of), n)


def urgent_deadlines_job(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    return explore.urgent_deadlines(rows(spark, tables_dir), days)


def top_vendors_job(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    return explore.top_vendors(standardized(spark, tables_dir), k)


def top_products_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return explore.top_products(standardized(spark, tables_dir), k)


def longest_deadline_vendors_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return explore.longest_deadline_vendors(rows(spark, tables_dir), k)


def top_ransomware_vendors_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return explore.top_ransomware_vendors(rows(spark, tables_dir), k)


def top_critical_vendors_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                             k: int = 3) -> DataFrame:
    return explore.top_critical_vendors(rows(spark, tables_dir, as_of), k)


def top_critical_cwes_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    return explore.top_critical_cwes(rows(spark, tables_dir, as_of), k)


# ---------------------------------------------------------------- profiles and distributions

def ingest_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.ingest_summary(feed(spark, tables_dir))


def column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.column_profile(standardized(spark, tables_dir))


def describe_numeric_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return stats.describe_numeric(rows(spark, tables_dir, as_of))


def risk_profile_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return stats.risk_profile(rows(spark, tables_dir, as_of))


def vendor_profile_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                       vendor: str = "Nortamo Software") -> DataFrame:
    if vendor in MISSING_MARKERS:
        catalog = rows(spark, tables_dir, as_of)
    else:
        raw = read_feed(spark, table_path(tables_dir, "vuln_feed"), where=F.col("vendorProject") == F.lit(vendor))
        catalog = catalog_rows(raw, as_of)
    return stats.vendor_profile(catalog, vendor)


def yearly_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.yearly_counts(rows(spark, tables_dir))


def yearly_risk_counts_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return stats.yearly_risk_counts(rows(spark, tables_dir, as_of))


def critical_vendor_scores_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return stats.critical_vendor_scores(rows(spark, tables_dir, as_of))


def year_over_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.year_over_year(rows(spark, tables_dir))


def facet_values_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return stats.facet_values(rows(spark, tables_dir, as_of))


def risk_distribution_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return stats.risk_distribution(rows(spark, tables_dir, as_of))


def ransomware_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.ransomware_distribution(standardized(spark, tables_dir))


def score_histogram_job(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    return stats.score_histogram(features.heuristic_score(standardized(spark, tables_dir)), bins)


def box_summary_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return stats.box_summary(rows(spark, tables_dir, as_of))


def box_outliers_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return stats.box_outliers(rows(spark, tables_dir, as_of))


# ---------------------------------------------------------------- releases and audits

def release_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.release_summary(feed(spark, tables_dir), release_table(spark, tables_dir))


def late_entries_job(spark: SparkSession, tables_dir: str, lag: int = 30) -> DataFrame:
    return releases.late_entries(feed(spark, tables_dir), release_table(spark, tables_dir), lag)


def duplicate_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.duplicate_audit(feed(spark, tables_dir))


def ransomware_flips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.ransomware_flips(feed(spark, tables_dir))


# ---------------------------------------------------------------- sketches, graph, model

def approx_distinct_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_counts(feed(spark, tables_dir))


def approx_age_deadline_quantiles_job(spark: SparkSession, tables_dir: str,
                                      as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return approx.approx_quantiles(rows(spark, tables_dir, as_of))


def approx_heavy_vendors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_vendors(feed(spark, tables_dir))


def cwe_cooccurrence_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.cwe_cooccurrence_components(standardized(spark, tables_dir))


def ransomware_use_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.ransomware_use_model(feed(spark, tables_dir), release_table(spark, tables_dir))


def facet_view_risk_mix_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return explore.facet_view_risk_mix(rows(spark, tables_dir, as_of), facet_views(spark, tables_dir))


def facet_view_yearly_risk_counts_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return explore.facet_view_yearly_risk_counts(rows(spark, tables_dir, as_of), facet_views(spark, tables_dir))


def facet_view_ransomware_vendors_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                                      k: int = 10) -> DataFrame:
    return explore.facet_view_ransomware_vendors(rows(spark, tables_dir, as_of), facet_views(spark, tables_dir), k)


def facet_view_top_cwes_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    return explore.facet_view_top_cwes(rows(spark, tables_dir, as_of), facet_views(spark, tables_dir), k)


def vendor_year_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.vendor_year_trend(rows(spark, tables_dir))


def deadline_mix_by_release_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.deadline_mix_by_release(rows(spark, tables_dir))


def facet_view_score_histogram_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return view_charts.facet_view_score_histogram(rows(spark, tables_dir, as_of), facet_views(spark, tables_dir))


def facet_view_deadline_boxes_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return view_charts.facet_view_deadline_boxes(rows(spark, tables_dir, as_of), facet_views(spark, tables_dir))


def cwe_family_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.cwe_family_trend(rows(spark, tables_dir))


def vendor_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor.vendor_name_variants(standardized(spark, tables_dir))


def risk_posture_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.risk_posture_history(feed(spark, tables_dir), release_table(spark, tables_dir))


def remediation_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.remediation_calendar(releases.current_fields(feed(spark, tables_dir), ("dateAdded", "dueDate")))


def ransomware_use_model_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = model.scored_later_rows(feed(spark, tables_dir), release_table(spark, tables_dir))
    return model.calibration(scored, new_work_dir(spark, "ranked-scores"))


def view_change_digest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.view_change_digest(feed(spark, tables_dir), release_table(spark, tables_dir), facet_views(spark, tables_dir))


def ransomware_onset_curves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.ransomware_onset_curves(feed(spark, tables_dir), release_table(spark, tables_dir))
