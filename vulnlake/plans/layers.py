"""The refresh workflow: bronze snapshot, silver enrichment, gold views and persisted reports.

All locations are arguments. ``lake`` is the folder holding one catalog's layers; each layer
is a table folder of immutable versions (see ``vulnlake.sources.storage``), so a refresh
replaces a layer for readers atomically and never deletes a previous version.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake import DEFAULT_AS_OF
from vulnlake.operators.explore import search_rows
from vulnlake.operators.features import standardize_columns
from vulnlake.operators.gold import gold_views
from vulnlake.operators.releases import passing_rows, quarantine, rule_counts, with_broken_rules
from vulnlake.operators.reports import reports
from vulnlake.operators.silver import DISPLAY_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA, build_silver
from vulnlake.operators.stats import ingest_summary
from vulnlake.operators.vendor import frequent_vendors
from vulnlake.sources.catalog import BRONZE_COLUMNS, BRONZE_SCHEMA, read_feed
from vulnlake.sources.release_files import read_release_files
from vulnlake.sources.sinks import CSV_OPTIONS, read_csv
from vulnlake.sources.storage import COMPACT, current_version, join_path, list_children, new_version_name, publish

log = logging.getLogger(__name__)

GOLD_SCHEMAS = {
    "vendor_summary": "vendor string, cve_id_count bigint, cvss_score_mean double, cvss_score_max double, "
    "cvss_score_std double, is_critical_sum bigint, is_ransomware_sum bigint, days_to_due_mean double, "
    "critical_percent double",
    "temporal_analysis": "year_added string, CRITICAL bigint, HIGH bigint, LOW bigint, MEDIUM bigint, Total bigint",
    "top_critical": "cve_id string, vendor string, product string, vuln_name string, cvss_score double, "
    "days_since_added int",
    "ransomware_analysis": "vendor string, cve_id bigint, cvss_score double, product string",
    "correlation_matrix": "metric string, cvss_score double, days_to_due double, days_since_added double, "
    "cwe_count double, is_critical double, is_ransomware double",
    "cwe_ranking": "cwe string, count bigint",
}

REPORT_SCHEMAS = {
    "executive_report": "report_date date, total_vulnerabilities bigint, distinct_vendors bigint, "
    "distinct_products bigint, critical_count bigint, critical_percent double, ransomware_count bigint, "
    "ransomware_percent double, mean_score double, median_score double, max_score double, "
    "mean_days_to_due double, oldest_age_days int, top_3_vendors string, most_common_cwe string, "
    "current_year_count bigint",
    "ransomware_report": "ransomware_count bigint, percent_of_total double, distinct_vendors bigint, "
    "mean_score double, max_score double, critical_count bigint, mean_days_to_due double",
    "top_vendors_ransomware": "vendor string, count bigint",
    "compliance_report": "framework string, report_date date, open_critical bigint, open_high bigint, "
    "mean_days_to_due double, percent_older_than_year double",
}

EXPORT_SCHEMA = (
    "cve_id string, vendor string, product string, vuln_name string, risk_level string, "
    "cvss_score double, ransomware_known string, days_since_added int"
)


def bronze_dir(lake: str) -> str:
    return join_path(lake, "bronze")


def silver_dir(lake: str) -> str:
    return join_path(lake, "silver")


def gold_dir(lake: str) -> str:
    return join_path(lake, "gold")


def reports_dir(lake: str) -> str:
    return join_path(lake, "reports")


# ---------------------------------------------------------------- bronze

def write_bronze(bronze: DataFrame, lake: str) -> str:
    """Publish a new bronze snapshot (every delivered line, unchanged)."""
    return publish(bronze.select(*BRONZE_COLUMNS), bronze_dir(lake), options=COMPACT)


def read_bronze(spark: SparkSession, lake: str) -> DataFrame:
    """The current bronze snapshot; fails when none has been written."""
    version = current_version(spark, bronze_dir(lake))
    if version is None:
        raise FileNotFoundError(f"no bronze snapshot under {bronze_dir(lake)}; run the bronze load first")
    return spark.read.schema(BRONZE_SCHEMA).parquet(version).select(*BRONZE_COLUMNS)


#: Bronze rows that break no format rule.
VALIDATED = "bronze_validated"


def bronze_load(spark: SparkSession, delivered: DataFrame, lake: str) -> DataFrame:
    """Store delivered rows as the new bronze snapshot, log its size and date span, return it."""
    write_bronze(delivered, lake)
    bronze = read_bronze(spark, lake)
    summary = ingest_summary(bronze).first()
    log.info(
        "bronze: %s rows, dateAdded %s to %s",
        summary["row_count"], summary["first_date_added"], summary["last_date_added"],
    )
    return bronze


def bronze_ingest(spark: SparkSession, feed_path: str, lake: str) -> DataFrame:
    """Load the raw feed into a new bronze snapshot and return it."""
    return bronze_load(spark, read_feed(spark, feed_path), lake)


# ---------------------------------------------------------------- silver

def read_silver(spark: SparkSession, lake: str) -> DataFrame | None:
    """The current silver table with its declared schema and column order, or None when absent."""
    version = current_version(spark, silver_dir(lake))
    if version is None:
        return None
    return spark.read.schema(SILVER_SCHEMA).parquet(version).select(*SILVER_COLUMNS)


def silver_date(spark: SparkSession, lake: str) -> date | None:
    """The as-of date of the current silver table, which its version's name ends with; None when absent."""
    version = current_version(spark, silver_dir(lake))
    return None if version is None else datetime.strptime(version[-8:], "%Y%m%d").date()


def silver_build(spark: SparkSession, lake: str, as_of: date = DEFAULT_AS_OF, validated: bool = False) -> DataFrame:
    """Enrich the current bronze snapshot into a new silver version, partitioned by year added.

    Most rows are written where they were read, without a shuffle: only those of less frequent vendors
    move, to meet their vendor's features. Each task writes a file per year that it has rows of. With
    ``validated``, only the rows that ``validate_and_quarantine`` passed on are enriched.
    """
    bronze = spark.read.parquet(current_version(spark, join_path(lake, VALIDATED))) if validated else read_bronze(spark, lake)
    silver = build_silver(bronze, as_of, frequent_vendors(standardize_columns(bronze)))
    publish(silver, silver_dir(lake), partition_by=["year_added"], options=COMPACT,
            version=f"{new_version_name()}-{as_of:%Y%m%d}")
    return read_silver(spark, lake)


def silver_at(spark: SparkSession, feed_path: str, lake: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Silver for one date: the stored table when it was built at ``as_of``, else a new one in its place."""
    if silver_date(spark, lake) == as_of:
        return read_silver(spark, lake)
    if current_version(spark, bronze_dir(lake)) is None:
        bronze_ingest(spark, feed_path, lake)
    return silver_build(spark, lake, as_of)


# ---------------------------------------------------------------- gold and reports

def _write_csv_tables(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    return {name: publish(df, join_path(root, name), fmt="csv", options=CSV_OPTIONS) for name, df in tables.items()}


def _read_csv_tables(spark: SparkSession, root: str, schemas: dict[str, str]) -> dict[str, DataFrame]:
    out = {}
    for name in list_children(spark, root):
        version = current_version(spark, join_path(root, name))
        if version is not None and name in schemas:
            out[name] = read_csv(spark, version, schemas[name])
    return out


def listing(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, computed lazily."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in sorted(tables.items())]
    if not frames:
        return spark.createDataFrame([], "table string, rows bigint")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def gold_build(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    """Build the six gold views from the current silver and publish each as a CSV table."""
    silver = read_silver(spark, lake)
    if silver is None:
        raise FileNotFoundError(f"no silver table under {silver_dir(lake)}; build silver first")
    _write_csv_tables(gold_views(silver), gold_dir(lake))
    return read_gold(spark, lake)


def read_gold(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    """Every persisted gold view by name; empty when none exist."""
    return _read_csv_tables(spark, gold_dir(lake), GOLD_SCHEMAS)


def write_reports(spark: SparkSession, silver: DataFrame, lake: str, as_of: date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Publish the executive, ransomware, top ransomware vendor and compliance reports."""
    _write_csv_tables(reports(silver, as_of), reports_dir(lake))
    return _read_csv_tables(spark, reports_dir(lake), REPORT_SCHEMAS)


# ---------------------------------------------------------------- whole refresh

def full_refresh(spark: SparkSession, feed_path: str, lake: str, as_of: date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Bronze, then silver, then gold, each reading the layer before; returns every layer by name."""
    bronze = bronze_ingest(spark, feed_path, lake)
    silver = silver_build(spark, lake, as_of)
    gold = gold_build(spark, lake)
    return {"bronze": bronze, "silver": silver, **{f"gold_{k}": v for k, v in gold.items()}}


def refresh_from_files(spark: SparkSession, folder: str, lake: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Replace bronze, silver and gold by what the catalog's CSV release files hold; returns silver."""
    bronze_load(spark, read_release_files(spark, folder, join_path(lake, "delivered")), lake)
    silver = silver_build(spark, lake, as_of)
    gold_build(spark, lake)
    return silver


def load_silver(spark: SparkSession, feed_path: str, lake: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Silver as stored; when absent, run the full refresh at ``as_of`` first."""
    silver = read_silver(spark, lake)
    if silver is None:
        full_refresh(spark, feed_path, lake, as_of)
        silver = read_silver(spark, lake)
    return silver


# ---------------------------------------------------------------- export and validation

def export_view(
    spark: SparkSession,
    silver: DataFrame,
    export_root: str,
    pattern: str,
    literal: bool = False,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the rows matched by one search text as a headed CSV folder named with ``as_of``; read it back."""
    rows = search_rows(silver, pattern, literal).select(*DISPLAY_COLUMNS)
    folder = f"vulnerabilities_{as_of:%Y%m%d}_{new_version_name()}"
    path = publish(rows, export_root, fmt="csv", options=CSV_OPTIONS, version=folder)
    return read_csv(spark, path, EXPORT_SCHEMA)


def validate_and_quarantine(spark: SparkSession, bronze: DataFrame, lake: str) -> DataFrame:
    """Quarantine rows breaking a format rule, pass clean rows on to a validated bronze table.

    Returns the quarantine as written; the count per rule is logged.
    """
    checked = with_broken_rules(bronze)
    quarantined_path = publish(quarantine(checked), join_path(lake, "quarantine"))
    publish(passing_rows(checked), join_path(lake, VALIDATED))
    quarantined = spark.read.parquet(quarantined_path).select("line_no", "release_id", "cveID", "rule")
    for row in rule_counts(quarantined).collect():
        log.info("quarantine: rule %s broken by %s rows", row["rule"], row["rows"])
    return quarantined
