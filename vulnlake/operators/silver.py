"""The silver table: every bronze row, enriched with row-level and vendor-level features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake import DEFAULT_AS_OF
from vulnlake.operators.features import row_features, standardize_columns
from vulnlake.operators.vendor import with_vendor_features

# Silver columns in their stored order, with their Spark types.
SILVER_FIELDS = (
    ("line_no", "bigint"), ("release_id", "bigint"), ("cve_id", "string"), ("vendor", "string"),
    ("product", "string"), ("vuln_name", "string"), ("date_added", "date"),
    ("description", "string"), ("required_action", "string"), ("due_date", "date"),
    ("ransomware_known", "string"), ("notes", "string"), ("cwe_list", "string"),
    ("year_added", "int"), ("month_added", "int"), ("quarter_added", "int"),
    ("week_added", "int"), ("day_of_week", "string"), ("days_to_due", "int"),
    ("days_since_added", "int"), ("primary_cwe", "string"), ("cwe_count", "int"),
    ("avg_days_to_due_by_vendor", "double"), ("rank_by_vendor", "int"),
    ("risk_level", "string"), ("time_category", "string"), ("is_critical", "boolean"),
    ("is_ransomware", "boolean"), ("is_recent", "boolean"), ("has_remote", "int"),
    ("has_execute", "int"), ("has_privilege", "int"), ("has_bypass", "int"),
    ("has_memory", "int"), ("cvss_score", "double"), ("cvss_severity", "string"),
)
SILVER_COLUMNS = tuple(name for name, _ in SILVER_FIELDS)
SILVER_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in SILVER_FIELDS)

# Display columns of a catalog row in search results, previews and exports.
DISPLAY_COLUMNS = (
    "cve_id", "vendor", "product", "vuln_name", "risk_level", "cvss_score",
    "ransomware_known", "days_since_added",
)


def catalog_rows(bronze: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Standardized bronze rows with every row-level feature; no shuffle involved."""
    return row_features(standardize_columns(bronze), as_of)


def to_silver_order(df: DataFrame) -> DataFrame:
    """Select the silver columns in their stored order and types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in SILVER_FIELDS])


def build_silver(bronze: DataFrame, as_of: date = DEFAULT_AS_OF, frequent: Sequence[str] = ()) -> DataFrame:
    """Every bronze row with all 34 silver features; nothing dropped or de-duplicated.

    Rows of the ``frequent`` vendors are not shuffled, see ``vulnlake.operators.vendor``.
    """
    return to_silver_order(with_vendor_features(catalog_rows(bronze, as_of), frequent))
