"""The raw catalog feed and its companion tables.

Every catalog field is read as text under its delivered header name; nothing is trimmed,
parsed or re-cased here. Whole-field missing markers become null (see
``vulnlake.functions.MISSING_MARKERS``). ``line_no`` and ``release_id`` give delivery order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions import null_if_missing

# The eleven catalog fields, under the header names of a delivered release file.
CATALOG_FIELDS = (
    "cveID", "vendorProject", "product", "vulnerabilityName", "dateAdded",
    "shortDescription", "requiredAction", "dueDate", "knownRansomwareCampaignUse",
    "notes", "cwes",
)
DELIVERY_FIELDS = ("line_no", "release_id")
BRONZE_COLUMNS = DELIVERY_FIELDS + CATALOG_FIELDS

BRONZE_SCHEMA = (
    "line_no bigint, release_id bigint, "
    + ", ".join(f"{name} string" for name in CATALOG_FIELDS)
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def require_catalog_headers(df: DataFrame) -> None:
    """Fail when any of the eleven catalog headers is missing (headers compare case-insensitively)."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in CATALOG_FIELDS if c.lower() not in present]
    if missing:
        raise ValueError(f"catalog is missing required headers: {missing}")


def to_bronze(raw: DataFrame) -> DataFrame:
    """Fix the all-text schema, null the missing markers, keep every line in its delivered form."""
    require_catalog_headers(raw)
    by_lower = {c.lower(): c for c in raw.columns}
    cols = []
    for name in DELIVERY_FIELDS:
        src = by_lower.get(name.lower())
        cols.append((F.col(src) if src else F.lit(None)).cast("bigint").alias(name))
    text_typed = raw.select(
        *[F.col(c) for c in raw.columns if c.lower() not in {f.lower() for f in CATALOG_FIELDS}],
        *[F.col(by_lower[name.lower()]).cast("string").alias(name) for name in CATALOG_FIELDS],
    )
    for name in CATALOG_FIELDS:
        cols.append(null_if_missing(name).alias(name))
    return text_typed.select(*cols)


def read_feed(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """Read a delivered feed stored as Parquet (one row per delivered line) as bronze rows.

    ``where`` is a predicate on the raw header columns applied before missing markers are
    nulled, so that it reaches the Parquet scan as a pushed filter; an exact match on a value
    that is not a missing marker keeps the same rows either way.
    """
    raw = spark.read.parquet(path)
    if where is not None:
        raw = raw.where(where)
    return to_bronze(raw)


def read_releases(spark: SparkSession, path: str) -> DataFrame:
    """Catalog releases: id, version text and publication time."""
    return spark.read.parquet(path).select(
        F.col("release_id").cast("bigint"),
        F.col("catalog_version").cast("string"),
        F.col("published_at").cast("timestamp"),
    )


def release_day(published_at) -> F.Column:
    """The UTC calendar date of a publication time, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(published_at) / F.lit(86400)).cast("int"))


def read_saved_searches(spark: SparkSession, path: str) -> DataFrame:
    """Analysts' saved searches: a pattern, and whether it is plain text rather than a regex."""
    return spark.read.parquet(path).select(
        F.col("search_id").cast("bigint"),
        F.col("owner").cast("string"),
        F.col("pattern").cast("string"),
        F.col("literal").cast("boolean"),
    )


def read_facet_views(spark: SparkSession, path: str) -> DataFrame:
    """Saved dashboard views: lists of years, risk levels and vendors, and a ransomware choice."""
    return spark.read.parquet(path).select(
        F.col("view_id").cast("bigint"),
        F.col("owner").cast("string"),
        F.col("years").cast("array<int>"),
        F.col("risk_levels").cast("array<string>"),
        F.col("ransomware").cast("string"),
        F.col("vendor_names").cast("array<string>"),
    )
