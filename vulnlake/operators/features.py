"""Row-level silver features: names, dates, calendar, deadlines, weaknesses, risk, flags, score.

Each function adds columns computed from the row alone, so none of them shuffles and all of
them fuse into one whole-stage-codegen span. Parameters default to the catalog's business
rules and can be changed per call.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake import DEFAULT_AS_OF
from vulnlake.functions import right_closed_bins, round_half_even, strip_edges

# Silver names of the catalog fields, keyed by the lower-cased header.
SILVER_NAMES = {
    "cveid": "cve_id",
    "vendorproject": "vendor",
    "product": "product",
    "vulnerabilityname": "vuln_name",
    "dateadded": "date_added",
    "shortdescription": "description",
    "requiredaction": "required_action",
    "duedate": "due_date",
    "knownransomwarecampaignuse": "ransomware_known",
    "notes": "notes",
    "cwes": "cwe_list",
}

DATE_FORMAT = "yyyy-MM-dd"

# Age bins in days, open on the left and closed on the right, with their labels.
AGE_EDGES = (0, 30, 90, 180, 365, float("inf"))
AGE_LABELS = ("< 1 mês", "1-3 meses", "3-6 meses", "6-12 meses", "> 1 ano")

# Heuristic score bins, open on the left and closed on the right, with their labels.
SEVERITY_EDGES = (0, 4, 7, 9, 10)
SEVERITY_LABELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")

# Attack keywords flagged in descriptions, each as a has_<keyword> column.
KEYWORDS = ("remote", "execute", "privilege", "bypass", "memory")

# Heuristic score: a base, plus a bonus for ransomware use and for each group of description
# phrases found (each bonus at most once), clipped to [0, 10].
SCORE_BASE = 5.0
SCORE_RANSOMWARE_BONUS = 3.0
SCORE_PHRASE_BONUSES = (
    (("remote code", "execute"), 1.5),
    (("privilege", "escalation"), 1.0),
    (("bypass",), 0.5),
)
SCORE_RANGE = (0.0, 10.0)

RISK_ORDER = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
KNOWN = "Known"


def standardize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, then give the eleven catalog fields their silver names."""
    return df.toDF(*[SILVER_NAMES.get(c.lower(), c.lower()) for c in df.columns])


def real_date(text: F.Column) -> F.Column:
    """The date written exactly ``yyyy-MM-dd``, else null."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, DATE_FORMAT))


def parse_dates(df: DataFrame) -> DataFrame:
    """``date_added`` must be a real ``yyyy-MM-dd`` date or the job fails; a bad ``due_date`` is null."""
    added = F.col("date_added")
    strict = real_date(added)
    return df.withColumns(
        {
            "date_added": F.coalesce(
                strict,
                F.raise_error(F.concat(F.lit("date_added is not a yyyy-MM-dd date: "),
                                       F.coalesce(added, F.lit("NULL")))).cast("date"),
            ),
            "due_date": real_date(F.col("due_date")),
        }
    )


def calendar_features(df: DataFrame) -> DataFrame:
    """Calendar year, month, quarter, ISO-8601 week and English weekday of ``date_added``."""
    d = F.col("date_added")
    return df.withColumns(
        {
            "year_added": F.year(d),
            "month_added": F.month(d),
            "quarter_added": F.quarter(d),
            "week_added": F.weekofyear(d),
            "day_of_week": F.date_format(d, "EEEE"),
        }
    )


def day_intervals(df: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Deadline granted (``due_date - date_added``) and age at ``as_of``, both in days."""
    return df.withColumns(
        {
            "days_to_due": F.datediff(F.col("due_date"), F.col("date_added")),
            "days_since_added": F.datediff(F.lit(as_of), F.col("date_added")),
        }
    )


def cwe_tokens(cwe_list: Column) -> Column:
    """The comma-separated tokens of a weakness list, unvalidated, empty tokens kept."""
    return F.split(cwe_list, ",")


def cwe_features(df: DataFrame) -> DataFrame:
    """First weakness token (edge-stripped) and the number of listed tokens (0 for no list)."""
    c = F.col("cwe_list")
    return df.withColumns(
        {
            "primary_cwe": strip_edges(F.element_at(cwe_tokens(c), 1)),
            "cwe_count": F.when(c.isNull(), F.lit(0)).otherwise(F.size(cwe_tokens(c))).cast("int"),
        }
    )


def explode_cwes(df: DataFrame, keep: Sequence[str] = ("line_no", "cve_id")) -> DataFrame:
    """One row per listed weakness token, edge-stripped; a row without a list keeps one null ``cwe``."""
    stripped = F.transform(cwe_tokens(F.col("cwe_list")), strip_edges)
    return df.select(*keep, F.explode_outer(stripped).alias("cwe"))


def is_known(col: Column) -> Column:
    """Ransomware use is exactly 'Known' (case and spaces matter); never null."""
    return F.coalesce(col == F.lit(KNOWN), F.lit(False))


def classify_risk(df: DataFrame, recent_days: int = 30, medium_days: int = 90) -> DataFrame:
    """CRITICAL for known ransomware use, else HIGH under ``recent_days``, MEDIUM under ``medium_days``, else LOW."""
    age = F.col("days_since_added")
    return df.withColumn(
        "risk_level",
        F.when(is_known(F.col("ransomware_known")), F.lit("CRITICAL"))
        .when(age < recent_days, F.lit("HIGH"))
        .when(age < medium_days, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW")),
    )


def age_bucket(df: DataFrame) -> DataFrame:
    """Label the age with its right-closed bin; an age of 0 or less has no bin."""
    return df.withColumn(
        "time_category", right_closed_bins(F.col("days_since_added"), AGE_EDGES, AGE_LABELS)
    )


def status_flags(df: DataFrame, recent_days: int = 30) -> DataFrame:
    """Critical, ransomware-linked and recent flags; a null input gives false, never null."""
    return df.withColumns(
        {
            "is_critical": F.coalesce(F.col("risk_level") == F.lit("CRITICAL"), F.lit(False)),
            "is_ransomware": is_known(F.col("ransomware_known")),
            "is_recent": F.coalesce(F.col("days_since_added") < recent_days, F.lit(False)),
        }
    )


def _mentions_any(text: Column, phrases: Sequence[str]) -> Column:
    lowered = F.lower(text)
    cond = None
    for phrase in phrases:
        hit = lowered.contains(phrase)
        cond = hit if cond is None else (cond | hit)
    return F.coalesce(cond, F.lit(False))


def keyword_flags(df: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """``has_<keyword>`` is 1 when the lower-cased description contains the keyword, else 0."""
    desc = F.col("description")
    return df.withColumns(
        {f"has_{kw}": _mentions_any(desc, [kw]).cast("int") for kw in keywords}
    )


def heuristic_score(df: DataFrame) -> DataFrame:
    """Deterministic keyword severity score in [0, 10]; not a real CVSS score."""
    desc = F.col("description")
    score = F.lit(SCORE_BASE) + F.when(is_known(F.col("ransomware_known")), SCORE_RANSOMWARE_BONUS).otherwise(0.0)
    for phrases, bonus in SCORE_PHRASE_BONUSES:
        score = score + F.when(_mentions_any(desc, phrases), bonus).otherwise(0.0)
    low, high = SCORE_RANGE
    clipped = F.least(F.greatest(score, F.lit(low)), F.lit(high))
    return df.withColumn("cvss_score", round_half_even(clipped, 1))


def severity_bucket(df: DataFrame) -> DataFrame:
    """Label the score with its right-closed severity bin (unrelated to the CRITICAL risk level)."""
    return df.withColumn(
        "cvss_severity", right_closed_bins(F.col("cvss_score"), SEVERITY_EDGES, SEVERITY_LABELS)
    )


def row_features(std: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """All row-level silver features of standardized rows, in one narrow stage."""
    return (
        std.transform(parse_dates)
        .transform(calendar_features)
        .transform(day_intervals, as_of)
        .transform(cwe_features)
        .transform(classify_risk)
        .transform(age_bucket)
        .transform(status_flags)
        .transform(keyword_flags)
        .transform(heuristic_score)
        .transform(severity_bucket)
    )
