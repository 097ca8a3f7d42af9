"""Small hand-built bronze rows for tests. Every value here is made up for the tests."""

from __future__ import annotations

from datetime import date, timedelta

from vulnlake.sources.catalog import BRONZE_COLUMNS, BRONZE_SCHEMA, to_bronze

AS_OF = date(2026, 7, 1)

DEFAULTS = {
    "cveID": "CVE-2024-0001",
    "vendorProject": "Acme",
    "product": "Widget",
    "vulnerabilityName": "Acme Widget Flaw",
    "dateAdded": "2024-01-10",
    "shortDescription": None,
    "requiredAction": "Apply updates.",
    "dueDate": "2024-01-31",
    "knownRansomwareCampaignUse": "Unknown",
    "notes": None,
    "cwes": "CWE-20",
}


def added_days_ago(days: int) -> str:
    return (AS_OF - timedelta(days=days)).isoformat()


def bronze(spark, rows: list[dict]):
    """Bronze rows from partial dicts; ``line_no`` and ``release_id`` default to the position."""
    data = []
    for i, row in enumerate(rows, start=1):
        full = {**DEFAULTS, "line_no": i, "release_id": 202401011, **row}
        data.append(tuple(full[c] for c in BRONZE_COLUMNS))
    return to_bronze(spark.createDataFrame(data, BRONZE_SCHEMA))
