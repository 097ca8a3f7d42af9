"""Row features on hand-built edge rows."""

import pytest

from rows import AS_OF, added_days_ago, bronze
from vulnlake.operators.features import standardize_columns
from vulnlake.operators.silver import build_silver, catalog_rows
from vulnlake.operators.vendor import frequent_vendors


def _rows(spark, rows):
    return {r["line_no"]: r for r in catalog_rows(bronze(spark, rows), AS_OF).collect()}


@pytest.mark.parametrize(
    "age, risk, bucket, recent",
    [
        (-1, "HIGH", None, True),
        (0, "HIGH", None, True),
        (1, "HIGH", "< 1 mês", True),
        (29, "HIGH", "< 1 mês", True),
        (30, "MEDIUM", "< 1 mês", False),
        (31, "MEDIUM", "1-3 meses", False),
        (89, "MEDIUM", "1-3 meses", False),
        (90, "LOW", "1-3 meses", False),
        (91, "LOW", "3-6 meses", False),
        (180, "LOW", "3-6 meses", False),
        (181, "LOW", "6-12 meses", False),
        (365, "LOW", "6-12 meses", False),
        (366, "LOW", "> 1 ano", False),
    ],
)
def test_age_rules(spark, age, risk, bucket, recent):
    row = _rows(spark, [{"dateAdded": added_days_ago(age)}])[1]
    assert (row["days_since_added"], row["risk_level"], row["time_category"], row["is_recent"]) == (
        age, risk, bucket, recent,
    )


def test_known_ransomware_is_critical_at_any_age(spark):
    got = _rows(spark, [{"knownRansomwareCampaignUse": "Known", "dateAdded": added_days_ago(d)} for d in (-5, 10, 500)])
    assert {r["risk_level"] for r in got.values()} == {"CRITICAL"}
    assert all(r["is_critical"] and r["is_ransomware"] for r in got.values())


def test_ransomware_spelling_variants_do_not_count(spark):
    got = _rows(spark, [{"knownRansomwareCampaignUse": v} for v in ("known", "Known ", None, "N/A")])
    assert not any(r["is_ransomware"] or r["is_critical"] for r in got.values())


@pytest.mark.parametrize(
    "ransomware, description, score, severity, flags",
    [
        ("Unknown", None, 5.0, "MEDIUM", set()),
        (None, "remote execution", 5.0, "MEDIUM", {"remote"}),
        ("Unknown", "Remote Code, can execute", 6.5, "MEDIUM", {"remote", "execute"}),
        ("Unknown", "execute via BYPASS", 7.0, "MEDIUM", {"execute", "bypass"}),
        ("Unknown", "execute with escalation", 7.5, "HIGH", {"execute"}),
        ("Known", "unprivileged memory read", 9.0, "HIGH", {"privilege", "memory"}),
        ("Known", "execute", 9.5, "CRITICAL", {"execute"}),
        ("Known", "execute, privilege, bypass", 10.0, "CRITICAL", {"execute", "privilege", "bypass"}),
    ],
)
def test_score_rules(spark, ransomware, description, score, severity, flags):
    row = _rows(spark, [{"knownRansomwareCampaignUse": ransomware, "shortDescription": description}])[1]
    assert row["cvss_score"] == score
    assert row["cvss_severity"] == severity
    got_flags = {k for k in ("remote", "execute", "privilege", "bypass", "memory") if row[f"has_{k}"] == 1}
    assert got_flags == flags


@pytest.mark.parametrize(
    "cwes, primary, count",
    [
        (None, None, 0),
        ("NULL", None, 0),
        ("", None, 0),
        ("CWE-20, CWE-78", "CWE-20", 2),
        ("CWE-20,CWE-20", "CWE-20", 2),
        ("CWE-20,", "CWE-20", 2),
        ("\tCWE-79\t, CWE-20", "CWE-79", 2),
        ("NVD-CWE-noinfo", "NVD-CWE-noinfo", 1),
    ],
)
def test_weakness_lists(spark, cwes, primary, count):
    row = _rows(spark, [{"cwes": cwes}])[1]
    assert (row["primary_cwe"], row["cwe_count"]) == (primary, count)


def test_bad_due_dates_become_null(spark):
    values = ["TBD", "2024-02-30", "2024/03/05", "", None, " 2024-03-05", "2024-3-5"]
    got = _rows(spark, [{"dueDate": v} for v in values])
    assert all(r["due_date"] is None and r["days_to_due"] is None for r in got.values())


def test_bad_added_date_fails_the_job(spark):
    with pytest.raises(Exception):
        catalog_rows(bronze(spark, [{"dateAdded": "TBD"}]), AS_OF).collect()


def test_calendar_of_new_year_day(spark):
    row = _rows(spark, [{"dateAdded": "2022-01-01"}])[1]
    assert (row["year_added"], row["week_added"], row["day_of_week"], row["quarter_added"]) == (2022, 52, "Saturday", 1)


def test_vendor_windows(spark):
    rows = [
        {"vendorProject": "V", "dateAdded": added_days_ago(100), "dueDate": None},
        {"vendorProject": "V", "dateAdded": added_days_ago(100), "dueDate": None},
        {"vendorProject": "V", "dateAdded": added_days_ago(40), "dueDate": None},
        {"vendorProject": "W", "dateAdded": "2024-01-01", "dueDate": "2024-01-15"},
        {"vendorProject": "W", "dateAdded": "2024-01-01", "dueDate": "2024-01-16"},
        {"vendorProject": "W", "dateAdded": "2024-01-01", "dueDate": "TBD"},
        {"vendorProject": None, "dateAdded": "2024-01-01"},
        {"vendorProject": "V ", "dateAdded": added_days_ago(10)},
    ]
    got = {r["line_no"]: r for r in build_silver(bronze(spark, rows), AS_OF).collect()}
    assert [got[i]["rank_by_vendor"] for i in (1, 2, 3)] == [1, 1, 2]
    assert got[1]["avg_days_to_due_by_vendor"] is None
    assert got[4]["avg_days_to_due_by_vendor"] == 14.0  # mean 14.5 rounds half to even
    assert got[7]["rank_by_vendor"] is None and got[7]["avg_days_to_due_by_vendor"] is None
    assert got[8]["rank_by_vendor"] == 1


def test_missing_markers_are_exact(spark):
    got = bronze(spark, [{"notes": v} for v in ("N/A", " N/A", "Null", "null", "NaN", "nan ")]).collect()
    assert [r["notes"] for r in got] == [None, " N/A", "Null", None, None, "nan "]


def test_catalog_rows_are_not_sorted_for_the_vendor_columns(spark):
    plan = build_silver(bronze(spark, [{}, {"vendorProject": None}]))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_rows_of_frequent_vendors_get_the_same_vendor_columns(spark):
    rows = bronze(spark, [
        {"vendorProject": vendor, "dateAdded": added_days_ago(days), "dueDate": due}
        for vendor, days in (("V", 9), ("V", 9), ("V", 40), ("V", 70), ("W", 9), ("W", 9), ("W", 12), ("X", 5), (None, 5))
        for due in (None, "2026-07-20")
    ])
    frequent = frequent_vendors(standardize_columns(rows), k=2)
    assert frequent == ["V", "W"] and frequent_vendors(standardize_columns(rows), k=2, most_days=2) == ["W", "X"]
    wanted = sorted(map(str, build_silver(rows, AS_OF).collect()))
    assert sorted(map(str, build_silver(rows, AS_OF, frequent).collect())) == wanted
    assert sorted(map(str, build_silver(rows, AS_OF, ["V", "W", "X"]).collect())) == wanted
