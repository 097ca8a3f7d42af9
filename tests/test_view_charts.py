"""Charts of saved views, weakness families by year and vendor spellings, with values worked out by hand."""

from vulnlake.operators.graph import cwe_family_trend
from vulnlake.operators.vendor import vendor_name_variants
from vulnlake.operators.view_charts import facet_view_deadline_boxes, facet_view_score_histogram

VIEWS = "view_id bigint, years array<int>, risk_levels array<string>, ransomware string, vendor_names array<string>"


def catalog(spark, rows):
    return spark.createDataFrame(
        [(2024, "LOW", "Unknown", *row) for row in rows],
        "year_added int, risk_level string, ransomware_known string, vendor string, cvss_score double, days_to_due int")


def test_score_histogram(spark):
    views = spark.createDataFrame([(1, None, [], "all", None), (2, [], None, "all", ["B"]), (3, [1999], None, "all", None)], VIEWS)
    rows = catalog(spark, [("A", 5.0, 1), ("A", 5.3, 1), ("B", 7.0, 1), ("B", 7.0, 1)])
    found = facet_view_score_histogram(rows, views).collect()
    assert len(found) == 40
    filled = {(r.view_id, r.bin): (r.lower, r.upper, r["count"]) for r in found if r["count"]}
    assert filled == {(1, 1): (5.0, 5.1, 1), (1, 4): (5.3, 5.4, 1), (1, 20): (6.9, 7.0, 2), (2, 11): (7.0, 7.05, 2)}
    assert {(r.view_id, r.mean_score, r.median_score) for r in found} == {(1, 6.075, 6.15), (2, 7.0, 7.0)}


def test_deadline_boxes(spark):
    views = spark.createDataFrame([(1, None, [], "all", None), (2, [], None, "all", ["B"])], VIEWS)
    rows = catalog(spark, [("A", 5.0, d) for d in (10, 20, 20, 30, 100, None)] + [("B", 5.0, 20)])
    found = {r.view_id: tuple(r)[1:] for r in facet_view_deadline_boxes(rows, views).collect()}
    assert found == {1: ("LOW", 6, 20.0, 20.0, 27.5, 10.0, 30.0, 1), 2: ("LOW", 1, 20.0, 20.0, 20.0, 20.0, 20.0, 0)}


def test_weakness_families_by_year(spark):
    rows = [("CWE-2, CWE-1", 2020), ("CWE-3,CWE-2", 2021), ("CWE-3", 2021), ("CWE-9", 2021), (" , ", 2021), (None, 2021)]
    found = cwe_family_trend(spark.createDataFrame(rows, "cwe_list string, year_added int")).collect()
    assert {tuple(r) for r in found} == {("CWE-1", 2020, 1), ("CWE-1", 2021, 2), ("CWE-9", 2021, 1)}


def test_vendor_spellings(spark):
    names = ["Tamsin", "TAMSIN ", "Tamsin Systems", "Tamsin", "Keldra Systems Inc.", "Keldra  SYSTEMS", "Keldra Systems", "Inc", "Oy Inc", None]
    found = vendor_name_variants(spark.createDataFrame([(n,) for n in names], "vendor string")).collect()
    assert {tuple(r) for r in found} == {("tamsin", "Tamsin", 2), ("tamsin", "TAMSIN ", 1), ("tamsin", "Tamsin Systems", 1),
                                         ("keldra", "Keldra  SYSTEMS", 1), ("keldra", "Keldra Systems", 1)}
