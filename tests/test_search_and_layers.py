"""Saved searches, exports and layer round trips."""

import os
import re

import pytest
from pyspark.sql import functions as F

from rows import AS_OF, bronze
from vulnlake.operators import explore
from vulnlake.operators.silver import DISPLAY_COLUMNS, catalog_rows
from vulnlake.plans import layers
from vulnlake.sources.storage import new_work_dir, publish


def _searches(spark, items):
    return spark.createDataFrame(
        [(i, "analyst", p, lit) for i, (p, lit) in enumerate(items, start=1)],
        "search_id bigint, owner string, pattern string, literal boolean",
    )


def test_search_semantics(spark):
    # Made-up vendors and titles for the test.
    rows = catalog_rows(bronze(spark, [
        {"vendorProject": "Castellan Systèmes", "vulnerabilityName": "heap overflow"},
        {"vendorProject": "CASTELLAN SYSTÈMES", "vulnerabilityName": "heap-overflow"},
        {"vendorProject": None, "product": "a+b Suite", "vulnerabilityName": "x"},
    ]), AS_OF)
    searches = _searches(spark, [
        ("castellan systèmes", False), ("heap.overflow", False), ("heap.overflow", True),
        ("(", False), ("(", True), ("a+b", True), ("a+b", False), ("", False),
    ])
    counts = {r["search_id"]: (r["error"], r["matches"]) for r in explore.saved_search_hit_counts(rows, searches).collect()}
    assert counts == {
        1: (False, 2), 2: (False, 2), 3: (False, 0), 4: (True, None), 5: (False, 0),
        6: (False, 1), 7: (False, 0), 8: (False, 3),
    }
    hits = explore.search_catalog(rows, searches)
    errors = hits.where("error").collect()
    assert [(r["search_id"], r["line_no"], r["cve_id"]) for r in errors] == [(4, None, None)]
    stored = {name for path in hits.inputFiles() for name in spark.read.parquet(path).columns}
    assert stored == {"row", "text", "line_no", *DISPLAY_COLUMNS}


def test_saved_search_counts_match_python_regex(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    from vulnlake.plans.jobs import saved_searches, standardized

    std = standardized(spark, tables)
    searches = saved_searches(spark, tables)
    got = {r["search_id"]: (r["error"], r["matches"]) for r in explore.saved_search_hit_counts(std, searches).collect()}
    data = [tuple(r) for r in std.select("cve_id", "vendor", "product", "vuln_name").collect()]
    for s in searches.collect():
        text = re.escape(s["pattern"]) if s["literal"] else s["pattern"]
        try:
            rx = re.compile(text, re.IGNORECASE)
        except re.error:
            assert got[s["search_id"]] == (True, None)
            continue
        want = sum(1 for fields in data if any(f is not None and rx.search(f) for f in fields))
        assert got[s["search_id"]] == (False, want), s["pattern"]


def test_partitions_are_written_whole_without_a_sort(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    numbers = spark.range(0, 1000, 1, 1).withColumn("part", F.col("id") % 70)  # more folders than one task keeps open
    path = publish(numbers, new_work_dir(spark, "test-parts"), partition_by=["part"])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == sorted(map(tuple, numbers.collect()))
    assert spark.conf.get(key, None) == before


def test_refresh_then_read_layers(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    lake = new_work_dir(spark, "test-lake")
    feed_path = os.path.join(tables, "vuln_feed.parquet")
    with pytest.raises(FileNotFoundError):
        layers.read_bronze(spark, lake)
    assert layers.read_gold(spark, lake) == {}
    silver = layers.load_silver(spark, feed_path, lake)
    gold = layers.read_gold(spark, lake)
    assert set(gold) == set(layers.GOLD_SCHEMAS)
    assert gold["temporal_analysis"].where(F.col("year_added") == "Total").first()["Total"] == silver.count()
    vendor_total = gold["vendor_summary"].agg(F.sum("cve_id_count")).first()[0]
    assert vendor_total == silver.where(F.col("vendor").isNotNull()).count()
    first = sorted(map(tuple, layers.read_bronze(spark, lake).collect()), key=repr)
    layers.bronze_ingest(spark, feed_path, lake)
    second = sorted(map(tuple, layers.read_bronze(spark, lake).collect()), key=repr)
    assert first == second


def test_export_folder_is_dated(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    from vulnlake.plans.jobs import rows

    root = new_work_dir(spark, "test-export")
    out = layers.export_view(spark, rows(spark, tables), root, "nortamo")
    assert out.count() > 0
    assert any("vulnerabilities_20260701" in p for p in out.inputFiles())


def test_single_view_filter_and_figures(spark):
    rows = catalog_rows(bronze(spark, [
        {"vendorProject": "A", "knownRansomwareCampaignUse": "Known"},
        {"vendorProject": "A"},
        {"vendorProject": "B", "dateAdded": "2021-05-05"},
    ]), AS_OF)
    view = explore.filter_by_facets(rows, years=[2024], ransomware="all", vendor_names=["A", "B"])
    assert [tuple(r) for r in explore.view_kpis(view).collect()] == [(2, 1, 1, 1)]
    assert explore.filter_by_facets(rows, risk_levels=["critical"]).count() == 0


def test_vendor_filter_reaches_the_scan(spark, data_root):
    from vulnlake.plans.jobs import vendor_profile_job

    df = vendor_profile_job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(vendorProject,Nortamo Software)" in plan
    assert df.first()["rows"] > 0
