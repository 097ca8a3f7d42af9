"""Exports of saved views with their owners' searches. Vendors, titles and analysts are made up for the tests."""

import os

from rows import AS_OF, bronze
from vulnlake.operators import explore
from vulnlake.operators.silver import catalog_rows
from vulnlake.plans.jobs import facet_views, rows, saved_searches

VIEWS = "view_id bigint, owner string, years array<int>, risk_levels array<string>, ransomware string, vendor_names array<string>"
SEARCHES = "search_id bigint, owner string, pattern string, literal boolean"


def test_many_views_are_matched_in_one_scan(spark):
    catalog = catalog_rows(bronze(spark, [{"vendorProject": f"Vendor {i}"} for i in range(50)]), AS_OF)
    views = spark.range(100_000).selectExpr(
        "id as view_id", "'ann' as owner", "array(2024) as years", "cast(null as array<string>) as risk_levels", "'all' as ransomware",
        "array(concat('Vendor ', id % 100)) as vendor_names")
    found = explore.with_view_ids(catalog.withColumn("extra", catalog["line_no"]), views)
    assert found.count() == 50_000
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_exports_agree_with_filters_and_searches(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    catalog, views, searches = rows(spark, folder), facet_views(spark, folder), saved_searches(spark, folder)
    found = explore.view_search_rows(catalog, views, searches).select("view_id", "search_id", "line_no")
    kept = explore.facet_filter(catalog, views).select("view_id", "line_no")
    hits = explore.search_catalog(catalog, searches).where("not error").select("search_id", "line_no").distinct()
    owned = views.join(searches, "owner").select("view_id", "search_id")
    narrowed = kept.join(owned, "view_id").join(hits, ["search_id", "line_no"]).select("view_id", "search_id", "line_no")
    assert found.where("search_id is null").drop("search_id").exceptAll(kept).count() == 0
    assert found.count() == kept.count() + narrowed.count()
    assert found.where("search_id is not null").exceptAll(narrowed).count() == 0
