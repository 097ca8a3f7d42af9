"""Installed software against the catalog; customers and products are made up for the tests."""

from datetime import date

from rows import AS_OF, bronze
from vulnlake.operators.exposure import inventory_exposure


def test_exposure_of_installed_software(spark):
    entries = bronze(spark, [
        {"vendorProject": "Østerdal ", "product": "Hub", "dueDate": "2026-06-30", "knownRansomwareCampaignUse": "Known"},
        {"vendorProject": "ØSTERDAL", "product": "hub\t", "dueDate": "2026-07-01"},
        {"vendorProject": "Østerdal", "product": "Hub", "dueDate": "2026-09-01", "knownRansomwareCampaignUse": "known"},
        {"vendorProject": "Østerdal", "product": "Mail", "dueDate": "TBD"},
        {"vendorProject": None, "product": "Hub"},
    ])
    installed = spark.createDataFrame([
        (1, "østerdal", "Hub"), (1, " Østerdal", "HUB"), (2, "Østerdal", "mail"), (2, "Østerdal", "Other"), (2, None, "Hub"), (None, "Østerdal", "Hub"),
    ], "customer bigint, vendor string, product string")
    found = sorted(tuple(r) for r in inventory_exposure(installed, entries, AS_OF).collect())
    assert found == [(1, "østerdal", "hub", 2, 3, 1, 1, date(2026, 7, 1)), (2, "østerdal", "mail", 1, 1, 0, 0, None)]
