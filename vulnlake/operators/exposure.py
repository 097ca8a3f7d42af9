"""Installed software matched against the catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake import DEFAULT_AS_OF
from vulnlake.functions import strip_edges
from vulnlake.operators.features import is_known, real_date


def software_name(name: str) -> Column:
    """A vendor or product name as it is compared: no edge white space, lower case."""
    return F.lower(strip_edges(F.col(name)))


def inventory_exposure(inventory: DataFrame, current: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per customer and software that catalog entries affect: installations, entries and patch deadlines.

    ``inventory`` has a row per installation (customer, vendor, product), ``current`` one per catalog entry.
    Both are counted per software before they meet, so a common product joins one row per customer.
    Installations without a customer, vendor or product are left out.
    """
    due = real_date(F.col("dueDate"))
    affected = (
        current.groupBy(software_name("vendorProject").alias("vendor"), software_name("product").alias("product"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(is_known(F.col("knownRansomwareCampaignUse"))).alias("known"),
            F.count_if(F.coalesce(due < F.lit(as_of), F.lit(False))).alias("overdue"),
            F.min(F.when(due >= F.lit(as_of), due)).alias("next_due"),
        )
    )
    installed = inventory.dropna(subset=["customer", "vendor", "product"]).groupBy(
        "customer", software_name("vendor").alias("vendor"), software_name("product").alias("product")).agg(
        F.count(F.lit(1)).alias("installations"))
    return installed.join(affected, ["vendor", "product"]).select(
        "customer", "vendor", "product", "installations", "entries", "known", "overdue", "next_due")
