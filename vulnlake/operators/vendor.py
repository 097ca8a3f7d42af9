"""Vendor-level features placed on every row: mean deadline and age rank within the vendor.

A window partitioned by vendor would send all rows of a vendor to one task, and one vendor
can hold a large share of the catalog. Both features depend on a row only through
``(vendor, days_since_added)``, so they are computed on the pre-aggregated
``(vendor, age)`` table (partial aggregation happens before the shuffle) and joined back on
that pair, which spreads even the largest vendor across many join keys. The small side is hashed,
so the wide catalog rows are never sorted for the join, nor spilled by such a sort.

A few vendors hold most of a catalog. When they are named, their features are sent to the rows, and only
the rows of all other vendors are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions import round_half_even, strip_edges

VENDOR_STAT_COLUMNS = ("avg_days_to_due_by_vendor", "rank_by_vendor")

#: Last words that tell a company's kind, not its name.
COMPANY_WORDS = (
    "ab", "corp", "gmbh", "group", "inc", "labs", "ltd", "networks", "oy", "soft", "software", "solutions",
    "systems", "systèmes", "technologies",
)


def vendor_age_stats(df: DataFrame) -> DataFrame:
    """Per ``(vendor, days_since_added)``: count and sum of non-null deadlines."""
    return (
        df.where(F.col("vendor").isNotNull())
        .groupBy("vendor", "days_since_added")
        .agg(
            F.count("days_to_due").alias("due_n"),
            F.sum("days_to_due").alias("due_sum"),
        )
    )


def vendor_features_from_stats(stats: DataFrame) -> DataFrame:
    """Vendor mean deadline (half-even, 0 places) and dense age rank, oldest first, per ``(vendor, age)``."""
    whole_vendor = Window.partitionBy("vendor")
    by_age = Window.partitionBy("vendor").orderBy(F.col("days_since_added").desc())
    mean_due = F.try_divide(
        F.sum("due_sum").over(whole_vendor).cast("double"),
        F.sum("due_n").over(whole_vendor).cast("double"),
    )
    return stats.select(
        "vendor",
        "days_since_added",
        round_half_even(mean_due, 0).alias("avg_days_to_due_by_vendor"),
        F.dense_rank().over(by_age).cast("int").alias("rank_by_vendor"),
    )


def frequent_vendors(df: DataFrame, k: int = 50, most_days: int = 4000) -> list[str]:
    """The ``k`` vendors with most rows, leaving out any with rows of more than ``most_days`` days.

    Both limits bound the features that ``with_vendor_features`` sends to the rows of these vendors.
    """
    per_day = df.where(F.col("vendor").isNotNull()).groupBy("vendor", "date_added").agg(F.count(F.lit(1)).alias("rows"))
    vendors = per_day.groupBy("vendor").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("days"))
    top = vendors.where(F.col("days") <= most_days).orderBy(F.col("rows").desc(), "vendor").limit(k)
    return [row["vendor"] for row in top.collect()]


def with_vendor_features(df: DataFrame, frequent: Sequence[str] = ()) -> DataFrame:
    """Attach both vendor features to every row; a null vendor gets nulls.

    Rows of the ``frequent`` vendors and those without a vendor are not shuffled; the result is the same.
    """
    features = vendor_features_from_stats(vendor_age_stats(df))
    keys = ["vendor", "days_since_added"]
    if not frequent:
        return df.join(features.hint("shuffle_hash"), on=keys, how="left")
    named = F.col("vendor").isin(*frequent)
    in_place = df.where(F.coalesce(named, F.lit(True))).join(F.broadcast(features.where(named)), on=keys, how="left")
    return in_place.unionByName(df.where(~named).join(features.where(~named).hint("shuffle_hash"), on=keys, how="left"))


def vendor_avg_deadline(df: DataFrame) -> DataFrame:
    """Each vendor's mean granted deadline on every one of its rows."""
    return with_vendor_features(df).drop("rank_by_vendor")


def vendor_age_rank(df: DataFrame) -> DataFrame:
    """Dense rank of each row's age within its vendor, oldest first."""
    return with_vendor_features(df).drop("avg_days_to_due_by_vendor")


def vendor_name_variants(df: DataFrame, company_words: tuple[str, ...] = COMPANY_WORDS) -> DataFrame:
    """Vendor names that differ only in case, edge spaces or one trailing company word, with their rows."""
    last_word = r"(?<=\S)\s+(?:" + "|".join(rf"\Q{word}\E" for word in company_words) + r")\.?\z"
    names = (
        df.where(F.col("vendor").isNotNull()).groupBy("vendor").agg(F.count(F.lit(1)).alias("count"))
        .withColumn("stem", F.regexp_replace(F.lower(strip_edges(F.col("vendor"))), last_word, ""))
    )
    alike = F.count(F.lit(1)).over(Window.partitionBy("stem"))
    return names.withColumn("alike", alike).where("alike > 1").select("stem", "vendor", "count")
