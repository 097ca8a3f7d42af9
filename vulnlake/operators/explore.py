"""Dashboard queries: facet filters, saved searches, default view, preview and top-k lists.

Saved views and saved searches are tables like any other: views are joined on the facet values they ask
for, searches go through the catalog's distinct texts (``vulnlake.operators.search``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions import percent_of, search_regex_text
from vulnlake.operators.features import explode_cwes
from vulnlake.operators.gold import top_k_by
from vulnlake.operators.search import SEARCH_FIELDS, checked_searches, found_rows
from vulnlake.operators.silver import DISPLAY_COLUMNS


def _values(choices: Sequence) -> list:
    return sorted({x for x in choices if x is not None})


# ---------------------------------------------------------------- facet filters

def facet_predicate(
    years: Sequence[int] | None,
    risk_levels: Sequence[str] | None,
    ransomware: str | None,
    vendor_names: Sequence[str] | None,
) -> Column:
    """Row predicate of one dashboard view: all four facets must hold; empty or null lists keep all.

    Comparisons are exact, so a wrong-cased level keeps nothing and a null field only passes an
    empty facet.
    """
    cond = F.lit(True)
    if years:
        cond = cond & F.col("year_added").isin(*_values(years))
    if risk_levels:
        cond = cond & F.col("risk_level").isin(*_values(risk_levels))
    if ransomware is not None and ransomware != "all":
        cond = cond & (F.col("ransomware_known") == F.lit(ransomware))
    if vendor_names:
        cond = cond & F.col("vendor").isin(*_values(vendor_names))
    return F.coalesce(cond, F.lit(False))


def filter_by_facets(
    df: DataFrame,
    years: Sequence[int] | None = None,
    risk_levels: Sequence[str] | None = None,
    ransomware: str = "all",
    vendor_names: Sequence[str] | None = None,
) -> DataFrame:
    """The rows one facet selection keeps (the dashboard's sidebar filter)."""
    return df.where(facet_predicate(years, risk_levels, ransomware, vendor_names))


def view_kpis(view: DataFrame) -> DataFrame:
    """Sidebar figures of one filtered view: rows, distinct vendors, critical and ransomware rows."""
    return view.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("vendor").alias("distinct_vendors"),
        F.count_if("is_critical").alias("critical_count"),
        F.count_if("is_ransomware").alias("ransomware_count"),
    )


FACETS = ("year_added", "risk_level", "ransomware_known", "vendor")


def view_keys(views: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """``(view_id, restricted, key)``: one row per view and combination of the facet values it asks for.

    ``restricted`` has a bit for each facet with a choice; ``key`` holds it, the chosen values (null for
    a free facet) and the columns named in ``also``.
    """
    chosen = {
        "year_added": F.col("years"), "risk_level": F.col("risk_levels"), "vendor": F.col("vendor_names"),
        "ransomware_known": F.when(F.col("ransomware") != "all", F.array("ransomware")),
    }
    limits = [F.coalesce(F.size(chosen[facet]) > 0, F.lit(False)) for facet in FACETS]
    keys = views.withColumn("restricted", sum((limit.cast("int") * 2**i for i, limit in enumerate(limits)), F.lit(0)))
    for facet, limit in zip(FACETS, limits, strict=True):
        values = F.array_compact(F.array_distinct(chosen[facet]))
        keys = keys.withColumn(facet, F.explode(F.when(limit, values).otherwise(F.array(F.lit(None)))))
    return keys.select("view_id", "restricted", F.struct("restricted", *FACETS, *also).alias("key"))


def with_view_ids(df: DataFrame, views: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per (view, row kept by it), with ``view_id`` added.

    Views are matched by an equi-join, however many there are: a row has one key for each set of
    restricted facets that occurs, of which four facets allow sixteen. Columns named in ``also`` have to
    be equal in both tables as well, null being equal to null.
    """
    keys = view_keys(views, also)
    occurring = [row["restricted"] for row in keys.select("restricted").distinct().collect()] or [0]
    own = [
        F.struct(F.lit(bits).alias("restricted"),
                 *(F.when(F.lit(bool(bits >> i & 1)), F.col(facet)).alias(facet) for i, facet in enumerate(FACETS)), *also)
        for bits in sorted(occurring)
    ]
    return df.withColumn("key", F.explode(F.array(*own))).join(keys.select("view_id", "key"), "key").drop("key")


def facet_filter(silver: DataFrame, views: DataFrame) -> DataFrame:
    """For every saved view, the catalog rows its facets keep."""
    return with_view_ids(silver, views).select("view_id", "line_no", "cve_id")


def facet_groups(silver: DataFrame) -> DataFrame:
    """The catalog pre-aggregated on the four facets, so views are evaluated per group, not per row."""
    return silver.groupBy("year_added", "risk_level", "ransomware_known", "vendor").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_critical").alias("critical"),
        F.count_if("is_ransomware").alias("ransomware"),
    )


def filtered_kpis(silver: DataFrame, views: DataFrame) -> DataFrame:
    """Per saved view, also for views keeping nothing: rows, vendors, critical and ransomware counts."""
    per_view = with_view_ids(facet_groups(silver), views).groupBy("view_id").agg(
        F.sum("rows").alias("rows"),
        F.count_distinct("vendor").alias("distinct_vendors"),
        F.sum("critical").alias("critical_count"),
        F.sum("ransomware").alias("ransomware_count"),
    )
    return views.select("view_id").join(per_view, "view_id", "left").select(
        "view_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "distinct_vendors", "critical_count", "ransomware_count")],
    )


def facet_view_top_vendors(silver: DataFrame, views: DataFrame, k: int = 15) -> DataFrame:
    """Per saved view, the ``k`` vendors with the most kept rows, ties by vendor ascending."""
    counts = (
        with_view_ids(facet_groups(silver).where(F.col("vendor").isNotNull()), views)
        .groupBy("view_id", "vendor")
        .agg(F.sum("rows").alias("count"))
    )
    rank = Window.partitionBy("view_id").orderBy(F.col("count").desc(), F.col("vendor").asc())
    return (
        counts.withColumn("rn", F.row_number().over(rank))
        .where(F.col("rn") <= k)
        .select("view_id", "vendor", F.col("count").cast("bigint").alias("count"))
    )


def latest_years(df: DataFrame, n: int = 3) -> DataFrame:
    """Rows of the ``n`` latest years present; the distinct years form a tiny broadcast side."""
    years = df.select("year_added").where(F.col("year_added").isNotNull()).distinct()
    top = years.orderBy(F.col("year_added").desc()).limit(n)
    return df.join(F.broadcast(top), "year_added", "left_semi")


def default_view_risk_mix(silver: DataFrame, n: int = 3) -> DataFrame:
    """Risk mix of the dashboard's opening view (the latest ``n`` years), with view totals."""
    view = latest_years(silver, n)
    totals = view.agg(
        F.struct(F.count(F.lit(1)).alias("rows"), F.count_distinct("vendor").alias("vendors"))
    ).scalar()
    per_risk = view.groupBy("risk_level").agg(F.count(F.lit(1)).alias("count"))
    return per_risk.select(
        "risk_level",
        "count",
        percent_of(F.col("count"), totals["rows"], 1).alias("percent"),
        totals["rows"].alias("view_rows"),
        totals["vendors"].alias("view_vendors"),
    )


# ---------------------------------------------------------------- saved searches

def match_text(regex_text: str, fields: Sequence[str] = SEARCH_FIELDS) -> Column:
    """True when ``regex_text`` is found in any of ``fields``; null fields never match."""
    cond = None
    for field in fields:
        hit = F.coalesce(F.col(field).rlike(regex_text), F.lit(False))
        cond = hit if cond is None else (cond | hit)
    return cond


def search_catalog(silver: DataFrame, searches: DataFrame) -> DataFrame:
    """Every saved search's matching rows with the display columns; an invalid pattern gives one error row."""
    hits = found_rows(silver.select("line_no", *DISPLAY_COLUMNS), searches).select(
        "search_id", "line_no", F.lit(False).alias("error"), *DISPLAY_COLUMNS
    )
    errors = checked_searches(searches).where(F.col("error")).select(
        "search_id",
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(True).alias("error"),
        *[F.lit(None).cast(silver.schema[c].dataType).alias(c) for c in DISPLAY_COLUMNS],
    )
    return hits.unionByName(errors)


def saved_search_hit_counts(silver: DataFrame, searches: DataFrame) -> DataFrame:
    """Per saved search: rows and distinct vendors matched, null for an invalid pattern."""
    counted = silver.groupBy(*SEARCH_FIELDS).agg(F.count(F.lit(1)).alias("rows"))
    per_search = found_rows(counted, searches).groupBy("search_id").agg(
        F.sum("rows").alias("matches"), F.count_distinct("vendor").alias("vendors")
    )
    checked = checked_searches(searches)
    return checked.join(per_search, "search_id", "left").select(
        "search_id",
        "pattern",
        "error",
        F.when(~F.col("error"), F.coalesce(F.col("matches"), F.lit(0))).cast("bigint").alias("matches"),
        F.when(~F.col("error"), F.coalesce(F.col("vendors"), F.lit(0))).cast("bigint").alias("vendors"),
    )


def view_search_rows(rows: DataFrame, views: DataFrame, searches: DataFrame) -> DataFrame:
    """What every saved view exports: its rows, and those of them that each search of its owner matches.

    ``search_id`` is null for the whole view.
    """
    owned = views.join(searches.select("owner", "search_id"), "owner")
    exports = owned.unionByName(views.withColumn("search_id", F.lit(None).cast("bigint")))
    return with_view_ids(found_rows(rows, searches, unsearched=True), exports, also=["search_id"])


def search_rows(silver: DataFrame, pattern: str, literal: bool = False) -> DataFrame:
    """Rows matched by one search text, with the display columns; an invalid regex fails the job."""
    return silver.where(match_text(search_regex_text(pattern, literal))).select(*DISPLAY_COLUMNS)


# ---------------------------------------------------------------- lists and top-k

def preview_rows(silver: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows in delivery order with the display columns."""
    return (
        silver.orderBy("release_id", "line_no")
        .limit(n)
        .select("line_no", "release_id", *DISPLAY_COLUMNS)
    )


def urgent_deadlines(silver: DataFrame, days: int = 30) -> DataFrame:
    """Rows whose granted deadline is strictly between 0 and ``days``."""
    d = F.col("days_to_due")
    return silver.where((d > 0) & (d < days)).select("line_no", "cve_id", "vendor", "days_to_due")


def count_top_k(df: DataFrame, key: str, k: int) -> DataFrame:
    """Non-null ``key`` values with the most rows, ties by key ascending."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return top_k_by(counts, key, "count", k)


def top_vendors(silver: DataFrame, k: int = 15) -> DataFrame:
    return count_top_k(silver, "vendor", k)


def top_products(silver: DataFrame, k: int = 10) -> DataFrame:
    return count_top_k(silver, "product", k)


def top_ransomware_vendors(silver: DataFrame, k: int = 10) -> DataFrame:
    return count_top_k(silver.where(F.col("is_ransomware")), "vendor", k)


def top_critical_vendors(silver: DataFrame, k: int = 3) -> DataFrame:
    return count_top_k(silver.where(F.col("is_critical")), "vendor", k)


def top_critical_cwes(silver: DataFrame, k: int = 3) -> DataFrame:
    return count_top_k(explode_cwes(silver.where(F.col("is_critical")), keep=()), "cwe", k)


def longest_deadline_vendors(silver: DataFrame, k: int = 10) -> DataFrame:
    """Vendors by unrounded mean deadline, largest first, null means last, ties by vendor."""
    means = silver.where(F.col("vendor").isNotNull()).groupBy("vendor").agg(
        F.avg("days_to_due").alias("mean_days_to_due")
    )
    return means.orderBy(F.col("mean_days_to_due").desc_nulls_last(), F.col("vendor").asc()).limit(k)


# ---------------------------------------------------------------- charts of a saved view

def _top_per_view(counts: DataFrame, key: str, k: int) -> DataFrame:
    rank = Window.partitionBy("view_id").orderBy(F.col("count").desc(), F.col(key).asc())
    return (
        counts.withColumn("rn", F.row_number().over(rank))
        .where(F.col("rn") <= k)
        .select("view_id", key, F.col("count").cast("bigint").alias("count"))
    )


def facet_view_risk_mix(silver: DataFrame, views: DataFrame) -> DataFrame:
    """Per saved view and risk level present in it: rows and percent share of the view (1 place)."""
    counts = with_view_ids(facet_groups(silver), views).groupBy("view_id", "risk_level").agg(
        F.sum("rows").alias("count")
    )
    view_total = F.sum("count").over(Window.partitionBy("view_id"))
    return counts.select(
        "view_id", "risk_level", F.col("count").cast("bigint").alias("count"),
        percent_of(F.col("count"), view_total, 1).alias("percent"),
    )


def facet_view_yearly_risk_counts(silver: DataFrame, views: DataFrame) -> DataFrame:
    """Per saved view: rows per (year added, risk level) pair that occurs in it."""
    return (
        with_view_ids(facet_groups(silver), views)
        .groupBy("view_id", "year_added", "risk_level")
        .agg(F.sum("rows").cast("bigint").alias("count"))
    )


def facet_view_ransomware_vendors(silver: DataFrame, views: DataFrame, k: int = 10) -> DataFrame:
    """Per saved view, the ``k`` vendors with the most ransomware-linked rows kept by it."""
    counts = (
        with_view_ids(facet_groups(silver).where(F.col("vendor").isNotNull() & (F.col("ransomware") > 0)), views)
        .groupBy("view_id", "vendor")
        .agg(F.sum("ransomware").alias("count"))
    )
    return _top_per_view(counts, "vendor", k)


def facet_view_top_cwes(silver: DataFrame, views: DataFrame, k: int = 20) -> DataFrame:
    """Per saved view, the ``k`` most listed weakness tokens among the rows it keeps."""
    facets = ("year_added", "risk_level", "ransomware_known", "vendor")
    tokens = explode_cwes(silver, keep=facets).where(F.col("cwe").isNotNull())
    groups = tokens.groupBy(*facets, "cwe").agg(F.count(F.lit(1)).alias("rows"))
    counts = with_view_ids(groups, views).groupBy("view_id", "cwe").agg(F.sum("rows").alias("count"))
    return _top_per_view(counts, "cwe", k)
