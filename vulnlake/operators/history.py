"""The catalog over time: versions of every entry, its risk mix and views at each release, deadlines, ransomware onset.

Each question turns an entry's life into a few events (a version starts, a level changes, a deadline
passes), counts them per release or day, and adds the counts up along the small list of releases or
days. No entry is repeated for every release or day it lives through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions import entry_key
from vulnlake.operators.explore import with_view_ids
from vulnlake.operators.features import RISK_ORDER, cwe_features, is_known, real_date
from vulnlake.operators.releases import ENTRY_FIELDS
from vulnlake.operators.sequence import DEFAULT_BLOCK_LINES, in_blocks, numbered_with_next, with_previous
from vulnlake.sources.catalog import release_day

#: Days from which an entry not known for ransomware use is MEDIUM, then LOW.
MEDIUM_FROM_DAY = 30
LOW_FROM_DAY = 90


def catalog_history(bronze: DataFrame, releases: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """One row per version of every entry, with the time it was valid and the fields that changed.

    A delivered line starts a version unless it repeats all fields of the entry's line before, as a copy
    of that line does. The last version has no end.
    """
    delivered = bronze.select("release_id", "line_no", entry_key(F.col("cveID")).alias("cve_id"), *ENTRY_FIELDS)
    lines = with_previous(in_blocks(delivered, ["cve_id"], block_lines), ["cve_id"], ENTRY_FIELDS)
    changed = F.array_compact(F.array(*(
        F.when(~F.col(name).eqNullSafe(F.col(f"previous_{name}")), F.lit(name)) for name in ENTRY_FIELDS)))
    starts = (
        lines.withColumn("changed", F.when(F.col("has_previous"), changed))
        .where(F.col("changed").isNull() | (F.size("changed") > 0))
        .join(releases.select("release_id", F.col("published_at").alias("valid_from")), "release_id", "left")
    )
    return numbered_with_next(starts, ["cve_id"], "valid_from").select(
        "cve_id", F.col("number").cast("int").alias("version"), "release_id", "line_no", "valid_from",
        F.col("next").alias("valid_to"), F.array_join("changed", ",").alias("changed_fields"), *ENTRY_FIELDS)


def _numbered_releases(releases: DataFrame) -> DataFrame:
    """Releases numbered from zero, with their day; one row per release."""
    return releases.select(
        "release_id", release_day(F.col("published_at")).alias("day"),
        (F.row_number().over(Window.orderBy("release_id")) - 1).alias("at"))


def _reached(numbered: DataFrame) -> DataFrame:
    """``(day, at)``: for every day up to the last release, the number of the first release on or after it."""
    days = numbered.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    on_day = numbered.groupBy("day").agg(F.min("at").alias("at"))
    return days.join(on_day, "day", "left").select("day", F.min("at").over(
        Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("at"))


def _version_spans(bronze: DataFrame, numbered: DataFrame, count: int, fields: Sequence[str] = ()) -> DataFrame:
    """``(cve_id, at, until, known, added, *fields)``: from which to before which release a version counts.

    Of the lines that one release has of an entry, only the last one counts.
    """
    versions = bronze.groupBy(entry_key(F.col("cveID")).alias("cve_id"), "release_id").agg(F.max_by(F.struct(
        is_known(F.col("knownRansomwareCampaignUse")).alias("known"), "dateAdded", *fields), "line_no").alias("last"))
    by_entry = Window.partitionBy("cve_id").orderBy("at")
    return versions.join(numbered.select("release_id", "at"), "release_id").select(
        "cve_id", "at", F.coalesce(F.lead("at").over(by_entry), F.lit(count)).alias("until"), "last.known",
        real_date(F.col("last.dateAdded")).alias("added"), *(f"last.{name}" for name in fields))


def _level_spans(spans: DataFrame, numbered: DataFrame, count: int) -> DataFrame:
    """Spans cut where the risk level changes; ``risk_level`` is added, ``known`` goes.

    An entry known for ransomware use is CRITICAL; others go from HIGH over MEDIUM to LOW with their age on
    the release's day.
    """
    # The first release that finds the entry too old for a level; days before or after all releases are clipped.
    first, last = (numbered.agg(edge("day")).scalar() for edge in (F.min, F.max))
    reached = _reached(numbered).select(F.col("day").alias("turn"), F.col("at").alias("turned"))
    for name, days in (("medium", MEDIUM_FROM_DAY), ("low", LOW_FROM_DAY)):
        turn = F.date_add("added", days)
        found = F.when(turn > last, F.lit(count)).otherwise(F.coalesce("turned", "at"))
        spans = (
            spans.withColumn("turn", F.greatest(turn, first)).join(reached, "turn", "left")
            .withColumn(name, F.least(F.greatest(found, "at"), "until")).drop("turn", "turned")
        )
    critical, high, medium, low = RISK_ORDER
    known, others = F.col("known"), ~F.col("known")
    parts = F.array(*(
        F.when(applies, F.struct(F.lit(level).alias("risk_level"), F.col(start).alias("at"), F.col(end).alias("until")))
        for level, start, end, applies in ((critical, "at", "until", known), (high, "at", "medium", others),
                                           (medium, "medium", "low", others), (low, "low", "until", others))))
    kept = [name for name in spans.columns if name not in ("at", "until", "known", "medium", "low")]
    return spans.select(*kept, F.inline(F.filter(parts, lambda part: part["at"] < part["until"])))


def _starts_and_ends(change: Column) -> Column:
    """Two rows ``(at, change)`` for a span from ``at`` to before ``until``."""
    return F.inline(F.array(F.struct("at", change.alias("change")), F.struct(F.col("until").alias("at"), (-change).alias("change"))))


def risk_posture_history(bronze: DataFrame, releases: DataFrame) -> DataFrame:
    """Per release and risk level, the entries the catalog then held, each with its latest version so far."""
    numbered, count = _numbered_releases(releases), releases.count()
    alike = _version_spans(bronze, numbered, count).groupBy("at", "until", "known", "added").agg(F.count(F.lit(1)).alias("n"))
    changes = (
        _level_spans(alike, numbered, count).select("risk_level", _starts_and_ends(F.col("n")))
        .groupBy("risk_level", "at").agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("risk_level").orderBy("at")
    return (
        numbered.withColumn("risk_level", F.explode(F.array(*map(F.lit, RISK_ORDER))))
        .join(changes, ["risk_level", "at"], "left")
        .select("release_id", "risk_level", F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast("bigint").alias("entries"))
    )


def view_change_digest(bronze: DataFrame, releases: DataFrame, views: DataFrame) -> DataFrame:
    """Per saved view and release, the entries that entered or left the view since the release before.

    A view holds the entries whose latest version so far passes its facets, at the risk level of the
    release's day. An entry that leaves one span and starts the next at the same release stays. The spans
    are dealt out anew after they were matched with the views, as there are many more of them than versions.
    """
    numbered, count = _numbered_releases(releases), releases.count()
    spans = _version_spans(bronze, numbered, count, ("vendorProject", "knownRansomwareCampaignUse"))
    facets = _level_spans(spans, numbered, count).withColumns({"year_added": F.year("added")}).withColumnsRenamed(
        {"vendorProject": "vendor", "knownRansomwareCampaignUse": "ransomware_known"})
    held = Window.partitionBy("view_id", "cve_id").orderBy("at")
    spans_held = with_view_ids(facets, views).select("view_id", "cve_id", "at", "until").repartition("view_id", "cve_id").select(
        "view_id", "cve_id", "at", "until", F.lag("until").over(held).alias("before"), F.lead("at").over(held).alias("after"))
    ends = F.array(
        F.when(~F.col("at").eqNullSafe(F.col("before")), F.struct("at", F.lit("entered").alias("change"))),
        F.when(~F.col("until").eqNullSafe(F.col("after")), F.struct(F.col("until").alias("at"), F.lit("left").alias("change"))))
    changes = spans_held.select("view_id", "cve_id", F.inline(F.array_compact(ends)))
    return changes.join(F.broadcast(numbered.select("release_id", "at")), "at").select("view_id", "release_id", "cve_id", "change")


def ransomware_onset_curves(bronze: DataFrame, releases: DataFrame) -> DataFrame:
    """Per weakness, the share of entries known for ransomware use within so many days of their first listing.

    An entry not known by the last release has only been watched until then; it counts as at risk up to
    that day (the Kaplan-Meier estimate). Entries count for the first weakness of their first line.
    """
    days = releases.select("release_id", release_day(F.col("published_at")).alias("day"))
    place = F.struct("release_id", "line_no")
    entries = bronze.groupBy(entry_key(F.col("cveID")).alias("cve_id")).agg(
        F.min_by(F.struct("cwes"), place)["cwes"].alias("cwe_list"), F.min("release_id").alias("listed"),
        F.min(F.when(is_known(F.col("knownRansomwareCampaignUse")), F.col("release_id"))).alias("known"))
    end = days.agg(F.max_by("day", "release_id")).scalar()
    watched = (
        cwe_features(entries).withColumnRenamed("primary_cwe", "cwe").where("cwe is not null")
        .groupBy("cwe", "listed", "known").agg(F.count(F.lit(1)).alias("n"))
        .join(days.select(F.col("release_id").alias("listed"), F.col("day").alias("start")), "listed")
        .join(days.select(F.col("release_id").alias("known"), F.col("day").alias("turn")), "known", "left")
    )
    per_day = watched.groupBy("cwe", F.datediff(F.coalesce("turn", end), "start").alias("days")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("turn").isNotNull(), F.col("n")).otherwise(0)).alias("turned"))
    # One row per weakness and day.
    at_risk = F.sum("n").over(Window.partitionBy("cwe").orderBy(F.col("days").desc()))
    stayed = F.product(1 - F.col("turned") / F.col("at_risk")).over(Window.partitionBy("cwe").orderBy("days"))
    return per_day.withColumn("at_risk", at_risk).where("turned > 0").select(
        "cwe", "days", "at_risk", "turned", (1 - stayed).alias("share_turned"))


def remediation_calendar(current: DataFrame) -> DataFrame:
    """Per day, from the first entry added to the last deadline: deadlines that start, end and run.

    ``current`` has one row per entry, with ``dateAdded`` and ``dueDate`` as delivered. An entry's time runs
    from one to the other, both days included; entries without a usable deadline count nowhere.
    """
    spans = current.select(real_date(F.col("dateAdded")).alias("start"), real_date(F.col("dueDate")).alias("end")).where("end >= start")
    per_day = (
        spans.groupBy("start", "end").agg(F.count(F.lit(1)).alias("n"))
        .select(F.inline(F.array(
            F.struct(F.col("start").alias("day"), F.col("n").alias("opened"), F.lit(0).cast("bigint").alias("due")),
            F.struct(F.col("end").alias("day"), F.lit(0).cast("bigint").alias("opened"), F.col("n").alias("due")))))
        .groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("due").alias("due"))
    )
    days = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    filled = days.join(per_day, "day", "left").fillna(0, ["opened", "due"])
    # One row per calendar day.
    so_far = Window.orderBy("day")
    return filled.select(
        "day", "opened", "due", (F.sum(F.col("opened") - F.col("due")).over(so_far) + F.col("due")).alias("running"))
