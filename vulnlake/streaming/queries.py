"""The streaming questions: weekly additions, ransomware alerts, running totals, live silver.

Every query reads the landing folder as a stream (see ``vulnlake.streaming.feed``) and writes
through ``foreachBatch`` into an ``EpochSink``; progress lives in the query's checkpoint, so
a stopped query resumes where it left off and a replayed batch is kept once. Logic that
depends on delivery order orders rows by (release_id, line_no) inside each micro-batch, so
results do not depend on how many releases a micro-batch holds, as long as releases land in
publication order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vulnlake import DEFAULT_AS_OF
from vulnlake.functions import entry_key
from vulnlake.operators.features import DATE_FORMAT, KNOWN, standardize_columns
from vulnlake.operators.silver import catalog_rows, to_silver_order
from vulnlake.operators.vendor import vendor_age_stats, vendor_features_from_stats
from vulnlake.sources.catalog import release_day
from vulnlake.streaming.feed import EpochSink, read_landed

LATENESS_DAYS = 28


# ---------------------------------------------------------------- weekly additions

def lateness_cutoffs(releases: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Per release: rows dated before this day are late (previous release's day minus the allowance).

    One row per release; the window runs over that small table.
    """
    prev_day = F.lag(release_day(F.col("published_at"))).over(Window.orderBy("release_id"))
    return releases.select("release_id", F.date_sub(prev_day, lateness_days).alias("cutoff"))


def weekly_additions(stream: DataFrame, releases: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Streaming counts per ISO week (Monday start) of date added: rows kept and rows too late."""
    cut = lateness_cutoffs(releases, lateness_days)
    added = F.to_date(F.col("dateAdded"), DATE_FORMAT)
    late = F.coalesce(added < F.col("cutoff"), F.lit(False))
    return (
        stream.join(cut, "release_id", "left")
        .select(F.date_trunc("week", added).cast("date").alias("week_start"), late.alias("late"))
        .groupBy("week_start")
        .agg(F.count_if(~F.col("late")).alias("additions"), F.count_if(F.col("late")).alias("late_dropped"))
    )


def weekly_additions_writer(spark: SparkSession, landing: str, releases: DataFrame, checkpoint: str,
                            sink: EpochSink) -> DataStreamWriter:
    agg = weekly_additions(read_landed(spark, landing), releases)
    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: sink.write(df, epoch))
    )


def weekly_additions_result(spark: SparkSession, sink: EpochSink) -> DataFrame:
    """The complete table of the last processed epoch."""
    latest = sink.read_latest(spark, "week_start date, additions bigint, late_dropped bigint")
    return latest.select("week_start", "additions", "late_dropped")


# ---------------------------------------------------------------- first delivery per entry

ALERT_SCHEMA = "cve_id string, release_id bigint, line_no bigint, vendor string, newly_listed boolean"


def entry_firsts(stream: DataFrame) -> DataFrame:
    """Streaming per entry key: its first delivered line and its first line delivered as known use.

    A streaming aggregation: partial minimums are taken before the shuffle, and the state store
    keeps three small values per entry. Each position carries the micro-batch timestamp it
    arrived in (``current_timestamp`` is fixed per micro-batch and restored on replay), and
    ``last_batch`` is the newest batch that touched the key, so an output row shows whether
    its first line or first known line arrived in the current batch.
    """
    known = F.coalesce(F.col("knownRansomwareCampaignUse") == F.lit(KNOWN), F.lit(False))
    rows = stream.select(
        entry_key(F.col("cveID")).alias("cve_id"),
        "release_id",
        "line_no",
        F.col("vendorProject").alias("vendor"),
        known.alias("known"),
        F.current_timestamp().alias("batch"),
    )
    return rows.groupBy("cve_id").agg(
        F.min(F.struct("release_id", "line_no", "batch")).alias("first"),
        F.min(F.when(F.col("known"), F.struct("release_id", "line_no", "vendor", "batch"))).alias("first_known"),
        F.max("batch").alias("last_batch"),
    )


def new_alerts(updates: DataFrame) -> DataFrame:
    """Alerts raised in this batch: entries whose first known line arrived in it."""
    fk = F.col("first_known")
    return updates.where(fk.isNotNull() & (fk["batch"] == F.col("last_batch"))).select(
        "cve_id",
        fk["release_id"].alias("release_id"),
        fk["line_no"].alias("line_no"),
        fk["vendor"].alias("vendor"),
        ((fk["release_id"] == F.col("first.release_id")) & (fk["line_no"] == F.col("first.line_no"))).alias(
            "newly_listed"
        ),
    )


def ransomware_alerts_writer(spark: SparkSession, landing: str, checkpoint: str, sink: EpochSink) -> DataStreamWriter:
    return (
        entry_firsts(read_landed(spark, landing))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: sink.write(new_alerts(df), epoch))
    )


def ransomware_alerts_result(spark: SparkSession, sink: EpochSink) -> DataFrame:
    """Every alert once (the earliest epoch's, should a key ever be written twice)."""
    alerts = sink.read_all(spark, ALERT_SCHEMA)
    first_epoch = Window.partitionBy("cve_id").orderBy("epoch")
    return (
        alerts.withColumn("rn", F.row_number().over(first_epoch))
        .where(F.col("rn") == 1)
        .select("cve_id", "release_id", "line_no", "vendor", "newly_listed")
    )


# ---------------------------------------------------------------- saved-search alerts

SEARCH_ALERT_SCHEMA = "search_id bigint, cve_id string, release_id bigint, line_no bigint"


def search_alerts_result(spark: SparkSession, searches: DataFrame, sink: EpochSink) -> DataFrame:
    """Every alert with the owner of its search."""
    return sink.read_all(spark, SEARCH_ALERT_SCHEMA).join(searches.select("search_id", "owner"), "search_id").select(
        "search_id", "cve_id", "owner", "release_id", "line_no")


# ---------------------------------------------------------------- running totals

def release_counts_writer(spark: SparkSession, landing: str, checkpoint: str, sink: EpochSink) -> DataStreamWriter:
    """Per micro-batch, rows and known-ransomware rows per release (no state needed)."""
    def per_batch(df: DataFrame, epoch: int) -> None:
        counts = df.groupBy("release_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.coalesce(F.col("knownRansomwareCampaignUse") == F.lit(KNOWN), F.lit(False))).alias("known"),
        )
        sink.write(counts, epoch)

    return read_landed(spark, landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)


def new_entries_writer(spark: SparkSession, landing: str, checkpoint: str, sink: EpochSink) -> DataStreamWriter:
    """Per micro-batch, entries delivered for the first time, counted per release."""
    def per_batch(df: DataFrame, epoch: int) -> None:
        fresh = df.where(F.col("first.batch") == F.col("last_batch"))
        sink.write(fresh.groupBy(F.col("first.release_id").alias("release_id")).agg(
            F.count(F.lit(1)).alias("new_entries")), epoch)

    return (
        entry_firsts(read_landed(spark, landing))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(per_batch)
    )


def release_totals_result(spark: SparkSession, releases: DataFrame, counts: EpochSink, entries: EpochSink) -> DataFrame:
    """Running totals after every release, also those without rows (one row per release)."""
    c = counts.read_all(spark, "release_id bigint, rows bigint, known bigint").groupBy("release_id").agg(
        F.sum("rows").alias("rows"), F.sum("known").alias("known")
    )
    e = entries.read_all(spark, "release_id bigint, new_entries bigint").groupBy("release_id").agg(
        F.sum("new_entries").alias("new_entries")
    )
    so_far = Window.orderBy("release_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = releases.select("release_id").join(c, "release_id", "left").join(e, "release_id", "left")
    return joined.select(
        "release_id",
        F.sum(F.coalesce(F.col("rows"), F.lit(0))).over(so_far).cast("bigint").alias("rows_so_far"),
        F.sum(F.coalesce(F.col("known"), F.lit(0))).over(so_far).cast("bigint").alias("known_so_far"),
        F.sum(F.coalesce(F.col("new_entries"), F.lit(0))).over(so_far).cast("bigint").alias("entries_so_far"),
    )


# ---------------------------------------------------------------- live silver

ROW_FEATURE_SCHEMA = (
    "line_no bigint, release_id bigint, cve_id string, vendor string, product string, vuln_name string, "
    "date_added date, description string, required_action string, due_date date, ransomware_known string, "
    "notes string, cwe_list string, year_added int, month_added int, quarter_added int, week_added int, "
    "day_of_week string, days_to_due int, days_since_added int, primary_cwe string, cwe_count int, "
    "risk_level string, time_category string, is_critical boolean, is_ransomware boolean, is_recent boolean, "
    "has_remote int, has_execute int, has_privilege int, has_bypass int, has_memory int, cvss_score double, "
    "cvss_severity string"
)
ROW_FEATURE_COLUMNS = tuple(part.strip().split(" ")[0] for part in ROW_FEATURE_SCHEMA.split(","))
VENDOR_STATS_SCHEMA = "vendor string, days_since_added int, due_n bigint, due_sum bigint"


def silver_append_writer(spark: SparkSession, landing: str, checkpoint: str, rows_sink: EpochSink,
                         stats_sink: EpochSink, as_of: date = DEFAULT_AS_OF) -> DataStreamWriter:
    """Per micro-batch: append the rows' row-level features, and their (vendor, age) statistics.

    The statistics are taken from the rows as written, of which they read three columns.
    """
    def per_batch(df: DataFrame, epoch: int) -> None:
        written = rows_sink.write(catalog_rows(df, as_of).select(*ROW_FEATURE_COLUMNS), epoch)
        stats_sink.write(vendor_age_stats(spark.read.schema(ROW_FEATURE_SCHEMA).parquet(written)), epoch)

    return read_landed(spark, landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)


def live_silver(spark: SparkSession, rows_sink: EpochSink, stats_sink: EpochSink) -> DataFrame:
    """Silver as of everything delivered: appended rows joined to vendor features of all rows so far.

    Vendor features are derived from the small (vendor, age) statistics at read time, so a new
    release updates the vendor columns of earlier rows without rewriting them.
    """
    rows = rows_sink.read_all(spark, ROW_FEATURE_SCHEMA).drop("epoch")
    stats = stats_sink.read_all(spark, VENDOR_STATS_SCHEMA).groupBy("vendor", "days_since_added").agg(
        F.sum("due_n").alias("due_n"), F.sum("due_sum").alias("due_sum")
    )
    features = vendor_features_from_stats(stats)
    return to_silver_order(rows.join(features, ["vendor", "days_since_added"], "left"))
