"""Loading releases into bronze one release at a time, resumable after a stop.

Each run picks the releases not yet loaded, in publication order, writes their rows as one
new batch folder, and only then appends those release ids to a ledger. Readers take exactly
the batches named in the ledger, so a run that stops before its ledger entry leaves an
unreferenced folder that is never read, and the next run loads those releases again: no line
is lost or doubled. A release with no rows is recorded like any other.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.sources.catalog import BRONZE_COLUMNS, BRONZE_SCHEMA
from vulnlake.sources.storage import join_path, new_version_name, path_exists, publish

LEDGER_SCHEMA = "release_id bigint, batch string, loaded_at timestamp"


def _ledger_dir(target: str) -> str:
    return join_path(target, "_ledger")


def _batches_dir(target: str) -> str:
    return join_path(target, "batches")


def read_ledger(spark: SparkSession, target: str) -> DataFrame:
    """Releases recorded as loaded, with the batch holding their rows."""
    path = _ledger_dir(target)
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def pending_releases(spark: SparkSession, releases: DataFrame, target: str, limit: int | None = None) -> list[int]:
    """Ids of releases not yet loaded, in publication order (the releases table is one row per release)."""
    pending = releases.join(read_ledger(spark, target), "release_id", "left_anti").orderBy("published_at", "release_id")
    if limit is not None:
        pending = pending.limit(limit)
    return [r["release_id"] for r in pending.select("release_id").collect()]


def load_pending(
    spark: SparkSession, bronze_feed: DataFrame, releases: DataFrame, target: str, max_releases: int | None = None
) -> list[int]:
    """One run: load up to ``max_releases`` pending releases as one batch; return their ids."""
    ids = pending_releases(spark, releases, target, max_releases)
    if not ids:
        return []
    batch = new_version_name()
    rows = bronze_feed.where(F.col("release_id").isin(*ids)).select(*BRONZE_COLUMNS)
    publish(rows, _batches_dir(target), version=batch)
    stamp = time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime())
    ledger = spark.createDataFrame([(rid, batch) for rid in ids], "release_id bigint, batch string").withColumn(
        "loaded_at", F.to_timestamp(F.lit(stamp))
    )
    ledger.coalesce(1).write.mode("append").parquet(_ledger_dir(target))
    return ids


def run_until_loaded(
    spark: SparkSession, bronze_feed: DataFrame, releases: DataFrame, target: str, releases_per_run: int | None = None
) -> int:
    """Repeat runs until nothing is pending; returns the number of releases loaded."""
    loaded = 0
    while True:
        ids = load_pending(spark, bronze_feed, releases, target, releases_per_run)
        if not ids:
            return loaded
        loaded += len(ids)


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """Bronze rows of every batch recorded in the ledger."""
    batches = sorted({r["batch"] for r in read_ledger(spark, target).select("batch").distinct().collect()})
    if not batches:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    paths = [join_path(_batches_dir(target), b) for b in batches]
    return spark.read.schema(BRONZE_SCHEMA).parquet(*paths).select(*BRONZE_COLUMNS)
