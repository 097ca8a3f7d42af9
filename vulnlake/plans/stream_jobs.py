"""Streaming jobs run over a stored feed: releases are landed in publication order and each
query is run to completion after every landing. Landing folder, checkpoint and results are kept per
source under the cluster's shared folder, so a call after a stop goes on where the last one ended."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vulnlake import DEFAULT_AS_OF
from vulnlake.plans.jobs import feed, release_table, saved_searches
from vulnlake.sources.storage import join_path, lake_root
from vulnlake.streaming import queries as q
from vulnlake.streaming.feed import EpochSink, replay

RELEASES_PER_LANDING = 140


def _workspace(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The query's folder for this source, kept between calls, and the landing folder in it."""
    root = join_path(lake_root(spark, tables_dir), "streams", name)
    return root, join_path(root, "landing")


def stream_weekly_additions_job(spark: SparkSession, tables_dir: str,
                                releases_per_landing: int = RELEASES_PER_LANDING) -> DataFrame:
    root, landing = _workspace(spark, tables_dir, "weekly-additions")
    releases = release_table(spark, tables_dir)
    sink = EpochSink(join_path(root, "sink"))
    def writer():
        return q.weekly_additions_writer(spark, landing, releases, join_path(root, "checkpoint"), sink)

    replay(spark, feed(spark, tables_dir), releases, landing, [writer], releases_per_landing)
    return q.weekly_additions_result(spark, sink)


def stream_new_ransomware_alerts_job(spark: SparkSession, tables_dir: str,
                                     releases_per_landing: int = RELEASES_PER_LANDING) -> DataFrame:
    root, landing = _workspace(spark, tables_dir, "ransomware-alerts")
    sink = EpochSink(join_path(root, "sink"))
    def writer():
        return q.ransomware_alerts_writer(spark, landing, join_path(root, "checkpoint"), sink)

    replay(spark, feed(spark, tables_dir), release_table(spark, tables_dir), landing, [writer], releases_per_landing)
    return q.ransomware_alerts_result(spark, sink)


def stream_release_totals_job(spark: SparkSession, tables_dir: str,
                              releases_per_landing: int = RELEASES_PER_LANDING) -> DataFrame:
    root, landing = _workspace(spark, tables_dir, "release-totals")
    releases = release_table(spark, tables_dir)
    counts = EpochSink(join_path(root, "counts"))
    entries = EpochSink(join_path(root, "entries"))
    writers = [
        lambda: q.release_counts_writer(spark, landing, join_path(root, "checkpoint-counts"), counts),
        lambda: q.new_entries_writer(spark, landing, join_path(root, "checkpoint-entries"), entries),
    ]
    replay(spark, feed(spark, tables_dir), releases, landing, writers, releases_per_landing)
    return q.release_totals_result(spark, releases, counts, entries)


def stream_silver_append_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                             releases_per_landing: int = RELEASES_PER_LANDING) -> DataFrame:
    root, landing = _workspace(spark, tables_dir, f"silver-append-{as_of:%Y%m%d}")
    rows_sink = EpochSink(join_path(root, "rows"))
    stats_sink = EpochSink(join_path(root, "vendor-stats"))
    def writer():
        return q.silver_append_writer(spark, landing, join_path(root, "checkpoint"), rows_sink, stats_sink, as_of)

    replay(spark, feed(spark, tables_dir), release_table(spark, tables_dir), landing, [writer], releases_per_landing)
    return q.live_silver(spark, rows_sink, stats_sink)


def stream_saved_search_alerts_job(spark: SparkSession, tables_dir: str,
                                   releases_per_landing: int = RELEASES_PER_LANDING) -> DataFrame:
    root, landing = _workspace(spark, tables_dir, "saved-search-alerts")
    sink, searches = EpochSink(join_path(root, "sink")), saved_searches(spark, tables_dir)

    def writer():
        return q.search_alerts_writer(spark, landing, searches, join_path(root, "checkpoint"), sink)

    replay(spark, feed(spark, tables_dir), release_table(spark, tables_dir), landing, [writer], releases_per_landing)
    return q.search_alerts_result(spark, searches, sink)
