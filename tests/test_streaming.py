"""Streaming state across restarts: every alert and every new entry is written exactly once."""

import os

from pyspark.sql import functions as F

from rows import AS_OF, bronze
from vulnlake.functions import entry_key
from vulnlake.operators.explore import search_catalog
from vulnlake.operators.silver import build_silver
from vulnlake.plans.jobs import feed, release_table
from vulnlake.sources.storage import join_path, new_work_dir
from vulnlake.streaming import queries as q
from vulnlake.streaming.feed import EpochSink, land, replay, run_available


def test_alerts_and_new_entries_are_written_once_across_restarts(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows, releases = feed(spark, tables), release_table(spark, tables)
    root = new_work_dir(spark, "test-stream-once")
    landing = join_path(root, "landing")
    alerts, entries = EpochSink(join_path(root, "alerts")), EpochSink(join_path(root, "entries"))

    def alert_writer():
        return q.ransomware_alerts_writer(spark, landing, join_path(root, "ck-alerts"), alerts)

    def entry_writer():
        return q.new_entries_writer(spark, landing, join_path(root, "ck-entries"), entries)

    # Landings of 60 releases: each one restarts both queries from their checkpoints.
    landings = replay(spark, rows, releases, landing, [alert_writer, entry_writer], releases_per_landing=60)
    assert landings >= 7
    raw_alerts = alerts.read_all(spark, q.ALERT_SCHEMA)
    assert raw_alerts.count() == raw_alerts.select("cve_id").distinct().count()
    assert raw_alerts.select("epoch").distinct().count() > 1
    new_entries = entries.read_all(spark, "release_id bigint, new_entries bigint").agg(F.sum("new_entries")).first()[0]
    assert new_entries == rows.select(entry_key(F.col("cveID"))).distinct().count()


def test_live_silver_keeps_no_rows_in_memory(spark, monkeypatch):
    root, kept = new_work_dir(spark, "test-live-silver"), []
    lines = bronze(spark, [{"dueDate": None}, {"dateAdded": "2024-02-01"}, {"vendorProject": None}, {"vendorProject": None}])
    monkeypatch.setattr(type(lines), "persist", lambda df, *_: kept.append(df) or df)
    land(lines, f"{root}/landing")
    rows, stats = EpochSink(f"{root}/rows"), EpochSink(f"{root}/stats")
    run_available(q.silver_append_writer(spark, f"{root}/landing", f"{root}/checkpoint", rows, stats, AS_OF))
    assert sorted(map(str, q.live_silver(spark, rows, stats).collect())) == sorted(map(str, build_silver(lines, AS_OF).collect()))
    assert not kept
