"""Release audits: previous-version lookup, merges and resumable ingest."""

import os
import random

from pyspark.sql import functions as F
from vulnlake.operators.sequence import with_previous
from vulnlake.plans import incremental
from vulnlake.plans.jobs import feed, release_table
from vulnlake.sources.storage import new_work_dir, publish


def test_previous_row_matches_brute_force_across_blocks(spark):
    rng = random.Random(7)
    rows = []
    line = 0
    for release in range(1, 9):
        for _ in range(rng.randint(0, 12)):
            line += 1
            rows.append((rng.choice("ABC"), release, line, rng.choice(["Known", "Unknown", None])))
    df = spark.createDataFrame(rows, "k string, release_id bigint, line_no bigint, v string")
    got = {
        (r["k"], r["line_no"]): (r["has_previous"], r["previous_v"])
        for r in with_previous(df, ["k"], ["v"], block_lines=3).collect()
    }
    want = {}
    last = {}
    for k, release, line_no, v in sorted(rows, key=lambda r: (r[1], r[2])):
        want[(k, line_no)] = (k in last, last.get(k))
        last[k] = v
    assert got == want


def test_incremental_ingest_survives_stops(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = feed(spark, tables)
    releases = release_table(spark, tables)
    target = new_work_dir(spark, "test-incremental")
    first = incremental.load_pending(spark, rows, releases, target, max_releases=50)
    assert len(first) == 50
    # A run that stopped after writing its rows but before recording them leaves an unread batch.
    orphan_ids = incremental.pending_releases(spark, releases, target, 20)
    publish(rows.where(F.col("release_id").isin(*orphan_ids)), target + "/batches")
    incremental.run_until_loaded(spark, rows, releases, target, releases_per_run=100)
    assert incremental.load_pending(spark, rows, releases, target) == []
    got = sorted(map(tuple, incremental.read_loaded(spark, target).collect()), key=repr)
    want = sorted(map(tuple, rows.collect()), key=repr)
    assert got == want
