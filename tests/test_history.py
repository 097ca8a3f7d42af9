"""Versions, risk mix, deadlines and ranks over time, with expected values worked out by hand or by plain loops."""

import os
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from rows import bronze
from vulnlake.operators import history, model, sequence
from vulnlake.sources.storage import new_work_dir


def published(day):
    return datetime(day.year, day.month, day.day, 15, tzinfo=timezone.utc)


def release_rows(spark, days):
    rows = [(int(f"{day:%Y%m%d}1"), f"{day:%Y.%m.%d}", published(day)) for day in days]
    return spark.createDataFrame(rows, "release_id bigint, catalog_version string, published_at timestamp")


@pytest.mark.parametrize("block_lines", [1, 1 << 20])
def test_versions_of_an_entry(spark, block_lines):
    days = [date(2024, 1, 2), date(2024, 1, 9), date(2024, 1, 16)]
    first, second, third = (int(f"{day:%Y%m%d}1") for day in days)
    lines = [
        {"line_no": 1, "release_id": first, "notes": "a"},
        {"line_no": 1, "release_id": first, "notes": "a"},  # delivered twice
        {"line_no": 5, "release_id": second, "cveID": "cve-2024-0001 ", "notes": "a"},  # only the id is written differently
        {"line_no": 6, "release_id": second, "notes": None, "cwes": None},
        {"line_no": 7, "release_id": second, "notes": "a"},
        {"line_no": 9, "release_id": third, "notes": "a", "vendorProject": "Other"},
        {"line_no": 2, "release_id": first, "cveID": "CVE-2024-0002"},
    ]
    found = history.catalog_history(bronze(spark, lines), release_rows(spark, days), block_lines)
    seconds = [int(published(day).timestamp()) for day in days]
    rows = [tuple(r) for r in found.orderBy("cve_id", "version").select(
        "cve_id", "version", "line_no", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "changed_fields", "notes").collect()]
    assert rows == [
        ("CVE-2024-0001", 1, 1, seconds[0], seconds[1], None, "a"),
        ("CVE-2024-0001", 2, 6, seconds[1], seconds[1], "notes,cwes", None),
        ("CVE-2024-0001", 3, 7, seconds[1], seconds[2], "notes,cwes", "a"),
        ("CVE-2024-0001", 4, 9, seconds[2], None, "vendorProject", "a"),
        ("CVE-2024-0002", 1, 2, seconds[0], None, None, None),
    ]


def catalog_over_time(spark):
    """Made-up releases and lines, and for each release's (id, day) the entries held after it, by plain replay."""
    draw = random.Random(7)
    days = [date(2024, 1, 2) + timedelta(weeks=i) for i in range(30)] + [date(2024, 7, 25), date(2024, 7, 25)]
    ids = [int(f"{day:%Y%m%d}1") for day in days[:-1]] + [202407252]
    releases = spark.createDataFrame([(i, "v", published(d)) for i, d in zip(ids, days, strict=True)],
                                     "release_id bigint, catalog_version string, published_at timestamp")
    lines = [
        {"line_no": i, "release_id": draw.choice(ids[2:]), "cveID": f"CVE-2024-{draw.randint(1000, 1060)}",
         "dateAdded": (date(2023, 9, 1) + timedelta(days=draw.randint(0, 400))).isoformat(),
         "knownRansomwareCampaignUse": draw.choice(["Known", "Unknown", "known", None])} for i in range(200)
    ]
    held, states = {}, {}
    for release, day in zip(ids, days, strict=True):
        for line in (line for line in lines if line["release_id"] == release):
            held[line["cveID"]] = line
        states[release] = {key: (line, level_on(day, line)) for key, line in held.items()}
    return bronze(spark, lines + lines[:20]), releases, states


def level_on(day, line):
    age = (day - date.fromisoformat(line["dateAdded"])).days
    if line["knownRansomwareCampaignUse"] == "Known":
        return "CRITICAL"
    return "HIGH" if age < 30 else "MEDIUM" if age < 90 else "LOW"


def test_risk_mix_at_every_release(spark):
    lines, releases, states = catalog_over_time(spark)
    expected = {(release, level): sum(level == own for _, own in held.values())
                for release, held in states.items() for level in ("CRITICAL", "HIGH", "MEDIUM", "LOW")}
    found = history.risk_posture_history(lines, releases).collect()
    assert {(r["release_id"], r["risk_level"]): r["entries"] for r in found} == expected
    assert len(found) == len(expected)


def test_changes_of_saved_views(spark):
    lines, releases, states = catalog_over_time(spark)
    views = {1: (None, None, "all", None), 2: ([2024], ["HIGH", "MEDIUM"], "all", None), 3: (None, ["CRITICAL"], "Known", ["Acme", "B"]),
             4: ([], ["LOW"], "Unknown", []), 5: ([2030], None, "all", None)}
    table = spark.createDataFrame([(i, *view) for i, view in views.items()],
                                  "view_id bigint, years array<int>, risk_levels array<string>, ransomware string, vendor_names array<string>")
    expected, before = set(), {i: set() for i in views}
    for release, held in states.items():
        for i, (years, levels, use, vendors) in views.items():
            now = {key for key, (line, level) in held.items()
                   if (not years or int(line["dateAdded"][:4]) in years) and (not levels or level in levels)
                   and use in ("all", line["knownRansomwareCampaignUse"]) and (not vendors or "Acme" in vendors)}
            expected |= {(i, release, key, "entered") for key in now - before[i]} | {(i, release, key, "left") for key in before[i] - now}
            before[i] = now
    found = [tuple(r) for r in history.view_change_digest(lines, releases, table).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_share_of_entries_that_turned(spark):
    lines, releases, states = catalog_over_time(spark)
    day = {r["release_id"]: r["published_at"].date() for r in releases.collect()}
    listed, turned = {}, {}
    for release, held in states.items():
        for key, (line, _) in held.items():
            listed.setdefault(key, release)
    for line in sorted((r.asDict() for r in lines.collect()), key=lambda r: r["release_id"]):
        if line["knownRansomwareCampaignUse"] == "Known":
            turned.setdefault(line["cveID"], line["release_id"])
    lasted = {key: (day[turned.get(key, max(day))] - day[start]).days for key, start in listed.items()}
    stayed, expected = 1.0, []
    for days in sorted({lasted[key] for key in turned}):
        at_risk, now = sum(n >= days for n in lasted.values()), sum(lasted[key] == days for key in turned)
        stayed *= 1 - now / at_risk
        expected.append(("CWE-20", days, at_risk, now, pytest.approx(1 - stayed)))
    assert [tuple(r) for r in history.ransomware_onset_curves(lines, releases).orderBy("days").collect()] == expected


def test_ranks_over_the_whole_table(spark):
    draw = random.Random(9)
    values = [(draw.choice([0.5, 0.5, draw.random()]), i) for i in range(3000)]
    rows = spark.createDataFrame(values, "p double, i int").repartition(7)
    found = sequence.global_ranks(rows, ["p", "i"], new_work_dir(spark, "test-ranks")).collect()
    assert [(r["p"], r["i"]) for r in sorted(found, key=lambda r: r["rank"])] == sorted(values)
    assert {r["rank"] for r in found} == set(range(3000)) and {r["rows"] for r in found} == {3000}


@pytest.mark.parametrize("count", [0, 4, 10, 23, 400])
def test_deciles_differ_by_one_row(spark, count):
    rows = [((i * 7 % count) / count, float(i % 3 == 0), i) for i in range(count)]
    scored = spark.createDataFrame(rows, "p_known double, label double, line_no bigint")
    found = model.calibration(scored, new_work_dir(spark, "test-deciles")).orderBy("decile").collect()
    ordered, start = sorted(rows), 0
    assert len(found) == min(count, 10)
    for r in found:
        size = count // 10 + (r["decile"] <= count % 10)
        part = ordered[start:start + size]
        start += size
        assert (r["rows"], r["min_p"], r["max_p"], r["known"]) == (size, part[0][0], part[-1][0], sum(x[1] for x in part))
        assert r["known_rate"] == r["known"] / size


def test_views_are_compared_without_a_table_of_all_their_entries(spark):
    lines, releases, _ = catalog_over_time(spark)
    views = spark.createDataFrame([(1, None, None, "all", None)],
                                  "view_id bigint, years array<int>, risk_levels array<string>, ransomware string, vendor_names array<string>")
    plan = history.view_change_digest(lines, releases, views)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [view_id" not in plan


def test_only_keys_with_many_rows_are_cut(spark):
    rows = spark.createDataFrame([("a", 1, i) for i in range(5)] + [("b", 1, 9), ("b", 2, 10)], "k string, release_id bigint, line_no bigint")
    found = sequence.in_blocks(rows, ["k"], block_lines=3).orderBy("line_no").collect()
    assert [r["block"] and tuple(r["block"]) for r in found] == [(1, 0)] * 3 + [(1, 1)] * 2 + [None] * 2


def test_rows_are_scored_once(spark):
    scored_rows = spark.sparkContext.accumulator(0)

    def score(i):
        scored_rows.add(1)
        return i / 40

    scored = spark.range(40).select(F.udf(score, "double")("id").alias("p_known"), F.lit(1.0).alias("label"), F.col("id").alias("line_no"))
    assert model.calibration(scored, new_work_dir(spark, "test-scores")).count() == 10
    assert scored_rows.value == 40
