"""Sketches against exact figures, weakness families against union-find, the model's accuracy."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from vulnlake.functions import entry_key
from vulnlake.operators import approx, graph, model
from vulnlake.plans.jobs import feed, release_table, rows, standardized


def test_distinct_counts_within_three_percent(spark, data_root):
    b = feed(spark, os.path.join(data_root, "sf0.01"))
    got = approx.approx_distinct_counts(b).first()
    exact = b.agg(
        F.count_distinct("vendorProject").alias("vendors"),
        F.count_distinct("product").alias("products"),
        F.count_distinct(entry_key(F.col("cveID"))).alias("entries"),
    ).first()
    for name in ("vendors", "products", "entries"):
        assert abs(got[name] - exact[name]) <= 0.03 * exact[name]


def test_quantiles_are_taken_values_within_rank_error(spark, data_root):
    r = rows(spark, os.path.join(data_root, "sf0.01"))
    got = approx.approx_quantiles(r).collect()
    for metric in ("days_to_due", "days_since_added"):
        values = sorted(x[metric] for x in r.select(metric).collect() if x[metric] is not None)
        n = len(values)
        for row in (g for g in got if g["metric"] == metric):
            q, v = row["q"], row["value"]
            assert v in set(values)
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in values if x >= v) >= (1 - q - 0.01) * n


def test_heavy_vendors_thresholds(spark, data_root):
    b = feed(spark, os.path.join(data_root, "odd"))
    n = b.count()
    exact = {r["vendorProject"]: r["count"] for r in b.where(F.col("vendorProject").isNotNull()).groupBy("vendorProject").count().collect()}
    got = {r["vendor"]: r["approx_count"] for r in approx.heavy_vendors(b).collect()}
    assert {v for v, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[v] >= 0.005 * n and abs(c - exact[v]) <= 0.001 * n for v, c in got.items())


def test_weakness_families_match_union_find(spark, data_root):
    std = standardized(spark, os.path.join(data_root, "odd"))
    got = {r["cwe"]: (r["family"], r["family_size"]) for r in graph.cwe_cooccurrence_components(std).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in std.select("cwe_list").collect():
        if r["cwe_list"] is None:
            continue
        tokens = [t.strip(" \t\r\n\f\v") for t in r["cwe_list"].split(",")]
        tokens = [t for t in tokens if t]
        for t in tokens:
            parent.setdefault(t, t)
        for t in tokens[1:]:
            a, b = find(tokens[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for t in parent:
        members.setdefault(find(t), []).append(t)
    want = {t: (min(ms), len(ms)) for ms in members.values() for t in ms}
    assert got == want


def test_model_ranks_later_releases(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    b = feed(spark, tables)
    scored = model.ransomware_use_model(b, release_table(spark, tables))
    labels = model.labelled(b).select("line_no", "label").distinct()
    joined = scored.join(labels, "line_no")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_known", labelCol="label").evaluate(joined)
    assert auc >= 0.70
    assert scored.where((F.col("p_known") < 0) | (F.col("p_known") > 1)).isEmpty()
