"""Expected values worked out by hand for sizes, dates and places that plain data seldom reaches."""

import math
import random
import statistics
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vulnlake.functions.numeric import percent_of, stddev_from_sums
from vulnlake.operators.explore import facet_predicate
from vulnlake.operators.features import real_date
from vulnlake.operators.gold import correlation_matrix
from vulnlake.operators.graph import connected_components


def test_deviation_of_four_billion_values(spark):
    n = 4_000_000_000  # half zeros, half ones
    row = spark.createDataFrame([(n, Decimal(n // 2), Decimal(n // 2))], "n bigint, s decimal(38,2), q decimal(38,2)")
    found = row.select(stddev_from_sums(F.col("n"), F.col("s"), F.col("q"))).first()[0]
    assert math.isclose(found, 0.5, rel_tol=1e-9)


def test_five_of_sixteen_is_31_2_percent(spark):
    assert spark.range(1).select(percent_of(F.lit(5), F.lit(16))).first()[0] == 31.2


def test_only_dates_of_ten_characters_count(spark):
    texts = ["2024-02-29", "2024-02-30", "+12024-01-01", "2024-1-01", "2024-01-01 ", "2024-01-01\n", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", real_date(F.col("t")).alias("d")).collect()
    assert {r.i: r.d for r in rows if r.d} == {0: date(2024, 2, 29)}


@pytest.mark.parametrize("seed", range(4))
def test_equal_flags_have_equal_correlations(spark, seed):
    draw = random.Random(seed)
    flags = [int(draw.random() < 0.3) for _ in range(997)]
    rows = [(draw.randint(0, 100) / 10, draw.choice([None, 7, 14, 21]), draw.randint(0, 3000), i % 3, 1, flag, flag) for i, flag in enumerate(flags)]
    names = ["cvss_score", "days_to_due", "vulnerability_age_days", "cwe_count", "constant", "is_critical", "is_ransomware"]
    table = spark.createDataFrame(rows, names).repartition(5 + seed)
    found = {r.metric: r for r in correlation_matrix(table, names).collect()}
    assert found["is_critical"][1:] == found["is_ransomware"][1:]
    assert found["is_critical"].is_ransomware == 1.0 and found["constant"].constant is None
    pairs = [(row[0], row[1]) for row in rows if row[1] is not None]
    assert math.isclose(found["cvss_score"].days_to_due, statistics.correlation(*zip(*pairs, strict=True)), rel_tol=1e-9)


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(f"n{i:03}", f"n{i + 1:03}") for i in range(300)], "src string, dst string")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    found = connected_components(nodes, edges)
    assert found.count() == 301 and found.select("label").distinct().collect() == [("n000",)]


def test_null_choices_of_a_view_match_nothing(spark):
    rows = spark.createDataFrame([(2020, "a"), (2021, None)], "year_added int, vendor string")
    assert rows.where(facet_predicate([2020, None], None, "all", None)).count() == 1
    assert rows.where(facet_predicate(None, None, "all", [None])).count() == 0
