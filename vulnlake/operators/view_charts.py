"""Distribution charts of saved dashboard views: score histograms and deadline boxes.

A chart needs only how often each value occurs in a view. The catalog is counted once by facets and
value, the views pick from these counts, and quartiles and bins are derived from the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.explore import with_view_ids
from vulnlake.operators.stats import QUARTILES, WHISKER_IQR


def value_counts(silver: DataFrame, views: DataFrame, value: str) -> DataFrame:
    """``(view_id, risk_level, value, count)`` over the rows each view keeps; null values are left out."""
    groups = (
        silver.where(F.col(value).isNotNull())
        .groupBy("year_added", "risk_level", "ransomware_known", "vendor", F.col(value).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return with_view_ids(groups, views).groupBy("view_id", "risk_level", "value").agg(F.sum("rows").alias("count"))


def facet_view_deadline_boxes(silver: DataFrame, views: DataFrame) -> DataFrame:
    """Per saved view and risk level: quartiles, whiskers and number of outliers of the granted deadlines."""
    counts = value_counts(silver, views, "days_to_due").withColumn("value", F.col("value").cast("double"))
    keys = ["view_id", "risk_level"]
    boxes = (
        counts.groupBy(*keys)
        .agg(F.sum("count").alias("n"), F.percentile("value", list(QUARTILES), F.col("count")).alias("q"))
        .select(*keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )
    reach = WHISKER_IQR * (F.col("q3") - F.col("q1"))
    inside = F.col("value").between(F.col("q1") - reach, F.col("q3") + reach)
    return counts.join(boxes, keys).groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("count"))).alias("outliers"),
    )


def facet_view_score_histogram(silver: DataFrame, views: DataFrame, bins: int = 20) -> DataFrame:
    """Per saved view: equal-width bins from its lowest to its highest score, empty ones included.

    Scores have one decimal, so bins are found in whole tenths and a score on an edge always falls
    into the upper bin; the highest score belongs to the last. A view with a single score gets a
    range of one around it.
    """
    tenths = silver.withColumn("tenths", F.round(F.col("cvss_score") * 10).cast("bigint"))
    counts = value_counts(tenths, views, "tenths").groupBy("view_id", "value").agg(F.sum("count").alias("count"))
    widened = F.when(F.min("value") == F.max("value"), 5).otherwise(0)
    ranges = counts.groupBy("view_id").agg(
        (F.min("value") - widened).alias("lo"), (F.max("value") + widened).alias("hi"),
        (F.sum(F.col("value") * F.col("count")) / F.sum("count") / 10).alias("mean_score"),
        (F.percentile("value", 0.5, F.col("count")) / 10).alias("median_score"),
    )
    place = F.floor((F.col("value") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))).cast("int") + 1
    filled = (
        counts.join(ranges, "view_id").groupBy("view_id", F.least(place, F.lit(bins)).alias("bin"))
        .agg(F.sum("count").alias("count"))
    )
    edge = lambda number: (F.col("lo") * bins + number * (F.col("hi") - F.col("lo"))) / F.lit(10.0 * bins)
    return (
        ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .join(filled, ["view_id", "bin"], "left")
        .select("view_id", "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
                F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean_score", "median_score")
    )
