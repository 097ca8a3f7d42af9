"""Scoring newly delivered entries for likely ransomware use, learned from earlier releases.

The features are the vendor as a whole, the words of vendor, product and title (which names the
kind of flaw) and each listed weakness id, hashed into a fixed-width sparse vector; a regularized logistic
regression is fitted with Spark ML (distributed L-BFGS), so training and scoring scale with the
catalog. Ransomware use itself and the free-text notes are never
features.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.functions import strip_edges
from vulnlake.operators.features import cwe_tokens
from vulnlake.operators.sequence import global_ranks

LABELS = {"Known": 1.0, "Unknown": 0.0}
DEFAULT_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)
# Wide enough that the many vendors of a large catalog seldom share a place.
HASH_FEATURES = 1 << 18
_WORD_SPLIT = r"[^\p{L}\p{N}]+"


def labelled(bronze: DataFrame) -> DataFrame:
    """Rows whose ransomware use is exactly 'Known' (1) or 'Unknown' (0)."""
    use = F.col("knownRansomwareCampaignUse")
    return bronze.where(use.isin(*LABELS)).withColumn(
        "label", F.when(use == F.lit("Known"), 1.0).otherwise(0.0)
    )


def _words(col: str, prefix: str) -> F.Column:
    words = F.split(F.lower(F.coalesce(F.col(col), F.lit(""))), _WORD_SPLIT)
    return F.transform(F.filter(words, lambda w: F.length(w) > 0), lambda w: F.concat(F.lit(prefix), w))


def with_tokens(df: DataFrame) -> DataFrame:
    """The feature tokens of each row, as one array of strings."""
    cwes = F.transform(
        F.filter(F.transform(cwe_tokens(F.col("cwes")), strip_edges), lambda t: F.length(t) > 0),
        lambda t: F.concat(F.lit("cwe="), F.upper(t)),
    )
    vendor = F.array(F.concat(F.lit("vendor="), F.coalesce(F.col("vendorProject"), F.lit(""))))
    words = (_words("vendorProject", "v:"), _words("product", "p:"), _words("vulnerabilityName", "n:"))
    tokens = F.concat(vendor, *words, F.coalesce(cwes, F.array().cast("array<string>")))
    return df.withColumn("tokens", tokens)


def fit(train: DataFrame, reg: float = 0.1, max_iter: int = 50) -> PipelineModel:
    """Fit the hashed-token logistic regression on labelled training rows."""
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES, binary=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
        ]
    )
    return pipeline.fit(with_tokens(train))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``p_known``, the model's probability of known ransomware use."""
    scored = model.transform(with_tokens(rows))
    return scored.withColumn("p_known", vector_to_array(F.col("probability"))[1])


def split_by_publication(bronze: DataFrame, releases: DataFrame, cutoff: datetime = DEFAULT_CUTOFF):
    """Labelled rows of releases published before ``cutoff`` (train) and on or after it (score)."""
    cutoff_s = int(cutoff.timestamp())
    rel = releases.select("release_id", (F.unix_seconds("published_at") < F.lit(cutoff_s)).alias("_before"))
    rows = labelled(bronze).join(rel, "release_id", "inner")
    return rows.where(F.col("_before")).drop("_before"), rows.where(~F.col("_before")).drop("_before")


def scored_later_rows(bronze: DataFrame, releases: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Train on earlier releases, then add ``p_known`` and ``label`` to every labelled row of later ones."""
    train, later = split_by_publication(bronze, releases, cutoff)
    return score(fit(train), later)


def ransomware_use_model(bronze: DataFrame, releases: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Every labelled row of later releases with the probability learned from earlier ones."""
    return scored_later_rows(bronze, releases, cutoff).select("line_no", "cveID", "p_known")


def calibration(scored: DataFrame, folder: str, parts: int = 10) -> DataFrame:
    """How often rows are known for ransomware use, per part of equal size by rising ``p_known``.

    ``scored`` has (p_known, label, line_no); ``folder`` is a new one for the ranked rows. The first parts
    hold one row more if the count can't be divided evenly. Parts without rows are left out.
    """
    # Ranges are dealt after a first look at the values, so rows are scored once and stored.
    scored.select("p_known", "label", "line_no").write.parquet(f"{folder}/scores")
    stored = scored.sparkSession.read.parquet(f"{folder}/scores")
    ranked = global_ranks(stored, ["p_known", "line_no"], f"{folder}/ranges")
    size, more = F.floor(F.col("rows") / parts), F.col("rows") % parts
    in_larger = F.col("rank") < more * (size + 1)
    part = F.when(in_larger, F.floor(F.col("rank") / (size + 1))).otherwise(
        more + F.floor(F.try_divide(F.col("rank") - more * (size + 1), size)))
    return ranked.groupBy((part + 1).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("p_known").alias("min_p"), F.max("p_known").alias("max_p"),
        F.avg("p_known").alias("mean_p"), F.sum("label").cast("bigint").alias("known"),
    ).withColumn("known_rate", F.col("known") / F.col("rows"))
