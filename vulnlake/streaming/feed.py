"""Releases as a stream: a landing folder of Parquet files read by the file stream source.

A delivery lands as new files in the landing folder (Spark's commit makes each file appear
whole), and a file stream source picks them up in arrival order. ``replay`` lands a stored
feed release by release, in publication order, to backfill or rebuild streaming state from
history; after each landing it runs every given query until all landed files are processed
(``availableNow``) and stops it, so each landing is also a restart from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vulnlake.sources.catalog import BRONZE_COLUMNS, BRONZE_SCHEMA
from vulnlake.sources.storage import complete_versions, join_path, list_children, path_exists, publish


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """Streaming bronze rows from the landing folder, with the fixed all-text schema."""
    return spark.readStream.schema(BRONZE_SCHEMA).parquet(landing)


def land(rows: DataFrame, landing: str) -> None:
    """Deliver rows into the landing folder as new files."""
    rows.select(*BRONZE_COLUMNS).write.mode("append").parquet(landing)


def landed_releases(spark: SparkSession, landing: str) -> set[int]:
    """Ids of the releases with rows in the landing folder (at most one per row of the releases table)."""
    if not list_children(spark, landing):
        return set()
    landed = spark.read.schema(BRONZE_SCHEMA).parquet(landing)
    return {row["release_id"] for row in landed.select("release_id").distinct().collect()}


def release_order(spark: SparkSession, releases: DataFrame) -> list[int]:
    """Release ids in publication order (the releases table holds one row per release)."""
    return [r["release_id"] for r in releases.orderBy("published_at", "release_id").select("release_id").collect()]


def run_available(writer: DataStreamWriter) -> None:
    """Run a streaming query until everything landed so far is processed, then stop it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replay(
    spark: SparkSession,
    bronze: DataFrame,
    releases: DataFrame,
    landing: str,
    writers: Sequence[Callable[[], DataStreamWriter]],
    releases_per_landing: int = 64,
) -> int:
    """Land the releases that haven't landed yet, in publication order and ``releases_per_landing`` at a
    time, running the queries after each landing; returns the number of landings.

    After a stop, the queries first finish what had landed before it.
    """
    landed = landed_releases(spark, landing)
    with_rows = releases.join(bronze.select("release_id").distinct(), "release_id", "left_semi")
    order = [release for release in release_order(spark, with_rows) if release not in landed]
    if landed:
        for make_writer in writers:
            run_available(make_writer())
    landings = 0
    for start in range(0, len(order), releases_per_landing):
        ids = order[start:start + releases_per_landing]
        land(bronze.where(F.col("release_id").isin(*ids)), landing)
        landings += 1
        for make_writer in writers:
            run_available(make_writer())
    return landings


class EpochSink:
    """A ``foreachBatch`` target that keeps each micro-batch's output under its epoch id.

    A replayed epoch writes a second complete version of the same epoch, never a second
    epoch, so readers that take one version per epoch see every batch exactly once.
    """

    def __init__(self, root: str):
        self.root = root

    def epoch_dir(self, epoch_id: int) -> str:
        return join_path(self.root, f"epoch={epoch_id:012d}")

    def write(self, df: DataFrame, epoch_id: int, partition_by: list[str] | None = None) -> str:
        """Keep a micro-batch's output; returns the path of what was written."""
        return publish(df.withColumn("epoch", F.lit(epoch_id).cast("bigint")), self.epoch_dir(epoch_id),
                       partition_by=partition_by)

    def epochs(self, spark: SparkSession) -> list[str]:
        names = [n for n in list_children(spark, self.root) if n.startswith("epoch=")]
        out = []
        for name in names:
            versions = complete_versions(spark, join_path(self.root, name))
            if versions:
                out.append(join_path(self.root, name, versions[-1]))
        return out

    def read_latest(self, spark: SparkSession, schema: str) -> DataFrame:
        """The newest epoch's output only (for sinks that hold a complete table per epoch)."""
        paths = self.epochs(spark) if path_exists(spark, self.root) else []
        full = f"{schema}, epoch bigint"
        if not paths:
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(paths[-1])

    def read_all(self, spark: SparkSession, schema: str, before: int | None = None) -> DataFrame:
        """Every epoch's output once, with an ``epoch`` column; only epochs ``before`` one if it is given."""
        paths = self.epochs(spark) if path_exists(spark, self.root) else []
        if before is not None:
            paths = [path for path in paths if path < self.epoch_dir(before)]
        full = f"{schema}, epoch bigint"
        if not paths:
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(*paths)
