"""Intermediate tables of long jobs, and groups cut into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.sources.storage import new_work_dir, shared_root


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    What follows neither repeats the work nor depends on the executor that did it.
    """
    spark = df.sparkSession
    shared_root(spark)
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def pair_tiles(rows: DataFrame, keys: list[str], spread: Column, block_rows: int) -> DataFrame:
    """Repeat rows so that any two rows with equal ``keys`` meet in one tile of bounded size.

    A group of up to ``block_rows`` rows is one tile. A larger group is cut into blocks of about
    that size by the hash of ``spread``, and each pair of blocks is a tile. Adds ``block`` (the
    row's own block) and ``tile_low``/``tile_high`` (the blocks that meet in the tile). Two rows
    of different blocks meet once, in (low, high); rows of one block are to be compared only where
    ``tile_low = tile_high``.
    """
    large = (
        rows.groupBy(*keys).count().where(F.col("count") > block_rows)
        .select(*keys, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64(spread), F.col("blocks")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    return (
        rows.join(large, keys, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", block)
        .withColumn("meeting", F.explode(meetings))
        .withColumns({"tile_low": F.col("meeting.low"), "tile_high": F.col("meeting.high")})
        .drop("blocks", "meeting")
    )
