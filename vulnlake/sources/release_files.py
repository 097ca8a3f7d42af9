"""Catalog releases delivered as CSV files, read as bronze rows with line numbers over all files.

A release is a folder ``release_id=<id>`` with one or more headed CSV files, plain or compressed
(``.csv.gz``). Columns may stand in any order and files may have further ones, so every file is read by
its own header. A file whose records span lines can't be split; it is parsed once, by one task, and
everything after that runs on the stored records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.functions import null_if_missing
from vulnlake.sources.catalog import CATALOG_FIELDS
from vulnlake.sources.storage import COMPACT, join_path, publish

#: Columns that a file may have at most.
MOST_COLUMNS = 40
_FIELDS = tuple(f"field_{i}" for i in range(MOST_COLUMNS))
_BYTE_ORDER_MARK = "\ufeff"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    """``file, release_id, place`` and the fields of every record, headers included; places rise within a file."""
    rows = (
        spark.read.schema(", ".join(f"{name} string" for name in _FIELDS))
        .options(header="false", multiLine="true", quote='"', escape='"', encoding="UTF-8",
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(folder)
    )
    if "release_id" not in rows.columns:
        raise ValueError(f"no release folders named release_id=<id> in {folder}")
    return rows.select(
        F.col("_metadata.file_path").alias("file"), F.col("release_id").cast("bigint"),
        F.monotonically_increasing_id().alias("place"), *_FIELDS)


def _files(records: DataFrame) -> DataFrame:
    """Per file: the place of its header, the number of records before it in delivery order, its columns' places."""
    files = records.groupBy("file", "release_id").agg(
        F.min("place").alias("start"), (F.count(F.lit(1)) - 1).alias("records"))
    # One row per file: a release has one or a few.
    earlier = Window.orderBy("release_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", "start", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("before"))
    headers = records.select(F.col("place").alias("start"), *_FIELDS).join(F.broadcast(files), "start")
    header = F.transform(F.array(*_FIELDS), lambda name: F.lower(F.trim(F.replace(name, F.lit(_BYTE_ORDER_MARK)))))
    return headers.select(
        "file", "start", "before",
        *(F.coalesce(F.array_position(header, name.lower()), F.lit(0)).cast("int").alias(f"at_{name}") for name in CATALOG_FIELDS))


def read_release_files(spark: SparkSession, folder: str, staging: str) -> DataFrame:
    """Bronze rows of all release files under ``folder``; the parsed records are kept under ``staging``.

    ``line_no`` counts the records of all files from one, by release and then by place in the file. Null
    markers become null, all else stays as delivered. A file without one of the eleven catalog fields
    in its header, or without a header, fails the job; so does a folder without releases.
    """
    parsed = _records(spark, folder)
    records = spark.read.parquet(publish(parsed, join_path(staging, "records"), options=COMPACT))
    files = spark.read.parquet(publish(_files(records), join_path(staging, "files")))
    missing = F.array_compact(F.array(*(F.when(F.col(f"at_{name}") == 0, name) for name in CATALOG_FIELDS)))
    for row in files.select("file", missing.alias("missing")).where(F.size("missing") > 0).limit(1).collect():
        raise ValueError(f"{row['file']} lacks the catalog fields {', '.join(row['missing'])}")
    if files.count() < len(parsed.inputFiles()):
        raise ValueError(f"a file in {folder} is empty and has no header")
    # The few rows about files go to the records, which stay where they are.
    lines = records.join(F.broadcast(files), "file").where(F.col("place") > F.col("start")).select(
        (F.col("before") + F.col("place") - F.col("start")).alias("line_no"), "release_id",
        *(F.get(F.array(*_FIELDS), F.col(f"at_{name}") - 1).alias(name) for name in CATALOG_FIELDS))
    return lines.select("line_no", "release_id", *(null_if_missing(name).alias(name) for name in CATALOG_FIELDS))
