"""Where layers live, and how they are replaced without deleting anything.

Every write of a layer publishes a new immutable *version* folder under the table's folder;
Spark's commit protocol writes ``_SUCCESS`` last, so a version is complete exactly when that
marker exists. Readers take the newest complete version. A failed or interrupted write leaves
an incomplete folder that no reader ever sees, so replacing a layer is atomic for readers and
an executor loss mid-write cannot corrupt the current data. Old versions stay in place for
audit or roll-back; pruning them is a retention decision left to the operator.

The shared root comes from the session's ``spark.checkpoint.dir``, the folder a cluster names
for lineage cuts and recovery state, so every executor and the driver see the same files.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS = "_SUCCESS"

#: Parquet options of tables that hold the whole catalog's texts.
COMPACT = {"compression": "zstd"}

#: Partition folders that one task writes to at a time; rows of any further ones are sorted first.
OPEN_PARTITIONS = 32
_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and layer snapshots (``spark.checkpoint.dir``).

    Only a local session, whose executors share the machine's disk, may go without the setting:
    it gets a fresh temporary folder. Any other master fails clearly. The folder is also made the
    context's checkpoint folder, so ``DataFrame.checkpoint`` works after this call.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="run-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def lake_root(spark: SparkSession, source_dir: str) -> str:
    """The layer folder of one source dataset, so layers of different sources never mix.

    The source counts by its full location in its file system, wherever the job runs.
    """
    fs, path = _hadoop_fs(spark, source_dir)
    tag = hashlib.sha1(fs.makeQualified(path).toString().encode("utf-8")).hexdigest()[:12]
    return _join(shared_root(spark), "vulnlake", f"lake-{tag}")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared root for one run's scratch or state."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return _join(shared_root(spark), "vulnlake", "runs", f"{purpose}-{stamp}-{uuid.uuid4().hex[:8]}")


def _join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def new_version_name() -> str:
    """A version folder name that sorts after every earlier one."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def _unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Writes meanwhile keep a file open per partition folder, instead of sorting all rows by folder."""
    before = spark.conf.get(_OPEN_WRITERS, None)
    spark.conf.set(_OPEN_WRITERS, OPEN_PARTITIONS)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_WRITERS)
        else:
            spark.conf.set(_OPEN_WRITERS, before)


def publish(
    df: DataFrame,
    table_dir: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
    version: str | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; return the version's path."""
    path = _join(table_dir, version or new_version_name())
    writer: DataFrameWriter = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    with _unsorted_partitions(df.sparkSession) if partition_by else nullcontext():
        writer.save(path)
    return path


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Complete version folders of a table, oldest first."""
    names = [n for n in list_children(spark, table_dir) if n.startswith("v")]
    return [n for n in names if path_exists(spark, _join(table_dir, n, _SUCCESS))]


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version of a table, or None when it has none."""
    versions = complete_versions(spark, table_dir)
    return _join(table_dir, versions[-1]) if versions else None


def join_path(*parts: str) -> str:
    return _join(*parts)
