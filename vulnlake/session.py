"""A SparkSession configured for vulnlake jobs.

Adaptive execution re-plans joins and partition counts from measured sizes and splits skewed
join partitions; the session time zone is pinned to UTC so dates never depend on the host;
streaming state lives in RocksDB with changelog checkpoints, so per-entry state can exceed
memory and each batch checkpoints only what changed. Capturing Python call sites for error
messages costs two JVM round trips per column function, which dominates building wide plans,
so it is off.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "vulnlake", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with vulnlake's defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

