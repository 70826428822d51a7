"""Spark session settings the reports rely on.

All tick times are microseconds of day with no zone, so the session runs in
UTC. Streaming state is kept in RocksDB on executor disks, so it can outgrow
memory. The files of a shuffle go once the query that made them has ended, so
a job of many steps doesn't pile them up. Adaptive execution stays on: it coalesces small shuffle partitions,
turns joins against small per-stream tables into broadcasts once their real
size is known, and splits skewed join partitions. Rows go to Python in batches
of a few megabytes, so a task's memory doesn't follow the length of texts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming state (the count stream remembers every distinct tick row) lives on executor disks.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.ui.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library needs to an existing session."""
    for key, value in SESSION_CONF.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)
    return spark


def build(master: str | None = None, app: str = "ticksmith", **extra: str) -> SparkSession:
    """Create (or fetch) a session with the library settings applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **extra}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep streaming state write below it, so it
    has to be a folder every executor can reach. It is read from the session;
    there is no fallback to a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if not path:
        path = context_dir
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    if not context_dir:
        spark.sparkContext.setCheckpointDir(path)
    return path
