"""Session settings and shared storage locations.

Jobs keep their state (stream checkpoints, landed tables, report tables) under
the shared folder the cluster names in ``spark.checkpoint.dir``, so a lost
executor or a restarted driver finds it again.  Nothing is kept on a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  AQE re-plans joins by their runtime sizes and
# splits skewed join partitions (a single product can carry a large share of
# all orders); UTC keeps instants unambiguous.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The catalog is small beside the orders.  Spark broadcasts it up to this
    # size, and sorts and splits both sides beyond.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (deduplication keys, open hours) lives in RocksDB off
    # the JVM heap, and checkpoints write only the changes of each batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tallyhouse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: state must survive executor loss, so
    there is no silent fallback to a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example an HDFS or object-store path)")
    return root.rstrip("/")


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root, e.g. ``state_path(spark, 'streams', 'ingest')``."""
    return "/".join([checkpoint_root(spark), "tallyhouse", *parts])


def fresh_state_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the checkpoint root, for one run of a job."""
    return state_path(spark, *parts, uuid.uuid4().hex)
