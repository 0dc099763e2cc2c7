"""Landed-record ledger: exactly-once landing keyed by (topic, partition, offset).

Landed rows are stored partitioned by stream partition, offset block and
micro-batch.  A new micro-batch keeps only records whose key is in no other
batch; the lookup reads just the offset blocks the batch spans, so its cost
follows the batch, not the history.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.records import RECORD_KEY
from tallyhouse.sources.tables import table_exists

OFFSET_BLOCK = 1 << 20
LEDGER_PARTITIONS = ("partition", "offset_block", "batch")


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that stays when it is replayed, and that no other checkpoint uses.

    Batch ids start at 0 under each new checkpoint, so they are paired with the
    id that Spark gives the checkpoint.
    """
    metadata = spark.read.text(f"{checkpoint}/metadata").first()["value"]
    return f"{json.loads(metadata)['id']}-{batch_id}"


def unseen_records(spark: SparkSession, batch: DataFrame, ledger: str, name: str) -> DataFrame:
    """Records of ``batch`` whose key is not in the ledger from any other micro-batch.

    Copies inside the batch collapse to one row.  The ledger's own rows for
    batch ``name`` are ignored, so replaying a micro-batch yields the same rows.
    """
    fresh = (batch.dropDuplicates(list(RECORD_KEY))
             .withColumn("offset_block", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK))))
    if not table_exists(spark, ledger):
        return fresh
    span = fresh.agg(F.min("offset_block").alias("first"), F.max("offset_block").alias("last")).first()
    seen = spark.read.parquet(ledger).where(
        (F.col("batch") != name) & F.col("offset_block").between(span["first"], span["last"]))
    return fresh.join(seen.select(*RECORD_KEY), list(RECORD_KEY), "left_anti")


def write_batch(batch: DataFrame, path: str, name: str, partitions=("batch",)) -> None:
    """Write one micro-batch's rows, replacing that batch's earlier output if any.

    Rows of a partition are gathered into few files, and a large partition is split among tasks.
    """
    (batch.withColumn("batch", F.lit(name)).hint("rebalance", *partitions)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))
