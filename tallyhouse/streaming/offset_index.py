"""Landing each stream record once, with an index of the offsets that have landed.

The index holds one row for each unbroken range of offsets, not one for each record.
It is written anew with every micro-batch, and the landed rows and their index appear in
the same step, as one version of the order table.  So a micro-batch reads one index,
however many there were before, and neither table runs ahead of the other after a crash.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.records import RECORD_KEY
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.streaming.ingest import parse_keyed_orders
from tallyhouse.streaming.ledger import batch_name

RANGE_SCHEMA = "topic string, partition int, first_offset bigint, last_offset bigint"
# Ranges are looked up by blocks of this many offsets.
BLOCK = 1 << 16


def indexed_stream_ingest(spark: SparkSession, records: DataFrame, order_table: str, checkpoint: str, available_now: bool = False):
    """Append each record once to the versioned ``order_table``, typed and with its place in the stream.

    Records that the table holds are skipped, also if they come again under
    another checkpoint.  One query at a time may write to a table.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint, batch_id)
        table = VersionedTable(spark, order_table)
        if table.properties().get("batch") == name:
            return  # it landed, but the stream stopped before noting so
        ranges = landed_ranges(spark, order_table)
        fresh = not_landed(parse_keyed_orders(batch).dropDuplicates(list(RECORD_KEY)), ranges).persist()
        try:
            index = f"index/{uuid.uuid4().hex}"
            with_landed(ranges, fresh).write.parquet(f"{order_table}/{index}")
            table.append(fresh, {"batch": name, "index": index})
        finally:
            fresh.unpersist()

    writer = records.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def landed_ranges(spark: SparkSession, order_table: str) -> DataFrame:
    """The index of an order table: each maximal range of successive offsets that have landed."""
    index = VersionedTable(spark, order_table).properties().get("index")
    if index is None:
        return spark.createDataFrame([], RANGE_SCHEMA)
    return spark.read.schema(RANGE_SCHEMA).parquet(f"{order_table}/{index}")


def _spans(records: DataFrame) -> DataFrame:
    """The first and last offset of each stream partition in ``records``."""
    return (records.groupBy(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"))
            .agg(F.min("offset").alias("_from"), F.max("offset").alias("_to")))


def _same_partition(near: int = 0):
    """Ranges that come within ``near`` offsets of the span of their stream partition."""
    return ((F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
            & (F.col("last_offset") >= F.col("_from") - near) & (F.col("first_offset") <= F.col("_to") + near))


def not_landed(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records whose offset is in none of the ranges."""
    # Only the part of each range that the records span is cut into blocks.
    near = ranges.join(_spans(records), _same_partition())
    blocks = F.sequence(F.floor(F.greatest("first_offset", "_from") / BLOCK), F.floor(F.least("last_offset", "_to") / BLOCK))
    near = near.select("_topic", "_partition", "first_offset", "last_offset", F.explode(blocks).alias("_block"))
    inside = ((F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
              & (F.floor(F.col("offset") / BLOCK) == F.col("_block")) & F.col("offset").between(F.col("first_offset"), F.col("last_offset")))
    return records.join(near, inside, "left_anti")


def with_landed(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """The ranges after ``records``, none of which they hold yet, have landed too.

    Ranges away from the new offsets stay as they are.  The others are joined up
    within each stream partition, and there are at most as many as new records.
    """
    spans = _spans(records)
    apart = ranges.join(spans, _same_partition(near=1), "left_anti")
    near = ranges.join(spans, _same_partition(near=1), "left_semi")
    new = records.select("topic", "partition", F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"))
    order = Window.partitionBy("topic", "partition").orderBy("first_offset")
    begins = F.col("first_offset") != F.coalesce(F.lag("last_offset").over(order), F.lit(-2)) + 1
    runs = near.unionByName(new).withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(order))
    merged = runs.groupBy("topic", "partition", "_run").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    return apart.unionByName(merged.drop("_run"))


# Result SQL (DuckDB) over the whole record table.

LANDED_OFFSET_INDEX_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM order_messages),
r AS (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM d)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset FROM r GROUP BY topic, "partition", run
"""
