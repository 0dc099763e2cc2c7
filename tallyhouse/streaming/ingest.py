"""Landing the order stream as typed order rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.messages import record_fields_sql, with_order_fields
from tallyhouse.schemas import DEFAULT_GROUP
from tallyhouse.operators.records import RECORD_KEY, validate_records
from tallyhouse.operators.offsets import resume_offsets
from tallyhouse.sources.tables import table_exists
from tallyhouse.streaming.ledger import LEDGER_PARTITIONS, batch_name, unseen_records, write_batch

ORDER_COLUMNS = ("product_id", "quantity", "price_per_unit", "timestamp")
KEYED_ORDER_COLUMNS = (*RECORD_KEY, *ORDER_COLUMNS)
QUARANTINE_COLUMNS = ("topic", "partition", "offset", "value", "reason")


def parse_orders(records: DataFrame) -> DataFrame:
    """Record rows as typed order rows, one per record row; key and metadata dropped."""
    return with_order_fields(records)


def parse_keyed_orders(records: DataFrame) -> DataFrame:
    """Typed order rows that keep the record key (topic, partition, offset)."""
    return with_order_fields(records, keep=RECORD_KEY)


def _start(stream: DataFrame, checkpoint: str, available_now: bool, writer_setup):
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = writer_setup(writer)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_ingest(records: DataFrame, order_table: str, checkpoint: str,
                  available_now: bool = False):
    """Continuously append every record row, typed, to the Parquet order table.

    Spark's file sink commits each micro-batch in its metadata log together
    with the checkpoint, so a restart neither loses nor repeats rows, and a
    failed write stops the query.
    """
    orders = parse_orders(records)
    return _start(orders, checkpoint, available_now,
                  lambda w: w.format("parquet").outputMode("append").option("path", order_table))


def stream_ingest_to(records: DataFrame, batch_writer, checkpoint: str, available_now: bool = False):
    """Append every record row, typed, through a ``foreachBatch`` writer (e.g. JDBC)."""
    orders = parse_orders(records)
    return _start(orders, checkpoint, available_now, lambda w: w.foreachBatch(batch_writer))


def deduplicated_stream_ingest(spark: SparkSession, records: DataFrame, order_table: str,
                               checkpoint: str, available_now: bool = False):
    """Land each record once, keyed by (topic, partition, offset), across replays and restarts."""
    def land(batch: DataFrame, batch_id: int) -> None:
        # Parsed before deduplication, so the shuffle carries typed rows, not payloads.
        name = batch_name(spark, checkpoint, batch_id)
        fresh = unseen_records(spark, parse_keyed_orders(batch), order_table, name)
        write_batch(fresh, order_table, name, LEDGER_PARTITIONS)
    return _start(records, checkpoint, available_now, lambda w: w.foreachBatch(land))


def validated_stream_ingest(spark: SparkSession, records: DataFrame, products: DataFrame,
                            order_table: str, quarantine_table: str, checkpoint: str,
                            available_now: bool = False):
    """Land well-formed orders for listed products; quarantine the others with a reason."""
    def land(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint, batch_id)
        checked = validate_records(batch, products, keep=(*RECORD_KEY, "value")).persist()
        try:
            write_batch(checked.where(F.col("reason").isNull())
                        .select(*ORDER_COLUMNS, "event_time"), order_table, name)
            write_batch(checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS),
                        quarantine_table, name)
        finally:
            checked.unpersist()
    return _start(records, checkpoint, available_now, lambda w: w.foreachBatch(land))


def records_after_commits(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records at or after the group's resume offset of their partition (copies included).

    """
    resume = resume_offsets(commits, records, group)
    joined = records.join(resume, ["topic", "partition"], "inner")
    return joined.where(F.col("offset") >= F.col("resume_offset")).drop("resume_offset")


def resume_ingest(spark: SparkSession, records: DataFrame, commits: DataFrame, group: str, folder: str) -> DataFrame:
    """Land the records after the group's committed offsets, then commit; returns the rows landed by this call.

    ``folder`` keeps the landed orders and the commits made here, which count
    beside ``commits`` the next time.  Rows are landed before their offsets are
    committed, and a record that an unfinished call has landed is not landed
    again, so a failure loses and repeats nothing.
    """
    landed, own_commits = f"{folder}/order_items", f"{folder}/offset_commits"
    if table_exists(spark, own_commits):
        commits = commits.unionByName(spark.read.parquet(own_commits))
    after = records_after_commits(records, commits, group)
    name = uuid.uuid4().hex
    write_batch(unseen_records(spark, parse_keyed_orders(after), landed, name), landed, name, LEDGER_PARTITIONS)
    commits_for_batch(after, group).write.mode("append").parquet(own_commits)
    if not table_exists(spark, landed):
        return land_once(after.limit(0))
    return spark.read.parquet(landed).where(F.col("batch") == name).select(*KEYED_ORDER_COLUMNS)


def land_once(records: DataFrame) -> DataFrame:
    """Typed order rows keyed by record, one per (topic, partition, offset).

    Records are parsed before copies are dropped, so the shuffle carries the
    small typed rows rather than the message payloads.
    """
    return parse_keyed_orders(records).dropDuplicates(list(RECORD_KEY))


def commits_for_batch(batch: DataFrame, group: str) -> DataFrame:
    """New commit rows for a landed batch: per partition, one past its last offset."""
    return (batch.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("committed_offset"))
            .select(F.lit(group).alias("group_id"), "topic", "partition", "committed_offset",
                    F.current_timestamp().alias("committed_at")))


# Result SQL (DuckDB): the final landed table over the whole record table.

_TYPED = "product_id, quantity, price_per_unit, ts_text AS timestamp"

STREAM_INGEST_SQL = f"SELECT {_TYPED} FROM {record_fields_sql('order_messages')}"

DEDUPLICATED_STREAM_INGEST_SQL = f"""
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_messages)
SELECT topic, "partition", "offset", {_TYPED} FROM {record_fields_sql('d')}
"""

VALIDATED_STREAM_INGEST_SQL = f"""
SELECT {_TYPED}, event_time FROM {record_fields_sql('order_messages')}
WHERE status = 'parsed' AND product_id IN (SELECT ProductID FROM products WHERE ProductID IS NOT NULL)
"""

RESUME_INGEST_FROM_COMMITS_SQL = f"""
WITH c AS (
  SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed
  FROM offset_commits WHERE group_id = '{DEFAULT_GROUP}' GROUP BY topic, "partition"),
f AS (SELECT topic, "partition", MIN("offset") AS first_offset FROM order_messages GROUP BY topic, "partition"),
r AS (SELECT f.topic, f."partition", COALESCE(c.committed, f.first_offset) AS resume_offset
      FROM f LEFT JOIN c ON c.topic = f.topic AND c."partition" = f."partition"),
d AS (SELECT DISTINCT ON (m.topic, m."partition", m."offset") m.*
      FROM order_messages m JOIN r ON r.topic = m.topic AND r."partition" = m."partition"
      WHERE m."offset" >= r.resume_offset)
SELECT topic, "partition", "offset", {_TYPED} FROM {record_fields_sql('d')}
"""
