"""The order topic: Kafka source and sink, and file-backed record streams.

A deployment needs the ``spark-sql-kafka-0-10`` package matching the Spark
version on the classpath.  Record streams kept as Parquet files with the
Kafka record schema (key, value, topic, partition, offset, timestamp,
timestampType) are read by the same operators, which is how replays and
tests run without a broker.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import MESSAGE_SCHEMA
from tallyhouse.sources.tables import read_table_stream


def kafka_options(bootstrap_servers: str, topic: str | None = None, *, username: str | None = None,
                  password: str | None = None, mechanism: str = "SCRAM-SHA-256",
                  protocol: str = "SASL_SSL", starting_offsets: str | None = "earliest",
                  extra: dict | None = None) -> dict:
    """Options for a secured Kafka source or sink.

    Credentials are taken from the caller and placed only in the JAAS option.
    ``starting_offsets`` defaults to ``earliest`` so a first start reads the
    whole topic; later restarts resume from the checkpoint.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers,
            "kafka.security.protocol": protocol,
            "kafka.sasl.mechanism": mechanism}
    if topic is not None:
        opts["subscribe"] = topic
    if username is not None:
        module = ("org.apache.kafka.common.security.scram.ScramLoginModule"
                  if mechanism.startswith("SCRAM") else
                  "org.apache.kafka.common.security.plain.PlainLoginModule")
        opts["kafka.sasl.jaas.config"] = (
            f"{module} required username={json.dumps(username)} password={json.dumps(password or '')};")
    if starting_offsets is not None:
        opts["startingOffsets"] = starting_offsets
    opts.update(extra or {})
    return opts


def starting_offsets_json(resume: DataFrame, max_partitions: int = 100_000) -> str:
    """Kafka ``startingOffsets`` JSON from a table of (topic, partition, resume_offset).

    One row per stream partition, so the table is small; its size is checked.
    """
    rows = resume.limit(max_partitions + 1).collect()
    if len(rows) > max_partitions:
        raise ValueError("too many partitions for a startingOffsets option")
    spec: dict = {}
    for r in rows:
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["resume_offset"])
    return json.dumps(spec, sort_keys=True)


def read_kafka_stream(spark: SparkSession, options: dict) -> DataFrame:
    """The topic as a streaming DataFrame of Kafka records."""
    return spark.readStream.format("kafka").options(**options).load()


def read_kafka_batch(spark: SparkSession, options: dict) -> DataFrame:
    """A bounded read of the topic (``startingOffsets`` to ``endingOffsets``)."""
    return spark.read.format("kafka").options(**options).load()


def read_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Kafka-shaped records landed as Parquet, one file or a folder of part files.

    Raises if there is no such table yet.
    """
    return read_table_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def decode_message(records: DataFrame) -> DataFrame:
    """Key and value as strings; the Kafka metadata columns are dropped."""
    return records.select(F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))


def write_kafka(messages: DataFrame, options: dict, topic: str) -> None:
    """Publish a batch of (key, value) rows as messages to ``topic``."""
    sink = {k: v for k, v in options.items() if k not in ("subscribe", "startingOffsets")}
    (messages.select("key", "value").write.format("kafka").options(**sink)
     .option("topic", topic).save())


def write_kafka_stream(messages: DataFrame, options: dict, topic: str, checkpoint: str, trigger=None):
    """Publish a stream of (key, value) rows to ``topic``, checkpointed."""
    sink = {k: v for k, v in options.items() if k not in ("subscribe", "startingOffsets")}
    writer = (messages.select("key", "value").writeStream.format("kafka").options(**sink)
              .option("topic", topic).option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
