"""Streaming jobs: restarts neither lose nor repeat records, and streams equal batch results."""

import os
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from tests.conftest import data_root
from tallyhouse.operators.records import RECORD_KEY
from tallyhouse.plans import jobs
from tallyhouse.schemas import MESSAGE_SCHEMA
from tallyhouse.sources.kafka import read_record_stream
from tallyhouse.sources.tables import read_table, table_exists
from tallyhouse.streaming import ingest, revenue
from tallyhouse.streaming.ledger import LEDGER_PARTITIONS, unseen_records, write_batch
from tallyhouse.testing import compare_rows, duck_connection


@pytest.fixture(scope="module")
def small_dir():
    path = f"{data_root()}/sf0.001"
    if not os.path.exists(f"{path}/order_messages.parquet"):
        pytest.skip("no sf0.001 tables")
    return path


def split_records(spark, data_dir, folder, parts=4):
    """Write the record table as ``parts`` files, each a slice in stored order."""
    records = read_table(spark, data_dir, "order_messages")
    records.repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_ingest_restart_neither_loses_nor_repeats(spark, small_dir, scratch):
    staged = f"{scratch}/all"
    files = split_records(spark, small_dir, staged)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    table, checkpoint = f"{scratch}/orders", f"{scratch}/cp"
    for step in (files[:2], files[2:]):
        for name in step:
            os.link(f"{staged}/{name}", f"{inbox}/{name}")
        stream = read_record_stream(spark, inbox, max_files_per_trigger=1)
        ingest.stream_ingest(stream, table, checkpoint, available_now=True).awaitTermination()
    landed = spark.read.parquet(table).collect()
    batch = ingest.parse_orders(read_table(spark, small_dir, "order_messages")).collect()
    assert compare_rows(landed, batch) == []


def test_deduplicated_ingest_lands_each_record_once(spark, small_dir, scratch):
    staged = f"{scratch}/all"
    split_records(spark, small_dir, staged)
    # A second copy of the whole table, as a replay from the start would deliver.
    read_table(spark, small_dir, "order_messages").write.mode("append").parquet(staged)
    table = f"{scratch}/orders"
    stream = read_record_stream(spark, staged, max_files_per_trigger=2)
    ingest.deduplicated_stream_ingest(spark, stream, table, f"{scratch}/cp", available_now=True).awaitTermination()
    landed = spark.read.parquet(table)
    assert landed.count() == landed.select(*RECORD_KEY).distinct().count()
    expected = read_table(spark, small_dir, "order_messages").select(*RECORD_KEY).distinct().count()
    assert landed.count() == expected


def test_replayed_batch_replaces_its_output(spark, small_dir, scratch):
    records = read_table(spark, small_dir, "order_messages")
    ledger = f"{scratch}/ledger"
    first = records.limit(50)
    for _ in range(2):  # the same micro-batch written twice, as after a failed commit
        write_batch(unseen_records(spark, first, ledger, "a-0"), ledger, "a-0", LEDGER_PARTITIONS)
    assert spark.read.parquet(ledger).count() == first.dropDuplicates(list(RECORD_KEY)).count()
    fresh = unseen_records(spark, records, ledger, "a-1")
    assert fresh.join(spark.read.parquet(ledger), list(RECORD_KEY), "inner").count() == 0


def test_a_large_batch_is_written_by_several_tasks(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        write_batch(spark.range(0, 200_000, 1, 8), f"{scratch}/orders", "a-0")
    finally:
        spark.conf.set(size, before)
    landed = spark.read.parquet(f"{scratch}/orders")
    assert landed.select("id").distinct().count() == landed.count() == 200_000
    assert landed.select("_metadata.file_path").distinct().count() > 1


def test_report_upsert_stream_equals_batch_sql(spark, small_dir, scratch):
    staged = f"{scratch}/all"
    split_records(spark, small_dir, staged)
    products = read_table(spark, small_dir, "products")
    stream = read_record_stream(spark, staged, max_files_per_trigger=1)
    revenue.stream_report_upsert(spark, stream, products, f"{scratch}/report", f"{scratch}/state",
                                 f"{scratch}/cp", available_now=True).awaitTermination()
    got = spark.read.parquet(f"{scratch}/report").drop("report_date").collect()
    expected = duck_connection(small_dir).execute(revenue.STREAM_REPORT_UPSERT_SQL).fetchall()
    assert compare_rows(got, expected) == []


def land_in_arrival_order(spark, data_dir, folder, parts=4):
    """Append the records as ``parts`` files, each a later slice of arrival time, one at a time."""
    records = read_table(spark, data_dir, "order_messages")
    lo, hi = records.agg(F.min("timestamp"), F.max("timestamp")).first()
    step = (hi - lo) / parts
    for k in range(parts):
        start, end = lo + step * k, (hi if k == parts - 1 else lo + step * (k + 1))
        upper = F.col("timestamp") <= end if k == parts - 1 else F.col("timestamp") < end
        records.where((F.col("timestamp") >= start) & upper).coalesce(1).write.mode("append").parquet(folder)


def test_closed_hours_stream_in_several_batches(spark, small_dir, scratch):
    staged = f"{scratch}/all"
    land_in_arrival_order(spark, small_dir, staged)
    products = read_table(spark, small_dir, "products")
    partitions = read_table(spark, small_dir, "order_messages").select("partition").distinct().count()
    stream = read_record_stream(spark, staged, max_files_per_trigger=1)
    report, state = f"{scratch}/report", f"{scratch}/state"
    revenue.stream_hourly_revenue(spark, stream, products, report, state, f"{scratch}/cp", partitions=partitions,
                                  available_now=True).awaitTermination()
    closed = spark.read.parquet(report).drop("batch").collect()
    revenue.close_hours(spark, report, state)
    got = spark.read.parquet(report).drop("batch").collect()
    assert closed and len(closed) < len(got) == len({r.hour_start for r in got})
    expected = duck_connection(small_dir).execute(revenue.STREAM_HOURLY_REVENUE_SQL).fetchall()
    assert compare_rows(got, expected) == []


def order(partition, offset, event, arrival, product=1):
    value = f'{{"product_id": {product}, "quantity": 1, "price_per_unit": 1.00, "timestamp": "{event}"}}'
    return (None, value.encode(), "orders", partition, offset, datetime.fromisoformat(arrival + "+00:00"), 0)


def test_future_orders_and_slow_partitions_close_no_hour_early(spark, scratch):
    products = spark.createDataFrame([(1, "Home")], "ProductID int, Category string")
    # Event times are 8 hours ahead of arrival times.  The first batch holds an order dated a year ahead.
    batches = [[order(0, 1, "2024-06-01-08-10-00", "2024-06-01T00:10:00"), order(1, 1, "2024-06-01-08-15-00", "2024-06-01T00:15:00"),
                order(0, 2, "2025-06-01-08-00-00", "2024-06-01T00:20:00")],
               [order(0, 3, "2024-06-01-20-00-00", "2024-06-01T12:00:00")],
               [order(1, 2, "2024-06-01-08-20-00", "2024-06-01T02:59:00"), order(1, 3, "2024-06-01-08-30-00", "2024-06-01T03:00:01")]]
    report, state, closed = f"{scratch}/report", f"{scratch}/state", []
    for batch in batches:
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = read_record_stream(spark, f"{scratch}/in")
        revenue.stream_hourly_revenue(spark, stream, products, report, state, f"{scratch}/cp", partitions=2,
                                      available_now=True).awaitTermination()
        rows = spark.read.parquet(report).collect() if table_exists(spark, report) else []
        closed.append({str(r.hour_start): float(r.Home) for r in rows})
    # The third batch's second order comes a second too late to count, and lets the hour close.
    assert closed == [{}, {}, {"2024-06-01 08:00:00": 3.0}]


def test_a_new_checkpoint_keeps_landed_records(spark, small_dir, scratch):
    table, products = f"{scratch}/orders", read_table(spark, small_dir, "products")
    for half in (0, 1):
        part = f"{scratch}/half{half}"
        read_table(spark, small_dir, "order_messages").where(F.col("offset") % 2 == half).write.parquet(part)
        stream = read_record_stream(spark, part)
        ingest.deduplicated_stream_ingest(spark, stream, table, f"{scratch}/cp{half}", available_now=True).awaitTermination()
        revenue.stream_report_upsert(spark, stream, products, f"{scratch}/report", f"{scratch}/state",
                                     f"{scratch}/cp-report{half}", available_now=True).awaitTermination()
    expected = read_table(spark, small_dir, "order_messages").select(*RECORD_KEY).distinct().count()
    assert spark.read.parquet(table).count() == expected
    got = spark.read.parquet(f"{scratch}/report").drop("report_date").collect()
    assert compare_rows(got, duck_connection(small_dir).execute(revenue.STREAM_REPORT_UPSERT_SQL).fetchall()) == []


def test_streams_read_tables_of_part_files_and_reject_missing_ones(spark, small_dir, scratch):
    folder = f"{scratch}/data"
    for name in ("order_messages", "order_items", "products"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.stream_ingest, jobs.deduplicated_stream_ingest, jobs.stream_hourly_revenue):
        assert compare_rows(job(spark, folder).collect(), job(spark, small_dir).collect()) == []
    with pytest.raises(AnalysisException):
        read_record_stream(spark, f"{scratch}/missing")


def test_resumed_ingest_lands_then_commits(spark, small_dir, scratch, monkeypatch):
    run = f"{scratch}/run"

    def fail(*_):
        raise OSError("no commit")
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "commits_for_batch", fail)
        with pytest.raises(OSError):
            jobs.resume_ingest_from_commits(spark, small_dir, run_folder=run)
    expected = duck_connection(small_dir).execute(ingest.RESUME_INGEST_FROM_COMMITS_SQL).fetchall()
    assert jobs.resume_ingest_from_commits(spark, small_dir, run_folder=run).count() == 0
    landed = spark.read.parquet(f"{run}/order_items").select(*ingest.KEYED_ORDER_COLUMNS)
    assert compare_rows(landed.collect(), expected) == []
    assert jobs.resume_ingest_from_commits(spark, small_dir, run_folder=run).count() == 0
    assert spark.read.parquet(f"{run}/order_items").count() == len(expected)


def test_stream_publish_resumes(spark, small_dir, scratch):
    from tallyhouse.streaming.publish import stream_publish_orders

    orders = read_table(spark, small_dir, "order_items")
    inbox = f"{scratch}/orders"
    orders.repartition(3).write.parquet(inbox)
    stream = spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    for _ in range(2):  # a restart finds nothing new
        stream_publish_orders(stream, read_table(spark, small_dir, "products"), f"{scratch}/cp",
                              topic_folder=f"{scratch}/topic", available_now=True).awaitTermination()
    published = spark.read.parquet(f"{scratch}/topic")
    expected = (orders.where(F.col("quantity").isNotNull() & F.col("timestamp").isNotNull())
                .join(read_table(spark, small_dir, "products").select("ProductID").distinct(),
                      F.col("product_id") == F.col("ProductID"), "left_semi").count())
    assert published.count() == expected


def test_pipeline_lands_orders_and_report(spark, small_dir, scratch):
    from tallyhouse.streaming.pipeline import LakeLayout, start_order_pipeline

    staged = f"{scratch}/all"
    land_in_arrival_order(spark, small_dir, staged)
    stream = read_record_stream(spark, staged, max_files_per_trigger=1)
    queries = start_order_pipeline(spark, stream, read_table(spark, small_dir, "products"), f"{scratch}/lake",
                                   available_now=True)
    for q in queries:
        q.awaitTermination()
    layout = LakeLayout(f"{scratch}/lake")
    landed = spark.read.parquet(layout.orders)
    assert landed.count() == read_table(spark, small_dir, "order_messages").select(*RECORD_KEY).distinct().count()
    got = spark.read.parquet(layout.report).drop("report_date").collect()
    expected = duck_connection(small_dir).execute(revenue.STREAM_REPORT_UPSERT_SQL).fetchall()
    assert compare_rows(got, expected) == []


def test_a_failed_write_stops_the_stream_and_nothing_is_lost(spark, small_dir, scratch):
    split_records(spark, small_dir, f"{scratch}/all")
    table, written = f"{scratch}/orders", []

    def append(batch, batch_id):
        if batch_id == 1 and len(written) < 2:
            written.append("failed")
            raise OSError("disk full")
        batch.write.mode("append").parquet(table)
        written.append(batch_id)
    for attempt in range(2):
        stream = read_record_stream(spark, f"{scratch}/all", max_files_per_trigger=1)
        query = ingest.stream_ingest_to(stream, append, f"{scratch}/cp", available_now=True)
        if attempt:
            query.awaitTermination()
        else:
            with pytest.raises(StreamingQueryException):
                query.awaitTermination()
    assert written == [0, "failed", 1, 2, 3]
    expected = ingest.parse_orders(read_table(spark, small_dir, "order_messages")).collect()
    assert compare_rows(spark.read.parquet(table).collect(), expected) == []
