"""Repairing and reconciling orders, and the index of landed offsets."""

import random

import pytest

from tallyhouse.plans import jobs
from tallyhouse.schemas import MESSAGE_SCHEMA
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.streaming.offset_index import indexed_stream_ingest, landed_ranges
from tests.conftest import data_root


@pytest.fixture
def records(spark):
    """Made-up stream records at the given (partition, offset) places."""
    def build(places):
        rows = [(None, b'{"product_id": 1, "quantity": 2, "price_per_unit": 3.5, "timestamp": "2024-06-01-10-00-00"}',
                 "orders", partition, offset, None, 0) for partition, offset in places]
        return spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return build


def test_a_second_run_publishes_nothing_twice(spark, scratch):
    data_dir = f"{data_root()}/sf0.001"
    first = jobs.recover_rejected_orders(spark, data_dir, warehouse=scratch).collect()
    table = VersionedTable(spark, f"{scratch}/recovered_orders")
    assert first and table.read().count() == len(first) and table.read().where("value is null").isEmpty()
    assert sorted(map(str, jobs.recover_rejected_orders(spark, data_dir, warehouse=scratch).collect())) == sorted(map(str, first))


def _ranges(places):
    found = []
    for partition, offset in sorted(places):
        if found and found[-1][0] == partition and found[-1][2] == offset - 1:
            found[-1][2] = offset
        else:
            found.append([partition, offset, offset])
    return found


def test_offsets_land_once_however_the_stream_is_cut(spark, records, scratch):
    rng, landed = random.Random(4), set()
    for run in range(3):
        # Each run has a checkpoint of its own, as after a restart without one, and repeats earlier records.
        for part in range(2):
            places = [(p, 65_500 + rng.randrange(90)) for p in (0, 1) for _ in range(30)] + [(2, -1), (2, 200_000 + run)]
            landed |= set(places)
            records(places + places[:9]).write.mode("append").parquet(f"{scratch}/records")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 3).parquet(f"{scratch}/records")
        indexed_stream_ingest(spark, stream, f"{scratch}/orders", f"{scratch}/checkpoint{run}", available_now=True).awaitTermination()
        rows = VersionedTable(spark, f"{scratch}/orders").read().collect()
        assert sorted((r.partition, r.offset) for r in rows) == sorted(landed)
        found = landed_ranges(spark, f"{scratch}/orders").collect()
        assert sorted([r.partition, r.first_offset, r.last_offset] for r in found) == _ranges(landed)


def test_a_batch_that_died_before_its_version_lands_again(spark, records, scratch, monkeypatch):
    records([(0, 1), (0, 2)]).write.parquet(f"{scratch}/records")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/records")
    run = lambda: indexed_stream_ingest(spark, stream, f"{scratch}/orders", f"{scratch}/checkpoint", available_now=True).awaitTermination()
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_put", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError|division"):
            run()
    assert landed_ranges(spark, f"{scratch}/orders").isEmpty()
    run()
    assert VersionedTable(spark, f"{scratch}/orders").read().count() == 2
    assert [tuple(r) for r in landed_ranges(spark, f"{scratch}/orders").collect()] == [("orders", 0, 1, 2)]


def test_streams_take_an_empty_record_table(spark, records, scratch):
    records([]).coalesce(1).write.parquet(f"{scratch}/order_messages.parquet")
    products = spark.read.parquet(f"{data_root()}/sf0.001/products.parquet")
    products.write.parquet(f"{scratch}/products.parquet")
    for job in (jobs.stream_ingest, jobs.deduplicated_stream_ingest, jobs.validated_stream_ingest, jobs.stream_hourly_revenue,
                jobs.stream_report_upsert, jobs.landed_offset_index):
        assert job(spark, scratch).collect() == []
