"""Sources: CSV catalog files, Kafka and JDBC option building, the Kafka record decoder.

The catalog file and the credentials below are made up for the test.
"""

import json
from decimal import Decimal

import pytest

from tallyhouse.sources.csv import read_catalog_csv, read_csv_inferred
from tallyhouse.sources.jdbc import jdbc_options, micro_batch_appender
from tallyhouse.sources.kafka import decode_message, kafka_options, starting_offsets_json

CATALOG_CSV = '''ProductID,Name,Description,Price,Category
1,Kettle,"Steel, 1.7 l",20.00,Kitchen
2,Pan,"The ""daily"" pan",12.50,Kitchen
3,Ball,,8.25,Sports
'''


def test_typed_catalog_csv(spark, scratch):
    path = f"{scratch}/products.csv"
    with open(path, "w") as f:
        f.write(CATALOG_CSV)
    rows = sorted(read_catalog_csv(spark, path).collect(), key=lambda r: r.ProductID)
    assert [tuple(r) for r in rows] == [
        (1, "Kettle", "Steel, 1.7 l", Decimal("20.00"), "Kitchen"),
        (2, "Pan", 'The "daily" pan', Decimal("12.50"), "Kitchen"),
        (3, "Ball", None, Decimal("8.25"), "Sports"),
    ]
    inferred = read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["ProductID"] == "int"


def test_typed_catalog_csv_fails_on_a_bad_row(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as f:
        f.write(CATALOG_CSV + "x,Lamp,Desk lamp,N/A,Home\n")
    with pytest.raises(Exception):
        read_catalog_csv(spark, path).collect()


def test_kafka_options_carry_credentials_only_in_jaas():
    opts = kafka_options("broker:9093", "orders", username="made-up-user", password="made-up-secret")
    assert opts["subscribe"] == "orders" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.sasl.mechanism"] == "SCRAM-SHA-256"
    jaas = opts["kafka.sasl.jaas.config"]
    assert "ScramLoginModule required" in jaas and '"made-up-secret"' in jaas
    assert sum("made-up-secret" in v for v in opts.values()) == 1


def test_starting_offsets_from_resume_table(spark):
    resume = spark.createDataFrame([("orders", 0, 10), ("orders", 3, 7)],
                                   "topic string, partition int, resume_offset bigint")
    assert json.loads(starting_offsets_json(resume)) == {"orders": {"0": 10, "3": 7}}


def test_decode_message_drops_metadata(spark):
    records = spark.createDataFrame([(None, bytearray(b'{"a":1}'), "orders", 0, 5)],
                                    "key binary, value binary, topic string, partition int, offset bigint")
    (row,) = decode_message(records).collect()
    assert row.asDict() == {"key": None, "value": '{"a":1}'}


def test_jdbc_options_and_appender():
    opts = jdbc_options("jdbc:postgresql://db/shop", "order_items", "made-up-user", "made-up-secret",
                        driver="org.postgresql.Driver", batchsize=5000)
    assert opts == {"url": "jdbc:postgresql://db/shop", "dbtable": "order_items", "user": "made-up-user",
                    "password": "made-up-secret", "driver": "org.postgresql.Driver", "batchsize": "5000"}
    assert callable(micro_batch_appender(opts))


def test_price_lookup_can_refuse_unknown_products(spark):
    from pyspark.sql import Row
    from tallyhouse.plans.publish import priced_orders
    from tallyhouse.schemas import PRODUCT_SCHEMA

    products = spark.createDataFrame([(1, "A", None, Decimal("2.00"), "Home"),
                                      (1, "A again", None, Decimal("3.00"), "Home")], PRODUCT_SCHEMA)
    orders = spark.createDataFrame([Row(product_id=1, quantity=2, price_per_unit=2.0, timestamp="t"),
                                    Row(product_id=9, quantity=1, price_per_unit=1.0, timestamp="t")])
    assert [r.Price for r in priced_orders(orders, products).collect()] == [Decimal("3.00")]
    with pytest.raises(Exception, match="no catalog price"):
        priced_orders(orders, products, on_unknown="raise").collect()


def test_a_report_run_loads_its_catalog_from_csv_and_orders_are_stamped_when_sent(spark, scratch):
    from datetime import datetime

    from pyspark.sql import functions as F
    from tallyhouse.plans import jobs
    from tallyhouse.plans.publish import order_messages

    with open(f"{scratch}/products.csv", "w") as f:
        f.write(CATALOG_CSV)
    orders = spark.createDataFrame([(3, 2, 8.25, "2024-06-15-17-30-00"), (9, 1, 1.0, "2024-06-15-17-31-00")],
                                   "product_id int, quantity int, price_per_unit float, timestamp string")
    orders.write.parquet(f"{scratch}/order_items.parquet")
    (row,) = jobs.hourly_report(spark, scratch, warehouse=f"{scratch}/tables", catalog_csv=f"{scratch}/products.csv").collect()
    assert (row.hour_of_day, row.Sports, row.Kitchen) == (17, 16.5, 0)
    sent = order_messages(orders, read_catalog_csv(spark, f"{scratch}/products.csv"), F.lit(datetime(2024, 7, 1, 9, 5)))
    (message,) = [json.loads(bytes(r.value)) for r in sent.collect()]
    assert message == {"product_id": 3, "quantity": 2, "price_per_unit": 8.25, "timestamp": "2024-07-01-09-05-00"}
