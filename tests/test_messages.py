"""Typing of order message values: each field on its own, bad JSON as four NULLs.

The message values below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.messages import classify_messages, encode_order, with_order_fields
from tallyhouse.functions.timeparse import local_event_time, strict_event_time

VALID = '{"product_id":1001,"quantity":2,"price_per_unit":10.99,"timestamp":"2024-06-14-17-05-00"}'

CASES = [
    (VALID, (1001, 2, 10.99, "2024-06-14-17-05-00"), "parsed"),
    ('{"product_id":1001,"quantity":2,"price_per_unit":10.99,"timestamp":"2024-06-14-17-05-00","x":1}',
     (1001, 2, 10.99, "2024-06-14-17-05-00"), "parsed"),
    ("not json", (None, None, None, None), "not_json"),
    (None, (None, None, None, None), "not_json"),
    ("", (None, None, None, None), "not_json"),
    ("{}", (None, None, None, None), "bad_field"),
    ("[1, 2]", (None, None, None, None), "not_json"),
    ('{"product_id":1001,"quantity":2', (None, None, None, None), "not_json"),
    ('{"product_id":1001,"quantity":2}', (1001, 2, None, None), "bad_field"),
    ('{"product_id":"1001","quantity":2,"price_per_unit":10.99,"timestamp":"2024-06-14-17-05-00"}',
     (None, 2, 10.99, "2024-06-14-17-05-00"), "bad_field"),
    ('{"product_id":1001,"quantity":2.5,"price_per_unit":10.99,"timestamp":"2024-06-14-17-05-00"}',
     (1001, None, 10.99, "2024-06-14-17-05-00"), "bad_field"),
    ('{"product_id":1001,"quantity":2,"price_per_unit":"10.99","timestamp":"2024-06-14-17-05-00"}',
     (1001, 2, None, "2024-06-14-17-05-00"), "bad_field"),
    ('{"product_id":1001,"quantity":2,"price_per_unit":10.99,"timestamp":5}',
     (1001, 2, 10.99, None), "bad_field"),
    ('{"product_id":3000000000,"quantity":2,"price_per_unit":10.99,"timestamp":"2024-06-14-17-05-00"}',
     (None, 2, 10.99, "2024-06-14-17-05-00"), "bad_field"),
    ('{"product_id":1001,"quantity":-3,"price_per_unit":0,"timestamp":"2024-6-4-7-5-0"}',
     (1001, -3, 0.0, "2024-6-4-7-5-0"), "bad_timestamp"),
    ('{"timestamp":" 2024-06-14-17-05-00","price_per_unit":1e1,"quantity":1,"product_id":7}',
     (7, 1, 10.0, " 2024-06-14-17-05-00"), "bad_timestamp"),
    # A value is one object and nothing else.
    (VALID + " junk", (None, None, None, None), "not_json"),
    (VALID + VALID, (None, None, None, None), "not_json"),
    (VALID + "}", (None, None, None, None), "not_json"),
    (VALID + ',"end-of-value"', (None, None, None, None), "not_json"),
    (VALID + "] , [1", (None, None, None, None), "not_json"),
    (" \n" + VALID + "\t ", (1001, 2, 10.99, "2024-06-14-17-05-00"), "parsed"),
    (VALID.replace("05-00", "05-00\\n"), (1001, 2, 10.99, "2024-06-14-17-05-00\n"), "bad_timestamp"),
]


@pytest.mark.parametrize("value, fields, status", CASES)
def test_message_typing(spark, value, fields, status):
    df = spark.createDataFrame([(value,)], "v string").select(F.encode("v", "UTF-8").alias("value"))
    (row,) = classify_messages(df).collect()
    got = (row.product_id, row.quantity,
           None if row.price_per_unit is None else round(row.price_per_unit, 4), row.timestamp)
    assert got == fields
    assert row.status == status


def test_invalid_utf8_is_not_json(spark):
    df = spark.createDataFrame([(bytearray(b'\xff{"product_id":1}'),)], "value binary")
    (row,) = classify_messages(df).collect()
    assert row.status == "not_json"


@pytest.mark.parametrize("text, lenient, strict", [
    ("2024-06-14-17-05-00", "2024-06-14 17:05:00", "2024-06-14 17:05:00"),
    ("2024-6-4-7-5-0", "2024-06-04 07:05:00", None),
    ("junk", None, None),
    ("2024-02-30-10-00-00", None, None),
    ("2024-06-14-24-00-00", None, None),
    ("2024-06-14-17-05-60", None, None),
    ("2024-06-14-17-05-00Z", None, None),
    (" 2024-06-14-17-05-00", None, None),
    ("2024/06/14-17-05-00", None, None),
    ("1718582705", None, None),
])
def test_event_time_parsing(spark, text, lenient, strict):
    (row,) = spark.createDataFrame([(text,)], "t string").select(
        local_event_time("t").cast("string").alias("a"), strict_event_time("t").cast("string").alias("b")).collect()
    assert (row.a, row.b) == (lenient, strict)


def test_encode_then_parse_round_trip(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    ints = st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1)
    texts = st.text(max_size=30)

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.tuples(ints, ints, texts), min_size=1, max_size=20))
    def check(rows):
        df = spark.createDataFrame(rows, "product_id int, quantity int, timestamp string") \
            .withColumn("price", F.lit("12.34").cast("decimal(10,2)"))
        encoded = df.select(encode_order("product_id", "quantity", "price", "timestamp").alias("value"))
        back = sorted((r.product_id, r.quantity, r.timestamp, round(r.price_per_unit, 2))
                      for r in with_order_fields(encoded).collect())
        assert back == sorted((a, b, c, 12.34) for a, b, c in rows)

    check()


def test_prices_are_rounded_to_cents_once(spark):
    prices = {"10.994999999999999999": "10.99", "10.995": "11.00", "-0.005": "-0.01", "2": "2.00"}
    rows = [(VALID.replace("10.99", price),) for price in prices]
    df = spark.createDataFrame(rows, "v string").select(F.encode("v", "UTF-8").alias("value")).coalesce(1)
    assert [str(r.price_cents) for r in classify_messages(df).collect()] == list(prices.values())
