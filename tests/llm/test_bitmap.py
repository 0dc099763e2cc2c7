"""A bitmap never rules out a key, and most other values."""

from pyspark.sql import functions as F

from tallyhouse.llm.bitmap import possibly_among


def test_keys_stay_and_others_go(spark):
    values = spark.range(20_000).select(F.when(F.col("id") > 0, F.md5(F.col("id").cast("string"))).alias("value"), "id")
    keys = values.where("id % 3 = 0")
    found = values.where(possibly_among(keys, "value")(F.col("value")))
    assert found.where("id % 3 = 0").count() == keys.count() and found.where("id % 3 != 0").count() < 50
    assert values.where(possibly_among(keys.limit(0), "value")(F.col("value"))).count() == 0
