"""Table writes: partition replacement, appends, and idempotent reruns."""

from pyspark.sql import functions as F

from tallyhouse.sources.tables import append_rows, replace_partition


def test_replace_partition_replaces_and_empties(spark, scratch):
    path = f"{scratch}/report"
    base = spark.createDataFrame([(1, 10.0), (1, 11.0), (2, 20.0)], "hour_of_day int, v double")
    base.write.partitionBy("hour_of_day").parquet(path)
    replace_partition(spark, spark.createDataFrame([(1, 99.0)], "hour_of_day int, v double"), path, {"hour_of_day": 1})
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("hour_of_day", "v").collect())
    assert got == [(1, 99.0), (2, 20.0)]
    replace_partition(spark, spark.createDataFrame([], "hour_of_day int, v double"), path, {"hour_of_day": 2})
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("hour_of_day", "v").collect())
    assert got == [(1, 99.0)]


def test_append_twice_keeps_both_rows(spark, scratch):
    path = f"{scratch}/appended"
    row = spark.range(1).select(F.lit(17).alias("a"), F.lit(1.5).alias("b"))
    append_rows(row, path)
    append_rows(row, path)
    assert spark.read.parquet(path).count() == 2


def test_rewriting_one_order_hour_leaves_the_others(spark, scratch):
    import datetime as dt
    from tallyhouse.plans.jobs import orders_by_event_hour, rewrite_order_hour
    from tallyhouse.sources.tables import write_partitioned

    # Made-up orders in three hours of two days.
    orders = spark.createDataFrame([(1, 1, 1.0, "2024-06-01-10-00-00"), (2, 1, 1.0, "2024-06-01-11-00-00"),
                                    (3, 1, 1.0, "2024-6-2-10-5-0"), (4, 1, 1.0, None)],
                                   "product_id int, quantity int, price_per_unit float, timestamp string")
    path = f"{scratch}/by_hour"
    write_partitioned(orders_by_event_hour(orders), path, ("event_date", "event_hour"))
    assert spark.read.parquet(path).count() == 4
    fixed = spark.createDataFrame([(9, 2, 1.0, "2024-06-01-10-30-00"), (8, 2, 1.0, "2024-06-01-10-40-00")],
                                  orders.schema)
    rewrite_order_hour(spark, fixed, path, dt.date(2024, 6, 1), 10)
    got = sorted(r.product_id for r in spark.read.parquet(path).collect())
    assert got == [2, 3, 4, 8, 9]
