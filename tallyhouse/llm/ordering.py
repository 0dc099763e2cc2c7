"""Neighbours and positions in a global order, without bringing all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(rows: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``: the rows next to each row, as structs, sorted by all columns, nulls first.

    Rows are sorted in ranges.  Only the first and last row of each range meet in
    one task, to join the ranges up.  Pass short rows: they go to the checkpoint
    folder, so that a range stays what it is when a task runs again.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    placed = (rows.repartitionByRange(*columns).withColumn("_range", F.spark_partition_id())
              .withColumn("_row", F.struct(*columns)).checkpoint())
    ends = placed.groupBy("_range").agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"))
    across = Window.orderBy("_range")
    ends = ends.select("_range", F.lag("_last").over(across).alias("_before"), F.lead("_first").over(across).alias("_after"))
    within = Window.partitionBy("_range").orderBy("_row")
    return (placed.withColumns({"before": F.lag("_row").over(within), "after": F.lead("_row").over(within)})
            .join(ends, "_range")
            .select(*columns, F.coalesce("before", "_before").alias("before"), F.coalesce("after", "_after").alias("after")))


def with_positions(rows: DataFrame, *columns: str) -> DataFrame:
    """Add ``position``: each row's place, from 0, among all rows sorted by ``columns``.

    Rows are counted within sorted ranges, and only the ranges' sizes meet in one
    task.  Pass short rows: they go to the checkpoint folder.
    """
    placed = (rows.orderBy(*columns).withColumn("_range", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    ranges = placed.groupBy("_range").agg(F.count("*").alias("_size"), F.min("_row").alias("_first"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("_range", (before - F.col("_first")).alias("_shift"))
    return (placed.join(F.broadcast(ranges), "_range").withColumn("position", F.col("_row") + F.col("_shift"))
            .drop("_range", "_row", "_shift"))
