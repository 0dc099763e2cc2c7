"""JDBC tables: the landed order table and the report table in a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, **extra) -> dict:
    """Connection options for one table.  Credentials come from the caller."""
    opts = {"url": url, "dbtable": table}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_jdbc(spark: SparkSession, options: dict, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int | None = None,
              fetchsize: int = 10_000) -> DataFrame:
    """Read a table; with a partition column, in ``num_partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").options(**options).option("fetchsize", fetchsize)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 1))
    return reader.load()


def append_jdbc(df: DataFrame, options: dict, batchsize: int = 10_000,
                num_partitions: int | None = None) -> None:
    """Append rows; ``num_partitions`` caps the number of concurrent connections."""
    writer = df.write.format("jdbc").options(**options).option("batchsize", batchsize)
    if num_partitions is not None:
        writer = writer.option("numPartitions", num_partitions)
    writer.mode("append").save()


def micro_batch_appender(options: dict, batchsize: int = 10_000):
    """A ``foreachBatch`` function appending each micro-batch to the table.

    A failed write raises, which stops the streaming query.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        append_jdbc(batch, options, batchsize)
    return write
