"""Parquet tables of a data folder, and table writes.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, path: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of its files; ``path`` is one file or a folder of part files.

    A stream over a missing path would wait for files in silence, so this raises.
    """
    found = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema or found)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a plain path for a folder, but a pattern can match one file too.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def with_storage_order(df: DataFrame, name: str = "storage_order") -> DataFrame:
    """Add the row's position in the table's stored order, from the file scan.

    The position is ``(file path, row index within the file)``, taken from the
    Parquet reader's hidden ``_metadata`` column, so it is stable across reads
    and does not depend on how Spark splits files into tasks.  Rows that do
    not come from a file scan are ordered by partition, then position.
    """
    try:
        return df.withColumn(
            name, F.struct(F.col("_metadata.file_path").alias("file"),
                           F.col("_metadata.row_index").alias("row")))
    except AnalysisException:
        # Not a file scan (e.g. rows built in memory): partition order, then row order.
        return df.withColumn(name, F.struct(F.lit("").alias("file"),
                                            F.monotonically_increasing_id().alias("row")))


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a Parquet table's definition and contents (``DROP`` + ``CREATE`` + load)."""
    df.write.mode("overwrite").parquet(path)


def cast_by_position(df: DataFrame, schema) -> DataFrame:
    """The rows under the names and types of ``schema``, column by column, as ``INSERT ... SELECT`` does."""
    return df.toDF(*schema.fieldNames()).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def append_rows(df: DataFrame, path: str, schema=None) -> None:
    """Append rows to a Parquet table, cast by position to the target schema."""
    if schema is not None:
        df = cast_by_position(df, schema)
    df.write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def replace_partition(spark: SparkSession, rows: DataFrame, path: str, spec: dict) -> None:
    """Replace one partition of a partitioned Parquet table with ``rows`` (possibly none).

    ``spec`` maps every partition column to its value, which can be None.  The
    rows are computed first, so if that fails, the old ones stay.  Runs ``INSERT
    OVERWRITE ... PARTITION (...)`` through a session-scoped external table
    over ``path``: Spark deletes that partition's old files and commits the
    new ones in one job, other partitions are untouched, and an empty
    ``rows`` leaves the partition empty.  Dropping the table afterwards keeps
    the data.
    """
    import uuid

    name = f"tallyhouse_tmp_{uuid.uuid4().hex}"
    data_fields = [f for f in rows.schema.fields if f.name not in spec]
    part_ddl = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in spec)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields)

    rows = rows.checkpoint()

    def literal(v):
        if v is None:
            return "NULL"
        return f"'{v}'" if isinstance(v, str) else (f"DATE'{v}'" if hasattr(v, "isoformat") else str(v))
    values = ", ".join(f"`{c}` = {literal(v)}" for c, v in spec.items())
    spark.sql(f"CREATE TABLE {name} ({ddl}, {part_ddl}) USING parquet "
              f"PARTITIONED BY ({', '.join(f'`{c}`' for c in spec)}) LOCATION '{path}'")
    try:
        rows.select(*[f.name for f in data_fields]).createOrReplaceTempView(f"{name}_rows")
        spark.sql(f"INSERT OVERWRITE {name} PARTITION ({values}) SELECT * FROM {name}_rows")
    finally:
        spark.catalog.dropTempView(f"{name}_rows")
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_partitioned(df: DataFrame, path: str, partition_cols) -> None:
    """Write a whole table partitioned by ``partition_cols``, replacing what was there.

    A ``REBALANCE`` hint groups each partition's rows into few tasks (few
    files per partition) while AQE splits a partition too large for one task.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*partition_cols).parquet(path))
