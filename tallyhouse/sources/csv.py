"""Catalog CSV files read with Spark's CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import PRODUCT_SCHEMA


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalog in its declared schema: header skipped, ``""`` as a quote, any bad row fails."""
    return spark.read.csv(path, schema=PRODUCT_SCHEMA, header=True, quote='"', escape='"',
                          multiLine=True, mode="FAILFAST")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with column names from the header and types inferred from the values."""
    return spark.read.csv(path, header=True, inferSchema=True, quote='"', escape='"', multiLine=True)
