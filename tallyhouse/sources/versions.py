"""Parquet tables that change from one whole version to the next.

Plain Parquet folders can't be replaced in one step: a reader, or a killed write, may
see half of each.  Here every write puts its data files beside the old ones, and then
adds one small file that lists all files of the new version.  That file appears by a
rename, which is atomic, so readers see the old version or the new one.  Two writers
can't make the same version, and the one that comes second tries again.

``<path>/versions/<n>`` describes version n, and ``<path>/data`` holds the files.
Earlier versions stay readable.  A version can carry a few properties, such as how far
a stream has been read, which then change in the same step as the rows.

The file system must rename atomically, as HDFS and local disks do.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class DataFile(NamedTuple):
    """A Parquet file of a table: its place below the table's data folder, and its rows."""

    name: str
    rows: int


class ChangedMeanwhile(Exception):
    """Files that a write was to replace are gone, as another write has replaced them."""


class VersionedTable:
    """The table at ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._hadoop = jvm.org.apache.hadoop.fs
        self._files = self._hadoop.FileContext.getFileContext(self._uri("versions").toUri(), spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> int:
        """The latest version, 0 if there is none.  Versions have no gaps, so a few look-ups find it among any number."""
        step = 1
        while self._exists(step):
            step *= 2
        found = step // 2
        while step > 1:
            step //= 2
            if self._exists(found + step):
                found += step
        return found

    def files(self, version: int | None = None) -> list[DataFile]:
        """The data files of a version, by default the latest."""
        return self._describe(version)[1]

    def properties(self, version: int | None = None) -> dict[str, str]:
        """What the write of a version, by default the latest, has noted; later writes that note nothing keep it."""
        return self._describe(version)[2]

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the latest."""
        schema, files, _ = self._describe(version)
        if schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._read_files(schema, files)

    def replace(self, rows: DataFrame, properties: dict[str, str] | None = None) -> int:
        """Replace the whole table, its columns included; returns the new version."""
        new = self._write(rows)
        return self._commit(lambda _: new, rows.schema, properties)

    def append(self, rows: DataFrame, properties: dict[str, str] | None = None) -> int:
        """Add rows, keeping those that other writes add at the same time.  No rows still make a new version."""
        new = self._write(rows)
        return self._commit(lambda files: files + new, rows.schema, properties)

    def replace_where(self, condition: Column, rows: DataFrame) -> int:
        """Replace the rows that meet ``condition``, writing only the files anew that hold some.

        Raises :class:`ChangedMeanwhile` if another write has replaced one of these files.
        """
        current = self.read()
        holding = {row[0] for row in current.where(condition).select("_metadata.file_path").distinct().collect()} if self.files() else set()
        old = [file for file in self.files() if any(path.endswith(f"/{file.name}") for path in holding)]
        kept = self._read_files(current.schema, old).where(~F.coalesce(condition, F.lit(False)))
        new = self._write(kept.unionByName(rows.select(*current.columns)))
        return self._commit(lambda files: _without(files, old) + new, current.schema)

    def compact(self, file_rows: int) -> int:
        """Merge all files of fewer than ``file_rows`` rows into files of exactly that many, and at most one smaller.

        Larger files stay, and so does a single small one.  Rows appended
        meanwhile stay too.  Raises :class:`ChangedMeanwhile` if another write has
        replaced one of the small files.  Returns the latest version.
        """
        schema, files, _ = self._describe(None)
        small = [file for file in files if file.rows < file_rows]
        if len(small) < 2:
            return self.version()
        # Every row's place among all small files is known from their sizes, so nothing is sorted.
        # Files in different folders can have the same name, so the folder counts too.
        starts, before = [], 0
        for file in small:
            starts.append((file.name, before))
            before += file.rows
        starts = F.broadcast(self.spark.createDataFrame(starts, "_name string, _before bigint"))  # the files' names, which the driver holds anyway
        name = F.substring_index("_metadata.file_path", "/data/", -1)
        rows = self._read_files(schema, small).select("*", name.alias("_file"), F.col("_metadata.row_index").alias("_row"))
        target = F.floor((F.col("_before") + F.col("_row")) / file_rows)
        rows = rows.join(starts, F.col("_file") == F.col("_name")).withColumn("_target", target).drop("_file", "_row", "_name", "_before")
        new = self._write(rows.repartition("_target"), ["_target"])
        return self._commit(lambda files: _without(files, small) + new, schema)

    def _uri(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}")

    def _exists(self, version: int) -> bool:
        return self._files.util().exists(self._uri(f"versions/{version}"))

    def _describe(self, version: int | None) -> tuple[T.StructType | None, list[DataFile], dict[str, str]]:
        version = self.version() if version is None else version
        if not version:
            return None, [], {}
        found = json.loads(self.spark.read.text(f"{self.path}/versions/{version}", wholetext=True).first()[0])
        return T.StructType.fromJson(found["schema"]), [DataFile(*file) for file in found["files"]], found["properties"]

    def _read_files(self, schema: T.StructType, files: list[DataFile]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/data/{file.name}" for file in files])

    def _write(self, rows: DataFrame, partitions: list[str] | None = None) -> list[DataFile]:
        """Write rows into new files, which no version lists yet.  Each ``partitions`` value gets its own."""
        name = uuid.uuid4().hex
        folder = f"{self.path}/data/{name}"
        rows.write.partitionBy(*partitions or []).parquet(folder)
        schema = T.StructType([f for f in rows.schema if f.name not in (partitions or [])])
        written = self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
        counts = written.groupBy("_metadata.file_path").agg(F.count("*").alias("n")).collect()
        return sorted(DataFile(f"{name}/{row[0].rsplit(f'/{name}/', 1)[1]}", row["n"]) for row in counts)

    def _commit(self, change: Callable[[list[DataFile]], list[DataFile]], schema: T.StructType,
                properties: dict[str, str] | None = None) -> int:
        while True:
            version = self.version()
            _, files, noted = self._describe(version)
            text = json.dumps({"schema": schema.jsonValue(), "files": change(files), "properties": noted | (properties or {})})
            if self._put(version + 1, text):
                return version + 1

    def _put(self, version: int, text: str) -> bool:
        """Write a version's file under another name, and give it its own unless that exists."""
        draft = self._uri(f"versions/_{uuid.uuid4().hex}")
        system = draft.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        stream = system.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        try:
            options = self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0)
            self._files.rename(draft, self._uri(f"versions/{version}"), options)
            return True
        except Py4JJavaError as error:
            system.delete(draft, False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise


def _without(files: list[DataFile], old: list[DataFile]) -> list[DataFile]:
    if not set(old) <= set(files):
        raise ChangedMeanwhile("another write has replaced the same files")
    return [file for file in files if file not in set(old)]
