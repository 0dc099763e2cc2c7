"""Readers of a versioned table see whole versions, whatever happens to writes."""

from threading import Thread

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.versions import ChangedMeanwhile, VersionedTable


def rows(spark, *numbers, files=1):
    return spark.createDataFrame([(n, str(n)) for n in numbers], "n int, text string").repartition(files)


def numbers(table, version=None):
    return sorted(row.n for row in table.read(version).collect())


def test_replace_append_and_earlier_versions(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    assert table.version() == 0 and table.files() == []
    with pytest.raises(FileNotFoundError):
        table.read()
    for n in range(1, 8):
        assert table.append(rows(spark, n)) == n == VersionedTable(spark, f"{scratch}/t").version()
    assert table.replace(rows(spark, 10, 11).withColumn("more", F.lit(1.5))) == 8
    assert numbers(table) == [10, 11] and table.read().columns == ["n", "text", "more"]
    assert numbers(table, 3) == [1, 2, 3]
    assert table.replace(rows(spark, 1).limit(0)) == 9 and numbers(table) == []


def test_a_write_that_dies_leaves_the_old_rows(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.replace(rows(spark, 1, 2))
    # Some tasks have written their files when another one fails.
    dying = rows(spark, *range(100), files=8).withColumn("n", F.when(F.col("n") == 50, F.raise_error(F.lit("killed"))).otherwise(F.col("n")).cast("int"))
    for write in (table.replace, table.append, lambda new: table.replace_where(F.col("n") == 1, new)):
        with pytest.raises(Exception, match="killed"):
            write(dying)
        assert numbers(table) == [1, 2] and table.version() == 1


def test_a_write_that_dies_before_its_version_appears(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.replace(rows(spark, 1, 2))
    with monkeypatch.context() as patch:
        patch.setattr(table, "_put", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.replace(rows(spark, 3))
    assert numbers(table) == [1, 2]
    table.append(rows(spark, 4))
    assert numbers(table) == [1, 2, 4]


def test_writers_at_the_same_time_all_count(spark, scratch):
    tables = [VersionedTable(spark, f"{scratch}/t") for _ in range(6)]
    threads = [Thread(target=table.append, args=(rows(spark, n),)) for n, table in enumerate(tables)]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    assert numbers(tables[0]) == list(range(6)) and tables[0].version() == 6


def test_replace_where_rewrites_only_files_that_hold_such_rows(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.replace(rows(spark, 1, 2, 2))
    table.append(rows(spark, 3, 4))
    untouched = table.files()[1]
    table.replace_where(F.col("n") == 2, rows(spark, 20))
    assert numbers(table) == [1, 3, 4, 20] and untouched in table.files()
    table.replace_where(F.col("n") == 99, rows(spark, 99))
    assert numbers(table) == [1, 3, 4, 20, 99]


def test_compaction_packs_small_files_and_keeps_appends(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.replace(rows(spark, *range(25)))
    for n in range(100, 117):
        table.append(rows(spark, *range(10 * n, 10 * n + n % 3 + 1)))
    before, large = numbers(table), table.files()[0]
    other, write = VersionedTable(spark, f"{scratch}/t"), table._write

    def write_and_append(*args):
        other.append(rows(spark, 7777))
        return write(*args)

    monkeypatch.setattr(table, "_write", write_and_append)
    table.compact(10)
    monkeypatch.undo()
    assert numbers(table) == sorted([*before, 7777])
    assert large in table.files() and sorted(file.rows for file in table.files()) == [1, 5, 10, 10, 10, 25]
    table.compact(10)
    version = table.version()
    assert table.compact(10) == version and numbers(table) == sorted([*before, 7777])


def test_compacted_files_can_be_merged_again(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/merged_twice")
    table.replace(spark.range(60).repartition(12))
    for file_rows in (10, 30):
        table.compact(file_rows)
        assert sorted(r.id for r in table.read().collect()) == list(range(60))
        assert [file.rows for file in table.files()] == [file_rows] * (60 // file_rows)


def test_compaction_gives_way_to_a_replaced_table(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.replace(rows(spark, 1))
    table.append(rows(spark, 2))
    write = table._write
    monkeypatch.setattr(table, "_write", lambda *args: (VersionedTable(spark, f"{scratch}/t").replace(rows(spark, 3)), write(*args))[1])
    with pytest.raises(ChangedMeanwhile):
        table.compact(10)
    assert numbers(table) == [3]
