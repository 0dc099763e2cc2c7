"""The distributed manifest equals a tree built level by level, and its witnesses tell a changed row."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import manifest
from tallyhouse.llm.manifest import leaf_hash, merkle_manifest, root_from, siblings


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf the hashes beside its path."""
    level, proofs, under = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(level) > 1:
        for i, below in enumerate(under):
            for leaf in below:
                proofs[leaf] += level[i ^ 1:(i ^ 1) + 1]
        under = [sum(under[i:i + 2], []) for i in range(0, len(level), 2)]
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], proofs


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


@pytest.mark.parametrize("levels", [2, 10])
def test_equals_a_tree_built_level_by_level(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 1, "": 2, "a": 64, "b": 65, "c": 7, "é": 33, "漢": 3}
    rows = [(i * 3, lang, "x" * (i % 4) or None) for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id int, lang string, text string").repartition(7)
    table = table.withColumn("leaf", leaf_hash(F.col("id"), F.col("lang"), F.col("text")))
    found = merkle_manifest(table, "lang", "id").select(
        "*", siblings(F.col("witness")).alias("proof"), root_from(F.col("leaf"), F.col("witness")).alias("same"),
        root_from(F.sha2("leaf", 256), F.col("witness")).alias("changed")).collect()
    trees = {lang: tree([leaf(*row) for row in rows if row[1] == lang]) for lang in sizes}
    root, upper = tree([subroot for subroot, _ in trees.values()])
    assert len(found) == len(rows)
    for row in found:
        subroot, proofs = trees[row.lang]
        assert (row.leaf, row.subroot, row.root) == (leaf(row.id, row.lang, row.text), subroot, root)
        assert row.proof == "".join(proofs[row.id // 3] + upper[list(sizes).index(row.lang)])
        assert row.same == root != row.changed


def test_odd_rows(odd):
    docs = odd("root", "extra").withColumn("leaf", leaf_hash(F.col("doc_id"), F.col("text")))
    rows = merkle_manifest(docs, "source", "doc_id").collect()
    assert len(rows) == 9 and len({r.root for r in rows}) == 1 and rows[0].extra == "input"
    assert len({r.leaf for r in rows}) == 8 and len({r.subroot for r in rows}) == 4
    assert merkle_manifest(docs.limit(0), "source", "doc_id").count() == 0
    single = merkle_manifest(docs.where("doc_id = 7"), "source", "doc_id").first()
    assert single.leaf == single.subroot == single.root and single.witness.sides == ""
