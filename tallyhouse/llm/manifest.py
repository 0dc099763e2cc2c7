"""A Merkle manifest of a dataset: one hash for all of it, and for each row a witness that it belongs.

Rows are appended one by one to the open subtrees of a tree.  Each row's witness, the
hashes beside its path upwards, is partial at first; whenever a subtree gets a
sibling, the witnesses on both sides grow by one hash.  A large tree is built in
aligned blocks, each in a task of its own.  The roots of the blocks are then appended
in turn, as the leaves of the tree above, so no task sees more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A block has up to 2 ** LEVELS leaves.
LEVELS = 10

# Level by level, where the other node stands (L, R, or - if there is none), and the hashes of those that there are.
_WITNESS = "struct<sides: string, hashes: binary>"


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else its length in UTF-8 bytes, a colon and the value as text."""
    def part(column: Column) -> Column:
        value = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(column) for column in columns]), 256)


def merkle_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Put rows under one root hash: a tree for each ``group`` in ``order``, and a tree over the groups' roots.

    A tree's nodes are hashed two by two, level by level; a last one without a
    sibling is hashed alone, until one node is left.  Node hashes are SHA-256 of
    the hexadecimal digits below.

    Adds ``subroot``, the hash of the row's group; ``root``, that of all rows; and
    ``witness``, by which :func:`root_from` gets from the row's leaf to the root.
    Input columns of these names are replaced.  Groups are sorted, null first.
    Rows that tie in ``order`` are sorted by their leaf.  Repeated rows are
    separate leaves.  An empty table has no root and gives no rows.
    """
    rows = rows.drop(*[c for c in rows.columns if c.lower() in ("subroot", "root", "witness")])
    rows = _with_trees(rows, group, order, leaf).withColumnsRenamed({"_root": "subroot", "_witness": "_lower"})
    groups = rows.groupBy(F.col(group).alias("_group")).agg(F.first("subroot").alias("_leaf")).withColumn("_all", F.lit(0))
    groups = _with_trees(groups, "_all", "_group", "_leaf").select(
        "_group", F.col("_root").alias("root"), F.col("_witness").alias("_upper"))
    return (rows.join(groups, F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("witness", _joined("_lower", "_upper")).drop("_group", "_lower", "_upper"))


def root_from(leaf: Column, witness: Column) -> Column:
    """The root hash that a leaf and its witness lead to; another one than the manifest's if the row has changed."""
    def up(done: Column, side: Column) -> Column:
        beside = F.lower(F.hex(F.substring(witness["hashes"], done["at"] + 1, F.lit(32))))
        both = F.when(side == "L", F.concat(beside, done["node"])).when(side == "R", F.concat(done["node"], beside))
        return F.struct(F.sha2(F.coalesce(both, done["node"]), 256).alias("node"),
                        (done["at"] + F.when(side == "-", 0).otherwise(32)).alias("at"))

    sides = F.filter(F.split(witness["sides"], ""), lambda side: side != "")
    return F.aggregate(sides, F.struct(leaf.alias("node"), F.lit(0).alias("at")), up, lambda done: done["node"])


def siblings(witness: Column) -> Column:
    """The hashes of a witness as one string of hexadecimal digits, from the leaf upwards."""
    return F.lower(F.hex(witness["hashes"]))


def _joined(lower: str, upper: str) -> Column:
    """A witness that goes on with another one further up."""
    return F.struct(*[F.concat(f"{lower}.{part}", f"{upper}.{part}").alias(part) for part in ("sides", "hashes")])


def _with_trees(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Add ``_root`` and ``_witness``, those of the tree of the row's group."""
    placed = _with_positions(rows, group, order, leaf).checkpoint()
    height = F.when(F.col("_n") > 1, F.length(F.bin(F.col("_n") - 1))).otherwise(0)
    nodes = placed.select("_tree", "_position", height.alias("_height"), F.col(leaf).alias("_hash"))
    highest = nodes.agg(F.max("_height")).first()[0] or 0
    layers = []
    for done in range(0, max(highest, 1), LEVELS):
        blocks = nodes.groupBy("_tree", F.shiftright("_position", LEVELS))
        layers.append(blocks.applyInArrow(_builder(done), f"_tree bigint, _position bigint, _height int, _hash string, _witness {_WITNESS}")
                      .checkpoint())
        nodes = (layers[-1].where(F.col("_position") % (1 << LEVELS) == 0)
                 .select("_tree", F.shiftright("_position", LEVELS).alias("_position"), "_height", "_hash"))
    # From the top down, the witnesses of each layer go on with those of the blocks above.
    found = layers.pop()
    while layers:
        above = found.select(F.col("_tree").alias("_of"), F.col("_position").alias("_at"), F.col("_hash").alias("_top"),
                             F.col("_witness").alias("_more"))
        found = layers.pop().join(above, (F.col("_tree") == F.col("_of")) & (F.shiftright("_position", LEVELS) == F.col("_at")))
        found = found.select("_tree", "_position", F.col("_top").alias("_hash"), _joined("_witness", "_more").alias("_witness"))
    found = found.select("_tree", "_position", F.col("_hash").alias("_root"), "_witness")
    return placed.join(found, ["_tree", "_position"]).drop("_tree", "_position", "_n")


def _with_positions(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Add ``_tree``, a number for each group, ``_position``, the row's from 0 in its group, and ``_n``, the group's rows.

    Rows are sorted in ranges, so a group can take any number of tasks.  Only one
    row for each group and range is counted up.
    """
    # The high bits of the increasing id are the range, the low ones the place in it.
    rows = (rows.repartitionByRange(group, order, leaf).sortWithinPartitions(group, order, leaf)
            .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    span = F.shiftright("_id", 33)
    spans = rows.groupBy(F.col(group).alias("_of"), span.alias("_span")).agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    in_group = Window.partitionBy("_of")
    before = F.sum("_rows").over(in_group.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select("_of", "_span", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_rows").over(in_group).alias("_n"), F.min("_first").over(in_group).alias("_tree"))
    return (rows.join(spans, (span == F.col("_span")) & F.col(group).eqNullSafe(F.col("_of")))
            .withColumn("_position", F.col("_id") + F.col("_shift")).drop("_id", "_of", "_span", "_shift"))


class OpenTree:
    """A tree that leaves are appended to, with the witnesses of all its leaves as far as they are known."""

    def __init__(self) -> None:
        # Height, hash and first leaf of each subtree that has no sibling yet, the highest first.
        self.open: list[tuple[int, str, int]] = []
        self.sides: list[str] = []
        self.hashes: list[bytes] = []

    def append(self, leaf: str) -> None:
        """Add a leaf, and join subtrees as long as the last two have the same height."""
        self.open.append((0, leaf, len(self.sides)))
        self.sides.append("")
        self.hashes.append(b"")
        while self._last_two_match():
            self._join()

    def close(self, height: int) -> str:
        """The root at ``height``: the last subtree is hashed alone, level by level, until it meets another or is that high."""
        while len(self.open) > 1 or self.open[-1][0] < height:
            if self._last_two_match():
                self._join()
            else:
                at, node, first = self.open.pop()
                self._extend(first, len(self.sides), "-", b"")
                self.open.append((at + 1, sha256(node.encode()).hexdigest(), first))
        return self.open[0][1]

    def _last_two_match(self) -> bool:
        return len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]

    def _join(self) -> None:
        (_, right, middle), (height, left, first) = self.open.pop(), self.open.pop()
        self._extend(first, middle, "R", bytes.fromhex(right))
        self._extend(middle, len(self.sides), "L", bytes.fromhex(left))
        self.open.append((height + 1, sha256((left + right).encode()).hexdigest(), first))

    def _extend(self, first: int, last: int, side: str, beside: bytes) -> None:
        for leaf in range(first, last):
            self.sides[leaf] += side
            self.hashes[leaf] += beside


def _builder(done: int):
    """Builds one block of a tree from its nodes at the level ``done``, up to LEVELS levels or the tree's root."""

    def build(block: pa.Table) -> pa.Table:
        block, tree = block.sort_by("_position"), OpenTree()
        for node in block["_hash"].to_pylist():
            tree.append(node)
        root = tree.close(min(LEVELS, max(block["_height"][0].as_py() - done, 0)))
        witness = pa.StructArray.from_arrays([pa.array(tree.sides, pa.string()), pa.array(tree.hashes, pa.binary())], ["sides", "hashes"])
        return pa.table({"_tree": block["_tree"], "_position": block["_position"], "_height": block["_height"],
                         "_hash": pa.array([root] * len(block), pa.string()), "_witness": witness})

    return build
