"""A Merkle manifest of a corpus: one root for all documents, and a witness for each.

Every document is a leaf. The leaves of a source form a tree in the order of their ids, and the roots of
the sources form the tree above them. Up to three neighbours have one parent. The witness of a document
holds the siblings on its way to the root. With it, anyone who knows the root can check a single
document without the others.

Leaves are appended to their tree one after the other. A leaf starts with an empty witness. Whenever a
run of siblings is complete, the witnesses of all leaves below it are extended. So that a large source
needs no large task, its leaves are dealt into aligned blocks of 3^8, which grow side by side. The roots
of the blocks are then appended to a tree of their own, and their witnesses continue those of
the leaves. This repeats until one node is left.

Defined cases: a null field has a hash of its own, different from that of empty text; a null source is a source
of its own and comes first; repeated ids stand side by side, in the order of their hashes; long texts
are hashed in place and never shuffled; an empty table gives no row.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cohortlens.session import materialize

FANOUT = 3
#: A task grows blocks of 3^8 nodes.
BLOCK_LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: The digests of the siblings before and after a node, for each level from below.
WITNESS = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def leaf_hash(documents: DataFrame, **changed: Column) -> Column:
    """The hash of a document's fields, each with its length in bytes; `changed` replaces fields by other values."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, documents[name]).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def siblings_hash(witness: Column) -> Column:
    """One hash of all siblings in a witness, from the lowest level to the highest and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda level: F.concat(level["before"], level["after"])), ""), 256)


class GrowingTree:
    """A tree that nodes are appended to, with the witness of each of them up to the open runs."""

    def __init__(self) -> None:
        self.witnesses: list[list[dict[str, str]]] = []
        # For each level, the digests of the open run and the first leaf below each of them.
        self.open: list[list[tuple[str, int]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, first))
        if len(self.open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Give a run its parent, and the leaves below the run their siblings on this level."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        bounds = [first for _, first in run] + [len(self.witnesses)]
        for i in range(len(run)):
            siblings = {"before": "".join(digests[:i]), "after": "".join(digests[i + 1 :])}
            for leaf in range(bounds[i], bounds[i + 1]):
                self.witnesses[leaf].append(siblings)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def close(self, levels: int | None) -> str:
        """Complete all open runs up to `levels`, or until one node is left; return its digest."""
        level = 0
        while True:
            alone = not any(self.open[level + 1 :]) and len(self.open[level]) == 1
            if level == levels or (levels is None and alone):
                return self.open[level][0][0]
            if self.open[level]:
                self._complete(level)
            level += 1


def grow_block(nodes: pa.Table, levels: int) -> pa.Table:
    """Append the nodes of a block of `levels` to a tree; their rows with `witness` and `block_root`."""
    nodes = nodes.sort_by("place")
    tree = GrowingTree()
    for digest in nodes["digest"].to_pylist():
        tree.append(digest)
    # All blocks of a tree have the same height.
    root = tree.close(levels if nodes["in_tree"][0].as_py() > FANOUT**levels else None)
    witness = pa.array(tree.witnesses, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
    return nodes.append_column("witness", witness).append_column("block_root", pa.array([root] * len(nodes)))


def number_nodes(nodes: DataFrame, order: list[str]) -> DataFrame:
    """`nodes` with their `place` in their `tree` by the columns of `order`, and the number of nodes `in_tree`.

    Sorted ranges are numbered side by side; the sizes of the ranges before them give each its first place.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = materialize(ranges.withColumn("number", F.monotonically_increasing_id()).withColumn("part", F.shiftright("number", 33)), "manifest-nodes")
    sizes = ranges.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("number").alias("first"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("in_tree"))
    return ranges.join(starts, ["tree", "part"]).withColumn("place", F.col("number") + F.col("shift")).drop("number", "part", "shift")


def grow_trees(nodes: DataFrame, levels: int) -> DataFrame:
    """`nodes` (tree, place, in_tree, digest, ...) with the `witness` of each node and the `top` of its tree."""
    size = FANOUT**levels
    nodes = nodes.withColumn("block", F.floor(F.col("place") / size))
    kind = StructType([*nodes.schema, StructField("witness", WITNESS), StructField("block_root", StringType())])
    grown = materialize(nodes.groupBy("tree", "block").applyInArrow(lambda block: grow_block(block, levels), kind), "manifest-blocks")
    if grown.where(F.col("in_tree") > size).isEmpty():
        return grown.withColumnRenamed("block_root", "top").drop("block")
    roots = grown.where(F.col("place") % size == 0).select("tree", F.col("block").alias("place"), F.ceil(F.col("in_tree") / size).alias("in_tree"), F.col("block_root").alias("digest"))
    above = grow_trees(roots, levels).select("tree", F.col("place").alias("block"), F.col("witness").alias("upper"), "top")
    return grown.join(above, ["tree", "block"]).withColumn("witness", F.concat("witness", "upper")).drop("block", "block_root", "upper")


def manifest(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """`leaves` (doc_id, source, leaf, ...) with the `subroot` of their source, the `root` and their `witness`."""
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    nodes = leaves.select(tree.alias("tree"), F.col("doc_id").alias("id"), F.col("leaf").alias("digest"), F.struct("*").alias("row"))
    grown = grow_trees(number_nodes(nodes, ["id", "digest"]), levels)
    sources = grown.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.col("top").alias("digest"))
    above = grow_trees(number_nodes(sources, ["source_tree"]), levels).select(F.col("source_tree").alias("tree"), F.col("witness").alias("upper"), F.col("top").alias("root"))
    rows = grown.join(above, "tree")
    return rows.select("row.*", F.col("top").alias("subroot"), "root", F.concat("witness", "upper").alias("witness"))
