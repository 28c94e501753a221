"""The manifest against a tree built in one piece, on small made-up documents."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def whole_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a tree and the siblings of each leaf, level by level."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return (nodes or [""])[0], siblings


def field(value: object) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_a_tree_built_in_one_piece(spark, levels):
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "é": 9, "z": 31, "Z": 10}
    rows = [(i * 7 % 1000 + n, source, "en" if i % 2 else None, i, None if i == 1 else f"é text\n{i}") for n, (source, size) in enumerate(sizes.items()) for i in range(size)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = documents.select("doc_id", "source", manifest.leaf_hash(documents).alias("leaf"), F.lit(5).alias("place"))
    got = manifest.manifest(leaves, levels).select("*", manifest.fold(F.col("leaf"), F.col("witness")).alias("folded"), manifest.siblings_hash(F.col("witness")).alias("proof")).collect()
    assert len(got) == len(rows)

    trees = {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(r for r in rows if r[1] == source)
        trees[source] = [r[0] for r in own], *whole_tree([digest(*map(field, r)) for r in own])
    root, above = whole_tree([subroot for _, subroot, _ in trees.values()])
    want = {(doc_id, source): (subroot, root, digest(*own, *upper)) for (source, (ids, subroot, siblings)), upper in zip(trees.items(), above, strict=True) for doc_id, own in zip(ids, siblings, strict=True)}
    assert {(r.doc_id, r.source): (r.subroot, r.root, r.proof) for r in got} == want
    assert all(r.folded == r.root and r.place == 5 for r in got)


def test_odd_tables(spark):
    rows = [(1, "a", "en", 3, "x" * 300_000), (1, "a", "en", 3, "x" * 300_000), (1, "a", None, None, ""), (None, "a", None, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    leaves = documents.select("doc_id", "source", manifest.leaf_hash(documents).alias("leaf"), manifest.leaf_hash(documents, text=F.lit("changed")).alias("other"))
    got = manifest.manifest(leaves)
    assert got.where(manifest.fold(F.col("leaf"), F.col("witness")) == F.col("root")).count() == 4
    assert got.where(manifest.fold(F.col("other"), F.col("witness")) == F.col("root")).count() == 0
    assert len({r.leaf for r in got.collect()}) == 3
    assert manifest.manifest(leaves.limit(0)).count() == 0
