"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Two sets of k-means centres name the cells: one for the vectors, one for what the first centre leaves
of them. A pair of centres is a cell, so two sets of a thousand centres make a million cells, and the
centres stay small enough to send to tasks: their number grows with the square root of the table, up
to the size of the sample. Cells keep about the same size however large the table is.

A vector lives in its nearest cell and visits the next nearest ones, at most eight. Visitors are
compared with the residents of a cell, residents also with one another. The work for each vector is
therefore constant. The price is that a pair is missed if neither vector visits the other's cell: of
random pairs with a cosine of 0.93, about one in thirty with 100 cells and one in ten with 10,000, and
at 0.97 one in a hundred. A table whose largest label has fewer than 2,048 vectors has one cell and
misses nothing.

Cells are dealt into blocks of about 2,000 vectors, and a task compares two blocks by one matrix
product, so a crowded cell is spread over many tasks. A task returns a row for each vector with a link,
not one for each pair. Equal vectors of one label are one node with a number of copies from the start.

Centres are fitted on a sample of at most 20,000 vectors, those with the smallest hashes of their ids.

Defined cases: a vector without a label, a null or zero vector, and one with a null or non-finite
component are linked with nothing; vectors of different lengths are never linked; repeated ids share
one component; an empty table gives no row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

LEAST_COSINE = 0.93
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 2048
#: Vectors of the largest label for each cell.
CELL_ROWS = 512
#: The most cells that a vector visits besides its own.
MOST_VISITS = 8
#: First centres whose cells are considered for a vector.
NEAR_CENTRES = 16
#: Scores held at a time while vectors are placed.
HELD_SCORES = 1 << 21

PLACED = "id long, label int, copies long, embedding array<double>, cells array<int>"
LINKED = "id long, n_links long, root long"

#: The centres of the vectors and those of their remainders.
Centres = tuple[np.ndarray, np.ndarray]


def fit_centres(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of a spherical k-means over unit vectors; empty cells are left out."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors)), dtype=int)]
    for _ in range(rounds):
        cell = np.concatenate([np.argmax(vectors[at : at + BLOCK_ROWS] @ centres.T, axis=1) for at in range(0, len(vectors), BLOCK_ROWS)])
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, vectors)
        length = np.linalg.norm(sums, axis=1)
        centres = sums[length > 1e-9] / length[length > 1e-9, None]
    return centres


def fit_cells(vectors: np.ndarray, count: int) -> Centres:
    """`count` centres of unit vectors, and as many of what is left of the vectors beside their centre."""
    first = fit_centres(vectors, count)
    own = first[np.concatenate([np.argmax(vectors[at : at + BLOCK_ROWS] @ first.T, axis=1) for at in range(0, len(vectors), BLOCK_ROWS)])]
    rest = vectors - np.sum(vectors * own, axis=1, keepdims=True) * own
    length = np.linalg.norm(rest, axis=1, keepdims=True)
    rest = (rest / np.maximum(length, 1e-300))[length[:, 0] > 1e-6]
    return first, fit_centres(rest, count) if len(rest) else np.zeros((1, vectors.shape[1]))


def nearest_cells(unit: np.ndarray, centres: Centres, visits: int) -> np.ndarray:
    """The cell of each unit vector, then the next nearest ones; -1 where there are no more.

    A cell is nearer the more of the vector lies along its two centres.
    """
    first, second = centres
    near = min(NEAR_CENTRES, len(first))
    wanted = min(visits + 1, near * len(second))
    overlap = first @ second.T
    out = np.full((len(unit), visits + 1), -1, np.int32)
    step = max(1, HELD_SCORES // (near * len(second)))
    for at in range(0, len(unit), step):
        part = unit[at : at + step]
        along = part @ first.T
        chosen = np.argsort(-along, axis=1, kind="stable")[:, :near]
        along = np.take_along_axis(along, chosen, axis=1)[:, :, None]
        rest = (part @ second.T)[:, None, :] - along * overlap[chosen]
        score = (along * np.abs(along) + rest * np.abs(rest)).reshape(len(part), -1)
        best = np.argpartition(-score, wanted - 1, axis=1)[:, :wanted]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(score, best, axis=1), axis=1, kind="stable"), axis=1)
        out[at : at + step, :wanted] = np.take_along_axis(chosen, best // len(second), axis=1) * len(second) + best % len(second)
    return out


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def lists_of(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])), pa.array(rows.ravel()))


def place(centres: dict[int, Centres], visits: int):
    """Scales vectors to length one and names the cells of each, its own first."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["embedding"].value_lengths().to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                unit = unit_rows(part["embedding"], width)
                if width in centres:
                    cells = nearest_cells(unit, centres[width], visits)
                else:
                    cells = np.zeros((len(unit), 1), np.int32)
                yield pa.record_batch([part["id"], part["label"], part["copies"], lists_of(unit), lists_of(cells)], names=["id", "label", "copies", "embedding", "cells"])

    return deal


def local_roots(left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each node reaches by links between positions `left` and `right`."""
    begin, end = np.concatenate([left, right]), np.concatenate([right, left])
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], end[order]
    nodes, first = np.unique(begin, return_index=True)
    root = ids.copy()
    while len(nodes):
        low = np.minimum(root[nodes], np.minimum.reduceat(root[end], first))
        if (low == root[nodes]).all():
            break
        root[nodes] = low
    return root


def compare(least: float):
    """The links between two blocks of vectors, summed up for each vector."""

    def links(table: pa.Table) -> pa.Table:
        one, two = table["left"][0].as_py(), table["right"][0].as_py()
        block, ids, copies = table["block"].to_numpy(), table["id"].to_numpy(), table["copies"].to_numpy()
        cell, cells = table["cell"][0].as_py(), table["cells"].combine_chunks()
        cells = cells.flatten().to_numpy().reshape(len(cells), -1)
        width = len(table["embedding"][0])
        unit = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        a, b = np.flatnonzero(block == one), np.flatnonzero(block == two)
        left, right = [], []
        for at in range(0, len(a), BLOCK_ROWS):
            x, y = np.nonzero(unit[a[at : at + BLOCK_ROWS]] @ unit[b].T >= least)
            left.append(a[at + x])
            right.append(b[y])
        left, right = np.concatenate([*left, a[:0]]), np.concatenate([*right, a[:0]])
        keep = left < right if one == two else np.ones(len(left), bool)
        # Where each visits the cell of the other, the pair counts in the lower one.
        home = cells[right, 0]
        for column in cells.T[1:]:
            keep &= (column[left] != home) | (home >= cell)
        left, right = left[keep], right[keep]
        partners = np.zeros(len(ids), np.int64)
        np.add.at(partners, left, copies[right])
        np.add.at(partners, right, copies[left])
        linked = np.flatnonzero(partners)
        root = local_roots(left, right, ids)
        return pa.table({"id": ids[linked], "n_links": partners[linked], "root": root[linked]})

    return links


def fit_centres_by_width(nodes: DataFrame, count: int) -> dict[int, Centres]:
    """The centres for vectors of each length, fitted on a bounded sample."""
    sample = nodes.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"].combine_chunks()
    widths = sample.value_lengths().to_numpy()
    return {int(width): fit_cells(unit_rows(sample.filter(pa.array(widths == width)), width), count) for width in np.unique(widths)}


def vector_near_duplicates(vectors: DataFrame, least: float = LEAST_COSINE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Per row of `vectors` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    `n_links` counts the other vectors of the same label that were found with a cosine of at least
    `least`. Smaller cells save comparisons and miss more links.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding"), F.col("label").cast("int").alias("label"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    fit = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite)
    nodes = materialize(fit.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    count = max(1, int(np.sqrt(largest / cell_rows)))
    visits = min(MOST_VISITS, count * count - 1, count + 1)

    centres = fit_centres_by_width(nodes, count) if count > 1 else {}

    group = ["label", "width", "cell"]
    placed = nodes.select("id", "label", "copies", "embedding").mapInArrow(place(centres, visits), PLACED)
    placed = materialize(placed.withColumn("width", F.size("embedding")), "placed-vectors")
    stays = placed.select("*", F.posexplode("cells").alias("visit", "cell")).where("cell >= 0").withColumn("home", F.col("visit") == 0)
    counts = stays.groupBy(*group).agg(F.count_if("home").alias("homes"), F.count_if(~F.col("home")).alias("guests"))
    blocks = counts.select(*group, F.ceil(F.col("homes") / BLOCK_ROWS).cast("int").alias("own"), F.ceil(F.col("guests") / BLOCK_ROWS).cast("int").alias("foreign"))
    dealt = stays.join(blocks, group).where("own > 0").withColumn(
        "block", F.expr("cast(if(home, pmod(xxhash64(id), own), own + pmod(xxhash64(id), foreign)) as int)")
    )
    with_home = F.expr("transform(sequence(0, own - 1), x -> struct(least(x, block) as left, greatest(x, block) as right))")
    with_guest = F.expr("if(home and foreign > 0, transform(sequence(own, own + foreign - 1), x -> struct(block as left, x as right)), array())")
    tasks = dealt.withColumn("task", F.explode(F.concat(with_home, with_guest))).select(*group, "task.left", "task.right", "block", "id", "copies", "embedding", "cells")
    linked = materialize(tasks.groupBy(*group, "left", "right").applyInArrow(compare(least), LINKED), "vector-links")

    sums = linked.groupBy("id").agg(F.sum("n_links").alias("partners"))
    labels = connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = nodes.join(sums, "id", "left").join(labels.withColumnRenamed("node", "id"), "id", "left")
    known = known.where("copies > 1 or partners > 0").select("label", "embedding", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of the stored embeddings."""
    return vector_near_duplicates(read_table(spark, base_dir, "embeddings"))
