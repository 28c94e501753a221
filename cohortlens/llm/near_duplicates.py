"""Near-duplicate documents by b-bit MinHash.

Each document becomes the set of its distinct five-word shingles. 200 minima over random orders of
the shingles form 40 bands of five; two sets of similarity 0.75 share no band with a probability
of 2e-5. Of each minimum two scrambled bits are kept, packed into eight integers. The share of equal
positions, corrected for chance agreement, estimates the similarity of a candidate pair by bit
counts, and only pairs within five standard deviations of the threshold are compared on their full
sets.

Large groups of copies never turn into all pairs. Documents with equal sets are one class from the
start. The smallest class of a bucket leads it, and every class is first compared only with the four
leaders that it meets in most buckets, which already joins most copies. Where a bucket then still
holds several components, its classes outside the largest one are compared with all of it, so no
link between components is lost. A text just under the threshold meets every member of a large group
there, so these comparisons use a second signature of 2048 minima, which leaves few pairs for full sets.

Defined cases: a text of fewer than five words is one shingle; a null or blank text has none and is
linked with nothing; a null id is linked with nothing; repeated rows fall into the same component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.textscan import NOT_SPACE, mix, ngrams, scan, slices
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BAND_ROWS = 40, 5
MINIMA = BANDS * BAND_ROWS
LANES = -(-MINIMA // 64)
#: Five standard deviations of the estimate at a similarity of 0.75 and two bits for each minimum.
MARGIN = 0.18
#: Minima of the second signature, and five standard deviations of its estimate.
FINE_MINIMA, FINE_MARGIN = 2048, 0.058
#: Bytes of text for which the second signature is made at a time, since it outweighs a short text.
FINE_SLICE_BYTES = 1 << 18
#: Leaders that a class is compared with at first.
FIRST_LEADERS = 4

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature array<long>"


def random_orders(seed: int, count: int) -> list[tuple[np.uint32, np.uint32]]:
    """A mask and an odd factor for each random order of 32-bit hashes."""
    random = np.random.default_rng(seed)
    masks = random.integers(0, 1 << 32, count, dtype=np.uint32)
    return list(zip(masks, random.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1), strict=True))


ORDERS, FINE_ORDERS = random_orders(20, MINIMA), random_orders(21, FINE_MINIMA)


def shingle_sets(texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, one text after the other, and their bounds."""
    words = scan(texts, NOT_SPACE)
    hashes, at = ngrams(words, SHINGLE_WORDS)
    text = np.searchsorted(words.first, at, side="right") - 1
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            runs, begins = ngrams(words, size)
            hashes = np.concatenate([hashes, mix(runs[np.searchsorted(begins, words.first[short])] + np.uint64(size))])
            text = np.concatenate([text, short])
    order = np.argsort(hashes)
    order = order[np.argsort(text[order].astype(np.uint16 if len(texts) < 1 << 16 else np.int64), kind="stable")]
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def minima_of(hashes: np.ndarray, bounds: np.ndarray, orders: list[tuple[np.uint32, np.uint32]]) -> np.ndarray:
    """The minima of each non-empty set, one row for each random order."""
    low = hashes.astype(np.uint32)
    begins = bounds[:-1][np.diff(bounds) > 0]
    return np.stack([np.minimum.reduceat((low ^ mask) * factor, begins) for mask, factor in orders])


def low_bits(minima: np.ndarray) -> np.ndarray:
    """Two bits of each set's minima, first bits before second bits, in 64-bit integers.

    The minima are scrambled first: their own low bits depend on nothing but the low bits of a shingle's
    hash, so for small sets the chance agreement of all orders would rise and fall together.
    """
    count, sets = minima.shape
    bits = np.zeros((sets, 2, -(-count // 64) * 64), np.uint8)
    for at in range(0, count, 64):
        part = slice(at, min(at + 64, count))
        mixed = mix(minima[part].astype(np.uint64)).astype(np.uint8).T
        bits[:, 0, part], bits[:, 1, part] = mixed & 1, mixed >> 1 & 1
    return np.packbits(bits, axis=2, bitorder="little").reshape(sets, -1).view(np.uint64)


def _lists(values: np.ndarray, rows: np.ndarray, total: int) -> pa.Array:
    """Row i of `values` for the i-th of `rows`, an empty list for all others."""
    sizes = np.zeros(total + 1, np.int32)
    sizes[rows + 1] = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(values.ravel().view(np.int64)))


def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set size, the set's 128-bit name, band keys and packed bits of the minima of each text."""
    for batch in batches:
        for begin, end, texts in slices(batch["text"]):
            hashes, bounds = shingle_sets(texts)
            counts = np.diff(bounds)
            full = np.flatnonzero(counts)
            names = np.zeros((2, len(texts)), np.uint64)
            keys, packed = np.zeros((0, BANDS), np.uint64), np.zeros((0, 2 * LANES), np.uint64)
            if len(full):
                names[0, full] = np.add.reduceat(hashes, bounds[:-1][full])
                names[1, full] = np.add.reduceat(mix(hashes), bounds[:-1][full])
                minima = minima_of(hashes, bounds, ORDERS)
                keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(full), axis=1)
                for row in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[row::BAND_ROWS])
                keys, packed = np.ascontiguousarray(keys.T), low_bits(minima)
            yield pa.record_batch({
                "doc_id": batch["doc_id"][begin:end],
                "n_shingles": pa.array(counts.astype(np.int64)),
                "set_a": pa.array(names[0].view(np.int64)),
                "set_b": pa.array(names[1].view(np.int64)),
                "bands": _lists(keys, full, len(texts)),
                "signature": _lists(packed, full, len(texts)),
            })


def fine_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two bits of each of the 2048 minima of each text that has words."""
    for batch in batches:
        for begin, end, texts in slices(batch["text"], FINE_SLICE_BYTES):
            hashes, bounds = shingle_sets(texts)
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                packed = low_bits(minima_of(hashes, bounds, FINE_ORDERS))
                low, high = np.hsplit(packed, 2)
                rows = np.arange(len(full))
                yield pa.record_batch({"id": batch["doc_id"][begin:end].take(pa.array(full)), "low": _lists(low, rows, len(full)), "high": _lists(high, rows, len(full))})


def finely_plausible(left: str, right: str) -> Column:
    """Whether two second signatures (low, high) may belong to similar sets."""
    one, two = F.col(left), F.col(right)
    differ = [F.zip_with(one[plane], two[plane], lambda x, y: x.bitwiseXOR(y)) for plane in ("low", "high")]
    count = F.aggregate(F.zip_with(*differ, lambda x, y: F.bit_count(x.bitwiseOR(y))), F.lit(0), lambda total, x: total + x)
    return 1 - count / FINE_MINIMA / 0.75 >= SIMILAR_PERCENT / 100 - FINE_MARGIN


def plausible(left: str, right: str) -> Column:
    """Whether two signatures (bits, size) may belong to similar sets.

    The estimate is the share of equal positions, corrected for one in four being equal by chance. Sets
    whose sizes alone keep them under the threshold are ruled out for certain.
    """
    one, two = F.col(left)["bits"], F.col(right)["bits"]
    differ = [F.bit_count(one[i].bitwiseXOR(two[i]).bitwiseOR(one[i + LANES].bitwiseXOR(two[i + LANES]))) for i in range(LANES)]
    sizes = F.col(left)["size"], F.col(right)["size"]
    return (100 * F.least(*sizes) >= SIMILAR_PERCENT * F.greatest(*sizes)) & (1 - sum(differ[1:], differ[0]) / MINIMA / 0.75 >= SIMILAR_PERCENT / 100 - MARGIN)


def _similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets reach the threshold."""
    for batch in batches:
        both = pa.array([x for pair in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist(), strict=True) for x in pair], pa.large_string())
        good, open_set = [], None
        for begin, end, texts in slices(both):
            hashes, bounds = shingle_sets(texts)
            for row in range(begin, end):
                own = hashes[bounds[row - begin] : bounds[row - begin + 1]]
                if row % 2 == 0:
                    open_set = own
                    continue
                shared = len(np.intersect1d(open_set, own, assume_unique=True))
                good.append(100 * shared >= SIMILAR_PERCENT * (len(open_set) + len(own) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents that are similar on their full sets."""
    with_texts = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return with_texts.mapInArrow(_similar, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_shingles, component_id and whether it is kept.

    A component is named by its smallest document, which is the one to keep.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(texts.mapInArrow(sketch, SKETCH), "sketches")
    name = ["set_a", "set_b", "n_shingles"]
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*name).agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
    classes = materialize(classes, "equal-sets")
    firsts = sketches.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    signatures = firsts.select("doc_id", F.struct(F.col("signature").alias("bits"), F.col("n_shingles").alias("size")).alias("signature"))

    entries = firsts.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("size")).where("size > 1").drop("size")
    members = materialize(entries.join(buckets, "band"), "buckets")

    met = members.where("id != leader").groupBy(F.col("leader").alias("a"), F.col("id").alias("b")).agg(F.count("*").alias("met"))
    order = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("met"), "a"))
    first = met.withColumn("order", order).where(F.col("order") <= FIRST_LEADERS).select("a", "b")
    first = first.join(signatures.toDF("a", "sig_a"), "a").join(signatures.toDF("b", "sig_b"), "b")
    tried = materialize(first.where(plausible("sig_a", "sig_b")).select("a", "b"), "candidates")
    links = materialize(confirm(tried, texts), "links")

    labels = connected_components(links)
    placed = members.join(labels.withColumnRenamed("node", "id"), "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    mixed = parts.groupBy("band").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    unsettled = materialize(placed.join(mixed.select("band", "main"), "band"), "mixed-buckets")
    ids = unsettled.select(F.col("id").alias("doc_id")).distinct()
    fine = texts.join(ids, "doc_id", "left_semi").mapInArrow(fine_signatures, "id long, low array<long>, high array<long>")
    fine = fine.select("id", F.struct("low", "high").alias("fine"))
    bands = firsts.select(F.col("doc_id").alias("id"), "bands")
    held = unsettled.join(signatures.toDF("id", "sig"), "id").join(bands, "id").join(fine, "id")
    # Two classes are compared only in the first bucket that they share.
    earlier = F.slice("bands", 1, (F.array_position("bands", F.col("band")) - 1).cast("int"))
    held = materialize(held.select("band", "id", "component", "main", "sig", "fine", earlier.alias("earlier")), "signed-buckets")
    strays = held.where("component != main").drop("main")
    strays = strays.toDF("band", "a", "part_a", "sig_a", "fine_a", "earlier_a")
    others = held.toDF("band", "b", "part_b", "main", "sig_b", "fine_b", "earlier_b")
    once = (F.col("part_a") != F.col("part_b")) & ((F.col("part_b") == F.col("main")) | (F.col("a") < F.col("b")))
    new = plausible("sig_a", "sig_b") & ~F.arrays_overlap("earlier_a", "earlier_b") & finely_plausible("fine_a", "fine_b")
    crossing = strays.join(others, "band").where(once & new)
    crossing = crossing.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    more = materialize(confirm(crossing, texts), "links")
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))

    reps = classes.where("copies > 1").drop("copies")
    rep = F.coalesce("rep", "doc_id")
    out = sketches.select("doc_id", *name).join(reps, name, "left").select("doc_id", "n_shingles", rep.alias("rep"))
    out = out.join(labels.toDF("rep", "component"), "rep", "left")
    component = F.coalesce("component", "rep")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of the stored corpus."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
