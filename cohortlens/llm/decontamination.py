"""Benchmark items inside training documents: BM25 retrieval with block-max WAND, then an overlap check.

The benchmark is the index, and the corpus asks the questions. Every document is cut into overlapping
passages, and each passage retrieves all items whose BM25 score reaches the item's own threshold. Posting
lists are kept in blocks with their largest weights, so most blocks and most passages are passed over
without being scored, and none that could reach the threshold is missed.

A retrieved item is confirmed if the passage holds at least three quarters of the five-word runs of its
question, and of its answer where there is one. The threshold of an item is the least score of a passage
that can be confirmed: a word is only missing if all runs with it are, so the runs that may be missing
limit what can be lost. Retrieval therefore misses no item that would be confirmed, even if a single
changed word holds most of the score. Passages are twice as long as the longest item of the index and
start at every half of that, so no item is cut.

The benchmark is dealt into shards of about 10,000 items or 16 MB. Tasks build their indexes, and each is
sent to the tasks of a pass over the corpus of its own, then dropped.

Defined cases: items without words are left out, and so are null texts; items with fewer than five words
are one run; repeated documents give repeated rows; equal items with different ids are all reported; an
empty benchmark or corpus gives no row; long texts are read in whole, in slices of whole documents.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.hashindex import HashIndex
from cohortlens.llm.textscan import ALPHANUMERIC, Words, ngrams, scan, slices, texts_of
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

SHARD_ITEMS = 10_000
SHARD_BYTES = 16 << 20
#: Posting lists have at most so many blocks.
MOST_BLOCKS = 1024
#: Passages whose bounds are computed at a time.
CHUNK_PARTS = 2000
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Weights are relative to the threshold of their item.
LEAST_SCORE = 1.0
RUN_WORDS = 5
LEAST_OVERLAP = 0.75

MATCH = "doc_id long, item_id long, first_word long, score double, question_overlap double, answer_overlap double"


def run_sets(words: Words) -> list[np.ndarray]:
    """The distinct five-word runs of each text; a shorter text is one run."""
    out = []
    for text, count in enumerate(words.counts):
        low, high = words.first[text], words.first[text + 1]
        own = Words(words.starts[low:high], words.ends[low:high], words.hashes[low:high], np.array([0, count]))
        out.append(np.unique(ngrams(own, min(RUN_WORDS, count))[0]) if count else np.zeros(0, np.uint64))
    return out


def runs_with_words(words: Words, runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of the texts, the text of each, and the number of its distinct runs that hold the word.

    The only run of a short text can't be missing, so its words count as held by endlessly many.
    """
    hashes, at = ngrams(words, RUN_WORDS)
    text = words.text_of[at]
    _, distinct = np.unique(np.stack([text.astype(np.uint64), hashes]), axis=1, return_index=True)
    held = np.stack([np.repeat(distinct, RUN_WORDS).astype(np.uint64), words.hashes[at[distinct][:, None] + np.arange(RUN_WORDS)].ravel()])
    held = np.unique(held, axis=1)
    pairs, uses = np.unique(np.stack([text[held[0].astype(np.int64)].astype(np.uint64), held[1]]), axis=1, return_counts=True)
    single = np.array([len(x) == 1 for x in runs], bool)[words.text_of]
    ends = np.stack([words.text_of[single].astype(np.uint64), words.hashes[single]])
    pairs = np.concatenate([pairs, ends], axis=1)
    return pairs[1], pairs[0].astype(np.int64), np.concatenate([uses, np.full(ends.shape[1], np.inf)])


def least_scores(item: np.ndarray, weight: np.ndarray, held: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """The least part of its score that each item keeps when `spare` of its runs are missing.

    A missing run holds at most five of the missing words, and a word is missing only with all `held`
    runs that hold it. The dearest words for each run go first, the last one in part.
    """
    order = np.lexsort((-weight / held, item))
    item, weight, held = item[order], weight[order], held[order]
    finite = np.where(np.isfinite(held), held, 0)
    total = np.cumsum(finite)
    first = np.searchsorted(item, item)
    before = total - finite - (total[first] - finite[first])
    part = np.clip(RUN_WORDS * spare[item] - before, 0, held) / held
    return np.maximum(1 - np.bincount(item, weight * np.where(np.isfinite(held), part, 0), minlength=len(spare)), 1e-6)


class ItemIndex:
    """An inverted index of items with BM25 weights, relative to each item's threshold.

    Items are ordered by length, so that the weights in a block are alike and its largest ones say much.
    """

    def __init__(self, item_ids: list[int], questions: list[str], answers: list[str | None]):
        order = sorted(range(len(item_ids)), key=lambda i: (len(questions[i]) + len(answers[i] or ""), item_ids[i]))
        item_ids, questions, answers = ([x[i] for i in order] for x in (item_ids, questions, answers))
        whole = scan(texts_of(pa.array([f"{q} {a or ''}" for q, a in zip(questions, answers, strict=True)], pa.large_string())), ALPHANUMERIC)
        self.item_ids = np.array(item_ids, dtype=np.int64)
        sides = [scan(texts_of(pa.array(texts, pa.large_string())), ALPHANUMERIC) for texts in (questions, answers)]
        self.questions, self.answers = map(run_sets, sides)
        pairs, uses = np.unique(np.stack([whole.hashes, whole.text_of.astype(np.uint64)]), axis=1, return_counts=True)
        terms, first, found_in = np.unique(pairs[0], return_index=True, return_counts=True)
        item, term = pairs[1].astype(np.int64), np.repeat(np.arange(len(terms)), found_in)
        length = whole.counts / max(whole.counts.mean(), 1)
        rarity = np.log1p((len(item_ids) - found_in + 0.5) / (found_in + 0.5))
        weight = rarity[term] * uses * (SATURATION + 1) / (uses + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length[item]))
        weight /= np.bincount(item, weight, minlength=len(item_ids))[item]
        held = np.zeros(len(item))
        place = {key: at for at, key in enumerate(zip(pairs[0].tolist(), item.tolist(), strict=True))}
        for words, runs in zip(sides, (self.questions, self.answers), strict=True):
            hashes, texts, uses = runs_with_words(words, runs)
            np.add.at(held, [place[key] for key in zip(hashes.tolist(), texts.tolist(), strict=True)], uses)
        spare = sum(np.floor((1 - LEAST_OVERLAP) * np.array([len(x) for x in runs]) + 1e-9) for runs in (self.questions, self.answers))
        #: The share of its own score at which an item is retrieved.
        self.least = least_scores(item, weight, held, spare)
        weight /= self.least[item]
        self.terms = HashIndex(terms)
        self.highest = np.maximum.reduceat(weight, first)
        bounds = [*first.tolist(), len(item)]
        self.postings = [(item[a:b].tolist(), weight[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.block_items = -(-len(item_ids) // MOST_BLOCKS)
        self.n_blocks = -(-len(item_ids) // self.block_items)
        cells, begins = np.unique(term * self.n_blocks + item // self.block_items, return_index=True)
        self.block_of, most = cells % self.n_blocks, np.maximum.reduceat(weight, begins)
        self.block_most = most
        self.first_block = np.searchsorted(cells, np.arange(len(terms) + 1) * self.n_blocks)
        self.blocks = [dict(zip(self.block_of[a:b].tolist(), most[a:b].tolist(), strict=True)) for a, b in zip(self.first_block[:-1], self.first_block[1:], strict=True)]
        self.passage = 2 * int(whole.counts.max())

    def bounds(self, part: np.ndarray, term: np.ndarray, parts: int) -> np.ndarray:
        """At most what the items of each block can score for the distinct terms of each part of the texts."""
        sizes = self.first_block[term + 1] - self.first_block[term]
        entry = np.repeat(self.first_block[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        cells = np.repeat(part * self.n_blocks, sizes) + self.block_of[entry]
        return np.bincount(cells, self.block_most[entry], minlength=parts * self.n_blocks).reshape(parts, -1)

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All items with a score of at least `least` for a passage with these distinct terms."""
        found, least = [], least - 1e-9
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, -1
            for place, (_, _, term) in enumerate(cursors):
                bound += self.highest[term]
                if bound >= least:
                    pivot = place
                    break
            if pivot < 0:
                return found
            item = cursors[pivot][0]
            block = item // self.block_items
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            if sum(self.blocks[t].get(block, 0.0) for _, _, t in cursors[: pivot + 1]) < least:
                target = (block + 1) * self.block_items
                if pivot + 1 < len(cursors):
                    target = min(target, cursors[pivot + 1][0])
            elif cursors[0][0] == item:
                score = sum(self.postings[t][1][at] for _, at, t in cursors[: pivot + 1])
                if score >= least:
                    found.append((item, score))
                target = item + 1
            else:
                target = item
            for cursor in cursors[: pivot + 1]:
                items = self.postings[cursor[2]][0]
                cursor[1] = bisect_left(items, target, cursor[1])
                cursor[0] = items[cursor[1]] if cursor[1] < len(items) else -1
            cursors = [x for x in cursors if x[0] >= 0]
        return found


def overlap(wanted: np.ndarray, runs: np.ndarray) -> float:
    return float(np.isin(wanted, runs).mean()) if len(wanted) else 1.0


def promising(index: ItemIndex, part: np.ndarray, term: np.ndarray, begins: np.ndarray, last_parts: np.ndarray) -> Iterator[int]:
    """The passages, each of a part and the next one of its text, that could reach the threshold."""
    total = len(begins) - 1
    single = np.zeros(total, bool)
    single[last_parts] = True
    for start in range(0, total, CHUNK_PARTS):
        stop = min(start + CHUNK_PARTS + 1, total)
        own = slice(begins[start], begins[stop])
        bound = index.bounds(part[own] - start, term[own], stop - start)
        together = bound.copy()
        joined = np.flatnonzero(~single[start : stop - 1])
        together[joined] += bound[joined + 1]
        yield from (start + np.flatnonzero((together[:CHUNK_PARTS] >= LEAST_SCORE - 1e-9).any(axis=1))).tolist()


def find_items(index: ItemIndex, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The confirmed items of each document, each with its best passage."""
    half = index.passage // 2
    for batch in batches:
        for begin, end, texts in slices(batch["text"]):
            words = scan(texts, ALPHANUMERIC)
            term = index.terms.find(words.hashes)
            at = np.flatnonzero(term >= 0)
            if not len(at):
                continue
            text = np.searchsorted(words.first, at, side="right") - 1
            parts = -(-words.counts // half)
            first_part = np.concatenate([[0], np.cumsum(parts)])
            part = first_part[text] + (at - words.first[text]) // half
            keys = np.unique(part << 32 | term[at])
            part, term = keys >> 32, keys & 0xFFFFFFFF
            begins = np.searchsorted(part, np.arange(first_part[-1] + 1))
            best: dict[tuple[int, int], tuple] = {}
            for passage in promising(index, part, term, begins, first_part[1:][parts > 0] - 1):
                own = int(np.searchsorted(first_part, passage, side="right")) - 1
                last = min(passage + 2, int(first_part[own + 1]))
                found = index.search(np.unique(term[begins[passage] : begins[last]]).tolist(), LEAST_SCORE)
                if not found:
                    continue
                start = int(words.first[own]) + (passage - int(first_part[own])) * half
                stop = min(start + index.passage, int(words.first[own + 1]))
                inside = Words(words.starts[start:stop], words.ends[start:stop], words.hashes[start:stop], np.array([0, stop - start]))
                runs = {}
                for item, score in found:
                    shares = []
                    for wanted, count in ((index.questions[item], RUN_WORDS), (index.answers[item], RUN_WORDS)):
                        sizes = range(1, RUN_WORDS + 1) if len(wanted) == 1 else [count]
                        for size in sizes:
                            if size not in runs:
                                runs[size] = ngrams(inside, size)[0]
                        shares.append(max(overlap(wanted, runs[size]) for size in sizes))
                    if min(shares) >= LEAST_OVERLAP and score > best.get((own, item), (0, 0.0))[1]:
                        best[own, item] = (start - int(words.first[own]), score, score * float(index.least[item]), *shares)
            if best:
                rows = [(begin + own, int(index.item_ids[item]), first, *shares) for (own, item), (first, _, *shares) in best.items()]
                docs, *columns = zip(*rows, strict=True)
                yield pa.record_batch([batch["doc_id"].take(pa.array(docs)), *map(pa.array, columns)], names=[x.split()[0] for x in MATCH.split(", ")])


def build_index(table: pa.Table) -> pa.Table:
    """The stored form of the index of one shard."""
    index = ItemIndex(*(table[name].to_pylist() for name in ("item_id", "question", "answer")))
    return pa.table({"shard": table["shard"][:1], "index": pa.array([pickle.dumps(index)], pa.binary())})


def stored_shards(benchmark: DataFrame) -> DataFrame:
    """(shard, index) of bounded parts of the benchmark, built in tasks and stored."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("question").cast("string").alias("question"), F.col("answer").cast("string").alias("answer"))
    items = items.where(F.col("question").rlike(r"[^\x00-/:-@\[-`{-\x7F]") & F.col("item_id").isNotNull())
    count, size = items.agg(F.count("*"), F.sum(F.octet_length("question") + F.coalesce(F.octet_length("answer"), F.lit(0)))).first()
    shards = 1 + max(count // SHARD_ITEMS, (size or 0) // SHARD_BYTES)
    dealt = items.withColumn("shard", F.pmod(F.xxhash64("item_id", "question"), F.lit(shards)).cast("int"))
    return materialize(dealt.groupBy("shard").applyInArrow(build_index, "shard int, index binary"), "benchmark-index")


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The items of `benchmark` (item_id, question, answer) that `documents` (doc_id, text) hold.

    Returns doc_id, item_id, the first word of the best passage, its share of the item's own score and
    the confirmed overlaps.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shards = stored_shards(benchmark)
    found = []
    for (shard,) in shards.select("shard").collect():
        shared = spark.sparkContext.broadcast(bytes(shards.where(F.col("shard") == shard).first()["index"]))
        found.append(materialize(texts.mapInArrow(lambda batches, shared=shared: find_items(pickle.loads(shared.value), batches), MATCH), "benchmark-matches"))
        shared.unpersist()
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], MATCH)


def stored_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored test items; they are passages without a separate answer."""
    return read_table(spark, base_dir, "benchmark").select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the stored corpus."""
    return contaminated(read_table(spark, base_dir, "documents"), stored_benchmark(spark, base_dir))
