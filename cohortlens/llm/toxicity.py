"""Toxic passages of whole texts, found as segments of words whose added scores are significantly high.

A word's score is the log-odds of its use in toxic and in clean texts. Words form many endings, so the
first four, six and eight bytes are counted besides the whole word. Each longer form has a Dirichlet prior
centred on the shorter one, which keeps rare words near zero. Uses count by the different neighbours
around them: a text copied a thousand times proves no more than one.

Less a constant, most scores are negative, and a linear scan finds every maximal segment of positive total.
Chance alone also gives high totals in long texts. Their extreme-value distribution, fitted to clean
texts, turns each total into its excess over what a clean text of that length reaches. The excesses of a
text's passages are added up, and a logistic curve over labelled texts makes a probability of the sum.

The scores are learnt from a bounded sample of labelled documents; all texts are then read once.

Defined cases: a null or empty text has no passage and gets the score of such texts; without toxic or without
clean examples no word has a score; a document with several labels is toxic if one of them says so.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.hashindex import HashIndex
from cohortlens.llm.textscan import ALPHANUMERIC, LOWER, Texts, Words, hash_ranges, mix, scan, slices
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

#: About so many labelled documents are learnt from.
MOST_LABELLED = 200_000
STEM_BYTES = (4, 6, 8)
#: Weight of the prior, in uses.
PRIOR_USES = 10.0
#: Forms with less evidence from toxic texts keep the score of the shorter form.
LEAST_USES = 1.5
#: Taken off every word's score, so that chance does not join distant words.
DRIFT = 1.0
#: Passages that a clean text of the same length has with at most this probability are reported.
SIGNIFICANCE = 0.01
#: How firmly the curve from excess to probability is held near the base rate.
PRIOR_WEIGHT = 0.05
SCAN_BYTES = 1 << 20

PASSAGES = "array<struct<first_word:int,last_word:int,excess:double>>"


@dataclass
class ToxicityModel:
    """Uses of word forms in toxic and in clean texts, and how totals of scores are judged."""

    forms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    #: Share of toxic texts among all words.
    base: float
    #: Decay and size of the extreme-value distribution of clean totals.
    decay: float = 1.0
    scale: float = 1.0
    #: Log-odds of a toxic text by the logarithm of its excess: intercept and slope.
    odds: tuple[float, float] = (0.0, 1.0)
    index: HashIndex = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.index = HashIndex(self.forms)

    def word_scores(self, texts: Texts) -> tuple[Words, np.ndarray]:
        """The words of `texts` and the log-odds of each, less the drift."""
        words, forms = word_forms(texts)
        share, seen = np.full(len(words.hashes), self.base), np.full(len(words.hashes), -1.0)
        for at, hashes in forms:
            row = self.index.find(hashes)
            at, row = at[row >= 0], row[row >= 0]
            uses = self.toxic[row] + self.clean[row]
            # A longer form with the same uses as the shorter one adds no evidence.
            new = uses != seen[at]
            at, row, uses = at[new], row[new], uses[new]
            share[at] = (self.toxic[row] + PRIOR_USES * share[at]) / (uses + PRIOR_USES)
            seen[at] = uses
        return words, np.log(share / (1 - share)) - log(self.base / (1 - self.base)) - DRIFT


def word_forms(texts: Texts) -> tuple[Words, list[tuple[np.ndarray, np.ndarray]]]:
    """The words of `texts`, and for each form from short to long the words that have it with its hashes."""
    words = scan(texts, ALPHANUMERIC)
    data, size = LOWER[texts.data], words.ends - words.starts
    forms = []
    for stem in STEM_BYTES:
        at = np.flatnonzero(size >= stem)
        forms.append((at, mix(hash_ranges(data, words.starts[at], words.starts[at] + stem) + np.uint64(stem))))
    return words, [*forms, (np.arange(len(size)), words.hashes)]


def maximal_segments(before: list[float], after: list[float]) -> list[tuple[int, int]]:
    """(first, last) of all maximal segments of positive total, in order.

    The arguments are the running totals before and after each positive score. Each segment links to the
    last one that begins at a lower total, which keeps the search linear.
    """
    found: list[tuple[float, float, int, int, int]] = []  # totals before and after, first, last, link
    for i, (low, high) in enumerate(zip(before, after, strict=True)):
        first = i
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= high:
                found.append((low, high, first, i, j))
                break
            low, first = found[j][0], found[j][2]
            del found[j:]
    return [(first, last) for _, _, first, last, _ in found]


def text_segments(words: Words, scores: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """(text, first word, last word, total) of every maximal segment of each text."""
    total = np.cumsum(scores)
    places = np.flatnonzero(scores > 0)
    bounds = np.searchsorted(places, words.first)
    for text in np.flatnonzero(np.diff(bounds)):
        own = places[bounds[text] : bounds[text + 1]]
        low, high = (total[own] - scores[own]).tolist(), total[own].tolist()
        for first, last in maximal_segments(low, high):
            yield int(text), int(own[first] - words.first[text]), int(own[last] - words.first[text]), high[last] - low[first]


def text_excesses(model: ToxicityModel, texts: Texts) -> tuple[np.ndarray, list[list[dict]]]:
    """What each text's segments have beyond chance, added up, and its significant passages.

    A text without a segment beyond chance has the excess of its best one, which is negative.
    """
    words, scores = model.word_scores(texts)
    chance = np.log(np.maximum(model.scale * words.counts, 1))
    best, beyond = -chance, np.zeros(len(texts))
    passages: list[list[dict]] = [[] for _ in range(len(texts))]
    least = -log(-log(1 - SIGNIFICANCE))
    for text, first, last, total in text_segments(words, scores):
        excess = model.decay * total - chance[text]
        best[text] = max(best[text], excess)
        beyond[text] += max(excess, 0)
        if excess >= least:
            passages[text].append({"first_word": first, "last_word": last, "excess": excess})
    return np.where(beyond > 0, beyond, best), passages


def count_forms(known: np.ndarray | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that counts word forms with a bit map of their neighbours; only the `known` ones if given."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None if known is None else HashIndex(known)
        for batch in batches:
            for _, _, texts in slices(batch["text"], SCAN_BYTES):
                words, forms = word_forms(texts)
                around = np.concatenate([[0], words.hashes, [0]]).astype(np.uint64)
                bit = np.uint64(1) << (mix(around[:-2] * np.uint64(3) + around[2:]) & np.uint64(63))
                hashes, bits = np.concatenate([x for _, x in forms]), np.concatenate([bit[at] for at, _ in forms])
                if index is not None:
                    held = index.find(hashes) >= 0
                    hashes, bits = hashes[held], bits[held]
                order = np.argsort(hashes, kind="stable")
                hashes, bits = hashes[order], bits[order]
                first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
                masks = np.bitwise_or.reduceat(bits, first) if len(first) else bits
                yield pa.record_batch({"form": pa.array(hashes[first].view(np.int64)), "n": pa.array(np.diff(np.append(first, len(hashes)))), "around": pa.array(masks.view(np.int64))})

    return run


def form_uses(texts: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """(form, uses) over `texts`: uses in different surroundings while these are few, all uses beyond."""
    counts = texts.select("text").mapInArrow(count_forms(known), "form long, n long, around long").groupBy("form").agg(F.sum("n").alias("n"), F.bit_or("around").alias("around"))
    bits = F.bit_count("around")
    distinct = -64 * F.log(1 - F.least(bits, F.lit(63)) / 64)
    return counts.select("form", F.when(bits >= 56, F.col("n").cast("double")).otherwise(F.least(F.col("n"), distinct)).alias("uses"))


def clean_decay(model: ToxicityModel, texts: DataFrame) -> float:
    """The rate at which high totals get rare in clean texts: the mean of exp(rate x score) is 1 there."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, part in slices(batch["text"], SCAN_BYTES):
                score, n = np.unique(np.round(model.word_scores(part)[1], 1), return_counts=True)
                yield pa.record_batch({"score": pa.array(score), "n": pa.array(n)})

    rows = texts.select("text").mapInArrow(run, "score double, n long").groupBy("score").agg(F.sum("n").alias("n")).toArrow()
    score, n = rows["score"].to_numpy(), rows["n"].to_numpy()
    if not len(n) or score.max() <= 0 or (score * n).sum() >= 0:
        return 1.0
    low, high = 0.0, 20.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if (np.exp(middle * score) * n).sum() < n.sum() else (low, middle)
    return high


def logistic_curve(excess: np.ndarray, toxic: np.ndarray, n: np.ndarray, base: float) -> tuple[float, float]:
    """Intercept and slope of the log-odds of toxic texts; few examples leave them near the base rate and 1."""
    prior = np.array([log(base / (1 - base)), 1.0])
    at, x = prior.copy(), np.stack([np.ones(len(excess)), excess])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        slope = x @ (toxic - n * p) - PRIOR_WEIGHT * (at - prior)
        step = np.linalg.solve((x * (n * p * (1 - p))) @ x.T + PRIOR_WEIGHT * np.eye(2), slope)
        at = at + np.clip(step, -1, 1)
    return float(at[0]), max(float(at[1]), 0.0)


def steepness(excess: Column) -> Column:
    """The logarithm of an excess, so that a few mislabelled texts with a very high one don't flatten the curve."""
    return F.signum(excess) * F.log1p(F.abs(excess))


def excesses(documents: DataFrame, model: ToxicityModel, *keys: str) -> DataFrame:
    """Per row of `documents`: the columns `keys`, the `excess` of its text and its significant `passages`."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("excess", pa.float64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in slices(batch["text"], SCAN_BYTES):
                excess, passages = text_excesses(shared.value, texts)
                yield pa.record_batch({**{x: batch[x][begin:end] for x in keys}, "excess": pa.array(excess), "passages": pa.array(passages, kind)})

    held = [f"{x} {documents.schema[x].dataType.simpleString()}" for x in keys]
    return documents.select(*keys, "text").mapInArrow(run, ", ".join([*held, "excess double", f"passages {PASSAGES}"]))


def learn_toxicity(documents: DataFrame, labels: DataFrame, calibrates: Column, most: int = MOST_LABELLED) -> ToxicityModel:
    """A model of `documents` (doc_id, text) with `labels` (doc_id, toxic).

    Documents for which `calibrates` holds don't count words; they show how high totals are by chance.
    At most about `most` labelled documents are used, chosen by a hash of their id.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    # At most about `most` short rows, whatever the size of the corpus: the texts stay where they are.
    rows = materialize(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic", calibrates.alias("calibrates")), "labelled-texts")
    counted, judged = rows.where("not calibrates"), rows.where("calibrates")
    toxic = form_uses(counted.where("toxic = 1")).where(F.col("uses") >= LEAST_USES).orderBy("form").toArrow()
    forms = toxic["form"].to_numpy()
    clean = form_uses(counted.where("toxic = 0"), forms.view(np.uint64)).toArrow()
    uses = np.zeros(len(forms))
    uses[np.searchsorted(forms, clean["form"].to_numpy())] = clean["uses"].to_numpy()
    size = dict(counted.groupBy("toxic").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)))).collect())
    base = ((size.get(1) or 0) + 1) / (sum(x or 0 for x in size.values()) + 2)
    model = ToxicityModel(forms.view(np.uint64), toxic["uses"].to_numpy(), uses, base)
    model.decay = clean_decay(model, judged.where("toxic = 0"))
    return calibrate(model, judged)


def calibrate(model: ToxicityModel, judged: DataFrame) -> ToxicityModel:
    """Fit the size of clean extremes and the curve from excess to probability on `judged` (text, toxic)."""
    # The mean of an extreme-value distribution lies Euler's constant above its mode.
    mean = excesses(judged.where("toxic = 0"), model).agg(F.avg("excess")).first()[0]
    model.scale = exp(mean - 0.5772) if mean is not None else 1.0
    found = excesses(judged, model, "toxic")
    bins = found.groupBy(F.round(steepness(F.col("excess")) * 16).alias("bin")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toArrow()
    model.odds = logistic_curve(bins["bin"].to_numpy() / 16, bins["toxic"].to_numpy().astype(float), bins["n"].to_numpy(), model.base)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, `score`, the probability of toxic text, and its `passages`."""
    start, slope = model.odds
    found = excesses(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model, "doc_id")
    return found.select("doc_id", (1 / (1 + F.exp(-(start + slope * steepness(F.col("excess")))))).alias("score"), "passages")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every stored document, learnt from the labelled four fifths of them.

    A document is held out from learning if the CRC-32 of its id as text can be divided by 5.
    """
    documents, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    part = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5
    model = learn_toxicity(documents, labels.where(part != 0), part == 4)
    scores = score_toxicity(documents, model)
    return scores.select("doc_id", F.coalesce(part == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
