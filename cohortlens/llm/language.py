"""Language identification of mixed text: scripts, scores for each word, and a Viterbi path.

The script of a word narrows its candidates to the languages written in it. Letter trigrams, counted
over all labelled training texts, score the word for each candidate. The best path through the words
of a text pays a penalty for every change of language, so single odd words don't change the label
and longer passages in another language do. The path gives labelled spans, and the language of most
letters is the text's prediction.

Texts of a batch walk through their words side by side, one numpy step for the n-th words of all.

Defined cases: a null text or one without a letter is `und` with a score of 0; words of a script that no
training text has count as letters without evidence; without training texts everything is `und`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.textscan import ALPHANUMERIC, LOWER, Texts, Words, scan, slices
from cohortlens.sources.tables import read_table

UNKNOWN = "und"
FEATURE_BITS = 16
#: Cost of a change of language, in units of log-likelihood.
SWITCH_PENALTY = 12.0
#: A language is a candidate for a script that at least this share of its training words have.
LEAST_SCRIPT_SHARE = 0.01

#: First code point of ranges of letters, and their scripts.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"), (0x0700, "other"),
    (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x30000, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_RANGE_STARTS = np.array([first for first, _ in SCRIPT_RANGES])
_RANGE_SCRIPTS = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])

LETTERS = ALPHANUMERIC.copy()
LETTERS[48:58] = False

SPAN = "array<struct<first_word:int,last_word:int,lang:string>>"


@dataclass
class LanguageModel:
    """Log-probabilities of features by language, and which languages a script allows."""

    languages: list[str]
    weights: np.ndarray
    allowed: np.ndarray


def word_features(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, a trigram feature for each of their bytes, where each word's features begin, and scripts."""
    words = scan(texts, LETTERS)
    data = LOWER[texts.data]
    inside = np.zeros(len(data) + 2, np.uint32)
    inside[1:-1] = np.where(LETTERS[data], data, 0)
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[words.starts], after[words.ends - 1] = 0, 0
    code = (before << 16 | inside[1:-1] << 8 | after) * np.uint32(0x9E3779B1)
    features = (code >> np.uint32(32 - FEATURE_BITS))[LETTERS[data]]
    begins = np.concatenate([[0], np.cumsum(words.ends - words.starts)])[:-1]
    padded = np.concatenate([texts.data, np.zeros(3, np.uint8)]).astype(np.int64)
    a, b, c, d = (padded[words.starts + i] for i in range(4))
    low = [b & 63, c & 63, d & 63]
    point = np.select([a < 0x80, a < 0xE0, a < 0xF0], [a, (a & 31) << 6 | low[0], (a & 15) << 12 | low[0] << 6 | low[1]], (a & 7) << 18 | low[0] << 12 | low[1] << 6 | low[2])
    return words, features, begins, _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, point, side="right") - 1]


def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language of a task has each feature, and, from 2^16 on, each script."""
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((1 << FEATURE_BITS) + len(SCRIPTS), np.int64))
    for batch in batches:
        for begin, end, texts in slices(batch["text"]):
            words, features, begins, scripts = word_features(texts)
            names, of_text = np.unique(np.array(batch["lang"][begin:end].to_pylist(), dtype=object), return_inverse=True)
            of_word = of_text[words.text_of]
            of_feature = np.repeat(of_word, words.ends - words.starts)
            for i, name in enumerate(names):
                counts[name][: 1 << FEATURE_BITS] += np.bincount(features[of_feature == i], minlength=1 << FEATURE_BITS)
                counts[name][1 << FEATURE_BITS :] += np.bincount(scripts[of_word == i], minlength=len(SCRIPTS))
    for name, own in counts.items():
        seen = np.flatnonzero(own)
        yield pa.record_batch({"lang": pa.array([name] * len(seen), pa.string()), "feature": pa.array(seen), "n": pa.array(own[seen])})


def train(texts: DataFrame) -> LanguageModel:
    """A model of all `texts` (text, lang) with a language. It has 2^16 weights for each language."""
    known = texts.where("text is not null and lang is not null").select("text", "lang")
    counts = known.mapInArrow(count_features, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((len(languages), (1 << FEATURE_BITS) + len(SCRIPTS)))
    table[np.searchsorted(np.array(languages, dtype=object), np.array(counts["lang"].to_pylist(), dtype=object)), counts["feature"].to_numpy()] = counts["n"].to_numpy()
    uses, scripts = table[:, : 1 << FEATURE_BITS] + 0.5, table[:, 1 << FEATURE_BITS :]
    allowed = scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, np.log(uses / uses.sum(axis=1, keepdims=True)).T.astype(np.float32), allowed.T)


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word on the best path of each text; rows first[i] to first[i + 1] are text i."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, counts = first[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), side="left")
    total = np.zeros((len(order), scores.shape[1]), np.float64)
    stays, leaders = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    for step, n in enumerate(active):
        rows, now = begin[:n] + step, total[:n]
        if step:
            leader = now.argmax(axis=1)
            switched = now[np.arange(n), leader][:, None] - penalty
            stays[rows], leaders[rows] = now >= switched, leader
            now = np.maximum(now, switched)
        total[:n] = now + scores[rows]
    out = np.zeros(len(scores), np.int16)
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        rows = begin[: active[step]] + step
        own = state[: active[step]]
        out[rows] = own
        if step:
            state[: active[step]] = np.where(stays[rows, own], own, leaders[rows])
    return out


def _predict(model: LanguageModel, texts: Texts) -> tuple[list[str], np.ndarray, pa.Array]:
    words, features, begins, scripts = word_features(texts)
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    if not len(words.hashes) or not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), pa.array([[]] * len(texts), pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("lang", pa.string())])))
    scores = np.stack([np.add.reduceat(weights[features], begins) for weights in np.ascontiguousarray(model.weights.T)], axis=1)
    allowed = model.allowed[scripts]
    scores = np.where(allowed, scores, scores.min(axis=1, keepdims=True) - SWITCH_PENALTY)
    scores[~allowed.any(axis=1)] = 0
    path = best_path(scores, words.first)
    letters = np.zeros((len(texts), len(model.languages)), np.int64)
    np.add.at(letters, (words.text_of, path), words.ends - words.starts)
    best, total = letters.argmax(axis=1), letters.sum(axis=1)
    begins_span = np.ones(len(path), bool)
    begins_span[1:] = path[1:] != path[:-1]
    begins_span[words.first[:-1][words.counts > 0]] = True
    begin = np.flatnonzero(begins_span)
    end = np.append(begin[1:], len(path))
    origin = words.first[words.text_of[begin]]
    spans = pa.StructArray.from_arrays([pa.array((begin - origin).astype(np.int32)), pa.array((end - 1 - origin).astype(np.int32)), pa.array(names[path[begin]], pa.string())], ["first_word", "last_word", "lang"])
    offsets = pa.array(np.searchsorted(begin, words.first).astype(np.int32))
    return names[np.where(total > 0, best, -1)].tolist(), letters.max(axis=1) / np.maximum(total, 1), pa.ListArray.from_arrays(offsets, spans)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, lang_pred, the share of letters in it, and spans."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.if_else(pc.match_substring_regex(batch["text"], r"\p{L}"), batch["text"], "")
            for begin, end, texts in slices(lettered, 8 << 20):
                languages, share, spans = _predict(shared.value, texts)
                yield pa.record_batch({"doc_id": batch["doc_id"][begin:end], "lang_pred": pa.array(languages, pa.string()), "score": pa.array(share), "spans": spans})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, lang_pred string, score double, spans {SPAN}")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every stored document, learnt from the labelled three quarters of them.

    A document is held out from training if the CRC-32 of its id as text leaves 2 when divided by 4.
    """
    documents = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))
    model = train(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
