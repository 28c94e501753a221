"""Toxic passages on made-up texts, with nonsense words in the place of insults."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm.toxicity import learn_toxicity, maximal_segments, score_toxicity

COMMON = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sta", "vo") for b in ("n", "rd", "sh", "tte", "la", "ming")]
INSULTS = ["grobnik", "grobnikor", "grobnikan", "plazzed"]


def best_segments(scores: list[float], low: int, high: int) -> list[tuple[int, int]]:
    """The segment of the highest total, then the same on its left and right."""
    ways = [(sum(scores[i : j + 1]), i, j) for i in range(low, high) for j in range(i, high)]
    if not ways or max(ways)[0] <= 0:
        return []
    _, i, j = max(ways)
    return [*best_segments(scores, low, i), (i, j), *best_segments(scores, j + 1, high)]


def test_linear_scan_finds_all_maximal_segments():
    pick = np.random.default_rng(2)
    for _ in range(300):
        scores = pick.normal(-0.2, 1, pick.integers(0, 25))
        total, places = np.cumsum(scores), np.flatnonzero(scores > 0)
        found = maximal_segments((total - scores)[places].tolist(), total[places].tolist())
        assert [(places[i], places[j]) for i, j in found] == best_segments(scores.tolist(), 0, len(scores))


def text(pick: random.Random, toxic: bool) -> str:
    words = [pick.choice(COMMON) + pick.choice(COMMON) for _ in range(pick.randint(5, 120))]
    for _ in range(3 * toxic):
        words.insert(pick.randint(0, len(words)), pick.choice(INSULTS))
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    pick = random.Random(1)
    rows = [(i, text(pick, i % 5 == 1), int(i % 5 == 1)) for i in range(900)]
    copied = text(pick, True)
    rows += [(i, copied, 1) for i in range(1000, 1300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learnt, rest = table.where("doc_id % 3 > 0 or doc_id >= 1000"), table.where("doc_id % 3 = 0 and doc_id < 1000")
    model = learn_toxicity(learnt.drop("toxic"), learnt.select("doc_id", "toxic"), F.col("doc_id") % 4 == 1)
    long = "kan lord " * 20_000 + "grobnik plazzed grobnikor lord"
    innocent = " ".join(w for w in copied.split() if w not in INSULTS)
    odd = spark.createDataFrame([(None, None), (-1, ""), (-2, " \n"), (-3, long), (-3, long), (-4, innocent)], "doc_id long, text string")
    got = score_toxicity(rest.select("doc_id", "text").unionByName(odd), model).collect()
    assert len(got) == 306 and all(0 <= r.score <= 1 for r in got)
    truth = {i: toxic for i, _, toxic in rows}
    right = [(r.score >= 0.5) == bool(truth[r.doc_id]) for r in got if (r.doc_id or -1) >= 0]
    assert sum(right) >= 0.98 * len(right)
    others = {r.doc_id: r for r in got if (r.doc_id or -1) < 0}
    assert all(others[i].score < 0.5 and not others[i].passages for i in (None, -1, -2)) and others[-4].score < 0.5
    found = others[-3].passages[-1]
    assert others[-3].score > 0.5 and (found.first_word, found.last_word) == (40_000, 40_002)


def test_no_examples(spark):
    texts = spark.createDataFrame([(1, "kan lord"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = learn_toxicity(texts, labels, F.col("doc_id") == 1)
    assert all(not r.passages and 0 <= r.score <= 1 for r in score_toxicity(texts, model).collect())
    assert score_toxicity(texts.limit(0), model).count() == 0
