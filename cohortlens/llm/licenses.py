"""License notices in documents, found by voting on offset diagonals.

Templates are short notices. Every run of k consecutive words of every document is looked up among the
runs of the templates. A hit at word p of the document and word t of a template votes for the diagonal
p - t. A copy of the notice gives many votes on one diagonal; a copy with a word added or left out gives
two neighbouring diagonals, which are merged. A span counts if its votes cover enough of the template.

Phrases of one run must stand word for word and are reported at every place.

Runs that no template has are dropped inside the scan, so only possible hits reach the join.

Defined cases: a null text is empty and has no notice; equal rows stay separate rows; an empty table gives no
row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.hashindex import HashIndex
from cohortlens.llm.textscan import ALPHANUMERIC, ngrams, scan, slices, texts_of
from cohortlens.sources.tables import read_table

#: Phrases whose every place is reported, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "no rights reserved this work is in the public domain": "public-domain",
}

RUN_WORDS = 3
#: Diagonals of a notice that are at most so far apart are one span.
NEAR_DIAGONALS = 2
#: The share of a notice's words that its span must cover.
LEAST_COVERAGE = 0.8

SCANNED = "row long, doc_id long, n_words long, hits array<struct<place:int,run:long>>"


def template_runs(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple]:
    """(run, template, at, size, words, label, phrase) for every run of words of every template."""
    out = []
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        words = scan(texts_of(pa.array([text])), ALPHANUMERIC)
        count = len(words.hashes)
        size = count if number < len(phrases) else min(RUN_WORDS, count)
        runs, at = ngrams(words, size)
        out += [(int(run), number, int(place), size, count, label, number < len(phrases)) for run, place in zip(runs.view(np.int64), at, strict=True)]
    return out


def scan_runs(runs: list[tuple]):
    """Finds the runs of words of whole texts that some template has."""
    sizes = sorted({x[3] for x in runs})
    wanted = {size: HashIndex(np.unique(np.array([x[0] for x in runs if x[3] == size], np.int64)).view(np.uint64)) for size in sizes}

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for begin, end, texts in slices(batch["text"]):
                words = scan(texts, ALPHANUMERIC)
                found = []
                for size, index in wanted.items():
                    hashes, at = ngrams(words, size)
                    hit = np.flatnonzero(index.find(hashes) >= 0)
                    found.append((at[hit], hashes[hit]))
                at, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(at, kind="stable")
                at, hashes = at[order], hashes[order]
                text = np.searchsorted(words.first, at, side="right") - 1
                hits = pa.StructArray.from_arrays([pa.array((at - words.first[text]).astype(np.int32)), pa.array(hashes.view(np.int64))], ["place", "run"])
                yield pa.record_batch({
                    "row": pa.array(row + np.arange(len(texts))),
                    "doc_id": batch["doc_id"][begin:end],
                    "n_words": pa.array(words.counts.astype(np.int64)),
                    "hits": pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.first).astype(np.int32)), hits),
                })
                row += len(texts)

    return find


def notice_spans(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """The notices of `documents` (doc_id, text), and one row with a null label where there is none.

    Returns row (a number for each input row), doc_id, n_words, label, phrase, first_word, last_word, coverage.
    """
    runs = template_runs(phrases, notices)
    templates = documents.sparkSession.createDataFrame(runs, "run long, template int, at int, size int, words int, label string, phrase boolean")
    scanned = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan_runs(runs), SCANNED)
    hits = scanned.select("row", "doc_id", "n_words", F.inline_outer("hits"))
    votes = hits.join(F.broadcast(templates), "run", "left").withColumn("diagonal", F.col("place") - F.col("at")).repartition("row")

    kind = ["row", "doc_id", "n_words", "template", "size", "words", "label", "phrase"]
    diagonals = votes.groupBy(*kind, "diagonal").agg(F.collect_set("at").alias("at"), F.min("place").alias("first"), F.max("place").alias("last"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > NEAR_DIAGONALS)
    merged = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(along))
    merged = merged.groupBy(*kind, "span").agg(F.flatten(F.collect_list("at")).alias("at"), F.min("first").alias("first"), F.max("last").alias("last"))
    covered = F.size(F.expr("array_distinct(flatten(transform(at, x -> sequence(x, x + size - 1))))"))
    spans = merged.withColumn("coverage", F.when(F.col("template").isNotNull(), covered / F.col("words")))
    long = F.col("last") + F.col("size") - F.col("first") > F.col("words") + NEAR_DIAGONALS
    good = (F.col("coverage") >= LEAST_COVERAGE) & ~long
    pick = lambda name: F.when(good, F.col(name)).alias(name)
    return spans.select("row", "doc_id", "n_words", pick("label"), pick("phrase"), F.when(good, F.col("first")).alias("first_word"), F.when(good, F.col("last") + F.col("size") - 1).alias("last_word"), pick("coverage"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels and places of the license notices of every stored document.

    `score` is the largest share of a notice that was found, 1 for a phrase and 0 without any.
    """
    labels = lambda rule: F.array_join(F.array_sort(F.collect_set(F.when(rule, F.col("label")))), ",")
    start = F.when(F.col("phrase"), F.col("first_word").cast("long"))
    return notice_spans(read_table(spark, base_dir, "documents")).groupBy("row", "doc_id", "n_words").agg(
        F.count_if("phrase").alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        labels(F.col("phrase")).alias("base_labels"), labels(F.lit(True)).alias("labels"), F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"),
    ).drop("row")
