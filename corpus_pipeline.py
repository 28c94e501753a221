"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept, and its result is stored before the next
one starts, so a lost executor or a stopped run costs one stage at most. All stages but the last
return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import contaminated, stored_benchmark
from cohortlens.llm.line_dedup import remove_boilerplate
from cohortlens.llm.near_duplicates import near_duplicates
from cohortlens.llm.packing import packed_documents
from cohortlens.llm.quality import judge_quality, trusted_documents
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity lies within the limits of their language."""
    return _without(docs, judge_quality(docs, trusted_documents(spark, sf_dir)).where("not kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many sites share."""
    clean = remove_boilerplate(docs).select(docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one row of each document with an id and a text."""
    kept = _without(docs, near_duplicates(docs).where("not kept"))
    single = F.when(F.col("doc_id").isNull() | F.col("text").isNull(), F.monotonically_increasing_id())
    return kept.withColumn("_single", single).dropDuplicates(["doc_id", "text", "_single"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, contaminated(docs, stored_benchmark(spark, sf_dir)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
