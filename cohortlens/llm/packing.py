"""Packing of a corpus into training sequences: concatenate all documents and cut fixed windows.

A first pass encodes every document and stores its ids with its place in its partition. The token
totals of the partitions, summed up in order, give every partition its place in the whole stream. A
second pass cuts the stream every `length` tokens. Only the last sequence can be short, so at most
`length - 1` tokens of a corpus are padding. Each piece is a boundary record: it says which part of
which document stands where in which sequence.

Defined cases: a null text is empty and gives the end id alone; repeated documents are packed as often
as they occur; an empty table gives no piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.encoding import encoder, read_tokenizer, vocabulary_size
from cohortlens.llm.textscan import slices
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

SEQUENCE_TOKENS = 2048

ENCODED = "part int, start_in_part long, doc_id long, n_tokens long, ids binary"
PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def binary_column(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """Consecutive cuts of an array as binary values, without a copy of each."""
    ends = (bounds - bounds[0]) * data.itemsize
    if ends[-1] >= 1 << 31:
        raise ValueError("a batch of ids is larger than 2 GB; lower spark.sql.execution.arrow.maxRecordsPerBatch")
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[bounds[0] : bounds[-1]]))])


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The ids of each document as binary, with the tokens that stand before it in its partition."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, used = TaskContext.get().partitionId(), 0
        for batch in batches:
            for begin, end, texts in slices(batch["text"]):
                ids, bounds = encoder(tokenizer).encode(texts, end_id)
                yield pa.record_batch({
                    "part": pa.array(np.full(len(texts), part, np.int32)),
                    "start_in_part": pa.array(used + bounds[:-1]),
                    "doc_id": batch["doc_id"][begin:end],
                    "n_tokens": pa.array(np.diff(bounds)),
                    "ids": binary_column(bounds, ids),
                })
                used += int(bounds[-1])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED)


def pack(documents: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of `documents` (doc_id, text) in sequences of `length` tokens.

    A piece is a run of one document's ids: it begins at `start` in the document and at `offset` in the
    sequence. `ids` are little-endian unsigned 32-bit integers.
    """
    width = np.dtype("<u2" if vocabulary_size(tokenizer) <= 1 << 16 else "<u4")
    encoded = materialize(encode_documents(documents, tokenizer, end_id), "encoded-documents")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["n_tokens"].to_numpy()
            if not len(counts):
                continue
            begin = batch["part_start"].to_numpy() + batch["start_in_part"].to_numpy()
            last = (begin + counts - 1) // length
            pieces = last - begin // length + 1
            row = np.repeat(np.arange(len(counts)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = begin[row] // length + number
            at = np.maximum(begin[row], sequence * length)
            end = np.minimum((begin + counts)[row], (sequence + 1) * length)
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), width).astype("<u4")
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(row)),
                "start": pa.array(at - begin[row]),
                "length": pa.array(end - at),
                "doc_tokens": pa.array(counts[row]),
                "sequence_id": pa.array(sequence),
                "offset": pa.array(at - sequence * length),
                "ids": binary_column(np.concatenate([[0], np.cumsum(end - at)]), ids),
            })

    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    starts = totals.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))
    # One short row per partition: small enough to send to all tasks, so the ids are not shuffled.
    return encoded.join(F.broadcast(starts), "part").select("part_start", "start_in_part", "doc_id", "n_tokens", "ids").mapInArrow(cut, PIECE)


def packed_documents(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of a corpus with checksums instead of ids."""
    pieces = pack(documents, read_tokenizer(tokenizer_file), 1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_corpus(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of the stored corpus."""
    return packed_documents(read_table(spark, base_dir, "documents"), tokenizer_file)
