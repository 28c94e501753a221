"""Token ids of a corpus in wavelet-matrix files, in ascending order of document.

Documents are dealt into ranges of their ids. Each range is encoded, ordered and written by one task
as files of a bounded number of tokens. A file holds the table of its documents and one wavelet
matrix, so a reader can fetch a token, count an id or find its occurrences from that file alone.

Defined cases: a null text is empty and gives the end id alone; a null document id sorts first;
repeated ids stay separate rows; an empty table gives no file and no row.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.encoding import encoder, read_tokenizer
from cohortlens.llm.files import write_file
from cohortlens.llm.textscan import slices
from cohortlens.llm.wavelet import WaveletMatrix
from cohortlens.session import materialize, scratch_path
from cohortlens.sources.tables import read_table

#: A file is closed once it holds so many tokens.
FILE_TOKENS = 2_000_000

MANIFEST = "file string, documents long, tokens long"
DOCUMENT = "doc_id long, file string, start_in_file long, n_tokens long, ids binary"


def pack_file(doc_ids: pa.Array, bounds: np.ndarray, ids: np.ndarray) -> bytes:
    """One file: the size of the document table, the table, and the wavelet matrix of all ids."""
    table = io.BytesIO()
    batch = pa.record_batch({"doc_id": doc_ids, "end": pa.array(bounds[1:])})
    with pa.ipc.new_stream(table, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return len(table.getvalue()).to_bytes(8, "little") + table.getvalue() + WaveletMatrix.build(ids).to_bytes()


def open_file(raw: bytes) -> tuple[pa.Array, np.ndarray, WaveletMatrix]:
    """The document ids, the bounds of their tokens, and the wavelet matrix of a file."""
    size = int.from_bytes(raw[:8], "little")
    table = pa.ipc.open_stream(raw[8 : 8 + size]).read_all().combine_chunks()
    bounds = np.concatenate([[0], table["end"].to_numpy()])
    return table["doc_id"].combine_chunks(), bounds, WaveletMatrix.from_bytes(memoryview(raw)[8 + size :])


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Write `documents` (doc_id, text) to `folder`; returns one row per file, named in ascending order."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            counts = np.concatenate([x[1] for x in held])
            name = f"{part:08d}-{number:06d}.tokens"
            bounds = np.concatenate([[0], np.cumsum(counts)])
            write_file(folder, name, pack_file(pa.concat_arrays([x[0] for x in held]), bounds, np.concatenate([x[2] for x in held])))
            held.clear()
            return pa.record_batch({"file": [name], "documents": pa.array([len(counts)], pa.int64()), "tokens": pa.array([bounds[-1]], pa.int64())})

        for batch in batches:
            for begin, end, texts in slices(batch["text"]):
                ids, bounds = encoder(tokenizer).encode(texts, end_id)
                held.append((batch["doc_id"][begin:end], np.diff(bounds), ids))
                if sum(len(x[2]) for x in held) >= FILE_TOKENS:
                    yield close()
                    number += 1
        if held:
            yield close()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(write, MANIFEST), "token-files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of all files in `folder`; ids are little-endian unsigned 32-bit integers."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, raw in zip(batch["path"], batch["content"], strict=True):
                doc_ids, bounds, matrix = open_file(raw.as_py())
                ids = matrix.decode().astype("<u4")
                for at in range(0, len(doc_ids), 1000):
                    cut = bounds[at : at + 1001]
                    own = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cut) - 1, [None, pa.py_buffer(4 * (cut - cut[0])), pa.py_buffer(ids[cut[0] : cut[-1]])])
                    yield pa.record_batch({
                        "doc_id": doc_ids[at : at + 1000],
                        "file": pa.array([path.as_py().rpartition("/")[2]] * len(own)),
                        "start_in_file": pa.array(cut[:-1]),
                        "n_tokens": pa.array(np.diff(cut)),
                        "ids": own.cast(pa.binary()),
                    })

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
    return files.select("path", "content").mapInArrow(read, DOCUMENT)


def corpus_tokens(documents: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Write the token files, read them back, and add where each document starts in the whole corpus."""
    written = write_token_files(documents, tokenizer, end_id, folder)
    if written.isEmpty():
        return documents.sparkSession.createDataFrame([], f"{DOCUMENT}, start long")
    before = F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = written.select("file", F.coalesce(before, F.lit(0)).alias("file_start"))
    # One short row per file: small enough to send to all tasks, so the tokens are not shuffled.
    return read_token_files(documents.sparkSession, folder).join(F.broadcast(starts), "file").withColumn("start", F.col("file_start") + F.col("start_in_file")).drop("file_start")


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document of the stored corpus: its first position, its number of tokens and a checksum of its ids."""
    tokens = corpus_tokens(read_table(spark, base_dir, "documents"), read_tokenizer(tokenizer_file), 2, scratch_path(spark, "corpus-tokens"))
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
