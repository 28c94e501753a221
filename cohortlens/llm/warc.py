"""WARC archives in Zstandard: a writer that stores repeated payloads once, and a reader that checks records.

An archive starts with a skippable frame that holds a dictionary, and every record is a frame of its
own. Short pages of one crawl have much in common, so the dictionary, trained on a bounded sample of
them, is what makes small frames compress well.

Archives are written and read by tasks. A task sorts its records and names its archives by its
partition, so a repeated task replaces its files by equal ones.

Defined cases: a null payload is empty; a null page id or URL is written as `-`; pages with equal ids
stay separate records; an empty table gives no archive. A damaged record comes back as a row with its
`error` set, and reading goes on where the next frame can be found.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.files import write_file
from cohortlens.session import materialize, scratch_path
from cohortlens.sources.tables import read_table

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"

#: An archive is closed once it is so large.
ARCHIVE_BYTES = 16 << 20
#: Equal payloads of at least so many bytes are stored once.
LEAST_REVISIT_BYTES = 1000
SAMPLE_PAGES = 500
SAMPLE_BYTES = 20_000
DICTIONARY_BYTES = 64 << 10
FEED_BYTES = 16 << 10

RECORD = (
    "archive string, record_no int, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, error string"
)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for payloads like `samples`; without enough of them their own bytes serve as one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def dictionary_frame(dictionary: bytes) -> bytes:
    return struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary


def _uri(text: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text) if text else "-"


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit of `refers_to` that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {_uri(uri)}"]
    head.append(f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}")
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(lines: list[bytes]) -> dict[str, str]:
    return {name.decode("utf-8", "replace").strip().lower(): value.decode("utf-8", "replace").strip() for name, _, value in (x.partition(b":") for x in lines)}


def parse_record(raw: bytes) -> dict:
    """The fields of one record; raises ValueError where its headers or lengths are wrong."""
    head, found, rest = raw.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not found or not lines[0].startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    fields = _fields(lines[1:])
    missing = [x for x in ("warc-type", "warc-record-id", "warc-date", "content-length") if x not in fields]
    if missing:
        raise ValueError(f"missing header {missing[0]}")
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("the block's length differs from its header")
    out = {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
    payload, size = rest[:-4], None
    if fields.get("content-type", "").startswith("application/http"):
        http, found, payload = payload.partition(b"\r\n\r\n")
        size = _fields(http.split(b"\r\n")[1:]).get("content-length")
        if not found or size is not None and not size.isdigit():
            raise ValueError("no HTTP header")
    revisit = out["record_type"] == "revisit"
    if size is not None and not revisit and int(size) != len(payload):
        raise ValueError("the payload's length differs from its HTTP header")
    digest = fields.get("warc-payload-digest", "")
    name, _, value = digest.partition(":")
    stated = base64.b32decode(value).hex() if name == "sha1" and len(value) == 32 else value.lower() or None
    if not revisit:
        own = hashlib.sha1(payload).hexdigest()
        if name == "sha1" and stated != own:
            raise ValueError("the payload differs from its digest")
        stated = own
    return out | {"payload_digest": stated, "payload_bytes": int(size) if size is not None else len(payload), "payload": None if revisit else payload}


def read_archive(raw: bytes) -> Iterator[dict]:
    """The records of one archive, each decoded from its own frame."""
    at, dictionary = 0, None
    if len(raw) >= 8 and struct.unpack_from("<I", raw)[0] == DICTIONARY_MAGIC:
        at = 8 + struct.unpack_from("<I", raw, 4)[0]
        content = raw[8:at]
        dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompressobj().decompress(content) if content.startswith(FRAME_MAGIC) else content)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while at < len(raw):
        try:
            frame, parts, place = reader.decompressobj(), [], at
            while not frame.eof and place < len(raw):
                parts.append(frame.decompress(raw[place : place + FEED_BYTES]))
                place += FEED_BYTES
            if not frame.eof:
                raise ValueError("the archive ends inside a record")
            at = min(place, len(raw)) - len(frame.unused_data)
            yield parse_record(b"".join(parts)) | {"error": None}
        except (ValueError, zstandard.ZstdError) as error:
            yield {"error": str(error)}
            if isinstance(error, zstandard.ZstdError) or not frame.eof:
                at = raw.find(FRAME_MAGIC, at + 1)
                if at < 0:
                    return


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write `pages` (page_id, url, html) to archives in `folder`; returns a row per archive.

    Of equal payloads of at least 1,000 bytes the page with the largest id is stored as a response, and
    the others refer to it.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    sample = rows.orderBy(F.xxhash64("page_id")).limit(SAMPLE_PAGES).select(F.substring("html", 1, SAMPLE_BYTES)).toArrow()
    start = dictionary_frame(train_dictionary([x.as_py().encode() for x in sample.column(0) if len(x.as_py())]))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    long = rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
    first = long.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size = TaskContext.get().partitionId(), 0, [start], 0
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(start[8:]))

        def close() -> pa.RecordBatch:
            name = f"{part:08d}-{number:06d}.warc.zst"
            write_file(folder, name, b"".join(held))
            return pa.record_batch({"archive": [name], "records": pa.array([len(held) - 1], pa.int64())})

        for batch in batches:
            for page, url, html, original in zip(*(batch[x] for x in ("page_id", "url", "html", "original")), strict=True):
                name, target = page.as_py(), original.as_py()
                refers = f"urn:page:{target}" if target is not None and target != name else None
                record = record_bytes(f"urn:page:{'-' if name is None else name}", url.as_py(), html.as_py().encode(), refers, date)
                held.append(packer.compress(record))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    number, held, size = number + 1, [start], 0
        if len(held) > 1:
            yield close()

    joined = rows.join(first, "digest", "left").select("page_id", "url", "html", "original").sortWithinPartitions("page_id", "url", "html")
    return materialize(joined.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in `folder`."""
    schema = pa.schema([
        ("archive", pa.string()), ("record_no", pa.int32()), ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
        ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("error", pa.string()),
    ])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, raw in zip(batch["path"], batch["content"], strict=True):
                held, size = [], 0
                for number, record in enumerate(read_archive(raw.as_py())):
                    held.append({"archive": path.as_py().rpartition("/")[2], "record_no": number} | record)
                    size += len(record.get("payload") or b"")
                    if size >= 8 << 20 or len(held) >= 5000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("path", "content").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the stored pages, read the archives back, and say per page how its record was stored."""
    folder = scratch_path(spark, "warc")
    if write_archives(read_table(spark, base_dir, "pages"), folder).isEmpty():
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    page = lambda name: F.expr(f"try_cast(substring_index({name}, ':', -1) as long)")
    return read_archives(spark, folder).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "error")
