"""Continuous intake load: upload files land in a folder and are loaded as they arrive.

The job is a Structured Streaming query over the landing folder. Each
micro-batch parses its lines and writes all of them to
``<output>/load_batch=<id>``. Which uploads count is decided when the table is
read: ``read_intake_table`` joins the stored lines with the manifest
(``upload_batches``) as it stands then and keeps the earliest loaded upload of
each file, as the batch load does. So an upload whose manifest entry arrives
late, or an original that arrives after its resend, is neither lost nor
counted twice.

A write replaces only the folder of its own batch id. Spark's checkpoint
records which landing files belong to which batch id, so a batch that is
replayed after a stop or a lost executor rewrites exactly the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlens.sources.intake import chosen_uploads, parse_lines
from cohortlens.sources.store import path_exists
from cohortlens.study import STUDY_COLUMNS

LOADED_COLUMNS = ("upload_id", "line_no", "site_id", "received_at", *STUDY_COLUMNS)


def intake_schema() -> StructType:
    """Schema of raw intake lines: ids and the 26 study columns as text."""
    fields = [StructField("upload_id", LongType()), StructField("line_no", LongType())]
    fields += [StructField(c, StringType()) for c in STUDY_COLUMNS]
    return StructType(fields)


def load_micro_batch(lines: DataFrame, batch_id: int, output_dir: str) -> None:
    """Parse and store all lines of one micro-batch (idempotent per ``batch_id``)."""
    parse_lines(lines).write.mode("overwrite").parquet(f"{output_dir}/load_batch={batch_id}")


def start_intake_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading upload files (parquet) that land in ``landing_dir``.

    ``available_now`` processes what has landed and stops; otherwise the
    query runs with ``processing_time`` triggers until stopped.  The query's
    progress is checkpointed under ``checkpoint_dir``.
    """
    reader = spark.readStream.schema(intake_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.parquet(landing_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_micro_batch(batch, batch_id, output_dir)

    writer = (
        lines.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/progress")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_intake_table(spark: SparkSession, output_dir: str, manifest_path: str) -> DataFrame:
    """The typed intake table: the stored lines of the uploads that count by the current manifest."""
    lines = spark.read.parquet(output_dir) if path_exists(spark, output_dir) else parse_lines(spark.createDataFrame([], intake_schema()))
    return lines.join(chosen_uploads(spark.read.parquet(manifest_path)), "upload_id").select(*LOADED_COLUMNS)
