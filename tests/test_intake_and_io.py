"""Intake parsing, batch and stream loads, CSV round trip and stored-table reuse."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.sources.csv import csv_scan, csv_sink
from cohortlens.plans.cohort import clean_cohort, clean_csv
from cohortlens.sources.intake import audit_uploads, bad_field, load_lines, parse_lines
from cohortlens.sources.store import load_or_build
from cohortlens.sources.tables import read_table
from cohortlens.functions.text import parse_double, parse_integral
from cohortlens.streaming import read_intake_table, start_intake_stream
from cohortlens.study import STUDY_COLUMNS


def _line(upload_id: int, line_no: int, **fields) -> dict:
    row = {"upload_id": upload_id, "line_no": line_no}
    row.update({c: "1" for c in STUDY_COLUMNS})
    row.update({"gender": "Female", "ethnicity": "Asian", "smoking_status": "Never",
                "income_level": "Low", "employment_status": "Employed"})
    row.update(fields)
    return row


def _lines_df(spark, rows):
    cols = ["upload_id", "line_no", *STUDY_COLUMNS]
    schema = "upload_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in STUDY_COLUMNS)
    # Columns are given in reverse order to show that fields bind by name.
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    return df.select(*reversed(df.columns))


def test_parse_tokens_numbers_and_quotes(spark):
    # Field text made up for the test: missing tokens, junk and number forms.
    rows = [
        _line(1, 1, age="1e2", bmi=" 27.5 ", diet_score='"6.5"', gender=' "Male" ', hba1c="NA"),
        _line(1, 2, age="12.0", bmi="12,5", diet_score="inf", gender='"Female "', hba1c="1d"),
        _line(1, 3, age="2.5", bmi="0x1A", diet_score="-nan", gender="N/A", hba1c=".5"),
        _line(1, 4, age="-7", bmi="5 kg", diet_score="+3.", gender="", hba1c="1.#QNAN"),
    ]
    got = {r["line_no"]: r for r in parse_lines(_lines_df(spark, rows)).collect()}
    assert [got[i]["age"] for i in (1, 2, 3, 4)] == [100, 12, None, -7]
    assert [got[i]["bmi"] for i in (1, 2, 3, 4)] == [27.5, None, None, None]
    assert [got[i]["diet_score"] for i in (1, 2, 3, 4)] == [6.5, None, None, 3.0]
    assert [got[i]["gender"] for i in (1, 2, 3, 4)] == [' "Male" ', "Female ", None, None]
    assert [got[i]["hba1c"] for i in (1, 2, 3, 4)] == [None, None, 0.5, None]


def _manifest(spark, rows):
    return spark.createDataFrame(
        [(u, s, datetime.datetime(2024, 1, d), f, n, st) for u, s, d, f, n, st in rows],
        "upload_id bigint, site_id bigint, received_at timestamp, file_name string, declared_rows bigint, status string",
    )


MANIFEST = [
    (10, 1, 5, "a.csv", 2, "loaded"),   # original
    (11, 1, 9, "a.csv", 2, "loaded"),   # resend of a.csv: skipped
    (20, 2, 3, "b.csv", 1, "failed"),   # failed original
    (21, 2, 4, "b.csv", 1, "loaded"),   # first loaded copy of b.csv: kept
    (30, 3, 2, "c.csv", 5, "loaded"),   # declares more lines than it has
]
LINES = [(10, 1), (10, 2), (11, 1), (11, 2), (20, 1), (21, 1), (30, 1), (99, 1)]


def test_batch_load_keeps_first_loaded_copy(spark):
    lines = _lines_df(spark, [_line(u, n) for u, n in LINES])
    got = sorted((r["upload_id"], r["line_no"]) for r in load_lines(lines, _manifest(spark, MANIFEST)).collect())
    assert got == [(10, 1), (10, 2), (21, 1), (30, 1)]


def test_audit_flags_resends_counts_and_bad_fields(spark):
    rows = [_line(u, n) for u, n in LINES]
    rows[0]["bmi"] = "abc"  # one unparseable numeric field
    rows[0]["gender"] = "abc"  # text is never a bad field
    got = {r["upload_id"]: r for r in audit_uploads(_lines_df(spark, rows), _manifest(spark, MANIFEST)).collect()}
    assert sorted(got) == [10, 11, 20, 21, 30]
    assert got[10]["bad_fields"] == 1 and got[11]["bad_fields"] == 0
    assert [got[u]["resend"] for u in (10, 11, 20, 21, 30)] == [False, True, False, True, False]
    assert got[30]["lines_present"] == 1 and got[30]["count_ok"] is False and got[10]["count_ok"] is True


def test_stream_restarts_without_loss_or_repeats(spark):
    run = tempfile.mkdtemp(prefix="intake-stream-")
    early, complete = os.path.join(run, "early"), os.path.join(run, "complete")
    _manifest(spark, MANIFEST[1:4]).write.parquet(early)
    landing, output, checkpoint = (os.path.join(run, p) for p in ("landing", "loaded", "checkpoint"))
    lines = _lines_df(spark, [_line(u, n) for u, n in LINES])
    # The resend (11) lands before its original (10); the stream is stopped and restarted between waves.
    waves = [[11, 30], [10, 20], [21, 99]]
    for wave in waves:
        lines.where(F.col("upload_id").isin(wave)).repartition(len(wave), "upload_id") \
            .write.mode("append").parquet(landing)
        start_intake_stream(spark, landing, output, checkpoint, max_files_per_trigger=1) \
            .awaitTermination()
    # A run with nothing new must not repeat rows.
    start_intake_stream(spark, landing, output, checkpoint).awaitTermination()
    # Entries that are missing from the manifest at first only take effect once they arrive.
    first = sorted((r["upload_id"], r["line_no"]) for r in read_intake_table(spark, output, early).collect())
    assert first == [(11, 1), (11, 2), (21, 1)]
    _manifest(spark, MANIFEST).write.parquet(complete)
    streamed = sorted((r["upload_id"], r["line_no"]) for r in read_intake_table(spark, output, complete).collect())
    batch = sorted((r["upload_id"], r["line_no"]) for r in load_lines(lines, _manifest(spark, MANIFEST)).collect())
    assert streamed == batch


def test_csv_round_trip_and_missing_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame([(1, 2.5, " padded ", 'say "hi"'), (2, None, None, "NA")],
                               "id bigint, x double, s string, q string")
    csv_sink(df, os.path.join(folder, "t"))
    back = csv_scan(spark, os.path.join(folder, "t"))
    assert dict(back.dtypes) == {"id": "bigint", "x": "double", "s": "string", "q": "string"}
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, 2.5, " padded ", 'say "hi"'), (2, None, None, None)]


def test_stored_table_is_built_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "t")
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    assert load_or_build(spark, path, build).count() == 3
    assert load_or_build(spark, path, build).count() == 3
    assert len(calls) == 1
    load_or_build(spark, path, build, refresh=True)
    assert len(calls) == 2


def test_stored_csv_keeps_padding_and_missing_values(spark, tmp_path):
    rows = [(1, "Female ", None, "two\nlines"), (2, None, 0.5, "b")]
    build = lambda: spark.createDataFrame(rows, "id long, s string, x double, t string")
    assert sorted(map(tuple, load_or_build(spark, str(tmp_path / "t"), build, "csv").collect())) == rows


def test_raw_csv_becomes_the_cleaned_table(spark, small_dir, tmp_path):
    raw, clean = str(tmp_path / "raw"), str(tmp_path / "clean")
    with pytest.raises(FileNotFoundError):
        clean_csv(spark, raw, clean)
    csv_sink(read_table(spark, small_dir, "patient_records").drop("clinician_note"), raw)
    got, want = clean_csv(spark, raw, clean), clean_cohort(spark, small_dir)
    assert got.dtypes == want.dtypes and got.exceptAll(want).isEmpty() and got.count() == want.count()
    assert clean_csv(spark, raw, clean).inputFiles() == got.inputFiles()


def test_large_csv_files_are_split(spark, tmp_path):
    csv_sink(spark.range(20_000).withColumn("x", F.col("id") / 7).coalesce(1), str(tmp_path / "t"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        scanned = csv_scan(spark, str(tmp_path / "t"), {"id": "bigint", "x": "double"})
        assert scanned.rdd.getNumPartitions() > 3 and scanned.agg(F.sum("id")).first()[0] == 20_000 * 19_999 // 2
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_whole_numbers_keep_every_digit_and_fractions_are_numbers(spark):
    texts = ["9007199254740993.0", "1e2", "2.5", "9223372036854775808", "-7"]
    got = spark.createDataFrame([(x,) for x in texts], "x string").select(parse_integral("x").alias("i"), bad_field("age", F.col("x")).alias("bad")).collect()
    assert [r.i for r in got] == [9007199254740993, 100, None, None, -7] and not any(r.bad for r in got)


@pytest.mark.parametrize("junk", ["abc", "1d", "?", "--", "0x1A", "inf", "5 kg", "12,5"])
def test_junk_numbers_are_null(spark, junk):
    got = parse_lines(_lines_df(spark, [_line(1, 1, bmi=junk, age=junk)])).first()
    assert got["bmi"] is None and got["age"] is None


def test_number_text_with_a_line_break_is_no_number(spark):
    row = spark.createDataFrame([("12\n",)], "x string").select(parse_double("x").alias("d"), parse_integral("x").alias("i")).first()
    assert row.d is None and row.i is None
