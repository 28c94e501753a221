"""One row per patient visit, however often its record was delivered.

Clinics repeat records and send visits again under new record ids. Rows equal in everything but
``record_id`` and ``ingested_at`` are one visit.

The register keeps one row per visit in a stored table and takes deliveries in any order. A delivery is
merged with the stored visits of its months only, and the new state of these months is written beside the
old one. The rows are shuffled once, by month and visit, and are merged and written by the tasks that receive
them. The new state counts from the moment it is complete, so a stop in mid-run leaves the register as it was, and
a delivery that is merged twice changes nothing.

Reports don't need the register. They name the columns they use, and visits are told apart by a 128-bit
hash of their content, so that the other columns are read but never shuffled.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import normalize_nan
from cohortlens.plans.common import RECORDS_CTE
from cohortlens.sources.store import child_names, path_exists
from cohortlens.sources.tables import read_table

#: Columns whose spelling differs between clinics in case and surrounding white space.
CATEGORY_TEXT = ("gender", "ethnicity", "smoking_status", "income_level", "employment_status", "education_level")


def unified_category(name: str) -> Column:
    """A category's text in lower case without white space at both ends; null if nothing is left."""
    text = F.lower(F.btrim(F.col(name), F.lit(" \t\n\v\f\r")))
    return F.when(text != "", text).alias(name)


def content_key(df: DataFrame) -> list[Column]:
    """128 bits that tell visits apart by every column but the record's id and arrival."""
    content = [c for c in df.columns if c not in ("record_id", "ingested_at")]
    # The hash skips nulls, so their places are hashed as well, 60 columns to a number.
    missing = [F.col(c).isNull().cast("long") * (1 << i % 60) for i, c in enumerate(content)]
    places = [sum(missing[i : i + 60], F.lit(0)) for i in range(0, len(missing), 60)]
    return [F.xxhash64(F.lit(i), *places, *content).alias(f"_visit{i}") for i in range(2)]


def visits_of(records: DataFrame, *columns: str) -> DataFrame:
    """The named columns of each visit in ``records``, with ``record_id`` and ``first_ingested_at`` where named.

    Category spellings are unified.
    """
    rows = normalize_nan(records)
    key, carried = content_key(rows), [c for c in columns if c not in ("record_id", "first_ingested_at")]
    merged = rows.select(*key, *carried, "record_id", "ingested_at").groupBy("_visit0", "_visit1", *carried).agg(F.min(F.struct("ingested_at", "record_id")).alias("_first"))
    first = {"record_id": F.col("_first.record_id"), "first_ingested_at": F.col("_first.ingested_at").alias("first_ingested_at")}
    return merged.select([first[c] if c in first else unified_category(c) if c in CATEGORY_TEXT else F.col(c) for c in columns])


def visits(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The named columns of a data folder's visits, each visit once."""
    return visits_of(read_table(spark, base_dir, "patient_records"), *columns)


def _updates(spark: SparkSession, register_dir: str) -> list[str]:
    """The folders of complete updates, oldest first."""
    found = sorted(int(x.removeprefix("update=")) for x in child_names(spark, register_dir) if x.startswith("update="))
    return [f"{register_dir}/update={i}" for i in found if path_exists(spark, f"{register_dir}/update={i}/_SUCCESS")]


def stored_visits(spark: SparkSession, register_dir: str, months: Collection[str] | None = None) -> DataFrame | None:
    """The register's rows, or those of the given months: of each month, those of the last update that touched it.

    None where nothing is stored.
    """
    # One folder per month and update, so the latest ones are known from their names and no others are read.
    latest = {month: f"{folder}/{month}" for folder in _updates(spark, register_dir) for month in child_names(spark, folder) if month.startswith("visit_month=")}
    folders = [folder for month, folder in latest.items() if months is None or month.removeprefix("visit_month=") in months]
    return spark.read.option("basePath", register_dir).parquet(*folders) if folders else None


def merge_delivery(delivery: DataFrame, register_dir: str) -> None:
    """Merge the records of one delivery into the register stored at ``register_dir``.

    One delivery at a time: an update builds on the one before it.
    """
    spark, register_dir = delivery.sparkSession, register_dir.rstrip("/")
    rows = normalize_nan(delivery)
    content = [c for c in rows.columns if c not in ("record_id", "ingested_at")]
    arrival = F.struct(F.col("ingested_at").alias("at"), F.col("record_id").alias("id"))
    month = F.coalesce(F.date_format("recorded_at", "yyyy_MM"), F.lit("none"))
    new = rows.select(*content_key(rows), month.alias("visit_month"), *content, arrival.alias("first"), F.col("ingested_at").alias("last_ingested_at"), F.array("record_id").alias("record_ids"))
    # One name per month: bounded by the years that the register covers.
    months = {r["visit_month"] for r in new.select("visit_month").distinct().collect()}
    before = stored_visits(spark, register_dir, months)
    if before is not None:
        new = new.unionByName(before.drop("update"))
    # A month is dealt out in parts, so that it has few files and yet many tasks. All rows of a visit are in one part.
    parts = 1 + 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // max(len(months), 1)
    dealt = new.withColumn("_part", F.pmod("_visit0", F.lit(parts))).repartition("visit_month", "_part")
    merged = dealt.groupBy("visit_month", "_part", "_visit0", "_visit1", *content).agg(
        F.min("first").alias("first"), F.max("last_ingested_at").alias("last_ingested_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("record_ids")))).alias("record_ids"))
    number = len([x for x in child_names(spark, register_dir) if x.startswith("update=")])
    merged.drop("_part").write.partitionBy("visit_month").parquet(f"{register_dir}/update={number}")


def read_register(spark: SparkSession, register_dir: str) -> DataFrame:
    """The register: one row per visit of all deliveries so far, with unified category spellings."""
    rows = stored_visits(spark, register_dir.rstrip("/"))
    own = ("_visit0", "_visit1", "visit_month", "update", "first", "last_ingested_at", "record_ids", "site_id", "recorded_at")
    values = [unified_category(c) if c in CATEGORY_TEXT else F.col(c) for c in rows.columns if c not in own]
    return rows.select(F.col("first.id").alias("record_id"), "site_id", "recorded_at", F.col("first.at").alias("first_ingested_at"),
                       "last_ingested_at", F.size("record_ids").cast("long").alias("n_records"), *values)


# DuckDB view `v` of the same visits.
_UNIFIED = ", ".join(rf"nullif(lower(regexp_replace({c}, '^\s+|\s+$', '', 'g')), '') AS {c}" for c in CATEGORY_TEXT)
VISITS_CTE = f"""{RECORDS_CTE}, merged AS (
  SELECT min({{'at': ingested_at, 'id': record_id}}) AS lead_record, max(ingested_at) AS last_ingested_at,
         count(DISTINCT record_id) AS n_records, * EXCLUDE (record_id, ingested_at)
  FROM r GROUP BY ALL),
v AS (
  SELECT lead_record.id AS record_id, site_id, recorded_at, lead_record.at AS first_ingested_at, last_ingested_at, n_records,
         * EXCLUDE (lead_record, site_id, recorded_at, last_ingested_at, n_records) REPLACE ({_UNIFIED})
  FROM merged)"""

VISIT_REGISTER_SQL = f"WITH {VISITS_CTE} SELECT * FROM v"
