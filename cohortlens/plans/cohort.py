"""The cleaned cohort and the analyses the study repeats on it.

``clean_cohort`` projects the 26 study columns under their study names,
removes rows equal on all of them and fills missing values from the
deduplicated rows (see ``operators.cleaning``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import round_even
from cohortlens.operators.cleaning import dedupe_rows, fill_plan, impute
from cohortlens.operators.profiling import category_shares
from cohortlens.operators.projection import select_rename
from cohortlens.plans.bands import band_risk_summary, habit_risk_table_of, prevalence_by_bmi_class_of
from cohortlens.plans.common import CLEANED, RECORDS_CTE, records, specs, sql_round
from cohortlens.plans.comparisons import clinical_correlations_of, risk_by_smoking_of
from cohortlens.plans.profiles import numeric_profile_of
from cohortlens.plans.visits import content_key
from cohortlens.session import materialize
from cohortlens.sources.csv import csv_columns, csv_scan
from cohortlens.sources.store import load_or_build, path_exists
from cohortlens.study import CLINICAL_COLUMNS, HABIT_FACTORS, INTEGER_COLUMNS, NUMERIC_COLUMNS, RISK, STUDY_COLUMNS, TEXT_COLUMNS

CLEAN_NUMERIC = [STUDY_COLUMNS[c] for c in NUMERIC_COLUMNS]
CLEAN_TEXT = [STUDY_COLUMNS[c] for c in TEXT_COLUMNS]

#: Rows of all 26 columns that a task can compare in some 200 MB.
PARTITION_ROWS = 400_000


def project_study_columns(df: DataFrame) -> DataFrame:
    """The 26 study columns under their study names, in study order."""
    return select_rename(df, STUDY_COLUMNS)


def cohort_fill_plan(unique: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill rule and value of each study column, or of the given ones, from the deduplicated rows."""
    used = set(columns or unique.columns)
    return fill_plan(unique, [c for c in CLEAN_NUMERIC if c in used], [c for c in CLEAN_TEXT if c in used])


def unique_study_rows(df: DataFrame, *columns: str, partitions: int | None = None) -> DataFrame:
    """The 26 study columns of a records frame, or the named ones, rows equal on all 26 kept once.

    With named columns, rows are told apart by a 128-bit hash of all 26, and only the named ones are shuffled with it.
    """
    rows = project_study_columns(df)
    if not columns:
        return dedupe_rows(rows, partitions=partitions)
    key = ["_visit0", "_visit1"]
    return dedupe_rows(rows.select(*content_key(rows), *columns), key, partitions).drop(*key)


def stored_unique_rows(df: DataFrame, *columns: str) -> DataFrame:
    """``unique_study_rows`` of a stored table, written to the checkpoint folder.

    The partitions grow in number with the table and not in size.
    """
    return materialize(unique_study_rows(df, *columns, partitions=row_partitions(df)), "cohort-unique")


def row_partitions(df: DataFrame) -> int:
    """How many partitions a stored table's rows are shuffled into, so that each has at most about ``PARTITION_ROWS``."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // PARTITION_ROWS))


def fill_cohort(unique: DataFrame, *columns: str) -> DataFrame:
    """The named columns of deduplicated study rows, all if none is named, with missing values filled from those rows."""
    rows = unique.select(*columns) if columns else unique
    return impute(rows, cohort_fill_plan(rows), [c for c in CLEAN_NUMERIC if c in rows.columns], [c for c in CLEAN_TEXT if c in rows.columns])


def clean_cohort(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The named columns of a data folder's cleaned cohort, all if none is named.

    The deduplication shuffle runs once: its result is written to the
    checkpoint folder, the fill statistics of the named columns read the stored rows, and the fill
    itself is a projection of literals over them inside the scan stage.
    """
    return fill_cohort(stored_unique_rows(records(spark, base_dir), *columns), *columns)


def clean_csv(spark: SparkSession, raw_path: str, clean_path: str, fmt: str = "parquet", refresh: bool = False) -> DataFrame:
    """The cleaned cohort of a raw CSV extract, stored at ``clean_path``.

    A finished table there is read as it is, unless ``refresh`` is set. Otherwise the extract is scanned, reduced to
    the study's columns, deduplicated, filled and stored first. A missing extract raises ``FileNotFoundError``.
    """
    if not path_exists(spark, raw_path):
        raise FileNotFoundError(raw_path)
    types = {c: "string" if c in TEXT_COLUMNS else "bigint" if c in INTEGER_COLUMNS else "double" for c in STUDY_COLUMNS}

    def build() -> DataFrame:
        raw = csv_scan(spark, raw_path, types | dict.fromkeys(csv_columns(spark, raw_path) - set(types), "string"))
        return fill_cohort(materialize(unique_study_rows(raw), "cohort-unique"))

    return load_or_build(spark, clean_path, build, fmt, refresh)


def imputation_fill_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study column: kind, present count, skewness, fill rule and fill value."""
    return cohort_fill_plan(stored_unique_rows(records(spark, base_dir)))


def clean_cohort_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read, rows kept, duplicates removed and cells filled by the cleaning."""
    rows = records(spark, base_dir)
    unique = stored_unique_rows(rows)
    plan = cohort_fill_plan(unique)
    rows_read = rows.select(F.count(F.lit(1))).scalar()
    rows_kept = unique.select(F.count(F.lit(1))).scalar()
    missing = rows_kept - F.col("n_present")
    filled = F.when((F.col("kind") == "text") | (F.col("n_present") > 0), missing).otherwise(F.lit(0))
    return plan.agg(F.sum(filled).cast("long").alias("values_filled")).select(
        rows_read.alias("rows_read"),
        rows_kept.alias("rows_kept"),
        (rows_read - rows_kept).alias("duplicates_removed"),
        "values_filled",
    )


def cleaned_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric profile of the cleaned cohort, by study name."""
    return numeric_profile_of(clean_cohort(spark, base_dir, *CLEAN_NUMERIC), CLEANED)


def cleaned_categorical_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level shares of the cleaned cohort's text columns ('Unknown' included if filled)."""
    return category_shares(clean_cohort(spark, base_dir, *CLEAN_TEXT), CLEAN_TEXT)


def cleaned_risk_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean risk (2 places) per age band of the cleaned cohort."""
    spec = specs(spark, base_dir)["age"]
    s = band_risk_summary(clean_cohort(spark, base_dir, CLEANED(spec.measure), CLEANED(RISK)), spec, ("count", "mean"), CLEANED)
    return s.select("band_index", "band_label", F.col("count").alias("n"), round_even("mean", 2).alias("mean_risk"))


def cleaned_risk_by_smoking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk mean, std, count and standard error per Smoking value of the cleaned cohort."""
    return risk_by_smoking_of(clean_cohort(spark, base_dir, CLEANED("smoking_status"), CLEANED(RISK)), CLEANED)


def cleaned_prevalence_by_bmi_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diabetes prevalence per BMI class of the cleaned cohort."""
    return prevalence_by_bmi_class_of(clean_cohort(spark, base_dir, CLEANED("bmi"), CLEANED("diagnosed_diabetes")), CLEANED)


def cleaned_habit_risk_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean risk in every lifestyle band of the cleaned cohort, empty bands kept."""
    bands = specs(spark, base_dir)
    cohort = clean_cohort(spark, base_dir, *[CLEANED(bands[f].measure) for f in HABIT_FACTORS], CLEANED(RISK))
    return habit_risk_table_of(cohort, bands, CLEANED)


def cleaned_clinical_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clinical correlation matrix of the cleaned cohort, by study name."""
    return clinical_correlations_of(clean_cohort(spark, base_dir, *[CLEANED(c) for c in CLINICAL_COLUMNS]), CLEANED)


# DuckDB statements of the same results, over views named after the tables.
def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


_PROJECTED = "p AS (SELECT DISTINCT " + ", ".join(f"{raw} AS {_q(name)}" for raw, name in STUDY_COLUMNS.items()) + " FROM r)"
_NUMERIC_PLAN = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, 'numeric' AS kind, count({_q(name)}) AS n_present,
        CASE WHEN count({_q(name)}) < 3 THEN NULL WHEN min({_q(name)}) = max({_q(name)}) THEN 0.0
             ELSE skewness(CAST({_q(name)} AS DOUBLE)) END AS skewness,
        CAST(avg(CAST(CAST({_q(name)} AS DOUBLE) AS DECIMAL(38, 12))) AS DOUBLE) AS mean, median(CAST({_q(name)} AS DOUBLE)) AS median,
        NULL::VARCHAR AS mode FROM p"""
    for name in CLEAN_NUMERIC
)
_TEXT_PLAN = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, 'text' AS kind, (SELECT count({_q(name)}) FROM p) AS n_present,
        NULL::DOUBLE AS skewness, NULL::DOUBLE AS mean, NULL::DOUBLE AS median,
        (SELECT v FROM (SELECT {_q(name)} AS v, count(*) AS n FROM p WHERE {_q(name)} IS NOT NULL GROUP BY 1)
         ORDER BY n DESC, v LIMIT 1) AS mode"""
    for name in CLEAN_TEXT
)
_PLAN = f"""s AS ({_NUMERIC_PLAN} UNION ALL {_TEXT_PLAN}),
plan AS (SELECT column_name, kind, n_present, skewness,
                CASE WHEN kind = 'text' THEN CASE WHEN mode IS NULL THEN 'unknown' ELSE 'mode' END
                     WHEN n_present = 0 THEN 'none' WHEN abs(skewness) > 2 THEN 'median' ELSE 'mean' END AS method,
                CASE WHEN kind = 'numeric' AND n_present > 0
                     THEN CASE WHEN abs(skewness) > 2 THEN median ELSE mean END END AS fill_number,
                CASE WHEN kind = 'text' THEN coalesce(mode, 'Unknown') END AS fill_text
         FROM s)"""
_CLEANED = "c AS (SELECT " + ", ".join(
    [f"coalesce(CAST({_q(n)} AS DOUBLE), (SELECT fill_number FROM plan WHERE column_name = '{n}')) AS {_q(n)}"
     if n in CLEAN_NUMERIC else
     f"coalesce({_q(n)}, (SELECT fill_text FROM plan WHERE column_name = '{n}')) AS {_q(n)}"
     for n in STUDY_COLUMNS.values()]
) + " FROM p)"
_COHORT = f"{RECORDS_CTE}, {_PROJECTED}, {_PLAN}, {_CLEANED}"

IMPUTATION_FILL_VALUES_SQL = f"""
WITH {RECORDS_CTE}, {_PROJECTED}, {_PLAN}
SELECT column_name, kind, n_present, skewness, method, fill_number, fill_text FROM plan
"""

CLEAN_COHORT_SUMMARY_SQL = f"""
WITH {RECORDS_CTE}, {_PROJECTED}, {_PLAN}
SELECT (SELECT count(*) FROM r) AS rows_read, (SELECT count(*) FROM p) AS rows_kept,
       (SELECT count(*) FROM r) - (SELECT count(*) FROM p) AS duplicates_removed,
       CAST(sum(CASE WHEN kind = 'text' OR n_present > 0 THEN (SELECT count(*) FROM p) - n_present ELSE 0 END)
            AS BIGINT) AS values_filled
FROM plan
"""

CLEANED_NUMERIC_PROFILE_SQL = f"""
WITH {_COHORT},
u AS ({" UNION ALL ".join(f"SELECT '{n}' AS column_name, {_q(n)} AS v FROM c" for n in CLEAN_NUMERIC)})
SELECT column_name, count(v) AS count, CAST(avg(CAST(v AS DECIMAL(38, 12))) AS DOUBLE) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM u GROUP BY column_name
"""

CLEANED_CATEGORICAL_PROFILE_SQL = f"""
WITH {_COHORT},
u AS ({" UNION ALL ".join(f"SELECT '{n}' AS column_name, {_q(n)} AS level FROM c WHERE {_q(n)} IS NOT NULL"
                          for n in CLEAN_TEXT)}),
g AS (SELECT column_name, level, count(*) AS n FROM u GROUP BY column_name, level)
SELECT column_name, level, n, {sql_round('n / sum(n) OVER (PARTITION BY column_name)', 3)} * 100 AS share_pct FROM g
"""

CLEANED_RISK_BY_SMOKING_SQL = f"""
WITH {_COHORT},
g AS (SELECT "Smoking", CAST(avg(CAST("Diabetes Risk Score" AS DECIMAL(38, 12))) AS DOUBLE) AS m, stddev_samp("Diabetes Risk Score") AS s,
             count("Diabetes Risk Score") AS n
      FROM c WHERE "Smoking" IS NOT NULL GROUP BY "Smoking" HAVING count("Diabetes Risk Score") > 0)
SELECT "Smoking", {sql_round('m', 2)} AS mean_risk, {sql_round('s', 2)} AS std_risk, n,
       {sql_round(sql_round('s', 2) + ' / sqrt(n)', 2)} AS std_error
FROM g
"""

CLEANED_RISK_BY_AGE_BAND_SQL = f"""
WITH {_COHORT},
b AS (SELECT c."Diabetes Risk Score" AS v, e.band_index, e.label
      FROM c JOIN band_edges e ON e.factor = 'age' AND c."Age" > e.lower AND c."Age" <= e.upper
      WHERE c."Diabetes Risk Score" IS NOT NULL)
SELECT band_index, label AS band_label, count(v) AS n, {sql_round('CAST(avg(CAST(v AS DECIMAL(38, 12))) AS DOUBLE)', 2)} AS mean_risk
FROM b GROUP BY band_index, label
"""

CLEANED_PREVALENCE_BY_BMI_CLASS_SQL = f"""
WITH {_COHORT},
m AS (SELECT max("Body Mass Index") AS top FROM c),
k AS (SELECT CASE WHEN "Body Mass Index" = m.top THEN NULL WHEN "Body Mass Index" < 25 THEN 0
                  WHEN "Body Mass Index" < 30 THEN 1 ELSE 2 END AS k, "Diabetes Status" AS d
      FROM c, m WHERE "Body Mass Index" IS NOT NULL AND "Diabetes Status" IS NOT NULL),
g AS (SELECT k, count(d) AS n, CAST(avg(CAST(d AS DECIMAL(38, 12))) AS DOUBLE) * 100 AS p FROM k WHERE k IS NOT NULL GROUP BY k)
SELECT CAST(k AS INTEGER) AS class_index,
       CASE k WHEN 0 THEN 'under_or_normal' WHEN 1 THEN 'overweight' ELSE 'obese' END AS label,
       n, {sql_round('p', 2)} AS prevalence_pct, CAST(row_number() OVER (ORDER BY p, k) AS INTEGER) AS rank
FROM g
"""

_RISK_Q = _q(STUDY_COLUMNS["diabetes_risk_score"])
CLEANED_HABIT_RISK_TABLE_SQL = f"""
WITH {_COHORT},
u AS ({" UNION ALL ".join(
    f"SELECT '{f}' AS factor, {_q(n)} AS x, {_RISK_Q} AS v FROM c WHERE {_RISK_Q} IS NOT NULL"
    for f, n in (("activity", "Physical Activity"), ("diet", "Diet"), ("sleep", "Sleep Hours"),
                 ("alcohol", "Alcohol per Week"), ("screen", "Screen Time")))}),
e AS (SELECT * FROM band_edges WHERE factor IN ('activity', 'diet', 'sleep', 'alcohol', 'screen')),
a AS (SELECT e.factor, e.band_index, e.label, count(u.v) AS n, CAST(avg(CAST(u.v AS DECIMAL(38, 12))) AS DOUBLE) AS m
      FROM e LEFT JOIN u ON u.factor = e.factor AND u.x > e.lower AND u.x <= e.upper
      GROUP BY e.factor, e.band_index, e.label)
SELECT factor, band_index, label AS band_label, n, {sql_round('m', 2)} AS mean_risk FROM a
"""

_CLINICAL_CLEAN = [STUDY_COLUMNS[c] for c in CLINICAL_COLUMNS]
CLEANED_CLINICAL_CORRELATIONS_SQL = f"""
WITH {_COHORT},
w AS (SELECT row_number() OVER () AS rid, * FROM c),
u AS ({" UNION ALL ".join(f"SELECT rid, '{n}' AS col, {_q(n)} AS v FROM w WHERE {_q(n)} IS NOT NULL"
                          for n in _CLINICAL_CLEAN)}),
pairs AS (SELECT a.col AS col_x, b.col AS col_y, count(*) AS n, corr(b.v, a.v) AS cr,
             var_pop(a.v) AS vx, var_pop(b.v) AS vy
      FROM u a JOIN u b ON a.rid = b.rid GROUP BY a.col, b.col)
SELECT col_x, col_y, n,
       CASE WHEN n < 2 OR vx = 0 OR vy = 0 OR isnan(cr) THEN NULL
            WHEN col_x = col_y THEN 1.0 ELSE {sql_round('cr', 2)} END AS r
FROM pairs
"""
