"""Column profiles of the visit records: the study's first printed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import profiling
from cohortlens.plans.common import RAW, RECORDS_CTE, Naming, records, sql_round
from cohortlens.sources.tables import read_table
from cohortlens.study import CATEGORY_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS


def numeric_profile_of(df: DataFrame, naming: Naming = RAW, approximate: bool = False, statistics: DataFrame | None = None) -> DataFrame:
    """count, mean, std, min, quartiles and max of the 20 numeric study columns."""
    return profiling.describe_numeric(df, [naming(c) for c in NUMERIC_COLUMNS], approximate=approximate, statistics=statistics)


def categorical_profile_of(df: DataFrame, naming: Naming = RAW) -> DataFrame:
    """Share of each level of the five text columns."""
    return profiling.category_shares(df, [naming(c) for c in TEXT_COLUMNS])


def numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight statistics per numeric study column over the records as given (exact quartiles)."""
    return numeric_profile_of(records(spark, base_dir))


def numeric_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric profile with sketch quartiles (rank error <= 0.0001 n), for very large extracts."""
    return numeric_profile_of(records(spark, base_dir), approximate=True)


def categorical_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage share of each stored level of each text study column."""
    return categorical_profile_of(records(spark, base_dir))


def extended_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, mode, range and coefficient of variation per numeric study column."""
    return profiling.extended_profile(records(spark, base_dir), list(NUMERIC_COLUMNS))


def column_skewness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bias-adjusted sample skewness per numeric study column."""
    return profiling.column_skewness(records(spark, base_dir), list(NUMERIC_COLUMNS))


def category_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted level sets of gender, ethnicity and smoking status (exact stored text)."""
    return profiling.category_levels(records(spark, base_dir), list(CATEGORY_COLUMNS))


def record_preview(spark: SparkSession, base_dir: str, rows: int = 5) -> DataFrame:
    """The first rows of the extract by record_id, all columns unchanged.

    Planned as a take-ordered: each task keeps its own top rows and only
    those reach the final merge.
    """
    table = read_table(spark, base_dir, "patient_records")
    return table.orderBy(F.col("record_id").asc_nulls_last()).limit(rows)


# DuckDB statements of the same results, over views named after the tables.
_R = RECORDS_CTE
_NUMERIC_LONG = "u AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM r" for c in NUMERIC_COLUMNS
) + ")"
_TEXT_LONG = "u AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level FROM r WHERE {c} IS NOT NULL" for c in TEXT_COLUMNS
) + ")"

NUMERIC_PROFILE_SQL = f"""
WITH {_R}, {_NUMERIC_LONG}
SELECT column_name, count(v) AS count, CAST(avg(CAST(v AS DECIMAL(38, 12))) AS DOUBLE) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM u GROUP BY column_name
"""

CATEGORICAL_PROFILE_SQL = f"""
WITH {_R}, {_TEXT_LONG},
c AS (SELECT column_name, level, count(*) AS n FROM u GROUP BY column_name, level)
SELECT column_name, level, n,
       {sql_round('n / sum(n) OVER (PARTITION BY column_name)', 3)} * 100 AS share_pct
FROM c
"""

EXTENDED_PROFILE_SQL = f"""
WITH {_R}, {_NUMERIC_LONG},
m AS (SELECT column_name, median(v) AS median, max(v) - min(v) AS value_range,
             CASE WHEN CAST(avg(CAST(v AS DECIMAL(38, 12))) AS DOUBLE) <> 0 THEN stddev_samp(v) / CAST(avg(CAST(v AS DECIMAL(38, 12))) AS DOUBLE) END AS cv
      FROM u GROUP BY column_name),
f AS (SELECT column_name, v, count(*) AS n FROM u WHERE v IS NOT NULL GROUP BY column_name, v),
o AS (SELECT column_name, v AS mode FROM (
        SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v) AS k FROM f)
      WHERE k = 1)
SELECT m.column_name, m.median, o.mode, m.value_range, {sql_round('m.cv', 3)} AS cv
FROM m LEFT JOIN o USING (column_name)
"""

COLUMN_SKEWNESS_SQL = f"""
WITH {_R}, {_NUMERIC_LONG}
SELECT column_name, count(v) AS n,
       CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0.0 ELSE skewness(v) END AS skewness
FROM u GROUP BY column_name
"""

CATEGORY_LEVELS_SQL = f"""
WITH {_R},
u AS ({" UNION ".join(f"SELECT DISTINCT '{c}' AS column_name, {c} AS level FROM r WHERE {c} IS NOT NULL"
                      for c in CATEGORY_COLUMNS)})
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS level_index
FROM u
"""

RECORD_PREVIEW_SQL = """
SELECT * FROM patient_records ORDER BY record_id LIMIT 5
"""
