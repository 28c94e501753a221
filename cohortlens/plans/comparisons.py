"""Group comparisons and associations printed by the study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import round_even
from cohortlens.operators.association import correlation_matrix, linear_fit, pearson
from cohortlens.operators.grouping import contrast_over, group_means, group_summary, standard_error
from cohortlens.operators.projection import label_groups, rule_flag
from cohortlens.plans.common import RAW, RECORDS_CTE, Naming, records, sql_round
from cohortlens.study import (
    ACTIVITY,
    AGE,
    BMI,
    CLINICAL_COLUMNS,
    DIAGNOSED,
    DIET,
    FAMILY_HISTORY,
    HBA1C,
    HEALTHY_MAX_SCREEN,
    HEALTHY_MIN_ACTIVITY,
    HEALTHY_MIN_DIET,
    HEALTHY_SLEEP_RANGE,
    RISK,
    SCREEN,
    SLEEP,
)


def healthy_flag(naming: Naming = RAW):
    """1 when activity, diet, sleep and screen time are all in the healthy range, else 0."""
    sleep = F.col(naming(SLEEP))
    return rule_flag([
        F.col(naming(ACTIVITY)) >= F.lit(HEALTHY_MIN_ACTIVITY),
        F.col(naming(DIET)) >= F.lit(HEALTHY_MIN_DIET),
        sleep >= F.lit(HEALTHY_SLEEP_RANGE[0]),
        sleep <= F.lit(HEALTHY_SLEEP_RANGE[1]),
        F.col(naming(SCREEN)) <= F.lit(HEALTHY_MAX_SCREEN),
    ])


def means_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean BMI and mean risk score per stored gender value (2 places)."""
    df = records(spark, base_dir)
    out = group_means(df, ["gender"], [BMI, RISK], ["mean_bmi", "mean_risk"])
    return out.select("gender", round_even("mean_bmi", 2).alias("mean_bmi"), round_even("mean_risk", 2).alias("mean_risk"))


def means_by_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean age, BMI and risk score per diagnosed-diabetes value (2 places)."""
    df = records(spark, base_dir)
    out = group_means(df, [DIAGNOSED], [AGE, BMI, RISK], ["mean_age", "mean_bmi", "mean_risk"])
    return out.select(DIAGNOSED, *[round_even(c, 2).alias(c) for c in ("mean_age", "mean_bmi", "mean_risk")])


def risk_by_smoking_of(df: DataFrame, naming: Naming = RAW) -> DataFrame:
    """Mean, std, count and standard error of risk per smoking value.

    As in the study, the standard error is computed from the std already
    rounded to 2 places, then rounded again.
    """
    key = naming("smoking_status")
    s = group_summary(df, [key], naming(RISK), ("mean", "std", "count"),
                      {"mean": "mean_risk", "std": "std_risk", "count": "n"})
    rounded_std = round_even("std_risk", 2)
    return s.select(
        key,
        round_even("mean_risk", 2).alias("mean_risk"),
        rounded_std.alias("std_risk"),
        "n",
        round_even(standard_error(rounded_std, F.col("n")), 2).alias("std_error"),
    )


def risk_by_smoking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk score mean, std, count and standard error by smoking status."""
    return risk_by_smoking_of(records(spark, base_dir))


def risk_by_family_history_of(df: DataFrame, naming: Naming = RAW) -> DataFrame:
    """Risk mean, median and std by family history, with the % excess of history over none."""
    history = naming(FAMILY_HISTORY)
    s = group_summary(df, [history], naming(RISK), ("mean", "median", "std"))
    excess = contrast_over(s, history, "mean", 1, 0)
    return s.select(
        history,
        label_groups(history, {0: "no_history", 1: "history"}).alias("label"),
        round_even("mean", 2).alias("mean_risk"),
        round_even("median", 2).alias("median_risk"),
        round_even("std", 2).alias("std_risk"),
        round_even(excess, 1).alias("excess_pct"),
    )


def risk_by_family_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk by family history over the records as given."""
    return risk_by_family_history_of(records(spark, base_dir))


def healthy_habit_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """record_id and the healthy-habits flag of every visit, repeats included."""
    df = records(spark, base_dir)
    return df.select("record_id", healthy_flag().alias("healthy"))


def risk_by_healthy_habits_of(df: DataFrame, naming: Naming = RAW) -> DataFrame:
    """Risk statistics for visits with and without all healthy habits, and the gap."""
    s = group_summary(df.withColumn("healthy", healthy_flag(naming)), ["healthy"], naming(RISK), ("mean", "median", "std", "count"),
                      {"count": "n"})
    gap = contrast_over(s, "healthy", "mean", 0, 1, kind="absolute")
    return s.select(
        "healthy",
        label_groups("healthy", {0: "unhealthy", 1: "healthy"}).alias("label"),
        round_even("mean", 2).alias("mean_risk"),
        round_even("median", 2).alias("median_risk"),
        round_even("std", 2).alias("std_risk"),
        "n",
        round_even(gap, 2).alias("gap_risk"),
    )


def risk_by_healthy_habits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk by healthy habits over the records as given."""
    return risk_by_healthy_habits_of(records(spark, base_dir))


def _rounded_pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    return pearson(df, x, y).select("n", round_even("r", 3).alias("r"))


def bmi_risk_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of BMI and risk over complete pairs (3 places)."""
    return _rounded_pearson(records(spark, base_dir), BMI, RISK)


def screen_risk_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of daily screen time and risk over complete pairs (3 places)."""
    return _rounded_pearson(records(spark, base_dir), SCREEN, RISK)


def clinical_correlations_of(df: DataFrame, naming: Naming = RAW) -> DataFrame:
    """Correlation matrix of the clinical measures and risk, pairwise complete (2 places)."""
    m = correlation_matrix(df, [naming(c) for c in CLINICAL_COLUMNS])
    return m.select("col_x", "col_y", "n", round_even("r", 2).alias("r"))


def clinical_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson matrix of the 11 clinical measures over the records as given."""
    return clinical_correlations_of(records(spark, base_dir))


def bmi_risk_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of risk on BMI: n, slope, intercept (unrounded)."""
    return linear_fit(records(spark, base_dir), BMI, RISK)


def hba1c_risk_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of HbA1c on risk with Pearson r: the fit behind the HbA1c charts."""
    return linear_fit(records(spark, base_dir), RISK, HBA1C, with_r=True)


# DuckDB statements of the same results, over views named after the tables.
_R = RECORDS_CTE
_HEALTHY_SQL = (
    "CASE WHEN coalesce(physical_activity_minutes_per_week >= 150 AND diet_score >= 6 "
    "AND sleep_hours_per_day >= 7 AND sleep_hours_per_day <= 8 "
    "AND screen_time_hours_per_day <= 4, false) THEN 1 ELSE 0 END"
)

MEANS_BY_GENDER_SQL = f"""
WITH {_R}
SELECT gender, {sql_round('CAST(avg(CAST(bmi AS DECIMAL(38, 12))) AS DOUBLE)', 2)} AS mean_bmi, {sql_round('CAST(avg(CAST(diabetes_risk_score AS DECIMAL(38, 12))) AS DOUBLE)', 2)} AS mean_risk
FROM r WHERE gender IS NOT NULL GROUP BY gender
"""

MEANS_BY_DIAGNOSIS_SQL = f"""
WITH {_R}
SELECT diagnosed_diabetes, {sql_round('CAST(avg(CAST(age AS DECIMAL(38, 12))) AS DOUBLE)', 2)} AS mean_age, {sql_round('CAST(avg(CAST(bmi AS DECIMAL(38, 12))) AS DOUBLE)', 2)} AS mean_bmi,
       {sql_round('CAST(avg(CAST(diabetes_risk_score AS DECIMAL(38, 12))) AS DOUBLE)', 2)} AS mean_risk
FROM r WHERE diagnosed_diabetes IS NOT NULL GROUP BY diagnosed_diabetes
"""

RISK_BY_SMOKING_SQL = f"""
WITH {_R},
g AS (SELECT smoking_status, CAST(avg(CAST(diabetes_risk_score AS DECIMAL(38, 12))) AS DOUBLE) AS m, stddev_samp(diabetes_risk_score) AS s,
             count(diabetes_risk_score) AS n
      FROM r WHERE smoking_status IS NOT NULL GROUP BY smoking_status HAVING count(diabetes_risk_score) > 0)
SELECT smoking_status, {sql_round('m', 2)} AS mean_risk, {sql_round('s', 2)} AS std_risk, n,
       {sql_round(sql_round('s', 2) + ' / sqrt(n)', 2)} AS std_error
FROM g
"""

RISK_BY_FAMILY_HISTORY_SQL = f"""
WITH {_R},
g AS (SELECT family_history_diabetes AS k, CAST(avg(CAST(diabetes_risk_score AS DECIMAL(38, 12))) AS DOUBLE) AS m, median(diabetes_risk_score) AS md,
             stddev_samp(diabetes_risk_score) AS s
      FROM r WHERE family_history_diabetes IS NOT NULL AND diabetes_risk_score IS NOT NULL
      GROUP BY family_history_diabetes),
c AS (SELECT (max(m) FILTER (WHERE k = 1) - max(m) FILTER (WHERE k = 0))
             / nullif(max(m) FILTER (WHERE k = 0), 0) * 100 AS excess FROM g)
SELECT k AS family_history_diabetes,
       CASE k WHEN 0 THEN 'no_history' WHEN 1 THEN 'history' END AS label,
       {sql_round('m', 2)} AS mean_risk, {sql_round('md', 2)} AS median_risk, {sql_round('s', 2)} AS std_risk,
       {sql_round('c.excess', 1)} AS excess_pct
FROM g, c
"""

HEALTHY_HABIT_FLAGS_SQL = f"""
WITH {_R}
SELECT record_id, CAST({_HEALTHY_SQL} AS INTEGER) AS healthy FROM r
"""

RISK_BY_HEALTHY_HABITS_SQL = f"""
WITH {_R},
f AS (SELECT CAST({_HEALTHY_SQL} AS INTEGER) AS healthy, diabetes_risk_score AS v FROM r),
g AS (SELECT healthy, CAST(avg(CAST(v AS DECIMAL(38, 12))) AS DOUBLE) AS m, median(v) AS md, stddev_samp(v) AS s, count(v) AS n
      FROM f WHERE v IS NOT NULL GROUP BY healthy),
c AS (SELECT max(m) FILTER (WHERE healthy = 0) - max(m) FILTER (WHERE healthy = 1) AS gap FROM g)
SELECT healthy, CASE healthy WHEN 0 THEN 'unhealthy' WHEN 1 THEN 'healthy' END AS label,
       {sql_round('m', 2)} AS mean_risk, {sql_round('md', 2)} AS median_risk, {sql_round('s', 2)} AS std_risk,
       n, {sql_round('c.gap', 2)} AS gap_risk
FROM g, c
"""


def _pearson_sql(x: str, y: str) -> str:
    return f"""
WITH {_R},
p AS (SELECT regr_count({y}, {x}) AS n, corr({y}, {x}) AS c FROM r)
SELECT n, CASE WHEN n < 2 OR isnan(c) OR isinf(c) THEN NULL ELSE {sql_round('c', 3)} END AS r FROM p
"""


BMI_RISK_CORRELATION_SQL = _pearson_sql("bmi", "diabetes_risk_score")
SCREEN_RISK_CORRELATION_SQL = _pearson_sql("screen_time_hours_per_day", "diabetes_risk_score")

CLINICAL_CORRELATIONS_SQL = f"""
WITH {_R},
u AS (UNPIVOT (SELECT row_number() OVER () AS rid, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CLINICAL_COLUMNS)} FROM r)
      ON {", ".join(CLINICAL_COLUMNS)} INTO NAME col VALUE v),
p AS (SELECT a.col AS col_x, b.col AS col_y, count(*) AS n, corr(b.v, a.v) AS c,
             var_pop(a.v) AS vx, var_pop(b.v) AS vy
      FROM u a JOIN u b ON a.rid = b.rid GROUP BY a.col, b.col)
SELECT col_x, col_y, n,
       CASE WHEN n < 2 OR vx = 0 OR vy = 0 OR isnan(c) THEN NULL
            WHEN col_x = col_y THEN 1.0 ELSE {sql_round('c', 2)} END AS r
FROM p
"""

BMI_RISK_FIT_SQL = f"""
WITH {_R},
f AS (SELECT regr_count(diabetes_risk_score, bmi) AS n, regr_slope(diabetes_risk_score, bmi) AS b,
             regr_intercept(diabetes_risk_score, bmi) AS a, regr_sxx(diabetes_risk_score, bmi) AS sxx FROM r)
SELECT n, CASE WHEN n >= 2 AND sxx > 0 THEN b END AS slope, CASE WHEN n >= 2 AND sxx > 0 THEN a END AS intercept
FROM f
"""

HBA1C_RISK_FIT_SQL = f"""
WITH {_R},
f AS (SELECT regr_count(hba1c, diabetes_risk_score) AS n, regr_slope(hba1c, diabetes_risk_score) AS b,
             regr_intercept(hba1c, diabetes_risk_score) AS a, regr_sxx(hba1c, diabetes_risk_score) AS sxx,
             regr_syy(hba1c, diabetes_risk_score) AS syy, corr(hba1c, diabetes_risk_score) AS c FROM r)
SELECT n, CASE WHEN n >= 2 AND sxx > 0 THEN b END AS slope, CASE WHEN n >= 2 AND sxx > 0 THEN a END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN c END AS r
FROM f
"""
