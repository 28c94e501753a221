"""Risk by the demographic and site attributes the visit records carry.

These reports extend the study's group comparisons to education level, to
employment, to blood-pressure class and to where the visit took place (the
clinic's setting and country, from the ``sites`` table), cross the diagnostic
ranges of fasting glucose and HbA1c, and report how long each clinic takes to
deliver its visits. Each visit counts once, however often it was sent, and
category spellings are unified (see ``visits``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import exact_mean, round_even
from cohortlens.operators.grouping import group_summary, prevalence_pct
from cohortlens.operators.quantiles import quantiles_wide
from cohortlens.plans.common import sql_round
from cohortlens.plans.visits import VISITS_CTE, visits
from cohortlens.session import materialize
from cohortlens.sources.tables import read_table
from cohortlens.study import DIAGNOSED, RISK

EDUCATION = "education_level"
EMPLOYMENT = "employment_status"

# Blood-pressure classes of the 2017 ACC/AHA guideline, in order: upper bounds
# (exclusive) of systolic and diastolic pressure for normal and elevated, and
# the lower bounds of stage 1 and stage 2 hypertension (mmHg).
BP_CLASS_LABELS = ("normal", "elevated", "stage_1", "stage_2")
BP_ELEVATED_SYSTOLIC = 120
BP_STAGE1_SYSTOLIC, BP_STAGE1_DIASTOLIC = 130, 80
BP_STAGE2_SYSTOLIC, BP_STAGE2_DIASTOLIC = 140, 90

# Diagnostic ranges of the ADA criteria: fasting glucose (mg/dL) and HbA1c (%)
# at or above which a reading counts as prediabetes and as diabetes.
GLYCEMIC_LABELS = ("normal", "prediabetes", "diabetes")
GLUCOSE_PREDIABETES, GLUCOSE_DIABETES = 100, 126
HBA1C_PREDIABETES, HBA1C_DIABETES = 5.7, 6.5


def risk_by_education(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk mean, median, std (2 places) and count per education level.

    Visits with no education level or no risk score are left out.  The mean
    and count come from one partially aggregated pass; the median is the
    exact rank-based median, so no level's values are held in one task.
    """
    s = group_summary(materialize(visits(spark, base_dir, EDUCATION, RISK), "visits"), [EDUCATION], RISK, ("mean", "median", "std", "count"),
                      {"mean": "mean_risk", "median": "median_risk", "std": "std_risk", "count": "n"})
    return s.select(EDUCATION, *[round_even(c, 2).alias(c) for c in ("mean_risk", "median_risk", "std_risk")], "n")


def risk_by_site_setting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits, mean risk and diabetes prevalence per clinic setting and country.

    The clinic attributes come from a join with ``sites``, which adaptive execution broadcasts while the table is
    under its size threshold and shuffles otherwise.  Visits whose site is
    not in ``sites`` are left out.
    """
    sites = read_table(spark, base_dir, "sites").select("site_id", "setting", "country_code")
    joined = visits(spark, base_dir, "site_id", RISK, DIAGNOSED).join(sites, "site_id")
    out = joined.groupBy("setting", "country_code").agg(
        F.count(F.lit(1)).alias("n_visits"),
        exact_mean(F.col(RISK)).alias("mean_risk"),
        prevalence_pct(F.col(DIAGNOSED)).alias("prevalence_pct"),
    )
    return out.select("setting", "country_code", "n_visits",
                      round_even("mean_risk", 2).alias("mean_risk"),
                      round_even("prevalence_pct", 2).alias("prevalence_pct"))


def risk_by_employment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits, mean risk and diabetes prevalence (2 places) per employment status.

    Visits with no employment status are left out, and
    each mean is over its own present values.
    """
    df = visits(spark, base_dir, EMPLOYMENT, RISK, DIAGNOSED).where(F.col(EMPLOYMENT).isNotNull())
    out = df.groupBy(EMPLOYMENT).agg(
        F.count(F.lit(1)).alias("n_visits"),
        exact_mean(F.col(RISK)).alias("mean_risk"),
        prevalence_pct(F.col(DIAGNOSED)).alias("prevalence_pct"),
    )
    return out.select(EMPLOYMENT, "n_visits", round_even("mean_risk", 2).alias("mean_risk"),
                      round_even("prevalence_pct", 2).alias("prevalence_pct"))


def bp_class_index(systolic: str = "systolic_bp", diastolic: str = "diastolic_bp"):
    """0-based blood-pressure class of a visit; NULL when either reading is missing.

    The higher class wins: a visit in stage 2 by either reading is stage 2.
    """
    sys_, dia = F.col(systolic), F.col(diastolic)
    return (
        F.when(sys_.isNull() | dia.isNull(), F.lit(None).cast("int"))
        .when((sys_ >= BP_STAGE2_SYSTOLIC) | (dia >= BP_STAGE2_DIASTOLIC), F.lit(3))
        .when((sys_ >= BP_STAGE1_SYSTOLIC) | (dia >= BP_STAGE1_DIASTOLIC), F.lit(2))
        .when(sys_ >= BP_ELEVATED_SYSTOLIC, F.lit(1))
        .otherwise(F.lit(0))
    )


def bp_class_prevalence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits, diabetes prevalence and mean risk (2 places) per blood-pressure class.

    Visits missing either reading are left out, and only
    classes with visits appear.  One partially aggregated pass.
    """
    df = visits(spark, base_dir, "systolic_bp", "diastolic_bp", RISK, DIAGNOSED).withColumn("bp_class_index", bp_class_index()) \
        .where(F.col("bp_class_index").isNotNull())
    out = df.groupBy("bp_class_index").agg(
        F.count(F.lit(1)).alias("n_visits"),
        prevalence_pct(F.col(DIAGNOSED)).alias("prevalence_pct"),
        exact_mean(F.col(RISK)).alias("mean_risk"),
    )
    labels = F.array(*[F.lit(x) for x in BP_CLASS_LABELS])
    return out.select(
        "bp_class_index",
        F.element_at(labels, F.col("bp_class_index") + 1).alias("bp_class"),
        "n_visits",
        round_even("prevalence_pct", 2).alias("prevalence_pct"),
        round_even("mean_risk", 2).alias("mean_risk"),
    )


def visit_ingest_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clinic: visits and the median, 90th percentile and maximum delivery lag in hours.

    The lag runs from recording to the visit's first arrival; later copies don't count.
    The percentiles are exact (linear interpolation between ranks) and are
    computed by ranking distinct lags over range-partitioned buckets, so a
    clinic holding a large share of all visits is split across many tasks
    instead of being buffered in one.
    """
    lag = (F.unix_micros("first_ingested_at") - F.unix_micros("recorded_at")).cast("double") / F.lit(3.6e9)
    lags = visits(spark, base_dir, "site_id", "recorded_at", "first_ingested_at").select("site_id", lag.alias("lag_hours"))
    lags = materialize(lags, "visit-lags")
    stats = lags.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_visits"), F.max("lag_hours").alias("max_lag_hours"))
    q = quantiles_wide(lags, ["site_id"], "lag_hours", {"median_lag_hours": 0.5, "p90_lag_hours": 0.9})
    return stats.join(q, "site_id", "left").select(
        "site_id", "n_visits", "median_lag_hours", "p90_lag_hours", "max_lag_hours")


def _glycemic_class(value, prediabetes: float, diabetes: float):
    v = F.col(value)
    return F.when(v >= diabetes, F.lit(2)).when(v >= prediabetes, F.lit(1)).when(v.isNotNull(), F.lit(0))


def glucose_hba1c_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per pair of diagnostic ranges from fasting glucose and from HbA1c.

    Visits missing either reading are left out.  One row
    per non-empty (glucose range, HbA1c range) pair with its visits, its
    share of all classified visits (percent, 2 places) and whether the two
    measures agree.  The grouped counts are at most nine rows, so the total
    behind the shares is a window over that small table.
    """
    df = visits(spark, base_dir, "glucose_fasting", "hba1c").select(
        _glycemic_class("glucose_fasting", GLUCOSE_PREDIABETES, GLUCOSE_DIABETES).alias("glucose_class_index"),
        _glycemic_class("hba1c", HBA1C_PREDIABETES, HBA1C_DIABETES).alias("hba1c_class_index"),
    ).where(F.col("glucose_class_index").isNotNull() & F.col("hba1c_class_index").isNotNull())
    counts = df.groupBy("glucose_class_index", "hba1c_class_index").agg(F.count(F.lit(1)).alias("n_visits"))
    total = F.sum("n_visits").over(Window.partitionBy(F.lit(0)))
    labels = F.array(*[F.lit(x) for x in GLYCEMIC_LABELS])
    return counts.select(
        "glucose_class_index",
        F.element_at(labels, F.col("glucose_class_index") + 1).alias("glucose_class"),
        "hba1c_class_index",
        F.element_at(labels, F.col("hba1c_class_index") + 1).alias("hba1c_class"),
        "n_visits",
        round_even(F.col("n_visits").cast("double") * F.lit(100.0) / total.cast("double"), 2).alias("share_pct"),
        (F.col("glucose_class_index") == F.col("hba1c_class_index")).alias("agree"),
    )


# DuckDB statements of the same results, over views named after the tables.
_V = VISITS_CTE


def _mean(expr: str) -> str:
    return f"CAST(avg(CAST({expr} AS DECIMAL(38, 12))) AS DOUBLE)"


RISK_BY_EDUCATION_SQL = f"""
WITH {_V}
SELECT education_level,
       {sql_round(_mean('diabetes_risk_score'), 2)} AS mean_risk,
       {sql_round('quantile_cont(diabetes_risk_score, 0.5)', 2)} AS median_risk,
       {sql_round('stddev_samp(diabetes_risk_score)', 2)} AS std_risk,
       count(*) AS n
FROM v WHERE education_level IS NOT NULL AND diabetes_risk_score IS NOT NULL
GROUP BY education_level
"""

RISK_BY_SITE_SETTING_SQL = f"""
WITH {_V}
SELECT s.setting, s.country_code, count(*) AS n_visits,
       {sql_round(_mean('v.diabetes_risk_score'), 2)} AS mean_risk,
       {sql_round(_mean('v.diagnosed_diabetes') + ' * 100.0', 2)} AS prevalence_pct
FROM v JOIN sites s ON v.site_id = s.site_id
GROUP BY s.setting, s.country_code
"""

RISK_BY_EMPLOYMENT_SQL = f"""
WITH {_V}
SELECT employment_status, count(*) AS n_visits,
       {sql_round(_mean('diabetes_risk_score'), 2)} AS mean_risk,
       {sql_round(_mean('diagnosed_diabetes') + ' * 100.0', 2)} AS prevalence_pct
FROM v WHERE employment_status IS NOT NULL
GROUP BY employment_status
"""

BP_CLASS_PREVALENCE_SQL = f"""
WITH {_V}, c AS (
  SELECT *, CASE WHEN systolic_bp IS NULL OR diastolic_bp IS NULL THEN NULL
                 WHEN systolic_bp >= 140 OR diastolic_bp >= 90 THEN 3
                 WHEN systolic_bp >= 130 OR diastolic_bp >= 80 THEN 2
                 WHEN systolic_bp >= 120 THEN 1 ELSE 0 END AS bp_class_index
  FROM v)
SELECT bp_class_index, ['normal', 'elevated', 'stage_1', 'stage_2'][bp_class_index + 1] AS bp_class,
       count(*) AS n_visits,
       {sql_round(_mean('diagnosed_diabetes') + ' * 100.0', 2)} AS prevalence_pct,
       {sql_round(_mean('diabetes_risk_score'), 2)} AS mean_risk
FROM c WHERE bp_class_index IS NOT NULL
GROUP BY bp_class_index
"""

VISIT_INGEST_LAG_SQL = f"""
WITH {_V},
l AS (SELECT site_id, CAST(epoch_us(first_ingested_at) - epoch_us(recorded_at) AS DOUBLE) / 3.6e9 AS lag_hours FROM v)
SELECT site_id, count(*) AS n_visits, quantile_cont(lag_hours, 0.5) AS median_lag_hours,
       quantile_cont(lag_hours, 0.9) AS p90_lag_hours, max(lag_hours) AS max_lag_hours
FROM l GROUP BY site_id
"""

GLUCOSE_HBA1C_AGREEMENT_SQL = f"""
WITH {_V}, c AS (
  SELECT CASE WHEN glucose_fasting >= 126 THEN 2 WHEN glucose_fasting >= 100 THEN 1
              WHEN glucose_fasting IS NOT NULL THEN 0 END AS g,
         CASE WHEN hba1c >= 6.5 THEN 2 WHEN hba1c >= 5.7 THEN 1 WHEN hba1c IS NOT NULL THEN 0 END AS h
  FROM v),
k AS (SELECT g, h, count(*) AS n FROM c WHERE g IS NOT NULL AND h IS NOT NULL GROUP BY g, h)
SELECT g AS glucose_class_index, ['normal', 'prediabetes', 'diabetes'][g + 1] AS glucose_class,
       h AS hba1c_class_index, ['normal', 'prediabetes', 'diabetes'][h + 1] AS hba1c_class,
       n AS n_visits,
       {sql_round('CAST(n AS DOUBLE) * 100.0 / CAST(sum(n) OVER () AS DOUBLE)', 2)} AS share_pct,
       g = h AS agree
FROM k
"""
