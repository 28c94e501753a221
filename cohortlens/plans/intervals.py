"""Mean risk with intervals: the bar charts of the study, with their error bars."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.binning import BandSpec, bands_long
from cohortlens.operators.distributions import group_mean_span
from cohortlens.operators.resampling import bootstrap_mean_ci, normal_mean_ci, regression_band
from cohortlens.plans.bands import activity_tertiles, habit_band_means, tertile_label
from cohortlens.plans.comparisons import healthy_flag
from cohortlens.plans.common import RAW, RECORDS_CTE, Naming, records, specs
from cohortlens.study import HABIT_FACTORS, HBA1C, RISK

REPLICATES = 1000


def hba1c_risk_regression_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """HbA1c-on-risk line at 100 points with a pointwise 95% bootstrap band."""
    return regression_band(records(spark, base_dir), RISK, HBA1C, points=100, replicates=REPLICATES)


def risk_ci_by_activity_tertile_of(df: DataFrame, naming: Naming = RAW) -> DataFrame:
    """Mean risk with a 95% bootstrap interval per activity tertile."""
    _, tertile = activity_tertiles(df, naming)
    t = df.select(tertile.alias("tertile_index"), naming(RISK))
    ci = bootstrap_mean_ci(t, ["tertile_index"], naming(RISK), replicates=REPLICATES)
    return ci.select("tertile_index", tertile_label().alias("label"), "n", "mean", "ci_lo", "ci_hi")


def risk_ci_by_activity_tertile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk intervals by activity tertile over the records as given."""
    return risk_ci_by_activity_tertile_of(records(spark, base_dir))


def hba1c_ci_by_ethnicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean HbA1c with a 95% bootstrap interval per stored ethnicity value."""
    return bootstrap_mean_ci(records(spark, base_dir), ["ethnicity"], HBA1C, replicates=REPLICATES)


def healthy_habits_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean risk with a 95% bootstrap interval for visits with and without all healthy habits."""
    df = records(spark, base_dir).select(healthy_flag().alias("healthy"), RISK)
    return bootstrap_mean_ci(df, ["healthy"], RISK, replicates=REPLICATES)


def _habit_long(df: DataFrame, band_specs: Mapping[str, BandSpec], naming: Naming = RAW) -> DataFrame:
    factors = [f for f in HABIT_FACTORS if f in band_specs]
    value_cols = {f: naming(band_specs[f].measure) for f in factors}
    long = bands_long(df, band_specs, factors, [F.col(naming(RISK)).alias("_risk")], value_cols)
    return long.where(F.col("band_index").isNotNull())


def habit_intervals_of(df: DataFrame, band_specs: Mapping[str, BandSpec], naming: Naming = RAW) -> DataFrame:
    """Mean risk with a 95% bootstrap interval in every non-empty lifestyle band."""
    long = _habit_long(df, band_specs, naming)
    ci = bootstrap_mean_ci(long, ["factor", "band_index", "band_label"], "_risk", replicates=REPLICATES)
    return ci.select("factor", "band_index", "band_label", "n", "mean", "ci_lo", "ci_hi")


def habit_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk intervals per lifestyle band over the records as given."""
    return habit_intervals_of(records(spark, base_dir), specs(spark, base_dir))


def habit_intervals_normal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed-form 95% intervals of mean risk per lifestyle band, for inputs too large to resample."""
    long = _habit_long(records(spark, base_dir), specs(spark, base_dir))
    ci = normal_mean_ci(long, ["factor", "band_index", "band_label"], "_risk")
    return ci.select("factor", "band_index", "band_label", "n", "mean", "ci_lo", "ci_hi")


def habit_mean_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart axis span per lifestyle factor: lowest band mean - 1 to highest + 1."""
    means = habit_band_means(records(spark, base_dir), specs(spark, base_dir))
    return group_mean_span(means, "factor", "mean")


# DuckDB statements of the same results, over views named after the tables.
_HABITS_LONG = f"""{RECORDS_CTE},
u AS ({" UNION ALL ".join(
    f"SELECT '{f}' AS factor, CAST({m} AS DOUBLE) AS x, diabetes_risk_score AS v FROM r"
    for f, m in (("activity", "physical_activity_minutes_per_week"), ("diet", "diet_score"),
                 ("sleep", "sleep_hours_per_day"), ("alcohol", "alcohol_consumption_per_week"),
                 ("screen", "screen_time_hours_per_day")))}),
b AS (SELECT u.factor, e.band_index, e.label, u.v FROM u
      JOIN band_edges e ON e.factor = u.factor AND u.x > e.lower AND u.x <= e.upper WHERE u.v IS NOT NULL)"""

HABIT_INTERVALS_NORMAL_SQL = f"""
WITH {_HABITS_LONG},
g AS (SELECT factor, band_index, label, count(v) AS n, CAST(avg(CAST(v AS DECIMAL(38, 12))) AS DOUBLE) AS m, stddev_samp(v) AS s
      FROM b GROUP BY factor, band_index, label)
SELECT factor, band_index, label AS band_label, n, m AS mean,
       CASE WHEN n >= 2 THEN m - 1.96 * s / sqrt(n) END AS ci_lo,
       CASE WHEN n >= 2 THEN m + 1.96 * s / sqrt(n) END AS ci_hi
FROM g
"""

HABIT_MEAN_SPAN_SQL = f"""
WITH {_HABITS_LONG},
g AS (SELECT factor, band_index, CAST(avg(CAST(v AS DECIMAL(38, 12))) AS DOUBLE) AS m FROM b GROUP BY factor, band_index)
SELECT factor, min(m) - 1 AS span_lo, max(m) + 1 AS span_hi FROM g GROUP BY factor
"""
