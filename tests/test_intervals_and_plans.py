"""Bootstrap intervals within their stated error, and the shape of the physical plans."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.resampling import bootstrap_mean_ci, normal_mean_ci, regression_band
from cohortlens.plans import bands, charts, cohort, comparisons, intervals
from cohortlens.plans.common import records


def _data(spark, n_big=2000, n_small=8, seed=5):
    rng = np.random.default_rng(seed)
    big = np.round(rng.gamma(3.0, 10.0, n_big), 1)
    small = np.round(rng.normal(50, 5, n_small), 1)
    rows = [("big", float(v)) for v in big] + [("small", float(v)) for v in small] + [("big", None), (None, 1.0)]
    return spark.createDataFrame(rows, "g string, v double"), big, small


def test_bootstrap_bounds_within_stated_error(spark):
    df, big, small = _data(spark)
    got = {r["g"]: r for r in bootstrap_mean_ci(df, ["g"], "v", replicates=1000, seed=3).collect()}
    se = big.std(ddof=1) / math.sqrt(len(big))
    b = got["big"]
    assert b["n"] == len(big) and b["mean"] == pytest.approx(big.mean(), rel=1e-12)
    assert abs(b["ci_lo"] - (big.mean() - 1.96 * se)) <= 0.25 * 1.96 * se
    assert abs(b["ci_hi"] - (big.mean() + 1.96 * se)) <= 0.25 * 1.96 * se
    s = got["small"]
    assert small.min() <= s["ci_lo"] <= s["mean"] <= s["ci_hi"] <= small.max()


def test_normal_interval_formula(spark):
    df, big, _ = _data(spark)
    row = normal_mean_ci(df.where(F.col("g") == "big"), [], "v").first()
    half = 1.96 * big.std(ddof=1) / math.sqrt(len(big))
    assert row["ci_lo"] == pytest.approx(big.mean() - half) and row["ci_hi"] == pytest.approx(big.mean() + half)


def test_regression_band_within_stated_error(spark):
    rng = np.random.default_rng(9)
    x = np.round(rng.uniform(5, 90, 1500), 1)
    y = 4 + 0.03 * x + rng.normal(0, 0.6, len(x))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    rows = sorted(regression_band(df, "x", "y", points=100, replicates=400, seed=1).collect(), key=lambda r: r["i"])
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (intercept + slope * x)
    sigma = math.sqrt((resid ** 2).sum() / (len(x) - 2))
    sxx = ((x - x.mean()) ** 2).sum()
    assert len(rows) == 100
    for r in rows:
        se = sigma * math.sqrt(1 / len(x) + (r["x"] - x.mean()) ** 2 / sxx)
        assert r["y_hat"] == pytest.approx(intercept + slope * r["x"], rel=1e-9)
        assert abs(r["ci_lo"] - (r["y_hat"] - 1.96 * se)) <= 0.25 * 1.96 * se
        assert abs(r["ci_hi"] - (r["y_hat"] + 1.96 * se)) <= 0.25 * 1.96 * se


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [bands.risk_by_age_band, bands.habit_risk_table, comparisons.risk_by_smoking,
                                 comparisons.clinical_correlations, charts.risk_histogram, intervals.habit_intervals_normal])
def test_plans_have_no_python_and_prune_columns(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "patient_records" in line]
    assert scans
    for line in scans:
        read_schema = line.split("ReadSchema: ")[1]
        assert "clinician_note" not in read_schema and "education_level" not in read_schema


def test_grouped_aggregates_combine_before_the_shuffle(spark, small_dir):
    plan = _plan(comparisons.risk_by_smoking(spark, small_dir))
    assert "partial_" in plan


def test_bootstrap_ships_value_counts_not_rows(spark):
    # One hot value repeated many times is one row per partition of the counts.
    df = spark.range(200000).select(F.lit("g").alias("g"), (F.col("id") % 3).cast("double").alias("v"))
    row = bootstrap_mean_ci(df, ["g"], "v", replicates=200, seed=2).first()
    assert row["n"] == 200000 and row["ci_lo"] < row["mean"] < row["ci_hi"]


STUDY_TABLES = set("""
numeric_profile categorical_profile extended_profile means_by_gender means_by_diagnosis risk_by_smoking
risk_by_family_history activity_tertile_profile risk_by_age_band risk_by_activity_band risk_by_screen_band
risk_by_diet_band risk_by_sleep_band risk_by_alcohol_band risk_by_healthy_habits bmi_risk_correlation
screen_risk_correlation prevalence_by_bmi_class clinical_correlations habit_risk_table bmi_risk_fit
bmi_risk_trend_line bmi_risk_scatter_cells risk_histogram risk_density risk_box_by_age_band
risk_hba1c_cells_by_gender risk_hba1c_cells_by_income hba1c_risk_regression_band hba1c_box_by_income
hba1c_ci_by_ethnicity healthy_habits_interval risk_ci_by_activity_tertile habit_intervals habit_mean_span
""".split())


def test_study_run_tables_match_the_cleaned_queries(spark, small_dir, tmp_path):
    from cohortlens.plans import cohort, study_run
    from tests.conftest import rows_close

    index = {r["table"]: r for r in study_run.run_study(spark, small_dir, str(tmp_path / "study")).collect()}
    assert set(index) == STUDY_TABLES
    assert all(r["rows"] > 0 for r in index.values())
    for table, job in [("numeric_profile", cohort.cleaned_numeric_profile),
                       ("risk_by_smoking", cohort.cleaned_risk_by_smoking),
                       ("clinical_correlations", cohort.cleaned_clinical_correlations),
                       ("prevalence_by_bmi_class", cohort.cleaned_prevalence_by_bmi_class)]:
        stored = spark.read.parquet(index[table]["path"]).collect()
        assert rows_close(stored, job(spark, small_dir).collect()), table


def test_site_report_broadcasts_the_small_sites_table(spark, small_dir):
    from cohortlens.plans import demographics

    df = demographics.risk_by_site_setting(spark, small_dir)
    df.collect()
    assert "BroadcastHashJoin" in _plan(df)


def test_deduplication_gets_more_partitions_with_more_rows(spark, small_dir, monkeypatch):
    rows = records(spark, small_dir)
    monkeypatch.setattr(cohort, "PARTITION_ROWS", 50)
    assert cohort.row_partitions(rows) == -(-rows.count() // 50)
    assert cohort.unique_study_rows(rows, partitions=cohort.row_partitions(rows)).count() == rows.select(*cohort.STUDY_COLUMNS).distinct().count()
