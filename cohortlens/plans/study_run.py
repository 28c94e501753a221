"""The study's full run: clean once, then every profile, comparison and figure table.

The deduplicated rows and the cleaned cohort are built once and stored
(parquet, reused when a finished copy exists), and every analysis reads the
stored cohort under the study's column names, so the cleaning shuffle runs
once per run instead of once per analysis and the analyses start from a
short lineage.  Each result table is
written to its own folder under the output folder; the returned index lists
the tables with their row counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import round_even
from cohortlens.operators.association import linear_fit, pearson
from cohortlens.operators.binning import band_index, band_label
from cohortlens.operators.distributions import box_summary, density_curve, group_mean_span, histogram, line_on_grid, scatter_cells
from cohortlens.operators.grouping import group_means
from cohortlens.operators.profiling import column_statistics, extended_profile
from cohortlens.operators.resampling import bootstrap_mean_ci, regression_band
from cohortlens.plans.bands import (
    activity_tertile_profile_of,
    band_risk_summary,
    habit_band_means,
    habit_risk_table_of,
    prevalence_by_bmi_class_of,
    risk_by_activity_band_of,
    risk_by_band_of,
)
from cohortlens.plans.cohort import fill_cohort, row_partitions, unique_study_rows
from cohortlens.plans.common import CLEANED, records, specs
from cohortlens.plans.comparisons import (
    clinical_correlations_of,
    healthy_flag,
    risk_by_family_history_of,
    risk_by_healthy_habits_of,
    risk_by_smoking_of,
)
from cohortlens.plans.intervals import habit_intervals_of, risk_ci_by_activity_tertile_of
from cohortlens.plans.profiles import categorical_profile_of, numeric_profile_of
from cohortlens.session import checkpoint_root, materialize
from cohortlens.sources.store import load_or_build
from cohortlens.study import AGE, BMI, DIAGNOSED, HBA1C, NUMERIC_COLUMNS, RISK, SCREEN

REPLICATES = 1000


def study_tables(clean: DataFrame, band_specs) -> dict[str, Callable[[], DataFrame]]:
    """The study's result tables over a cleaned cohort (study column names)."""
    n = CLEANED
    risk, bmi, hba1c = n(RISK), n(BMI), n(HBA1C)
    age_spec = band_specs["age"]
    numeric = [n(c) for c in NUMERIC_COLUMNS]
    # Both profiles report these, so they are computed once.
    statistics = materialize(column_statistics(clean, numeric), "column-statistics")
    with_age = clean.withColumn("band_index", band_index(F.col(n(AGE)), age_spec))

    def rounded_r(x: str) -> DataFrame:
        return pearson(clean, x, risk).select("n", round_even("r", 3).alias("r"))

    def age_means() -> DataFrame:
        s = band_risk_summary(clean, age_spec, ("mean",), CLEANED)
        return s.select("band_index", "band_label", round_even("mean", 2).alias("mean_risk"))

    def age_boxes() -> DataFrame:
        box = box_summary(with_age, ["band_index"], risk)
        return box.withColumn("band_label", band_label(F.col("band_index"), age_spec))

    return {
        "numeric_profile": lambda: numeric_profile_of(clean, CLEANED, statistics=statistics),
        "categorical_profile": lambda: categorical_profile_of(clean, CLEANED),
        "extended_profile": lambda: extended_profile(clean, numeric, statistics),
        "means_by_gender": lambda: group_means(clean, [n("gender")], [bmi, risk], ["mean_bmi", "mean_risk"]),
        "means_by_diagnosis": lambda: group_means(clean, [n(DIAGNOSED)], [n(AGE), bmi, risk],
                                                  ["mean_age", "mean_bmi", "mean_risk"]),
        "risk_by_smoking": lambda: risk_by_smoking_of(clean, CLEANED),
        "risk_by_family_history": lambda: risk_by_family_history_of(clean, CLEANED),
        "activity_tertile_profile": lambda: activity_tertile_profile_of(clean, CLEANED),
        "risk_by_activity_band": lambda: risk_by_activity_band_of(clean, band_specs["activity"], CLEANED),
        "risk_by_screen_band": lambda: risk_by_band_of(clean, band_specs["screen"], CLEANED),
        "risk_by_diet_band": lambda: risk_by_band_of(clean, band_specs["diet"], CLEANED),
        "risk_by_sleep_band": lambda: risk_by_band_of(clean, band_specs["sleep"], CLEANED),
        "risk_by_alcohol_band": lambda: risk_by_band_of(clean, band_specs["alcohol"], CLEANED),
        "risk_by_healthy_habits": lambda: risk_by_healthy_habits_of(clean, CLEANED),
        "bmi_risk_correlation": lambda: rounded_r(bmi),
        "screen_risk_correlation": lambda: rounded_r(n(SCREEN)),
        "risk_by_age_band": age_means,
        "prevalence_by_bmi_class": lambda: prevalence_by_bmi_class_of(clean, CLEANED),
        "clinical_correlations": lambda: clinical_correlations_of(clean, CLEANED),
        "habit_risk_table": lambda: habit_risk_table_of(clean, band_specs, CLEANED),
        "bmi_risk_fit": lambda: linear_fit(clean, bmi, risk),
        "bmi_risk_trend_line": lambda: line_on_grid(clean, bmi, risk),
        "bmi_risk_scatter_cells": lambda: scatter_cells(clean, bmi, risk, means={"mean_risk": risk}),
        "risk_histogram": lambda: histogram(clean, risk),
        "risk_density": lambda: density_curve(clean, risk),
        "risk_box_by_age_band": age_boxes,
        "risk_hba1c_cells_by_gender": lambda: scatter_cells(clean, risk, hba1c, hue=[n("gender")],
                                                            means={"mean_risk": risk, "mean_hba1c": hba1c}),
        "risk_hba1c_cells_by_income": lambda: scatter_cells(clean, risk, hba1c, hue=[n("income_level")],
                                                            means={"mean_risk": risk, "mean_hba1c": hba1c}),
        "hba1c_risk_regression_band": lambda: regression_band(clean, risk, hba1c, replicates=REPLICATES),
        "hba1c_box_by_income": lambda: box_summary(clean, [n("income_level")], hba1c),
        "hba1c_ci_by_ethnicity": lambda: bootstrap_mean_ci(clean, [n("ethnicity")], hba1c, replicates=REPLICATES),
        "healthy_habits_interval": lambda: bootstrap_mean_ci(
            clean.select(healthy_flag(CLEANED).alias("healthy"), risk), ["healthy"], risk, replicates=REPLICATES),
        "risk_ci_by_activity_tertile": lambda: risk_ci_by_activity_tertile_of(clean, CLEANED),
        "habit_intervals": lambda: habit_intervals_of(clean, band_specs, CLEANED),
        "habit_mean_span": lambda: group_mean_span(habit_band_means(clean, band_specs, CLEANED), "factor", "mean"),
    }


def run_study(spark: SparkSession, base_dir: str, output_dir: str, refresh: bool = False,
              parallel_jobs: int = 4) -> DataFrame:
    """Clean the extract of ``base_dir`` and write every study table under ``output_dir``.

    The deduplicated rows and the cleaned cohort are stored first; the
    result tables are small aggregates over the stored cohort, written by up
    to ``parallel_jobs`` concurrent Spark jobs so that the many short scans
    keep the executors busy.  Returns one row per table: table, path and rows.
    """
    out = output_dir.rstrip("/")

    def unique_rows() -> DataFrame:
        rows = records(spark, base_dir)
        return unique_study_rows(rows, partitions=row_partitions(rows))

    unique = load_or_build(spark, f"{out}/unique_rows", unique_rows, refresh=refresh)
    clean = load_or_build(spark, f"{out}/cleaned_cohort", lambda: fill_cohort(unique), refresh=refresh)
    band_specs = specs(spark, base_dir)

    def write(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, str, int]:
        name, build = item
        path = f"{out}/{name}"
        build().write.mode("overwrite").parquet(path)
        return name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        index = list(pool.map(write, study_tables(clean, band_specs).items()))
    return spark.createDataFrame(index, "table string, path string, rows bigint")


def risk_factor_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full run into a new folder under the session's checkpoint folder."""
    output_dir = f"{checkpoint_root(spark)}/risk-factor-study-{uuid.uuid4().hex}"
    return run_study(spark, base_dir, output_dir)
