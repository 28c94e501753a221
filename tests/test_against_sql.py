"""Each job against its DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import pytest

from cohortlens.plans import bands, charts, clinics, cohort, comparisons, demographics, groups, intervals, profiles, screening, visits
from cohortlens.session import scratch_path
from cohortlens.sources import intake
from cohortlens.sources.tables import read_table
from tests.conftest import rows_close



def register(spark, folder):
    """The visit register after a single delivery of all records."""
    path = scratch_path(spark, "register")
    visits.merge_delivery(read_table(spark, folder, "patient_records"), path)
    return visits.read_register(spark, path)


JOBS = {
    "means_by_gender": (comparisons.means_by_gender, comparisons.MEANS_BY_GENDER_SQL),
    "means_by_diagnosis": (comparisons.means_by_diagnosis, comparisons.MEANS_BY_DIAGNOSIS_SQL),
    "risk_by_smoking": (comparisons.risk_by_smoking, comparisons.RISK_BY_SMOKING_SQL),
    "risk_by_family_history": (comparisons.risk_by_family_history, comparisons.RISK_BY_FAMILY_HISTORY_SQL),
    "healthy_habit_flags": (comparisons.healthy_habit_flags, comparisons.HEALTHY_HABIT_FLAGS_SQL),
    "risk_by_healthy_habits": (comparisons.risk_by_healthy_habits, comparisons.RISK_BY_HEALTHY_HABITS_SQL),
    "bmi_risk_correlation": (comparisons.bmi_risk_correlation, comparisons.BMI_RISK_CORRELATION_SQL),
    "screen_risk_correlation": (comparisons.screen_risk_correlation, comparisons.SCREEN_RISK_CORRELATION_SQL),
    "clinical_correlations": (comparisons.clinical_correlations, comparisons.CLINICAL_CORRELATIONS_SQL),
    "bmi_risk_fit": (comparisons.bmi_risk_fit, comparisons.BMI_RISK_FIT_SQL),
    "hba1c_risk_fit": (comparisons.hba1c_risk_fit, comparisons.HBA1C_RISK_FIT_SQL),
    "risk_by_age_band": (bands.risk_by_age_band, bands.RISK_BY_AGE_BAND_SQL),
    "risk_by_screen_band": (bands.risk_by_screen_band, bands.RISK_BY_SCREEN_BAND_SQL),
    "risk_by_diet_band": (bands.risk_by_diet_band, bands.RISK_BY_DIET_BAND_SQL),
    "risk_by_sleep_band": (bands.risk_by_sleep_band, bands.RISK_BY_SLEEP_BAND_SQL),
    "risk_by_alcohol_band": (bands.risk_by_alcohol_band, bands.RISK_BY_ALCOHOL_BAND_SQL),
    "risk_by_activity_band": (bands.risk_by_activity_band, bands.RISK_BY_ACTIVITY_BAND_SQL),
    "habit_risk_table": (bands.habit_risk_table, bands.HABIT_RISK_TABLE_SQL),
    "band_coverage": (bands.band_coverage, bands.BAND_COVERAGE_SQL),
    "habit_band_assignment": (bands.habit_band_assignment, bands.HABIT_BAND_ASSIGNMENT_SQL),
    "activity_tertile_edges": (bands.activity_tertile_edges, bands.ACTIVITY_TERTILE_EDGES_SQL),
    "activity_tertile_profile": (bands.activity_tertile_profile, bands.ACTIVITY_TERTILE_PROFILE_SQL),
    "prevalence_by_bmi_class": (bands.prevalence_by_bmi_class, bands.PREVALENCE_BY_BMI_CLASS_SQL),
    "numeric_profile": (profiles.numeric_profile, profiles.NUMERIC_PROFILE_SQL),
    "categorical_profile": (profiles.categorical_profile, profiles.CATEGORICAL_PROFILE_SQL),
    "extended_profile": (profiles.extended_profile, profiles.EXTENDED_PROFILE_SQL),
    "column_skewness": (profiles.column_skewness, profiles.COLUMN_SKEWNESS_SQL),
    "category_levels": (profiles.category_levels, profiles.CATEGORY_LEVELS_SQL),
    "record_preview": (profiles.record_preview, profiles.RECORD_PREVIEW_SQL),
    "risk_histogram": (charts.risk_histogram, charts.RISK_HISTOGRAM_SQL),
    "risk_density": (charts.risk_density, charts.RISK_DENSITY_SQL),
    "bmi_risk_trend_line": (charts.bmi_risk_trend_line, charts.BMI_RISK_TREND_LINE_SQL),
    "bmi_risk_scatter_cells": (charts.bmi_risk_scatter_cells, charts.BMI_RISK_SCATTER_CELLS_SQL),
    "risk_hba1c_cells_by_gender": (charts.risk_hba1c_cells_by_gender, charts.RISK_HBA1C_CELLS_BY_GENDER_SQL),
    "risk_hba1c_cells_by_income": (charts.risk_hba1c_cells_by_income, charts.RISK_HBA1C_CELLS_BY_INCOME_SQL),
    "risk_box_by_age_band": (charts.risk_box_by_age_band, charts.RISK_BOX_BY_AGE_BAND_SQL),
    "risk_outliers_by_age_band": (charts.risk_outliers_by_age_band, charts.RISK_OUTLIERS_BY_AGE_BAND_SQL),
    "hba1c_box_by_income": (charts.hba1c_box_by_income, charts.HBA1C_BOX_BY_INCOME_SQL),
    "hba1c_outliers_by_income": (charts.hba1c_outliers_by_income, charts.HBA1C_OUTLIERS_BY_INCOME_SQL),
    "habit_intervals_normal": (intervals.habit_intervals_normal, intervals.HABIT_INTERVALS_NORMAL_SQL),
    "habit_mean_span": (intervals.habit_mean_span, intervals.HABIT_MEAN_SPAN_SQL),
    "intake_text_parse": (intake.intake_text_parse, intake.INTAKE_TEXT_PARSE_SQL),
    "intake_batch_load": (intake.intake_batch_load, intake.INTAKE_BATCH_LOAD_SQL),
    "intake_upload_audit": (intake.intake_upload_audit, intake.INTAKE_UPLOAD_AUDIT_SQL),
    "screening_cutoffs": (screening.screening_cutoffs, screening.SCREENING_CUTOFFS_SQL),
    "high_prevalence_groups": (groups.high_prevalence_groups, groups.HIGH_PREVALENCE_GROUPS_SQL),
    "clinic_expected_prevalence": (clinics.clinic_expected_prevalence, clinics.CLINIC_EXPECTED_PREVALENCE_SQL),
    "late_record_revisions": (clinics.late_record_revisions, clinics.LATE_RECORD_REVISIONS_SQL),
    "imputation_fill_values": (cohort.imputation_fill_values, cohort.IMPUTATION_FILL_VALUES_SQL),
    "clean_cohort_summary": (cohort.clean_cohort_summary, cohort.CLEAN_COHORT_SUMMARY_SQL),
    "cleaned_numeric_profile": (cohort.cleaned_numeric_profile, cohort.CLEANED_NUMERIC_PROFILE_SQL),
    "cleaned_categorical_profile": (cohort.cleaned_categorical_profile, cohort.CLEANED_CATEGORICAL_PROFILE_SQL),
    "cleaned_risk_by_smoking": (cohort.cleaned_risk_by_smoking, cohort.CLEANED_RISK_BY_SMOKING_SQL),
    "cleaned_risk_by_age_band": (cohort.cleaned_risk_by_age_band, cohort.CLEANED_RISK_BY_AGE_BAND_SQL),
    "cleaned_prevalence_by_bmi_class": (cohort.cleaned_prevalence_by_bmi_class,
                                        cohort.CLEANED_PREVALENCE_BY_BMI_CLASS_SQL),
    "cleaned_habit_risk_table": (cohort.cleaned_habit_risk_table, cohort.CLEANED_HABIT_RISK_TABLE_SQL),
    "cleaned_clinical_correlations": (cohort.cleaned_clinical_correlations,
                                      cohort.CLEANED_CLINICAL_CORRELATIONS_SQL),
    "risk_by_education": (demographics.risk_by_education, demographics.RISK_BY_EDUCATION_SQL),
    "risk_by_site_setting": (demographics.risk_by_site_setting, demographics.RISK_BY_SITE_SETTING_SQL),
    "risk_by_employment": (demographics.risk_by_employment, demographics.RISK_BY_EMPLOYMENT_SQL),
    "bp_class_prevalence": (demographics.bp_class_prevalence, demographics.BP_CLASS_PREVALENCE_SQL),
    "visit_ingest_lag": (demographics.visit_ingest_lag, demographics.VISIT_INGEST_LAG_SQL),
    "glucose_hba1c_agreement": (demographics.glucose_hba1c_agreement, demographics.GLUCOSE_HBA1C_AGREEMENT_SQL),
    "visit_register": (register, visits.VISIT_REGISTER_SQL),
}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _plain(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return _duck(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, folder, con, name):
    job, sql = JOBS[name]
    got = [tuple(_plain(v) for v in r) for r in job(spark, folder).collect()]
    want = [tuple(_plain(v) for v in r) for r in con.execute(sql).fetchall()]
    assert rows_close(got, want), f"{name}: {got[:3]} != {want[:3]}"
