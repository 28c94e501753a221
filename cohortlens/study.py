"""Names, thresholds and labels of the diabetes risk-factor study.

The generic operators take column names as arguments; this module is the one
place that knows which columns the study uses and how it reads them.
"""

from __future__ import annotations

# Raw column name -> study (cleaned) name, in the study's column order.
STUDY_COLUMNS: dict[str, str] = {
    "age": "Age",
    "gender": "Gender",
    "ethnicity": "Ethnicity",
    "smoking_status": "Smoking",
    "alcohol_consumption_per_week": "Alcohol per Week",
    "physical_activity_minutes_per_week": "Physical Activity",
    "diet_score": "Diet",
    "sleep_hours_per_day": "Sleep Hours",
    "screen_time_hours_per_day": "Screen Time",
    "family_history_diabetes": "Family History",
    "hypertension_history": "Hypertension",
    "cardiovascular_history": "Heart Disease History",
    "bmi": "Body Mass Index",
    "waist_to_hip_ratio": "Waist to Hip Ratio",
    "diabetes_risk_score": "Diabetes Risk Score",
    "diagnosed_diabetes": "Diabetes Status",
    "income_level": "Income Level",
    "employment_status": "Employment Status",
    "hba1c": "HbA1c",
    "systolic_bp": "Presión Sistólica",
    "diastolic_bp": "Presión Diastólica",
    "cholesterol_total": "Colesterol Total",
    "hdl_cholesterol": "Colesterol HDL",
    "ldl_cholesterol": "Colesterol LDL",
    "glucose_fasting": "Glucosa Ayunas",
    "glucose_postprandial": "Glucosa Postprandial",
}

# Study columns that hold text; the rest are numeric.
TEXT_COLUMNS: tuple[str, ...] = (
    "gender",
    "ethnicity",
    "smoking_status",
    "income_level",
    "employment_status",
)

# The three columns the study treats as categories with a level set.
CATEGORY_COLUMNS: tuple[str, ...] = ("gender", "ethnicity", "smoking_status")

# Whole-number study measures (BIGINT); every other numeric column is DOUBLE.
INTEGER_COLUMNS: tuple[str, ...] = (
    "age",
    "alcohol_consumption_per_week",
    "physical_activity_minutes_per_week",
    "family_history_diabetes",
    "hypertension_history",
    "cardiovascular_history",
    "diagnosed_diabetes",
    "systolic_bp",
    "diastolic_bp",
    "cholesterol_total",
    "hdl_cholesterol",
    "ldl_cholesterol",
    "glucose_fasting",
    "glucose_postprandial",
)

NUMERIC_COLUMNS: tuple[str, ...] = tuple(
    c for c in STUDY_COLUMNS if c not in TEXT_COLUMNS
)

# Clinical measures of the correlation matrix, in display order.
CLINICAL_COLUMNS: tuple[str, ...] = (
    "bmi",
    "waist_to_hip_ratio",
    "hba1c",
    "glucose_fasting",
    "glucose_postprandial",
    "cholesterol_total",
    "hdl_cholesterol",
    "ldl_cholesterol",
    "systolic_bp",
    "diastolic_bp",
    "diabetes_risk_score",
)

RISK = "diabetes_risk_score"
BMI = "bmi"
HBA1C = "hba1c"
ACTIVITY = "physical_activity_minutes_per_week"
DIET = "diet_score"
SLEEP = "sleep_hours_per_day"
SCREEN = "screen_time_hours_per_day"
ALCOHOL = "alcohol_consumption_per_week"
AGE = "age"
DIAGNOSED = "diagnosed_diabetes"
FAMILY_HISTORY = "family_history_diabetes"

# The five lifestyle factors of the habit tables, in display order.
HABIT_FACTORS: tuple[str, ...] = ("activity", "diet", "sleep", "alcohol", "screen")

# Healthy habits: activity >= 150 min/week, diet >= 6, 7 <= sleep <= 8 h,
# screen <= 4 h/day.  Alcohol plays no part.
HEALTHY_MIN_ACTIVITY = 150
HEALTHY_MIN_DIET = 6
HEALTHY_SLEEP_RANGE = (7, 8)
HEALTHY_MAX_SCREEN = 4

# BMI classes: below 25, 25 to below 30, 30 and above.
BMI_CLASS_CUTS = (25.0, 30.0)
BMI_CLASS_LABELS = ("under_or_normal", "overweight", "obese")

# Labels of the three equal-frequency activity groups.
TERTILE_LABELS = ("low", "middle", "high")

# Missing-value tokens of the raw text files, compared exactly.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

# Fill text for a text column that has no value at all.
UNKNOWN_TEXT = "Unknown"


def study_name(raw: str) -> str:
    """The cleaned study name of a raw column."""
    return STUDY_COLUMNS[raw]
