"""Loading and naming shared by the study's jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.binning import BandSpec, band_specs
from cohortlens.sources.tables import read_bands, read_records
from cohortlens.study import STUDY_COLUMNS


@dataclass(frozen=True)
class Naming:
    """How the study's raw column names appear in a given table."""

    name: Callable[[str], str]

    def __call__(self, raw: str) -> str:
        return self.name(raw)


RAW = Naming(lambda raw: raw)
CLEANED = Naming(lambda raw: STUDY_COLUMNS.get(raw, raw))


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visit records of a data folder, NaN read as missing."""
    return read_records(spark, base_dir)


def specs(spark: SparkSession, base_dir: str) -> dict[str, BandSpec]:
    """The band specifications of a data folder, by factor."""
    return band_specs(read_bands(spark, base_dir))


def renamed_spec(spec: BandSpec, naming: Naming) -> str:
    """The column a spec's measure has under ``naming``."""
    return naming(spec.measure)


# DuckDB SQL used as an independent statement of what the jobs compute.  The
# records view turns NaN into NULL, as ``records`` does.
_FLOATING_MEASURES = (
    "diet_score", "sleep_hours_per_day", "screen_time_hours_per_day", "bmi",
    "waist_to_hip_ratio", "diabetes_risk_score", "hba1c",
)
RECORDS_CTE = "r AS (SELECT * REPLACE (" + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _FLOATING_MEASURES
) + ") FROM patient_records)"


def sql_round(expr: str, places: int) -> str:
    """DuckDB text rounding ``expr`` half to even at ``places`` decimals, without -0.0."""
    return f"(round_even(({expr}) * 1e{places}, 0) / 1e{places} + 0.0)"
