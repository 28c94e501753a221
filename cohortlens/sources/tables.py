"""Parquet tables of a data folder.

Each table lives at ``<base_dir>/<name>.parquet``.  Reading is lazy, so column
pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.numeric import normalize_nan


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_records(spark: SparkSession, base_dir: str, name: str = "patient_records") -> DataFrame:
    """Visit records with NaN turned into NULL, so NaN counts as missing."""
    return normalize_nan(read_table(spark, base_dir, name))


def read_bands(spark: SparkSession, base_dir: str, name: str = "band_edges") -> DataFrame:
    """The study's band table: factor, measure, band_index, lower, upper, label."""
    return read_table(spark, base_dir, name)
