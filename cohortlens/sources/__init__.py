"""Readers and writers: parquet tables, CSV files and stored tables."""

from cohortlens.sources.csv import csv_scan, csv_sink
from cohortlens.sources.store import load_or_build, path_exists
from cohortlens.sources.tables import read_bands, read_records, read_table

__all__ = [
    "csv_scan",
    "csv_sink",
    "load_or_build",
    "path_exists",
    "read_bands",
    "read_records",
    "read_table",
]
