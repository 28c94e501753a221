"""Whole-table column profiles.

Moments come from one aggregate over the unpivoted columns; order statistics come from the exact rank-based operators of
``quantiles`` over the long form, so no column is buffered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import exact_mean, round_even, safe_div
from cohortlens.operators.projection import unpivot_columns
from cohortlens.operators.quantiles import (
    approx_quantiles,
    dense_levels,
    mode_values,
    quantiles_wide,
    value_counts,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _order(columns: Sequence[str]):
    """Position of ``column_name`` in the requested column order."""
    return F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, max and adjusted skewness per column.

    The columns are unpivoted inside the scan stage and aggregated by column
    name, so each task ships one partial row per column to the shuffle and
    the plan keeps the same small size however many columns are profiled
    (a single aggregate with six functions per column compiles slowly and
    falls out of generated code when the table is wide).  Skewness is the
    bias-adjusted sample skewness: NULL below 3 values, 0 for a constant
    column.
    """
    cols = list(columns)
    long = unpivot_columns(df, cols)
    x = F.col("value")
    out = long.groupBy("column_name").agg(
        F.count(x).alias("count"),
        exact_mean(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.skewness(x).alias("g1"),
    )
    # Every requested column gets a row, with count 0 when the table is empty.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(out, "column_name", "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0).cast("long")))
    n = F.col("count").cast("double")
    adjusted = F.col("g1") * F.sqrt(n * (n - F.lit(1.0))) / (n - F.lit(2.0))
    skew = (
        F.when(F.col("count") < 3, F.lit(None).cast("double"))
        .when(F.col("min") == F.col("max"), F.lit(0.0))
        .otherwise(adjusted)
    )
    return out.withColumn("skewness", skew).drop("g1")


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The moments and exact quartiles of each column: all that ``describe_numeric`` reports, and most of ``extended_profile``.

    Stored, they serve both profiles of one table, which then read it once less each.
    """
    quart = quantiles_wide(unpivot_columns(df, columns), ["column_name"], "value", QUARTILES)
    return column_moments(df, columns).join(quart, "column_name", "left")


def describe_numeric(df: DataFrame, columns: Sequence[str], approximate: bool = False,
                     accuracy: int = 10000, statistics: DataFrame | None = None) -> DataFrame:
    """count, mean, std, min, p25, p50, p75, max per column (unrounded).

    With ``approximate`` the quartiles come from Spark's quantile sketch (rank
    error at most count / accuracy) instead of the exact rank computation.
    ``statistics`` are the stored ``column_statistics`` of the same columns, if there are any.
    """
    cols = list(columns)
    if approximate:
        quart = approx_quantiles(unpivot_columns(df, cols), ["column_name"], "value", QUARTILES, accuracy=accuracy)
        out = column_moments(df, cols).join(quart, "column_name", "left")
    else:
        out = statistics or column_statistics(df, cols)
    return out.orderBy(_order(cols)).select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def category_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows and share of each non-NULL level of each text column.

    ``share_pct`` is the fraction of the column's non-NULL rows, rounded half
    to even to 3 places and then multiplied by 100, as the study prints it.
    """
    long = unpivot_columns(df, columns, cast="string", value_col="level")
    counts = value_counts(long, ["column_name"], "level", count_col="n")
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_total"))
    shares = counts.join(totals, "column_name").withColumn(
        "share_pct", round_even(F.col("n") / F.col("_total"), 3) * F.lit(100.0)
    )
    return shares.select("column_name", "level", "n", "share_pct")


def extended_profile(df: DataFrame, columns: Sequence[str], statistics: DataFrame | None = None) -> DataFrame:
    """median, mode, value_range and cv (std / mean, 3 places) per column.

    ``statistics`` are the stored ``column_statistics`` of the same columns, if there are any.
    """
    cols = list(columns)
    if statistics:
        known = statistics.withColumnRenamed("p50", "median")
    else:
        known = column_moments(df, cols).join(column_medians(df, cols), "column_name", "left")
    out = known.join(column_modes(df, cols).select("column_name", "mode"), "column_name", "left")
    return out.orderBy(_order(cols)).select(
        "column_name",
        "median",
        "mode",
        (F.col("max") - F.col("min")).alias("value_range"),
        round_even(safe_div(F.col("std"), F.col("mean")), 3).alias("cv"),
    )


def column_skewness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n and bias-adjusted sample skewness per column."""
    cols = list(columns)
    moments = column_moments(df, cols)
    return moments.orderBy(_order(cols)).select("column_name", F.col("count").alias("n"), "skewness")


def column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact median per column."""
    return quantiles_wide(unpivot_columns(df, columns), ["column_name"], "value", {"median": 0.5})


def column_modes(df: DataFrame, columns: Sequence[str], cast: str | None = "double") -> DataFrame:
    """Most frequent value per column, the smallest on ties."""
    return mode_values(unpivot_columns(df, columns, cast=cast), ["column_name"], "value")


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sorted distinct non-NULL levels of each column with their 0-based index."""
    long = unpivot_columns(df, columns, cast="string", value_col="level")
    return dense_levels(long, ["column_name"], "level")
