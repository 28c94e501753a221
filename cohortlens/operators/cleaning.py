"""Deduplication and imputation of a cohort table.

Cleaning removes rows equal on every column (NULL equals NULL) and then
fills each missing value from the deduplicated rows:

* a numeric column with |adjusted skewness| > 2 gets its median, any other
  numeric column its mean; an all-missing numeric column stays missing;
* a text column gets its most frequent value, the smallest on ties, or
  ``Unknown`` when it has no value.

Filled numeric columns are DOUBLE, so a fractional mean is never truncated.
Fill values are computed in one pass of aggregates (plus the mode job, and exact
medians of the skewed columns alone) into a plan of one row per column; that bounded plan is read
once and the fill itself is a projection of literals inside the scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.profiling import column_medians, column_moments, column_modes
from cohortlens.session import materialize
from cohortlens.study import UNKNOWN_TEXT

SKEW_LIMIT = 2.0


def dedupe_rows(df: DataFrame, key: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Rows that differ in at least one column; NULL counts as equal to NULL.

    Copies are brought together first and dropped where they meet, so a task holds the distinct rows of one
    partition and never those of a whole input file. ``partitions`` sets how many there are (default: as many as
    a shuffle has). ``key`` names columns that are equal in copies only, where hashing all columns is not needed.
    """
    by = [F.col(f"`{c}`") for c in key or df.columns]
    return (df.repartition(partitions, *by) if partitions else df.repartition(*by)).dropDuplicates()


def fill_plan(df: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str]) -> DataFrame:
    """The fill value and rule of every column, computed from ``df``.

    Columns: column_name, kind ('numeric' / 'text'), n_present, skewness,
    method ('mean', 'median', 'none', 'mode', 'unknown'), fill_number,
    fill_text.  Rows follow the order numeric then text as given.
    """
    numeric_cols, text_cols = list(numeric_cols), list(text_cols)
    order = numeric_cols + text_cols
    parts = []
    if numeric_cols:
        moments = materialize(column_moments(df, numeric_cols), "column-moments")
        # One name per skewed column: bounded by the table's width.
        skewed = [r["column_name"] for r in moments.where(F.abs("skewness") > SKEW_LIMIT).select("column_name").collect()]
        num = moments.join(column_medians(df, skewed), "column_name", "left") if skewed else moments.withColumn("median", F.lit(None).cast("double"))
        method = (
            F.when(F.col("count") == 0, F.lit("none"))
            .when(F.abs(F.col("skewness")) > F.lit(SKEW_LIMIT), F.lit("median"))
            .otherwise(F.lit("mean"))
        )
        num = num.withColumn("method", method).select(
            "column_name",
            F.lit("numeric").alias("kind"),
            F.col("count").alias("n_present"),
            "skewness",
            "method",
            F.when(F.col("method") == "median", F.col("median"))
            .when(F.col("method") == "mean", F.col("mean")).alias("fill_number"),
            F.lit(None).cast("string").alias("fill_text"),
        )
        parts.append(num)
    if text_cols:
        present = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(text_cols)])
        present = present.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_present"))
            for i, c in enumerate(text_cols)
        ])))
        modes = column_modes(df, text_cols, cast="string").select("column_name", "mode")
        txt = present.join(modes, "column_name", "left").select(
            "column_name",
            F.lit("text").alias("kind"),
            "n_present",
            F.lit(None).cast("double").alias("skewness"),
            F.when(F.col("mode").isNull(), F.lit("unknown")).otherwise(F.lit("mode")).alias("method"),
            F.lit(None).cast("double").alias("fill_number"),
            F.coalesce(F.col("mode"), F.lit(UNKNOWN_TEXT)).alias("fill_text"),
        )
        parts.append(txt)
    plan = parts[0]
    for p in parts[1:]:
        plan = plan.unionByName(p)
    position = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("column_name"))
    return plan.orderBy(position)


def fill_values(plan: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str]) -> dict[str, object]:
    """The fill value of every column, read from the plan.

    The plan has exactly one row per column, so bringing it to the driver is
    bounded by the table's width, never by its length.
    """
    columns = list(numeric_cols) + list(text_cols)
    rows = plan.select("column_name", "fill_number", "fill_text").limit(len(columns) + 1).collect()
    if len(rows) != len(columns):
        raise ValueError(f"fill plan has {len(rows)} rows for {len(columns)} columns")
    numeric = set(numeric_cols)
    return {r["column_name"]: (r["fill_number"] if r["column_name"] in numeric else r["fill_text"]) for r in rows}


def impute(df: DataFrame, plan: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str]) -> DataFrame:
    """Fill missing values of the named columns from ``plan``; other columns pass through.

    The fill values become literals of one projection, so filling is a
    narrow, code-generated pass over the rows.
    """
    fills = fill_values(plan, numeric_cols, text_cols)
    numeric, text = set(numeric_cols), set(text_cols)
    out = []
    for c in df.columns:
        if c in numeric:
            out.append(F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(fills[c]).cast("double")).alias(c))
        elif c in text:
            out.append(F.coalesce(F.col(f"`{c}`"), F.lit(fills[c]).cast("string")).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(out)


def clean(df: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str]) -> DataFrame:
    """Deduplicate, then fill from the deduplicated rows.

    Rows made equal by filling are kept, as in the study.
    """
    unique = dedupe_rows(df)
    plan = fill_plan(unique, numeric_cols, text_cols)
    return impute(unique, plan, numeric_cols, text_cols)
