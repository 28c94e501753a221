"""Numeric column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_negative_zero(c: Column | str) -> Column:
    """Replace -0.0 by 0.0 so equal results print and hash alike."""
    c = _col(c)
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def round_even(c: Column | str, places: int) -> Column:
    """Round half to even at ``places`` decimals, as numpy does.

    The value is scaled, rounded to the nearest integer with ties to even
    (``rint``) and scaled back.  Spark's ``round`` rounds half up and
    ``bround`` works on the exact binary value, so both disagree with the
    scaled form on values such as 0.545.
    """
    scale = float(10**places)
    return drop_negative_zero(F.rint(_col(c) * F.lit(scale)) / F.lit(scale))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value passes unchanged."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def normalize_nan(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating column of ``df``.

    Spark counts NaN as a value: it poisons ``avg``, passes ``>=`` tests and
    forms its own group.  The study treats it as missing, so it is removed
    once, on entry.
    """
    floating = [
        f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    if not floating:
        return df
    return df.withColumns({name: nan_to_null(F.col(name)) for name in floating})


def safe_div(num: Column | str, den: Column | str) -> Column:
    """Division that gives NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(_col(num), _col(den))


# Precision of the exact sums behind means: 38 digits, 12 after the point.
EXACT_SUM_TYPE = "decimal(38, 12)"


def exact_mean(c: Column | str) -> Column:
    """Aggregate: the mean from an exact decimal sum, as a DOUBLE.

    A floating sum depends on the order rows are added, which changes with
    partitioning; a mean that lands on a rounding tie would then round
    differently from run to run.  Summing the values as decimals is exact,
    so the mean - and everything rounded from it - is the same whatever the
    partitioning.  Infinite values, which no decimal can hold, are left out.
    """
    return F.avg(_col(c).cast(EXACT_SUM_TYPE)).cast("double")
