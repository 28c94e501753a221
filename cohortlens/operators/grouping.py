"""Grouped statistics and contrasts between groups.

Means, deviations and counts are ordinary aggregates with map-side partial
aggregation, so a group holding a third of the rows costs no more than any
other.  Medians use the exact rank-based quantiles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import exact_mean, round_even, safe_div
from cohortlens.operators.quantiles import quantiles_wide

_AGGS = {
    "mean": lambda c: exact_mean(c),
    "std": lambda c: F.stddev_samp(c),
    "count": lambda c: F.count(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "sum": lambda c: F.sum(c),
}


def drop_null_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows whose group keys are all present."""
    cond = None
    for k in by:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond) if cond is not None else df


def group_means(df: DataFrame, by: Sequence[str], measures: Sequence[str],
                names: Sequence[str] | None = None) -> DataFrame:
    """Mean of each measure per group, each over its own present values."""
    names = list(names or [f"mean_{m}" for m in measures])
    base = drop_null_keys(df, by)
    return base.groupBy(*by).agg(*[exact_mean(F.col(m)).alias(n) for m, n in zip(measures, names)])


def group_summary(df: DataFrame, by: Sequence[str], measure: str,
                  stats: Sequence[str] = ("mean", "median", "std", "count"),
                  names: Mapping[str, str] | None = None) -> DataFrame:
    """Chosen statistics of one measure per group, over present values.

    Groups with a NULL key or with no present value are left out.  ``stats``
    may hold mean, median, std, count, min, max and sum; ``names`` renames
    the output columns (default: the statistic names).
    """
    names = dict(names or {})
    by = list(by)
    base = drop_null_keys(df, by).where(F.col(measure).isNotNull())
    plain = [s for s in stats if s != "median"]
    agg_cols = [_AGGS[s](F.col(measure)).alias(names.get(s, s)) for s in plain]
    if not agg_cols:
        agg_cols = [F.count(F.col(measure)).alias("_n")]
    out = base.groupBy(*by).agg(*agg_cols) if by else base.agg(*agg_cols)
    if "median" in stats:
        med_name = names.get("median", "median")
        med = quantiles_wide(base, by, measure, {med_name: 0.5})
        if by:
            out = out.join(med, by, "left")
        else:
            out = out.withColumn(med_name, med.select(med_name).scalar())
    if not plain:
        out = out.drop("_n")
    ordered = [names.get(s, s) for s in stats]
    return out.select(*by, *ordered)


def named_aggs(df: DataFrame, by: Sequence[str], specs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Several (column, function) pairs per group, each with its own name."""
    base = drop_null_keys(df, by)
    return base.groupBy(*by).agg(*[_AGGS[fn](F.col(c)).alias(name) for name, (c, fn) in specs.items()])


def prevalence_pct(flag: Column | str) -> Column:
    """Aggregate: mean of a 0/1 outcome times 100."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return exact_mean(flag) * F.lit(100.0)


def standard_error(std: Column | str, n: Column | str) -> Column:
    """std / sqrt(n), NULL when either is missing or n is 0."""
    std = F.col(std) if isinstance(std, str) else std
    n = F.col(n) if isinstance(n, str) else n
    return safe_div(std, F.sqrt(n.cast("double")))


def relative_contrast(a: Column, b: Column) -> Column:
    """(a - b) / b x 100; NULL when b is 0 or either side is missing."""
    return safe_div(a - b, b) * F.lit(100.0)


def absolute_contrast(a: Column, b: Column) -> Column:
    """a - b."""
    return a - b


def contrast_over(df: DataFrame, key: str, stat: str, a_value: object, b_value: object,
                  kind: str = "relative") -> Column:
    """A scalar subquery: the contrast of two groups' ``stat`` in a small result.

    Reads the two groups by key value, so it is NULL when either is absent.
    """
    a = F.max(F.when(F.col(key) == F.lit(a_value), F.col(stat)))
    b = F.max(F.when(F.col(key) == F.lit(b_value), F.col(stat)))
    expr = relative_contrast(a, b) if kind == "relative" else absolute_contrast(a, b)
    return df.select(expr.alias("contrast")).scalar()


def means_all_levels(df: DataFrame, levels: DataFrame, keys: Sequence[str], measure: str,
                     mean_name: str = "mean", count_name: str = "n") -> DataFrame:
    """Mean and count of a measure per level, keeping levels without rows.

    ``levels`` lists every level (for example all bands of a factor); levels
    with no present value get count 0 and a NULL mean.
    """
    keys = list(keys)
    agg = drop_null_keys(df, keys).where(F.col(measure).isNotNull()).groupBy(*keys).agg(
        F.count(F.col(measure)).alias(count_name), exact_mean(F.col(measure)).alias(mean_name)
    )
    out = levels.join(agg, keys, "left")
    return out.withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0).cast("long")))


def round_columns(df: DataFrame, places: Mapping[str, int]) -> DataFrame:
    """Round the named columns half to even."""
    return df.withColumns({c: round_even(F.col(c), p) for c, p in places.items()})
