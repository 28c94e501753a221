"""Tables behind distribution charts: histograms, densities, boxes, scatter grids.

Data-dependent bounds (minimum, maximum, deviation) are computed once as a
scalar subquery and inlined; per-row work stays in whole-stage code
generation and every output is bounded by the grid, not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import exact_mean
from cohortlens.operators.grouping import drop_null_keys
from cohortlens.operators.quantiles import quantiles_wide, value_counts
from cohortlens.session import materialize


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def widened_range(lo: Column, hi: Column) -> tuple[Column, Column]:
    """(lo, hi), widened by 0.5 on each side when the range is empty."""
    same = lo == hi
    return (F.when(same, lo - F.lit(0.5)).otherwise(lo), F.when(same, hi + F.lit(0.5)).otherwise(hi))


def even_grid(i: Column, lo: Column, hi: Column, points: int) -> Column:
    """Point i of ``points`` even points from lo to hi: lo + i * (hi - lo) / (points - 1)."""
    return lo + (i.cast("double") * (hi - lo)) / F.lit(float(points - 1))


def equal_width_bin(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Bin b of [lo + b*w, lo + (b+1)*w), the last bin also holding its upper edge.

    The index from division is clamped and then moved by one where rounding
    put a value on the wrong side of an edge, so membership follows the
    edges exactly.
    """
    raw = F.floor((x - lo) / width).cast("int")
    clamped = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    lower_edge = lo + clamped.cast("double") * width
    upper_edge = lo + (clamped + F.lit(1)).cast("double") * width
    return (
        F.when((x < lower_edge) & (clamped > 0), clamped - F.lit(1))
        .when((x >= upper_edge) & (clamped < bins - 1), clamped + F.lit(1))
        .otherwise(clamped)
    )


def _axis_bounds(df: DataFrame, col: str, bins: int) -> Column:
    """Scalar subquery: struct(lo, hi, w, n) of the present values, range widened if empty."""
    x = _d(col)
    agg = df.where(x.isNotNull()).agg(F.min(x).alias("lo0"), F.max(x).alias("hi0"), F.count(x).alias("n"))
    lo, hi = widened_range(F.col("lo0"), F.col("hi0"))
    return agg.select(F.struct(lo.alias("lo"), hi.alias("hi"),
                               ((hi - lo) / F.lit(float(bins))).alias("w"), F.col("n").alias("n"))).scalar()


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Counts in equal-width bins from min to max, empty bins kept.

    Columns bin, bin_lo, bin_hi, n.  No rows when no value is present.
    """
    b = _axis_bounds(df, col, bins)
    x = _d(col)
    counts = (
        df.where(x.isNotNull())
        .select(equal_width_bin(x, b["lo"], b["w"], bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    grid = grid.where(b["n"] > 0).select(
        "bin",
        (b["lo"] + F.col("bin").cast("double") * b["w"]).alias("bin_lo"),
        F.when(F.col("bin") == bins - 1, b["hi"])
        .otherwise(b["lo"] + (F.col("bin") + 1).cast("double") * b["w"]).alias("bin_hi"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")
    )


def density_curve(df: DataFrame, col: str, points: int = 200, hist_bins: int = 20) -> DataFrame:
    """Gaussian kernel density at ``points`` even points from min to max.

    Bandwidth h = s * n^(-1/5) (Scott's rule, s the sample deviation).
    ``scaled`` multiplies the density by n times the histogram bin width so it
    overlays a ``hist_bins`` histogram.  Distinct values are counted first, so
    the work is points x distinct values, combined map-side per grid point.
    No rows when n < 2 or s = 0.
    """
    x = _d(col)
    present = df.where(x.isNotNull()).select(x.alias("v"))
    st = present.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                     F.min("v").alias("lo"), F.max("v").alias("hi"))
    st = st.select(F.struct(
        "n", "s", "lo", "hi",
        (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
    )).scalar()
    counts = value_counts(present, [], "v", count_col="c")
    grid_x = even_grid(F.col("i"), st["lo"], st["hi"], points)
    z = (grid_x - F.col("v")) / st["h"]
    contrib = (
        counts.where((st["n"] >= 2) & (st["s"] > 0))
        .select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
        .select("i", (F.col("c") * F.exp(-(z * z) / F.lit(2.0))).alias("k"))
        .groupBy("i")
        .agg(F.sum("k").alias("k"))
    )
    norm = st["n"].cast("double") * st["h"] * F.lit(math.sqrt(2.0 * math.pi))
    density = F.col("k") / norm
    return contrib.select(
        F.col("i").cast("int").alias("i"),
        grid_x.alias("x"),
        density.alias("density"),
        (density * st["n"].cast("double") * (st["hi"] - st["lo"]) / F.lit(float(hist_bins))).alias("scaled"),
    )


def box_fences(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Per group: n, q1, median, q3 and the 1.5 IQR fences (fence_lo, fence_hi)."""
    by = list(by)
    base = drop_null_keys(df, by).where(F.col(col).isNotNull())
    q = quantiles_wide(base, by, col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    n = base.groupBy(*by).agg(F.count(F.col(col)).alias("n"))
    iqr = F.col("q3") - F.col("q1")
    return n.join(q, by).withColumn("fence_lo", F.col("q1") - F.lit(1.5) * iqr) \
        .withColumn("fence_hi", F.col("q3") + F.lit(1.5) * iqr)


def box_summary(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Box-plot statistics per group: n, q1, median, q3, whiskers, outlier count.

    Whiskers reach the furthest values inside the fences and never fall
    inside the box.  Groups without a present value are omitted.
    """
    by = list(by)
    # Stored, the few fences have a known size, and the planner sends them to the rows instead of sorting the rows by group.
    fences = materialize(box_fences(df, by, col), "box-fences")
    base = drop_null_keys(df, by).where(F.col(col).isNotNull()).select(*by, _d(col).alias("_v"))
    joined = base.join(fences.select(*by, "fence_lo", "fence_hi"), by)
    reach = joined.groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= F.col("fence_lo"), F.col("_v"))).alias("_lo_reach"),
        F.max(F.when(F.col("_v") <= F.col("fence_hi"), F.col("_v"))).alias("_hi_reach"),
        F.count(F.when((F.col("_v") < F.col("fence_lo")) | (F.col("_v") > F.col("fence_hi")), 1)).alias("n_outliers"),
    )
    out = fences.join(reach, by)
    return out.select(
        *by, "n", "q1", "median", "q3",
        F.least(F.col("_lo_reach"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("_hi_reach"), F.col("q3")).alias("whisker_hi"),
        "n_outliers",
    )


def box_outliers(df: DataFrame, by: Sequence[str], col: str, id_col: str) -> DataFrame:
    """Rows whose value lies outside their group's fences: group keys, id, value."""
    by = list(by)
    fences = materialize(box_fences(df, by, col).select(*by, "fence_lo", "fence_hi"), "box-fences")
    base = drop_null_keys(df, by).where(F.col(col).isNotNull()).select(*by, id_col, _d(col).alias("value"))
    joined = base.join(fences, by)
    return joined.where((F.col("value") < F.col("fence_lo")) | (F.col("value") > F.col("fence_hi"))) \
        .select(*by, id_col, "value")


def scatter_cells(df: DataFrame, x: str, y: str, hue: Sequence[str] = (),
                  means: dict[str, str] | None = None, bins: int = 20) -> DataFrame:
    """Joint distribution of two measures on a bins x bins grid.

    Rows need both measures and every hue key present.  Each axis runs from
    its least to greatest value over those rows (widened by 0.5 when
    constant).  One row per non-empty (hue..., bin_x, bin_y) cell with n and
    the mean of each column in ``means`` (output name -> column).
    """
    hue = list(hue)
    means = dict(means or {})
    X, Y = _d(x), _d(y)
    base = drop_null_keys(df, hue).where(X.isNotNull() & Y.isNotNull())
    agg = base.agg(F.min(X).alias("xlo"), F.max(X).alias("xhi"), F.min(Y).alias("ylo"), F.max(Y).alias("yhi"))
    xlo, xhi = widened_range(F.col("xlo"), F.col("xhi"))
    ylo, yhi = widened_range(F.col("ylo"), F.col("yhi"))
    b = agg.select(F.struct(
        xlo.alias("xlo"), ((xhi - xlo) / F.lit(float(bins))).alias("xw"),
        ylo.alias("ylo"), ((yhi - ylo) / F.lit(float(bins))).alias("yw"),
    )).scalar()
    cells = base.select(
        *hue,
        equal_width_bin(X, b["xlo"], b["xw"], bins).alias("bin_x"),
        equal_width_bin(Y, b["ylo"], b["yw"], bins).alias("bin_y"),
        *[_d(c).alias(f"_m_{name}") for name, c in means.items()],
    )
    return cells.groupBy(*hue, "bin_x", "bin_y").agg(
        F.count(F.lit(1)).alias("n"), *[exact_mean(f"_m_{name}").alias(name) for name in means]
    )


def line_on_grid(df: DataFrame, x: str, y: str, points: int = 100) -> DataFrame:
    """The least-squares line of y on x at ``points`` even x values from min to max.

    Columns i, x, y_hat.  No rows with fewer than 2 complete pairs or a
    constant x.
    """
    X, Y = _d(x), _d(y)
    agg = df.agg(
        F.regr_count(Y, X).alias("n"), F.regr_sxx(Y, X).alias("sxx"), F.regr_sxy(Y, X).alias("sxy"),
        F.regr_avgx(Y, X).alias("mx"), F.regr_avgy(Y, X).alias("my"),
        F.min(F.when(Y.isNotNull(), X)).alias("lo"), F.max(F.when(Y.isNotNull(), X)).alias("hi"),
    )
    slope = F.when(F.col("n") >= 2, F.try_divide(F.col("sxy"), F.col("sxx")))
    fit = agg.select(F.struct(
        slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
        "lo", "hi",
    )).scalar()
    grid = df.sparkSession.range(points).select(F.col("id").cast("int").alias("i"))
    gx = even_grid(F.col("i"), fit["lo"], fit["hi"], points)
    return grid.where(fit["slope"].isNotNull()).select(
        "i", gx.alias("x"), (fit["intercept"] + fit["slope"] * gx).alias("y_hat")
    )


def group_mean_span(means: DataFrame, key: str, mean_col: str, pad: float = 1.0) -> DataFrame:
    """Per key: lowest mean - pad and highest mean + pad (NULL means ignored)."""
    return means.where(F.col(mean_col).isNotNull()).groupBy(key).agg(
        (F.min(mean_col) - F.lit(pad)).alias("span_lo"), (F.max(mean_col) + F.lit(pad)).alias("span_hi")
    )
