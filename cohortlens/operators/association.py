"""Pearson correlation, correlation matrices and least-squares lines.

All statistics skip rows where either value is missing (complete pairs) and
come from Spark's pairwise regression aggregates, which are single-pass,
numerically stable and partially aggregated.  Every data-dependent divisor
goes through ``try_divide``: a constant column gives NULL, not an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import safe_div


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def _r(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    return F.when(n >= 2, safe_div(sxy, F.sqrt(sxx * syy)))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n complete pairs and Pearson r (NULL if n < 2 or a side is constant)."""
    agg = df.agg(
        F.regr_count(_d(y), _d(x)).alias("n"),
        F.regr_sxx(_d(y), _d(x)).alias("sxx"),
        F.regr_syy(_d(y), _d(x)).alias("syy"),
        F.regr_sxy(_d(y), _d(x)).alias("sxy"),
    )
    return agg.select("n", _r(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("n")).alias("r"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair, diagonal included, missing values dropped per pair.

    Long form (col_x, col_y, n, r).  Each row is spread into one (pair, x, y)
    row per unordered pair inside the scan stage (two arrays zipped and
    exploded by position, which stays in generated code), and one grouped aggregate
    keyed by the pair index sums the pair moments.  The partial aggregate
    leaves one row per pair per task, so the shuffle carries
    tasks x pairs rows whatever the table's length, and the plan stays the
    same small size however many columns are paired.  Each unordered pair is
    mirrored, so the matrix is exactly symmetric; the diagonal is 1 wherever
    it is defined.
    """
    cols = list(columns)
    pairs = [(a, cols[j]) for i, a in enumerate(cols) for j in range(i, len(cols))]
    xs = F.array(*[_d(a) for a, _ in pairs]).alias("x")
    ys = F.array(*[_d(b) for _, b in pairs]).alias("y")
    spread = df.select(F.posexplode(F.arrays_zip(xs, ys)).alias("pair", "v")).select(
        "pair", F.col("v.x").alias("x"), F.col("v.y").alias("y"))
    moments = spread.groupBy("pair").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    n, sxx, syy, sxy = (F.col(c) for c in ("n", "sxx", "syy", "sxy"))
    diagonal = F.col("_p.a") == F.col("_p.b")
    r = F.when(diagonal, F.when((n >= 2) & (sxx > 0), F.lit(1.0))).otherwise(_r(sxy, sxx, syy, n))
    named = moments.select(F.element_at(names, F.col("pair") + 1).alias("_p"), n.alias("n"), r.alias("r"))
    mirrored = F.when(diagonal, F.array(F.struct(F.col("_p.a").alias("col_x"), F.col("_p.b").alias("col_y")))).otherwise(
        F.array(F.struct(F.col("_p.a").alias("col_x"), F.col("_p.b").alias("col_y")),
                F.struct(F.col("_p.b").alias("col_x"), F.col("_p.a").alias("col_y"))))
    return named.select(F.explode(mirrored).alias("_xy"), "n", "r").select("_xy.col_x", "_xy.col_y", "n", "r")


def linear_fit(df: DataFrame, x: str, y: str, with_r: bool = False) -> DataFrame:
    """Least-squares line y = intercept + slope * x over complete pairs.

    One row (n, slope, intercept[, r]); slope and intercept are NULL when
    n < 2 or x is constant.
    """
    X, Y = _d(x), _d(y)
    agg = df.agg(
        F.regr_count(Y, X).alias("n"),
        F.regr_sxx(Y, X).alias("sxx"),
        F.regr_syy(Y, X).alias("syy"),
        F.regr_sxy(Y, X).alias("sxy"),
        F.regr_avgx(Y, X).alias("mx"),
        F.regr_avgy(Y, X).alias("my"),
    )
    slope = F.when(F.col("n") >= 2, safe_div(F.col("sxy"), F.col("sxx")))
    out = agg.withColumn("slope", slope).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    cols = ["n", "slope", "intercept"]
    if with_r:
        out = out.withColumn("r", F.when(F.col("slope").isNotNull(), _r(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("n"))))
        cols.append("r")
    return out.select(*cols)
