"""Bootstrap and closed-form intervals.

The bootstrap is the Poisson bootstrap: every observation enters each
replicate with an independent Poisson(1) weight, which for large samples
behaves like resampling n rows with replacement and needs no global
coordination.  Because a sum of c independent Poisson(1) weights is
Poisson(c), rows with the same (group, value) are counted first and drawn as
one Poisson(c) weight per replicate.  The work is distinct values x
replicates instead of rows x replicates, and a value repeated a billion
times is still one row.

The draws run in vectorised numpy inside ``mapInPandas`` over the Spark
partitions of the value counts; each partition returns only its partial
sums per (group, replicate), which Spark then adds up with an ordinary
aggregate.  Percentiles are taken over the replicate statistics, at most
``replicates`` values per group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cohortlens.functions.numeric import exact_mean
from cohortlens.operators.distributions import even_grid
from cohortlens.operators.grouping import drop_null_keys
from cohortlens.operators.quantiles import value_counts

# Weight matrices are drawn in chunks of at most this many cells.
_CHUNK_CELLS = 2_000_000


def _weighted_sums_fn(keys: Sequence[str], columns: Sequence[str], count_col: str,
                      replicates: int, seed: int, moments: str):
    """Build the per-partition function that emits partial sums per (group, replicate).

    ``moments`` is ``"mean"`` (sw, swx) or ``"line"`` (sw, sx, sy, sxx, sxy).
    The helpers are defined here, inside the factory, so the function sent to
    the Python workers carries them and needs only numpy and pandas there.
    """
    keys = list(keys)
    chunk_cells = _CHUNK_CELLS

    def partition_rng() -> np.random.Generator:
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        return np.random.default_rng([int(seed) & 0xFFFFFFFF, part])

    def chunks(n_rows: int):
        step = max(1, chunk_cells // max(1, replicates))
        for start in range(0, n_rows, step):
            yield slice(start, min(n_rows, start + step))

    def segment_sums(codes: np.ndarray, n_groups: int, values: np.ndarray) -> np.ndarray:
        """Sum the rows of ``values`` (rows x replicates) per group code."""
        out = np.zeros((n_groups, values.shape[1]), dtype=np.float64)
        order = np.argsort(codes, kind="stable")
        sorted_codes = codes[order]
        starts = np.flatnonzero(np.r_[True, sorted_codes[1:] != sorted_codes[:-1]])
        sums = np.add.reduceat(values[order], starts, axis=0)
        out[sorted_codes[starts]] = sums
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = partition_rng()
        for pdf in batches:
            if pdf.empty:
                continue
            if keys:
                codes = pdf.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
                _, first_rows = np.unique(codes, return_index=True)
                key_frame = pdf[keys].iloc[first_rows]
            else:
                codes, key_frame = np.zeros(len(pdf), dtype=np.int64), None
            n_groups = int(codes.max()) + 1
            counts = pdf[count_col].to_numpy(dtype=np.float64)
            data = [pdf[c].to_numpy(dtype=np.float64) for c in columns]
            names = ["sw", "swx"] if moments == "mean" else ["sw", "sx", "sy", "sxx", "sxy"]
            acc = {name: np.zeros((n_groups, replicates)) for name in names}
            for sl in chunks(len(pdf)):
                w = rng.poisson(counts[sl, None], size=(sl.stop - sl.start, replicates)).astype(np.float64)
                c = codes[sl]
                acc["sw"] += segment_sums(c, n_groups, w)
                if moments == "mean":
                    acc["swx"] += segment_sums(c, n_groups, w * data[0][sl, None])
                else:
                    x, y = data[0][sl, None], data[1][sl, None]
                    acc["sx"] += segment_sums(c, n_groups, w * x)
                    acc["sy"] += segment_sums(c, n_groups, w * y)
                    acc["sxx"] += segment_sums(c, n_groups, w * x * x)
                    acc["sxy"] += segment_sums(c, n_groups, w * x * y)
            out = {"replicate": np.tile(np.arange(replicates, dtype=np.int32), n_groups)}
            for k in keys:
                out[k] = np.repeat(key_frame[k].to_numpy(), replicates)
            for name in names:
                out[name] = acc[name].ravel()
            yield pd.DataFrame(out)

    return run


def _sum_schema(df: DataFrame, keys: Sequence[str], names: Sequence[str]) -> StructType:
    fields = [df.schema[k] for k in keys]
    fields.append(StructField("replicate", IntegerType(), False))
    fields += [StructField(n, DoubleType(), False) for n in names]
    return StructType(fields)


def replicate_means(df: DataFrame, by: Sequence[str], value_col: str, replicates: int = 1000,
                    seed: int = 0) -> DataFrame:
    """Bootstrap mean of each (group, replicate); replicates with no weight are dropped."""
    by = list(by)
    base = drop_null_keys(df, by).select(*by, F.col(value_col).cast("double").alias("_x"))
    counts = value_counts(base, by, "_x", count_col="_c").sortWithinPartitions(*by, "_x")
    fn = _weighted_sums_fn(by, ["_x"], "_c", replicates, seed, "mean")
    partial = counts.mapInPandas(fn, _sum_schema(counts, by, ["sw", "swx"]))
    reps = partial.groupBy(*by, "replicate").agg(F.sum("sw").alias("sw"), F.sum("swx").alias("swx"))
    return reps.where(F.col("sw") > 0).select(*by, "replicate", (F.col("swx") / F.col("sw")).alias("mean"))


def bootstrap_mean_ci(df: DataFrame, by: Sequence[str], value_col: str, replicates: int = 1000,
                      level: float = 0.95, seed: int = 0) -> DataFrame:
    """Group mean with a percentile-bootstrap interval.

    Columns: group keys, n, mean (exact), ci_lo, ci_hi.  Groups with a NULL
    key or without a present value are omitted.
    """
    by = list(by)
    alpha = (1.0 - level) / 2.0
    present = drop_null_keys(df, by).where(F.col(value_col).isNotNull())
    exact = (present.groupBy(*by) if by else present).agg(
        F.count(F.col(value_col)).alias("n"), exact_mean(F.col(value_col)).alias("mean")
    )
    reps = replicate_means(present, by, value_col, replicates, seed)
    bounds = F.percentile(F.col("mean"), F.array(F.lit(alpha), F.lit(1.0 - alpha)))
    ci = (reps.groupBy(*by) if by else reps).agg(bounds.alias("_ci"))
    ci = ci.select(*by, F.col("_ci")[0].alias("ci_lo"), F.col("_ci")[1].alias("ci_hi"))
    if by:
        return exact.join(ci, by, "left").select(*by, "n", "mean", "ci_lo", "ci_hi")
    return exact.select("n", "mean", ci.select(F.struct("ci_lo", "ci_hi")).scalar().alias("_ci")) \
        .select("n", "mean", "_ci.ci_lo", "_ci.ci_hi")


def normal_mean_ci(df: DataFrame, by: Sequence[str], value_col: str, z: float = 1.96) -> DataFrame:
    """Closed-form interval mean -/+ z * s / sqrt(n); NULL bounds when n < 2."""
    by = list(by)
    present = drop_null_keys(df, by).where(F.col(value_col).isNotNull())
    x = F.col(value_col).cast("double")
    agg = (present.groupBy(*by) if by else present).agg(
        F.count(x).alias("n"), exact_mean(x).alias("mean"), F.stddev_samp(x).alias("_s")
    )
    half = F.lit(z) * F.col("_s") / F.sqrt(F.col("n").cast("double"))
    return agg.select(
        *by, "n", "mean",
        F.when(F.col("n") >= 2, F.col("mean") - half).alias("ci_lo"),
        F.when(F.col("n") >= 2, F.col("mean") + half).alias("ci_hi"),
    )


def regression_band(df: DataFrame, x: str, y: str, points: int = 100, replicates: int = 1000,
                    level: float = 0.95, seed: int = 0) -> DataFrame:
    """Least-squares line at ``points`` even x values with a pointwise bootstrap band.

    Columns i, x, y_hat (exact fit), ci_lo, ci_hi.  Pairs are resampled with
    Poisson weights; each replicate's line comes from its weighted sums of
    centred x, y, x^2 and xy, and the band is the percentile interval of the
    replicate lines at each grid point.  No rows with fewer than 3 pairs or a
    constant x.
    """
    alpha = (1.0 - level) / 2.0
    X, Y = F.col(x).cast("double"), F.col(y).cast("double")
    pairs = df.where(X.isNotNull() & Y.isNotNull()).select(X.alias("_x"), Y.alias("_y"))
    st = pairs.agg(
        F.count("_x").alias("n"), F.avg("_x").alias("mx"), F.avg("_y").alias("my"),
        F.min("_x").alias("lo"), F.max("_x").alias("hi"),
        F.regr_sxx("_y", "_x").alias("sxx"), F.regr_sxy("_y", "_x").alias("sxy"),
    )
    st = st.select(F.struct(
        "n", "mx", "my", "lo", "hi",
        F.try_divide(F.col("sxy"), F.col("sxx")).alias("slope"),
    )).scalar()
    centred = pairs.select((F.col("_x") - st["mx"]).alias("_x"), (F.col("_y") - st["my"]).alias("_y"))
    counts = centred.groupBy("_x", "_y").agg(F.count(F.lit(1)).alias("_c")).sortWithinPartitions("_x", "_y")
    fn = _weighted_sums_fn([], ["_x", "_y"], "_c", replicates, seed, "line")
    names = ["sw", "sx", "sy", "sxx", "sxy"]
    partial = counts.mapInPandas(fn, _sum_schema(counts, [], names))
    reps = partial.groupBy("replicate").agg(*[F.sum(n).alias(n) for n in names])
    mean_x = F.col("sx") / F.col("sw")
    mean_y = F.col("sy") / F.col("sw")
    slope = F.try_divide(F.col("sxy") - F.col("sx") * mean_y, F.col("sxx") - F.col("sx") * mean_x)
    lines = reps.where(F.col("sw") > 0).select(
        slope.alias("b"), (mean_y - slope * mean_x).alias("a")
    ).where(F.col("b").isNotNull())
    gx = even_grid(F.col("i"), st["lo"], st["hi"], points)
    per_point = lines.select("a", "b", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")) \
        .select("i", (F.col("a") + F.col("b") * (gx - st["mx"]) + st["my"]).alias("yr"))
    band = per_point.groupBy("i").agg(
        F.percentile("yr", F.array(F.lit(alpha), F.lit(1.0 - alpha))).alias("_ci")
    )
    grid = df.sparkSession.range(points).select(F.col("id").cast("int").alias("i"))
    grid = grid.where((st["n"] >= 3) & st["slope"].isNotNull())
    fitted = grid.select("i", gx.alias("x"), (st["my"] + st["slope"] * (gx - st["mx"])).alias("y_hat"))
    return fitted.join(band, "i", "left").select(
        "i", "x", "y_hat", F.col("_ci")[0].alias("ci_lo"), F.col("_ci")[1].alias("ci_hi")
    )
