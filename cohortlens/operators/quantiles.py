"""Exact quantiles and ranks that never hold a whole group in one task.

Spark's ``percentile`` and ``median`` keep every distinct value of a group in
one aggregation buffer, which is fine for a few thousand distinct values and
fatal for a column of arbitrary doubles at scale.  The operators here compute
exact order statistics with ordinary shuffles instead:

0. for quantiles, a sketch of fixed size brackets each wanted rank; values
   outside the brackets are set to the nearest edge, so that all of them are
   one row per task and only the values near a wanted rank are shuffled;
1. count each distinct (group, value) - map-side combined, so a value that
   repeats a billion times is one row;
2. range-partition the distinct values by (group, value); each partition is a
   *bucket* holding a contiguous, balanced slice of the sorted values;
3. total the counts per (group, bucket) - a table of at most
   groups + buckets rows - and turn them into running offsets;
4. run the within-bucket running count, so each distinct value knows the
   0-based rank of its first and last copy in its group;
5. pick the values at the target ranks and interpolate.

Positions follow numpy's linear rule: rank ``(n - 1) * p`` of the sorted
values, rank 0 being the smallest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize

_FIRST = "_rank_first"
_LAST = "_rank_last"
_BUCKET = "_bucket"
_COUNT = "_n_copies"

#: Items that a sketch keeps for a group. In 99 of 100 sketches a rank is wrong by at most ``SKETCH_ERROR`` of the group's
#: rows; brackets reach three times as far, which is almost eight standard deviations.
SKETCH_SIZE = 20_000
SKETCH_ERROR = 2.296 / SKETCH_SIZE**0.9021


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                    extra: Column | None = None, rename_prefix: str = "_r_") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left keys."""
    r = right.select([F.col(c).alias(rename_prefix + c) if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(rename_prefix + k))
        cond = term if cond is None else cond & term
    if extra is not None:
        cond = extra if cond is None else cond & extra
    joined = left.join(r, on=cond, how=how) if cond is not None else left.join(r, how=how)
    return joined.drop(*[rename_prefix + k for k in keys])


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 count_col: str = _COUNT) -> DataFrame:
    """Distinct (group, value) pairs with their number of rows; NULL values dropped."""
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def ranked_values(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                  count_col: str = _COUNT, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Attach rank ranges to distinct values.

    Returns ``(ranked, bucket_offsets)``.  ``ranked`` has the input columns plus
    ``_bucket``, ``_rank_first`` and ``_rank_last`` (0-based ranks of the first
    and last copy of the value within its group).  ``bucket_offsets`` has one
    row per (group, bucket) with ``_offset`` (rows of the group in earlier
    buckets), ``_in_bucket`` and ``_group_n`` (rows of the group).
    """
    g = list(group_cols)
    n_buckets = _bucket_count(counts, buckets)
    # Two branches read the buckets. They are stored, since a range shuffle that ran twice could draw
    # other bounds the second time.
    ranged = materialize(counts.repartitionByRange(n_buckets, *[F.col(c).asc_nulls_first() for c in g],
                                                   F.col(value_col).asc()).withColumn(_BUCKET, F.spark_partition_id()),
                         "ranked-values")
    per_bucket = ranged.groupBy(*g, _BUCKET).agg(F.sum(count_col).alias("_in_bucket"))
    by_group = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))
    offsets = per_bucket.select(
        *g,
        _BUCKET,
        "_in_bucket",
        F.coalesce(
            F.sum("_in_bucket").over(by_group.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_in_bucket").over(by_group).alias("_group_n"),
    )
    within = Window.partitionBy(*g, _BUCKET).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.withColumn("_running", F.sum(count_col).over(within))
    ranked = _null_safe_join(running, offsets.select(*g, _BUCKET, "_offset"), g + [_BUCKET])
    ranked = ranked.withColumn(_FIRST, F.col("_offset") + F.col("_running") - F.col(count_col)) \
        .withColumn(_LAST, F.col("_offset") + F.col("_running") - F.lit(1)) \
        .drop("_running", "_offset")
    return ranked, offsets


def keep_near_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float]) -> DataFrame:
    """``df`` with every value that can't be one of the wanted quantiles set to the edge of a bracket.

    Ranks and order stay as they are for all values within a bracket, so the quantiles of the result are those
    of ``df``. The brackets are one row per group. They are stored, so that the planner knows how small they are and
    sends them to the rows; otherwise it would sort the rows by group, a large group in one task.
    """
    g, reach = list(group_cols), 3 * SKETCH_ERROR
    ordered = sorted(set(probs))
    wanted = [min(max(p + side * reach, 0.0), 1.0) for p in ordered for side in (-1, 1)]
    sketch = F.kll_sketch_agg_double(F.col(value_col).cast("double"), SKETCH_SIZE)
    edges = (df.groupBy(*g) if g else df).agg(sketch.alias("_sketch"), F.count(value_col).alias("_n"))
    at_ranks = F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_sketch", F.array(*[F.lit(p) for p in wanted])))
    edges = edges.select(*g, "_n", at_ranks.alias("_edges")).select(*g, "_n", *[F.col("_edges")[i].alias(f"_edge{i}") for i in range(len(wanted))])
    edges = materialize(edges, "rank-brackets")
    # A value counts as the highest one up to it that lies in a bracket. In a small group a bracket would be narrower than
    # the two neighbours that a quantile lies between.
    value = F.col(value_col)
    within = [F.when(value >= F.col(f"_edge{i}"), F.least(value, F.col(f"_edge{i + 1}"))) for i in range(0, len(wanted), 2)]
    nearest = F.when(value.isNull() | (F.col("_n") * reach < 2), value).otherwise(F.greatest("_edge0", *within))
    return _null_safe_join(df, edges, g).select(*g, nearest.alias(value_col))


def _lerp(a: Column, b: Column, t: Column) -> Column:
    """numpy's linear interpolation between a and b at fraction t."""
    diff = b - a
    return F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], buckets: int | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value_col`` per group.

    Long form: the group columns, ``p`` (DOUBLE) and ``q`` (DOUBLE).  NULL values
    are skipped; a group with no value has no rows.
    """
    g = list(group_cols)
    values = df.select(*g, F.col(value_col).cast("double").alias(value_col))
    counts = value_counts(keep_near_ranks(values, g, value_col, probs), g, value_col)
    ranked, offsets = ranked_values(counts, g, value_col, buckets=buckets)
    groups = offsets.where(F.col("_offset") == 0).select(*g, "_group_n")
    targets = (
        groups.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_pos", (F.col("_group_n") - F.lit(1)).cast("double") * F.col("p"))
        .withColumn("_lo", F.floor("_pos"))
        .withColumn("_hi", F.ceil("_pos"))
        .withColumn("_frac", F.col("_pos") - F.col("_lo"))
        .withColumn("_k", F.explode(F.array_distinct(F.array(F.col("_lo"), F.col("_hi")))))
        .drop("_pos", "_group_n")
    )
    located = _null_safe_join(
        targets, offsets.select(*g, _BUCKET, "_offset", "_in_bucket"), g,
        extra=(F.col("_k") >= F.col("_offset")) & (F.col("_k") < F.col("_offset") + F.col("_in_bucket")),
    ).drop("_offset", "_in_bucket")
    hits = _null_safe_join(
        ranked.select(*g, _BUCKET, value_col, _FIRST, _LAST), located, g + [_BUCKET],
        extra=(F.col("_k") >= F.col(_FIRST)) & (F.col("_k") <= F.col(_LAST)),
    )
    picked = hits.groupBy(*g, "p", "_frac").agg(
        F.max(F.when(F.col("_k") == F.col("_lo"), F.col(value_col))).alias("_a"),
        F.max(F.when(F.col("_k") == F.col("_hi"), F.col(value_col))).alias("_b"),
    )
    return picked.select(*g, "p", _lerp(F.col("_a"), F.col("_b"), F.col("_frac")).alias("q"))


def quantiles_wide(df: DataFrame, group_cols: Sequence[str], value_col: str,
                   probs: dict[str, float], buckets: int | None = None) -> DataFrame:
    """Exact quantiles as one column per name in ``probs`` (one row per group)."""
    g = list(group_cols)
    long = exact_quantiles(df, g, value_col, list(probs.values()), buckets=buckets)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name) for name, p in probs.items()]
    return long.groupBy(*g).agg(*aggs) if g else long.agg(*aggs)


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     probs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Quantiles from Spark's bounded-memory sketch (rank error <= n / accuracy).

    One pass with partial aggregation and a sketch of fixed size per group;
    the values are present values, not interpolated.
    """
    g = list(group_cols)
    arr = F.percentile_approx(F.col(value_col).cast("double"), [float(p) for p in probs.values()], accuracy)
    agg = (df.groupBy(*g) if g else df).agg(arr.alias("_qs"))
    return agg.select(*g, *[F.col("_qs")[i].alias(name) for i, name in enumerate(probs)])


def dense_levels(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 index_col: str = "level_index", buckets: int | None = None) -> DataFrame:
    """Distinct non-NULL values per group with their 0-based position in sort order."""
    g = list(group_cols)
    distinct = df.where(F.col(value_col).isNotNull()).select(*g, value_col).distinct() \
        .withColumn(_COUNT, F.lit(1).cast("long"))
    ranked, _ = ranked_values(distinct, g, value_col, buckets=buckets)
    return ranked.select(*g, value_col, F.col(_FIRST).cast("int").alias(index_col))


def mode_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Most frequent non-NULL value per group, the smallest on ties.

    The value counts are combined map-side and the pick is an ordinary
    aggregate (``min_by`` over (-count, value)), so no group is buffered.
    """
    g = list(group_cols)
    counts = value_counts(df.select(*g, value_col), g, value_col)
    key = F.struct((-F.col(_COUNT)).alias("neg"), F.col(value_col).alias("v"))
    picked = (counts.groupBy(*g) if g else counts).agg(F.min(key).alias("_best"))
    return picked.select(*g, F.col("_best.v").alias("mode"), (-F.col("_best.neg")).alias("mode_count"))
