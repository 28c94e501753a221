"""Operators on small built inputs, checked against brute-force numpy and pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.functions.numeric import exact_mean, normalize_nan, round_even
from cohortlens.operators.association import correlation_matrix, linear_fit, pearson
from cohortlens.operators.binning import band_index, bands_long, data_bounded_class, quantile_edges, quantile_group, spec_from_edges
from cohortlens.operators.cleaning import clean, dedupe_rows, fill_plan
from cohortlens.operators.distributions import box_summary, density_curve, histogram, scatter_cells
from cohortlens.operators.grouping import group_summary, means_all_levels
from cohortlens.operators.profiling import category_shares, column_moments, column_statistics, describe_numeric, extended_profile
from cohortlens.operators.projection import coerce_numeric
from cohortlens.operators.quantiles import exact_quantiles, keep_near_ranks, mode_values


def _values(seed: int = 7, n: int = 400):
    rng = np.random.default_rng(seed)
    # Rounded values give many ties; a few NULLs and one hot value are added.
    vals = np.round(rng.gamma(2.0, 3.0, n), 1).tolist()
    vals[:60] = [4.2] * 60
    vals[60:65] = [None] * 5
    groups = ["a" if i % 3 else "b" for i in range(n)]
    groups[0] = None
    return vals, groups


def test_exact_quantiles_match_numpy_for_any_bucket_count(spark):
    vals, groups = _values()
    df = spark.createDataFrame(list(zip(groups, vals)), "g string, v double")
    probs = [0.0, 0.1, 0.25, 1 / 3, 0.5, 0.75, 0.9, 1.0]
    for buckets in (1, 3, 11):
        got = {(r["g"], round(r["p"], 12)): r["q"] for r in exact_quantiles(df, ["g"], "v", probs, buckets).collect()}
        for g in ("a", "b", None):
            xs = np.array([v for gg, v in zip(groups, vals) if gg == g and v is not None])
            for p in probs:
                assert got[(g, round(p, 12))] == pytest.approx(np.quantile(xs, p), rel=1e-12, abs=1e-12)


def test_mode_is_smallest_among_most_frequent(spark):
    df = spark.createDataFrame([(3.0,), (1.0,), (3.0,), (1.0,), (2.0,), (None,)], "v double")
    row = mode_values(df, [], "v").first()
    assert row["mode"] == 1.0 and row["mode_count"] == 2


def test_skewness_is_bias_adjusted_with_guards(spark):
    df = spark.createDataFrame(
        [(1.0, 5.0, 1.0), (2.0, 5.0, 2.0), (3.0, 5.0, None), (4.0, 5.0, None), (100.0, 5.0, None)],
        "x double, c double, short double",
    )
    rows = {r["column_name"]: r for r in column_moments(df, ["x", "c", "short"]).collect()}
    assert rows["x"]["skewness"] == pytest.approx(pd.Series([1, 2, 3, 4, 100.0]).skew(), rel=1e-12)
    assert rows["c"]["skewness"] == 0.0
    assert rows["short"]["skewness"] is None


def test_describe_matches_pandas(spark):
    vals, _ = _values()
    other = [None if v is None else v * 2 + 1 for v in vals]
    df = spark.createDataFrame(list(zip(vals, other)), "x double, y double")
    got = {r["column_name"]: r for r in describe_numeric(df, ["x", "y"]).collect()}
    want = pd.DataFrame({"x": vals, "y": other}, dtype="float64").describe()
    for c in ("x", "y"):
        assert got[c]["count"] == want[c]["count"]
        for ours, theirs in (("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"),
                             ("p50", "50%"), ("p75", "75%"), ("max", "max")):
            assert got[c][ours] == pytest.approx(want[c][theirs], rel=1e-12)


def test_nan_is_missing(spark):
    df = normalize_nan(spark.createDataFrame([(1.0,), (float("nan"),), (3.0,)], "x double"))
    row = df.agg(F.count("x").alias("n"), exact_mean("x").alias("m")).first()
    assert row["n"] == 2 and row["m"] == 2.0


def test_round_even_matches_numpy_on_a_grid(spark):
    grid = spark.range(20000).select((F.col("id") / F.lit(1000.0)).alias("x"))
    got = [r["r"] for r in grid.select(round_even("x", 2).alias("r")).orderBy("x").collect()]
    want = np.round(np.arange(20000) / 1000.0, 2)
    assert np.array_equal(np.array(got), want)


def test_fixed_bands_are_right_closed(spark):
    spec = spec_from_edges("age", "age", [0, 30, 45], ["young", "middle"])
    df = spark.createDataFrame([(0,), (1,), (30,), (31,), (45,), (46,), (None,)], "age long")
    got = [r["b"] for r in df.select(band_index("age", spec).alias("b")).collect()]
    assert got == [None, 0, 0, 1, 1, None, None]


def test_data_bounded_class_leaves_the_maximum_out(spark):
    df = spark.createDataFrame([(20.0,), (25.0,), (29.9,), (30.0,), (40.0,)], "bmi double")
    top = df.select(F.max("bmi")).scalar()
    got = [r["k"] for r in df.select(data_bounded_class("bmi", top, (25.0, 30.0)).alias("k")).collect()]
    assert got == [0, 1, 1, 2, None]


def test_quantile_groups_keep_ties_together(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 1.0, 1.0, 1.0, 2.0, 3.0]], "v double")
    edges = quantile_edges(df, "v", 3).select(F.struct("e0", "e1", "e2", "e3")).scalar()
    got = [r["t"] for r in df.select(quantile_group("v", edges, 3).alias("t")).collect()]
    # e1 = e2 = 1.0, so every 1.0 is in the first third and the middle third is empty.
    assert got == [0, 0, 0, 0, 2, 2]


def test_group_summary_drops_null_keys_and_missing_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), (None, 5.0), ("c", 2.0)], "k string, v double")
    rows = {r["k"]: r for r in group_summary(df, ["k"], "v").collect()}
    assert set(rows) == {"a", "c"}
    assert rows["a"]["mean"] == 2.0 and rows["a"]["median"] == 2.0 and rows["a"]["count"] == 2
    assert rows["c"]["std"] is None


def test_means_all_levels_keeps_empty_levels(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 3.0)], "k int, v double")
    levels = spark.createDataFrame([(0,), (1,)], "k int")
    rows = {r["k"]: r for r in means_all_levels(df, levels, ["k"], "v").collect()}
    assert rows[0]["mean"] == 2.0 and rows[1]["n"] == 0 and rows[1]["mean"] is None


def test_pearson_constant_side_is_null_not_an_error(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    assert pearson(df, "x", "y").first()["r"] is None


def test_correlation_matrix_drops_missing_per_pair(spark):
    rows = [(1.0, 2.0, None), (2.0, 4.1, 1.0), (3.0, None, 0.0), (4.0, 8.2, 5.0), (5.0, 9.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["col_x"], r["col_y"]): (r["n"], r["r"]) for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    pdf = pd.DataFrame(rows, columns=["a", "b", "c"], dtype="float64")
    want = pdf.corr()
    for x in "abc":
        for y in "abc":
            n, r = got[(x, y)]
            assert n == int(pdf[[x, y]].dropna().shape[0])
            assert r == pytest.approx(want.loc[x, y], rel=1e-12)
            assert got[(y, x)] == (n, r)


def test_linear_fit_matches_polyfit(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(25, 4, 300)
    y = 2.5 * x + rng.normal(0, 3, 300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0)], "x double, y double")
    row = linear_fit(df, "x", "y").first()
    slope, intercept = np.polyfit(x, y, 1)
    assert row["n"] == 300
    assert row["slope"] == pytest.approx(slope, rel=1e-10)
    assert row["intercept"] == pytest.approx(intercept, rel=1e-9)


def test_histogram_edges_and_counts(spark):
    vals = [0.0, 0.5, 1.0, 1.5, 2.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = sorted(histogram(df, "v", bins=20).collect(), key=lambda r: r["bin"])
    counts, edges = np.histogram([v for v in vals if v is not None], bins=20)
    assert [r["n"] for r in rows] == counts.tolist()
    assert [r["bin_lo"] for r in rows] == pytest.approx(edges[:-1].tolist())
    assert rows[-1]["bin_hi"] == 10.0


def test_histogram_of_a_constant_column_is_widened(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = sorted(histogram(df, "v", bins=20).collect(), key=lambda r: r["bin"])
    assert rows[0]["bin_lo"] == 2.5 and rows[-1]["bin_hi"] == 3.5
    assert sum(r["n"] for r in rows) == 2


def test_density_matches_brute_force(spark):
    vals, _ = _values(11, 200)
    xs = np.array([v for v in vals if v is not None])
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = sorted(density_curve(df, "v", points=50).collect(), key=lambda r: r["i"])
    h = xs.std(ddof=1) * len(xs) ** (-0.2)
    grid = xs.min() + np.arange(50) * (xs.max() - xs.min()) / 49
    want = np.exp(-((grid[:, None] - xs[None, :]) / h) ** 2 / 2).sum(axis=1) / (len(xs) * h * math.sqrt(2 * math.pi))
    assert np.allclose([r["density"] for r in rows], want, rtol=1e-10)


def test_box_summary_matches_numpy(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 30.0, -20.0, None]
    df = spark.createDataFrame([("g", v) for v in vals], "k string, v double")
    row = box_summary(df, ["k"], "v").first()
    xs = np.array([v for v in vals if v is not None])
    q1, med, q3 = np.quantile(xs, [0.25, 0.5, 0.75])
    lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = xs[(xs >= lo_f) & (xs <= hi_f)]
    assert (row["q1"], row["median"], row["q3"]) == pytest.approx((q1, med, q3))
    assert row["whisker_lo"] == inside.min() and row["whisker_hi"] == inside.max()
    assert row["n_outliers"] == len(xs) - len(inside)


def test_scatter_cells_count_every_complete_pair(spark):
    rows = [(float(i % 7), float(i % 5), "m" if i % 2 else "f") for i in range(100)] + [(None, 1.0, "m"), (1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "x double, y double, g string")
    cells = scatter_cells(df, "x", "y", hue=["g"], means={"mean_y": "y"}).collect()
    assert sum(r["n"] for r in cells) == 100
    assert all(0 <= r["bin_x"] < 20 and 0 <= r["bin_y"] < 20 for r in cells)


def test_category_shares_round_then_scale(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "c string")
    got = {r["level"]: r["share_pct"] for r in category_shares(df, ["c"]).collect()}
    assert got == {"x": pytest.approx(66.7), "y": pytest.approx(33.3)}


def test_extended_profile_cv_is_null_for_zero_mean(spark):
    df = spark.createDataFrame([(-1.0,), (1.0,)], "x double")
    row = extended_profile(df, ["x"]).first()
    assert row["cv"] is None and row["value_range"] == 2.0 and row["mode"] == -1.0


def test_cleaning_fills_by_skew_and_mode(spark):
    skewed = [1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 100.0, None]
    rows = [(v, "a" if i < 5 else "b" if i < 8 else None, float(i) if i < 9 else None, None)
            for i, v in enumerate(skewed)]
    rows.append(rows[0])  # an exact repeat, removed before the fill values are computed
    df = spark.createDataFrame(rows, "s double, t string, m double, empty string")
    plan = {r["column_name"]: r for r in fill_plan(df.dropDuplicates(), ["s", "m"], ["t", "empty"]).collect()}
    assert plan["s"]["method"] == "median" and plan["s"]["fill_number"] == 1.0
    assert plan["m"]["method"] == "mean" and plan["m"]["fill_number"] == 4.0
    assert plan["t"]["fill_text"] == "a" and plan["empty"]["fill_text"] == "Unknown"
    out = clean(df, ["s", "m"], ["t", "empty"])
    assert out.count() == 10
    assert out.where(F.col("s").isNull() | F.col("t").isNull() | F.col("empty").isNull()).count() == 0


def test_moments_and_cleaning_of_an_empty_table(spark):
    from cohortlens.operators.cleaning import clean
    from cohortlens.operators.profiling import column_moments

    empty = spark.createDataFrame([], "a double, b bigint, t string")
    moments = {r["column_name"]: r for r in column_moments(empty, ["a", "b"]).collect()}
    assert set(moments) == {"a", "b"} and all(r["count"] == 0 and r["mean"] is None for r in moments.values())
    assert clean(empty, ["a", "b"], ["t"]).count() == 0


def test_only_values_near_the_wanted_ranks_stay_apart(spark):
    df = spark.range(200_000).select((F.col("id") % 2).alias("g"), F.rand(7).alias("v"))
    near = keep_near_ranks(df, ["g"], "v", [0.5])
    assert near.count() == 200_000 and near.distinct().count() < 500
    got = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], "v", [0.5]).collect()}
    rows = df.toPandas()
    assert got == {g: pytest.approx(np.quantile(rows.v[rows.g == g], 0.5), rel=1e-12) for g in (0, 1)}


def test_rows_are_not_sorted_by_group_for_their_quantiles(spark):
    # With this limit the rows are as far above a broadcast's size as those of a large table.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        near = keep_near_ranks(spark.range(200_000).select((F.col("id") % 2).alias("g"), F.rand(7).alias("v")), ["g"], "v", [0.5])
        plan = near._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_copies_are_dropped_where_they_meet_and_not_in_each_input_split(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "a"), (1, None)] * 3, "x int, c string")
    unique = dedupe_rows(df, partitions=5)
    before_shuffle = unique._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "Aggregate" not in before_shuffle
    assert sorted(unique.collect(), key=str) == sorted(df.distinct().collect(), key=str)


def test_exact_quantiles_do_not_depend_on_shuffle_reuse(spark):
    df = spark.range(100_000).select((F.col("id") % 3).alias("g"), (F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 7).alias("v"))
    want = {r["g"]: r["m"] for r in df.groupBy("g").agg(F.expr("percentile(v, 0.5)").alias("m")).collect()}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], "v", [0.5]).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == pytest.approx(want)


def test_coerce_numeric_rejects_type_suffixes(spark):
    texts = [("1d",), ("2.5f",), ("2.5",), ("1e3",), ("x",), ("NaN",), (None,)]
    got = [r[0] for r in spark.createDataFrame(texts, "t string").select(coerce_numeric("t")).collect()]
    assert got == [None, None, 2.5, 1000.0, None, None, None]
    assert spark.range(1, 2).select(coerce_numeric("id")).first()[0] == 1.0


def test_band_labels_are_chosen_after_the_bands(spark):
    spec = spec_from_edges("walking", "minutes", [0, 10, 20], ["short", "long"])
    other = spec_from_edges("sleep", "hours", [0, 6, 12], ["little", "enough"])
    df = spark.createDataFrame([(1, 10.0, 7.0), (2, 10.5, None), (3, 99.0, 6.0)], "id int, minutes double, hours double")
    long = bands_long(df, {"walking": spec, "sleep": other}, ["walking", "sleep"], ["id"])
    assert {tuple(r) for r in long.collect()} == {(1, "walking", 0, "short"), (2, "walking", 1, "long"), (3, "walking", None, None),
                                                  (1, "sleep", 1, "enough"), (2, "sleep", None, None), (3, "sleep", 0, "little")}
    generate = next(x for x in long._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate" in x)
    assert "short" not in generate and "enough" not in generate


def test_profiles_report_stored_statistics_as_their_own(spark):
    df = spark.createDataFrame([(float(i * i % 97), i if i % 5 else None) for i in range(200)], "x double, y int")
    stored = column_statistics(df, ["x", "y"]).localCheckpoint()
    assert describe_numeric(df, ["x", "y"], statistics=stored).collect() == describe_numeric(df, ["x", "y"]).collect()
    assert extended_profile(df, ["x", "y"], stored).collect() == extended_profile(df, ["x", "y"]).collect()


def test_values_between_brackets_keep_every_quantile(spark):
    df = spark.range(60_000).select((F.col("id") % 2).alias("g"), F.when(F.col("id") % 7 > 0, F.exp(F.randn(3))).alias("v"))
    df = df.localCheckpoint()
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for r in df.groupBy("g").agg(F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("q")).collect():
        assert [got[r["g"], p] for p in probs] == pytest.approx(r["q"], rel=1e-12)
