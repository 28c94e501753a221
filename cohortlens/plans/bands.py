"""Risk by band: fixed bands from the band table, BMI classes and activity tertiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import exact_mean, round_even
from cohortlens.operators.binning import (
    BandSpec,
    band_index,
    band_label,
    bands_long,
    data_bounded_class,
    quantile_edges,
    quantile_group,
)
from cohortlens.operators.grouping import contrast_over, group_summary, relative_contrast
from cohortlens.plans.common import RAW, RECORDS_CTE, Naming, records, specs, sql_round
from cohortlens.study import (
    ACTIVITY,
    BMI,
    BMI_CLASS_CUTS,
    BMI_CLASS_LABELS,
    DIAGNOSED,
    HABIT_FACTORS,
    RISK,
    TERTILE_LABELS,
)


def _label_index(spec: BandSpec, label: str) -> int | None:
    for b in spec.bands:
        if b.label == label:
            return b.index
    return None


def band_risk_summary(df: DataFrame, spec: BandSpec, stats: Sequence[str],
                      naming: Naming = RAW) -> DataFrame:
    """Unrounded risk statistics per band of ``spec`` (bands without a present risk omitted)."""
    banded = df.select(band_index(F.col(naming(spec.measure)), spec).alias("band_index"),
                       F.col(naming(RISK)).alias("_risk"))
    s = group_summary(banded, ["band_index"], "_risk", stats)
    return s.withColumn("band_label", band_label(F.col("band_index"), spec))


def risk_by_band_of(df: DataFrame, spec: BandSpec, naming: Naming = RAW) -> DataFrame:
    """Risk mean and median (2 places) and count per band of ``spec``."""
    s = band_risk_summary(df, spec, ("mean", "median", "count"), naming)
    return s.select("band_index", "band_label", round_even("mean", 2).alias("mean_risk"),
                    round_even("median", 2).alias("median_risk"), F.col("count").alias("n"))


def _band_job(factor: str):
    """A job reporting the risk per band of one factor."""

    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return risk_by_band_of(records(spark, base_dir), specs(spark, base_dir)[factor])

    return job


_risk_by_screen_band = _band_job("screen")
_risk_by_diet_band = _band_job("diet")
_risk_by_sleep_band = _band_job("sleep")
_risk_by_alcohol_band = _band_job("alcohol")


def risk_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean risk per age band (2 places); ages outside every band are left out."""
    s = band_risk_summary(records(spark, base_dir), specs(spark, base_dir)["age"], ("mean",))
    return s.select("band_index", "band_label", round_even("mean", 2).alias("mean_risk"))


def risk_by_screen_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk mean, median and count per daily screen-time band."""
    return _risk_by_screen_band(spark, base_dir)


def risk_by_diet_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk mean, median and count per diet-score band."""
    return _risk_by_diet_band(spark, base_dir)


def risk_by_sleep_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk mean, median and count per daily sleep band."""
    return _risk_by_sleep_band(spark, base_dir)


def risk_by_alcohol_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk mean, median and count per weekly alcohol band."""
    return _risk_by_alcohol_band(spark, base_dir)


def risk_by_activity_band_of(df: DataFrame, spec: BandSpec, naming: Naming = RAW) -> DataFrame:
    """Risk statistics per activity band with the % excess of 'sedentary' over 'high'.

    The excess uses the unrounded band means and is NULL when either band is
    absent or the 'high' mean is 0.
    """
    s = band_risk_summary(df, spec, ("mean", "median", "std", "count"), naming)
    low, high = _label_index(spec, "sedentary"), _label_index(spec, "high")
    if low is None or high is None:
        excess = F.lit(None).cast("double")
    else:
        excess = contrast_over(s, "band_index", "mean", low, high)
    return s.select(
        "band_index", "band_label",
        round_even("mean", 2).alias("mean_risk"),
        round_even("median", 2).alias("median_risk"),
        round_even("std", 2).alias("std_risk"),
        F.col("count").alias("n"),
        round_even(excess, 1).alias("excess_pct"),
    )


def risk_by_activity_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk per activity band over the records as given."""
    return risk_by_activity_band_of(records(spark, base_dir), specs(spark, base_dir)["activity"])


def all_bands(spark: SparkSession, band_specs: Mapping[str, BandSpec], factors: Sequence[str]) -> DataFrame:
    """Every band of the given factors as rows (factor, band_index, band_label)."""
    rows = [(f, b.index, b.label) for f in factors for b in band_specs[f].bands]
    return spark.createDataFrame(rows, "factor string, band_index int, band_label string")


def habit_band_means(df: DataFrame, band_specs: Mapping[str, BandSpec], naming: Naming = RAW,
                     factors: Sequence[str] = HABIT_FACTORS) -> DataFrame:
    """Count and unrounded mean risk in every band of the lifestyle factors, empty bands kept."""
    factors = [f for f in factors if f in band_specs]
    value_cols = {f: naming(band_specs[f].measure) for f in factors}
    long = bands_long(df, band_specs, factors, [F.col(naming(RISK)).alias("_risk")], value_cols)
    agg = long.where(F.col("band_index").isNotNull() & F.col("_risk").isNotNull()) \
        .groupBy("factor", "band_index").agg(F.count("_risk").alias("n"), exact_mean("_risk").alias("mean"))
    every = all_bands(df.sparkSession, band_specs, factors)
    out = every.join(agg, ["factor", "band_index"], "left")
    return out.select("factor", "band_index", "band_label",
                      F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"), "mean")


def habit_risk_table_of(df: DataFrame, band_specs: Mapping[str, BandSpec], naming: Naming = RAW) -> DataFrame:
    """Mean risk (2 places) in each of the lifestyle bands, NULL for empty bands."""
    m = habit_band_means(df, band_specs, naming)
    return m.select("factor", "band_index", "band_label", "n", round_even("mean", 2).alias("mean_risk"))


def habit_risk_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean risk in every band of the five lifestyle factors, empty bands kept."""
    return habit_risk_table_of(records(spark, base_dir), specs(spark, base_dir))


def habit_band_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """record_id, factor, band_index and label of every visit for every banded factor."""
    band_specs = specs(spark, base_dir)
    factors = sorted(band_specs)
    long = bands_long(records(spark, base_dir), band_specs, factors, ["record_id"])
    return long.select("record_id", "factor", "band_index", F.col("band_label").alias("label"))


def band_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per factor: visits inside a band, outside all bands, and without the measure.

    One aggregate over the rows with three conditional counts per factor,
    reshaped to one row per factor; the three counts sum to the row count.
    """
    band_specs = specs(spark, base_dir)
    df = records(spark, base_dir)
    factors = sorted(band_specs)
    aggs, structs = [], []
    for i, f in enumerate(factors):
        spec = band_specs[f]
        v = F.col(spec.measure)
        idx = band_index(v, spec)
        aggs += [
            F.count(F.when(idx.isNotNull(), 1)).alias(f"b{i}"),
            F.count(F.when(v.isNotNull() & idx.isNull(), 1)).alias(f"o{i}"),
            F.count(F.when(v.isNull(), 1)).alias(f"m{i}"),
        ]
        structs.append(F.struct(F.lit(f).alias("factor"), F.col(f"b{i}").alias("n_banded"),
                                F.col(f"o{i}").alias("n_outside"), F.col(f"m{i}").alias("n_missing")))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def activity_tertiles(df: DataFrame, naming: Naming = RAW):
    """(edges, tertile column): the exact tertile edges as a scalar subquery and each row's tertile."""
    activity = naming(ACTIVITY)
    edges = quantile_edges(df.select(F.col(activity).cast("double").alias("_a")), "_a", 3)
    e = edges.select(F.struct("e0", "e1", "e2", "e3")).scalar()
    return e, quantile_group(F.col(activity).cast("double"), e, 3)


def tertile_label(index_col: str = "tertile_index"):
    return F.element_at(F.array(*[F.lit(x) for x in TERTILE_LABELS]), F.col(index_col) + 1)


def activity_tertile_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-frequency thirds of weekly activity: edges and row counts (3 rows)."""
    df = records(spark, base_dir)
    e, tertile = activity_tertiles(df)
    counts = df.select(tertile.alias("tertile_index")).where(F.col("tertile_index").isNotNull()) \
        .groupBy("tertile_index").agg(F.count(F.lit(1)).alias("n"))
    edges = F.array(e["e0"], e["e1"], e["e2"], e["e3"])
    grid = spark.range(3).select(F.col("id").cast("int").alias("tertile_index"))
    grid = grid.select(
        "tertile_index",
        tertile_label().alias("label"),
        F.element_at(edges, F.col("tertile_index") + 1).alias("lower"),
        F.element_at(edges, F.col("tertile_index") + 2).alias("upper"),
    )
    return grid.join(counts, "tertile_index", "left").select(
        "tertile_index", "label", "lower", "upper", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")
    )


def activity_tertile_profile_of(df: DataFrame, naming: Naming = RAW) -> DataFrame:
    """Risk, BMI and prevalence by activity tertile, with the low-over-high risk excess.

    As in the study, the excess is computed from the means already rounded
    to 2 places.
    """
    _, tertile = activity_tertiles(df, naming)
    measures = [F.col(naming(c)).alias(c) for c in (RISK, BMI, DIAGNOSED)]
    t = df.select(tertile.alias("tertile_index"), *measures).where(F.col("tertile_index").isNotNull())
    agg = t.groupBy("tertile_index").agg(
        round_even(exact_mean(RISK), 2).alias("mean_risk"),
        round_even(exact_mean(BMI), 2).alias("mean_bmi"),
        round_even(exact_mean(DIAGNOSED) * F.lit(100.0), 1).alias("prevalence_pct"),
    )
    low = F.max(F.when(F.col("tertile_index") == 0, F.col("mean_risk")))
    high = F.max(F.when(F.col("tertile_index") == 2, F.col("mean_risk")))
    excess = agg.select(relative_contrast(low, high)).scalar()
    return agg.select("tertile_index", tertile_label().alias("label"), "mean_risk", "mean_bmi",
                      "prevalence_pct", round_even(excess, 1).alias("excess_pct"))


def activity_tertile_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The activity tertile profile over the records as given."""
    return activity_tertile_profile_of(records(spark, base_dir))


def prevalence_by_bmi_class_of(df: DataFrame, naming: Naming = RAW) -> DataFrame:
    """Diabetes prevalence per BMI class bounded by the data's maximum, ranked ascending."""
    bmi, diagnosed = naming(BMI), naming(DIAGNOSED)
    top = df.select(F.max(F.col(bmi))).scalar()
    cls = data_bounded_class(F.col(bmi), top, BMI_CLASS_CUTS)
    t = df.select(cls.alias("class_index"), F.col(diagnosed).alias("_d")) \
        .where(F.col("class_index").isNotNull() & F.col("_d").isNotNull())
    agg = t.groupBy("class_index").agg(F.count("_d").alias("n"), (exact_mean("_d") * F.lit(100.0)).alias("_p"))
    # The result has at most one row per class, so ranking it in one window is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("_p"), F.col("class_index")))
    labels = F.element_at(F.array(*[F.lit(x) for x in BMI_CLASS_LABELS]), F.col("class_index") + 1)
    return agg.select("class_index", labels.alias("label"), "n",
                      round_even("_p", 2).alias("prevalence_pct"), rank.cast("int").alias("rank"))


def prevalence_by_bmi_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diabetes prevalence per BMI class over the records as given."""
    return prevalence_by_bmi_class_of(records(spark, base_dir))


# DuckDB statements of the same results, over views named after the tables.
_R = RECORDS_CTE


def _band_sql(factor: str, measure: str, stats: str) -> str:
    return f"""
WITH {_R},
b AS (SELECT r.diabetes_risk_score AS v, e.band_index, e.label
      FROM r JOIN band_edges e ON e.factor = '{factor}' AND r.{measure} > e.lower AND r.{measure} <= e.upper
      WHERE r.diabetes_risk_score IS NOT NULL)
SELECT band_index, label AS band_label, {stats} FROM b GROUP BY band_index, label
"""


_MEAN_MEDIAN_COUNT = (f"{sql_round('CAST(avg(CAST(v AS DECIMAL(38, 12))) AS DOUBLE)', 2)} AS mean_risk, {sql_round('median(v)', 2)} AS median_risk, "
                      "count(v) AS n")

RISK_BY_AGE_BAND_SQL = _band_sql("age", "age", f"{sql_round('CAST(avg(CAST(v AS DECIMAL(38, 12))) AS DOUBLE)', 2)} AS mean_risk")
RISK_BY_SCREEN_BAND_SQL = _band_sql("screen", "screen_time_hours_per_day", _MEAN_MEDIAN_COUNT)
RISK_BY_DIET_BAND_SQL = _band_sql("diet", "diet_score", _MEAN_MEDIAN_COUNT)
RISK_BY_SLEEP_BAND_SQL = _band_sql("sleep", "sleep_hours_per_day", _MEAN_MEDIAN_COUNT)
RISK_BY_ALCOHOL_BAND_SQL = _band_sql("alcohol", "alcohol_consumption_per_week", _MEAN_MEDIAN_COUNT)

RISK_BY_ACTIVITY_BAND_SQL = f"""
WITH {_R},
b AS (SELECT r.diabetes_risk_score AS v, e.band_index, e.label
      FROM r JOIN band_edges e ON e.factor = 'activity'
       AND r.physical_activity_minutes_per_week > e.lower AND r.physical_activity_minutes_per_week <= e.upper
      WHERE r.diabetes_risk_score IS NOT NULL),
g AS (SELECT band_index, label, CAST(avg(CAST(v AS DECIMAL(38, 12))) AS DOUBLE) AS m, median(v) AS md, stddev_samp(v) AS s, count(v) AS n
      FROM b GROUP BY band_index, label),
c AS (SELECT (max(m) FILTER (WHERE label = 'sedentary') - max(m) FILTER (WHERE label = 'high'))
             / nullif(max(m) FILTER (WHERE label = 'high'), 0) * 100 AS excess FROM g)
SELECT band_index, label AS band_label, {sql_round('m', 2)} AS mean_risk, {sql_round('md', 2)} AS median_risk,
       {sql_round('s', 2)} AS std_risk, n, {sql_round('c.excess', 1)} AS excess_pct
FROM g, c
"""

HABIT_RISK_TABLE_SQL = f"""
WITH {_R},
f AS (SELECT * FROM (VALUES ('activity', 'physical_activity_minutes_per_week'), ('diet', 'diet_score'),
                            ('sleep', 'sleep_hours_per_day'), ('alcohol', 'alcohol_consumption_per_week'),
                            ('screen', 'screen_time_hours_per_day')) t(factor, measure)),
u AS (UNPIVOT (SELECT diabetes_risk_score AS v, CAST(physical_activity_minutes_per_week AS DOUBLE) AS activity,
                      diet_score AS diet, sleep_hours_per_day AS sleep,
                      CAST(alcohol_consumption_per_week AS DOUBLE) AS alcohol, screen_time_hours_per_day AS screen
               FROM r WHERE diabetes_risk_score IS NOT NULL)
      ON activity, diet, sleep, alcohol, screen INTO NAME factor VALUE x),
e AS (SELECT band_edges.* FROM band_edges JOIN f USING (factor)),
a AS (SELECT e.factor, e.band_index, count(u.v) AS n, CAST(avg(CAST(u.v AS DECIMAL(38, 12))) AS DOUBLE) AS m
      FROM e LEFT JOIN u ON u.factor = e.factor AND u.x > e.lower AND u.x <= e.upper
      GROUP BY e.factor, e.band_index)
SELECT a.factor, a.band_index, e.label AS band_label, a.n, {sql_round('a.m', 2)} AS mean_risk
FROM a JOIN e USING (factor, band_index)
"""

_BANDED_MEASURES = (
    "age", "physical_activity_minutes_per_week", "screen_time_hours_per_day", "diet_score",
    "sleep_hours_per_day", "alcohol_consumption_per_week",
)
_MEASURES_LONG = "u AS (" + " UNION ALL ".join(
    f"SELECT rid, record_id, '{m}' AS measure, CAST({m} AS DOUBLE) AS x FROM w" for m in _BANDED_MEASURES
) + ")"

BAND_COVERAGE_SQL = f"""
WITH {_R},
w AS (SELECT row_number() OVER () AS rid, * FROM r),
{_MEASURES_LONG},
f AS (SELECT DISTINCT factor, measure FROM band_edges),
hit AS (SELECT u.rid, u.measure, count(e.band_index) > 0 AS banded
        FROM u LEFT JOIN band_edges e ON e.measure = u.measure AND u.x > e.lower AND u.x <= e.upper
        GROUP BY u.rid, u.measure)
SELECT f.factor,
       count(*) FILTER (WHERE h.banded) AS n_banded,
       count(*) FILTER (WHERE NOT h.banded AND u.x IS NOT NULL) AS n_outside,
       count(*) FILTER (WHERE u.x IS NULL) AS n_missing
FROM f JOIN u ON u.measure = f.measure JOIN hit h ON h.rid = u.rid AND h.measure = u.measure
GROUP BY f.factor
"""

HABIT_BAND_ASSIGNMENT_SQL = f"""
WITH {_R},
w AS (SELECT row_number() OVER () AS rid, * FROM r),
{_MEASURES_LONG},
f AS (SELECT DISTINCT factor, measure FROM band_edges)
SELECT u.record_id, f.factor, e.band_index, e.label
FROM u JOIN f ON f.measure = u.measure
LEFT JOIN band_edges e ON e.factor = f.factor AND u.x > e.lower AND u.x <= e.upper
"""

_TERTILES_SQL = f"""{_R},
q AS (SELECT min(physical_activity_minutes_per_week) * 1e0 AS e0,
             quantile_cont(physical_activity_minutes_per_week * 1e0, 1e0 / 3) AS e1,
             quantile_cont(physical_activity_minutes_per_week * 1e0, 2e0 / 3) AS e2,
             max(physical_activity_minutes_per_week) * 1e0 AS e3 FROM r),
t AS (SELECT r.*, CASE WHEN physical_activity_minutes_per_week <= q.e1 THEN 0
                       WHEN physical_activity_minutes_per_week <= q.e2 THEN 1
                       WHEN physical_activity_minutes_per_week <= q.e3 THEN 2 END AS tertile_index
      FROM r, q WHERE physical_activity_minutes_per_week IS NOT NULL)"""

ACTIVITY_TERTILE_EDGES_SQL = f"""
WITH {_TERTILES_SQL},
g AS (SELECT * FROM (VALUES (0, 'low'), (1, 'middle'), (2, 'high')) v(tertile_index, label)),
c AS (SELECT tertile_index, count(*) AS n FROM t GROUP BY tertile_index)
SELECT CAST(g.tertile_index AS INTEGER) AS tertile_index, g.label,
       CASE g.tertile_index WHEN 0 THEN q.e0 WHEN 1 THEN q.e1 ELSE q.e2 END AS lower,
       CASE g.tertile_index WHEN 0 THEN q.e1 WHEN 1 THEN q.e2 ELSE q.e3 END AS upper,
       coalesce(c.n, 0) AS n
FROM g CROSS JOIN q LEFT JOIN c USING (tertile_index)
"""

ACTIVITY_TERTILE_PROFILE_SQL = f"""
WITH {_TERTILES_SQL},
g AS (SELECT tertile_index, {sql_round('CAST(avg(CAST(diabetes_risk_score AS DECIMAL(38, 12))) AS DOUBLE)', 2)} AS mean_risk,
             {sql_round('CAST(avg(CAST(bmi AS DECIMAL(38, 12))) AS DOUBLE)', 2)} AS mean_bmi, {sql_round('CAST(avg(CAST(diagnosed_diabetes AS DECIMAL(38, 12))) AS DOUBLE) * 100', 1)} AS prevalence_pct
      FROM t GROUP BY tertile_index),
c AS (SELECT (max(mean_risk) FILTER (WHERE tertile_index = 0) - max(mean_risk) FILTER (WHERE tertile_index = 2))
             / nullif(max(mean_risk) FILTER (WHERE tertile_index = 2), 0) * 100 AS excess FROM g)
SELECT CAST(tertile_index AS INTEGER) AS tertile_index,
       CASE tertile_index WHEN 0 THEN 'low' WHEN 1 THEN 'middle' ELSE 'high' END AS label,
       mean_risk, mean_bmi, prevalence_pct, {sql_round('c.excess', 1)} AS excess_pct
FROM g, c
"""

PREVALENCE_BY_BMI_CLASS_SQL = f"""
WITH {_R},
m AS (SELECT max(bmi) AS top FROM r),
c AS (SELECT CASE WHEN bmi = m.top THEN NULL WHEN bmi < 25 THEN 0 WHEN bmi < 30 THEN 1 ELSE 2 END AS k,
             diagnosed_diabetes AS d
      FROM r, m WHERE bmi IS NOT NULL AND diagnosed_diabetes IS NOT NULL),
g AS (SELECT k, count(d) AS n, CAST(avg(CAST(d AS DECIMAL(38, 12))) AS DOUBLE) * 100 AS p FROM c WHERE k IS NOT NULL GROUP BY k)
SELECT CAST(k AS INTEGER) AS class_index,
       CASE k WHEN 0 THEN 'under_or_normal' WHEN 1 THEN 'overweight' ELSE 'obese' END AS label,
       n, {sql_round('p', 2)} AS prevalence_pct, CAST(row_number() OVER (ORDER BY p, k) AS INTEGER) AS rank
FROM g
"""
