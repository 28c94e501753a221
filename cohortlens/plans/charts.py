"""The tables behind the study's figures: histograms, densities, boxes and scatter grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.binning import band_index, band_label
from cohortlens.operators.distributions import (
    box_outliers,
    box_summary,
    density_curve,
    histogram,
    line_on_grid,
    scatter_cells,
)
from cohortlens.plans.common import RECORDS_CTE, records, specs
from cohortlens.study import AGE, BMI, HBA1C, RISK

GRID_BINS = 20


def bmi_risk_trend_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk-on-BMI least-squares line at 100 even BMI values."""
    return line_on_grid(records(spark, base_dir), BMI, RISK, points=100)


def bmi_risk_scatter_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """BMI x risk on a 20 x 20 grid with the mean risk per cell (the scatter, aggregated)."""
    return scatter_cells(records(spark, base_dir), BMI, RISK, means={"mean_risk": RISK}, bins=GRID_BINS)


def risk_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk score histogram in 20 equal-width bins, empty bins kept."""
    return histogram(records(spark, base_dir), RISK, bins=GRID_BINS)


def risk_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of the risk score at 200 points, also scaled to the histogram."""
    return density_curve(records(spark, base_dir), RISK, points=200, hist_bins=GRID_BINS)


def _with_age_band(spark: SparkSession, base_dir: str) -> tuple[DataFrame, object]:
    spec = specs(spark, base_dir)["age"]
    df = records(spark, base_dir).withColumn("band_index", band_index(F.col(AGE), spec))
    return df, spec


def risk_box_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot summary of the risk score per age band."""
    df, spec = _with_age_band(spark, base_dir)
    box = box_summary(df, ["band_index"], RISK)
    return box.select("band_index", band_label(F.col("band_index"), spec).alias("band_label"),
                      "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def risk_outliers_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits whose risk lies beyond the box fences of their age band."""
    df, _ = _with_age_band(spark, base_dir)
    return box_outliers(df, ["band_index"], RISK, "record_id")


def risk_hba1c_cells_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk x HbA1c on a 20 x 20 grid per stored gender value."""
    return scatter_cells(records(spark, base_dir), RISK, HBA1C, hue=["gender"],
                         means={"mean_risk": RISK, "mean_hba1c": HBA1C}, bins=GRID_BINS)


def risk_hba1c_cells_by_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk x HbA1c on a 20 x 20 grid per stored income level."""
    return scatter_cells(records(spark, base_dir), RISK, HBA1C, hue=["income_level"],
                         means={"mean_risk": RISK, "mean_hba1c": HBA1C}, bins=GRID_BINS)


def hba1c_box_by_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot summary of HbA1c per income level."""
    return box_summary(records(spark, base_dir), ["income_level"], HBA1C)


def hba1c_outliers_by_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits whose HbA1c lies beyond the box fences of their income level."""
    return box_outliers(records(spark, base_dir), ["income_level"], HBA1C, "record_id")


# DuckDB statements of the same results, over views named after the tables.
_R = RECORDS_CTE


def _axis_sql(name: str, expr: str, source: str) -> str:
    """Bounds (lo, hi, w) of one axis over ``source``, widened by 0.5 when constant."""
    return f"""{name} AS (SELECT CASE WHEN min({expr}) = max({expr}) THEN min({expr}) - 0.5 ELSE min({expr}) END AS lo,
                 CASE WHEN min({expr}) = max({expr}) THEN max({expr}) + 0.5 ELSE max({expr}) END AS hi,
                 (CASE WHEN min({expr}) = max({expr}) THEN max({expr}) + 0.5 ELSE max({expr}) END
                  - CASE WHEN min({expr}) = max({expr}) THEN min({expr}) - 0.5 ELSE min({expr}) END) / 20 AS w,
                 count({expr}) AS n FROM {source})"""


def _bin_join(alias: str, value: str, axis: str) -> str:
    """Join condition placing ``value`` in bin ``alias.b`` of ``axis`` by its edges."""
    return (f"{value} >= {axis}.lo + {alias}.b * {axis}.w AND "
            f"({value} < {axis}.lo + ({alias}.b + 1) * {axis}.w OR {alias}.b = 19)")


_BINS = "(SELECT CAST(range AS INTEGER) AS b FROM range(20))"

RISK_HISTOGRAM_SQL = f"""
WITH {_R},
v AS (SELECT diabetes_risk_score AS x FROM r WHERE diabetes_risk_score IS NOT NULL),
{_axis_sql('a', 'x', 'v')},
g AS (SELECT k.b FROM {_BINS} k, a WHERE a.n > 0),
c AS (SELECT k.b, count(*) AS n FROM v, a, {_BINS} k WHERE {_bin_join('k', 'v.x', 'a')} GROUP BY k.b)
SELECT g.b AS bin, a.lo + g.b * a.w AS bin_lo, CASE WHEN g.b = 19 THEN a.hi ELSE a.lo + (g.b + 1) * a.w END AS bin_hi,
       coalesce(c.n, 0) AS n
FROM g CROSS JOIN a LEFT JOIN c USING (b)
"""

RISK_DENSITY_SQL = f"""
WITH {_R},
v AS (SELECT diabetes_risk_score AS x FROM r WHERE diabetes_risk_score IS NOT NULL),
s AS (SELECT count(x) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi,
             stddev_samp(x) * pow(count(x), -0.2) AS h FROM v),
g AS (SELECT CAST(range AS INTEGER) AS i, s.lo + (range * (s.hi - s.lo)) / 199 AS gx
      FROM range(200), s WHERE s.n >= 2 AND s.sd > 0),
d AS (SELECT g.i, g.gx, sum(exp(-((g.gx - v.x) / s.h) * ((g.gx - v.x) / s.h) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density
      FROM g, v, s GROUP BY g.i, g.gx, s.n, s.h)
SELECT d.i, d.gx AS x, d.density, d.density * s.n * (s.hi - s.lo) / 20 AS scaled FROM d, s
"""

BMI_RISK_TREND_LINE_SQL = f"""
WITH {_R},
p AS (SELECT bmi AS x, diabetes_risk_score AS y FROM r WHERE bmi IS NOT NULL AND diabetes_risk_score IS NOT NULL),
f AS (SELECT count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, regr_sxx(y, x) AS sxx,
             min(x) AS lo, max(x) AS hi FROM p)
SELECT CAST(range AS INTEGER) AS i, f.lo + (range * (f.hi - f.lo)) / 99 AS x,
       f.a + f.b * (f.lo + (range * (f.hi - f.lo)) / 99) AS y_hat
FROM range(100), f WHERE f.n >= 2 AND f.sxx > 0
"""


def _cells_sql(x: str, y: str, hue: str | None, means: dict[str, str]) -> str:
    keep = f"{hue} IS NOT NULL AND " if hue else ""
    hue_sel = f"{hue}, " if hue else ""
    mean_sel = "".join(f", CAST(avg(CAST({c} AS DECIMAL(38, 12))) AS DOUBLE) AS {name}" for name, c in means.items())
    return f"""
WITH {_R},
p AS (SELECT * FROM r WHERE {keep}{x} IS NOT NULL AND {y} IS NOT NULL),
{_axis_sql('ax', x, 'p')},
{_axis_sql('ay', y, 'p')}
SELECT {hue_sel}kx.b AS bin_x, ky.b AS bin_y, count(*) AS n{mean_sel}
FROM p, ax, ay, {_BINS} kx, {_BINS} ky
WHERE {_bin_join('kx', f'p.{x}', 'ax')} AND {_bin_join('ky', f'p.{y}', 'ay')}
GROUP BY {hue_sel}kx.b, ky.b
"""


BMI_RISK_SCATTER_CELLS_SQL = _cells_sql("bmi", "diabetes_risk_score", None, {"mean_risk": "diabetes_risk_score"})
RISK_HBA1C_CELLS_BY_GENDER_SQL = _cells_sql("diabetes_risk_score", "hba1c", "gender",
                                            {"mean_risk": "diabetes_risk_score", "mean_hba1c": "hba1c"})
RISK_HBA1C_CELLS_BY_INCOME_SQL = _cells_sql("diabetes_risk_score", "hba1c", "income_level",
                                            {"mean_risk": "diabetes_risk_score", "mean_hba1c": "hba1c"})


def _fences_sql(key: str, value: str, source: str) -> str:
    return f"""q AS (SELECT {key} AS k, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3
      FROM (SELECT {key}, {value} AS v, * EXCLUDE ({key}) FROM {source}) WHERE {key} IS NOT NULL AND v IS NOT NULL
      GROUP BY {key}),
fq AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)"""


def _box_sql(key: str, value: str, source_cte: str, label: str = "") -> str:
    return f"""
WITH {_R}, {source_cte},
{_fences_sql(key, value, 's')},
w AS (SELECT fq.k, least(min(s.{value}) FILTER (WHERE s.{value} >= fq.lo_f), fq.q1) AS whisker_lo,
             greatest(max(s.{value}) FILTER (WHERE s.{value} <= fq.hi_f), fq.q3) AS whisker_hi,
             count(*) FILTER (WHERE s.{value} < fq.lo_f OR s.{value} > fq.hi_f) AS n_outliers
      FROM s JOIN fq ON s.{key} = fq.k WHERE s.{value} IS NOT NULL GROUP BY fq.k, fq.q1, fq.q3)
SELECT fq.k AS {key}{label}, fq.n, fq.q1, fq.median, fq.q3, w.whisker_lo, w.whisker_hi, w.n_outliers
FROM fq JOIN w USING (k)
"""


def _outliers_sql(key: str, value: str, source_cte: str) -> str:
    return f"""
WITH {_R}, {source_cte},
{_fences_sql(key, value, 's')}
SELECT s.{key}, s.record_id, s.{value} AS value
FROM s JOIN fq ON s.{key} = fq.k
WHERE s.{value} IS NOT NULL AND (s.{value} < fq.lo_f OR s.{value} > fq.hi_f)
"""


_AGE_BANDED = ("s AS (SELECT e.band_index, e.label, r.record_id, r.diabetes_risk_score FROM r "
               "JOIN band_edges e ON e.factor = 'age' AND r.age > e.lower AND r.age <= e.upper)")
_INCOME = "s AS (SELECT income_level, record_id, hba1c FROM r)"

RISK_BOX_BY_AGE_BAND_SQL = _box_sql(
    "band_index", "diabetes_risk_score", _AGE_BANDED,
    ", (SELECT any_value(label) FROM s WHERE s.band_index = fq.k) AS band_label",
)
RISK_OUTLIERS_BY_AGE_BAND_SQL = _outliers_sql("band_index", "diabetes_risk_score", _AGE_BANDED)
HBA1C_BOX_BY_INCOME_SQL = _box_sql("income_level", "hba1c", _INCOME)
HBA1C_OUTLIERS_BY_INCOME_SQL = _outliers_sql("income_level", "hba1c", _INCOME)
