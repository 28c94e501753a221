"""What tells diagnosed visits from others: adjusted risk factors, screening cutoffs, and uploads that don't fit in.

Each visit counts once, however often it was sent (see ``visits``).
"""

from __future__ import annotations

from math import exp

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.cumulative import running_totals
from cohortlens.operators.logistic import logistic_regression
from cohortlens.operators.projection import unpivot_columns
from cohortlens.plans.visits import VISITS_CTE, visits, visits_of
from cohortlens.session import materialize
from cohortlens.sources.intake import intake_batch_load
from cohortlens.sources.tables import read_table
from cohortlens.study import CLINICAL_COLUMNS, DIAGNOSED, NUMERIC_COLUMNS

RISK_FACTORS = (
    "age", "bmi", "physical_activity_minutes_per_week", "diet_score", "sleep_hours_per_day", "screen_time_hours_per_day",
    "alcohol_consumption_per_week", "family_history_diabetes", "hypertension_history", "cardiovascular_history", "current_smoker",
)
OLDEST = 100
#: Standard errors on each side of a 95 % interval.
INTERVAL = 1.96


def current_smoker() -> Column:
    """1 for current smokers, 0 for other texts, null without one."""
    return (F.lower(F.regexp_replace("smoking_status", r"^\s+|\s+$", "")) == "current").cast("int")


def adjusted_risk_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Odds ratio of diagnosed diabetes for each risk factor with all others held equal, and its 95 % interval.

    Visits with all factors present and an age up to 100 count. The ratios are null if the data have no unique finite fit.
    """
    records = read_table(spark, base_dir, "patient_records").withColumn("current_smoker", current_smoker())
    rows = visits_of(records, DIAGNOSED, *RISK_FACTORS).where(F.col(DIAGNOSED).isin(0, 1) & (F.col("age") > 0) & (F.col("age") <= OLDEST))
    used = materialize(rows.dropna().select(*[F.col(c).cast("double").alias(c) for c in (DIAGNOSED, *RISK_FACTORS)]), "risk-factors")
    fit = logistic_regression(used, DIAGNOSED, RISK_FACTORS)
    out = []
    for factor in RISK_FACTORS:
        ratios = (None, None, None)
        if fit.coefficients:
            ratios = tuple(exp(fit.coefficients[factor] + side * INTERVAL * fit.errors[factor]) for side in (0, -1, 1))
        out.append((factor, fit.n, *ratios))
    return spark.createDataFrame(out, "factor string, n long, odds_ratio double, ci_lo double, ci_hi double")


def screening_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each clinical measure, how well it alone tells diagnosed visits from others, and its best cutoff.

    Visits are counted by value first, and the values are ranked in ranges, so neither the number of visits nor that of
    values burdens one task.
    """
    return cutoffs_of(visits(spark, base_dir, DIAGNOSED, *CLINICAL_COLUMNS), CLINICAL_COLUMNS)


def cutoffs_of(rows: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """``screening_cutoffs`` of given rows: ``diagnosed_diabetes`` and the named measures."""
    long = unpivot_columns(rows.where(F.col(DIAGNOSED).isin(0, 1)), list(measures), keep=[DIAGNOSED]).where("value is not null")
    counts = long.groupBy("column_name", "value").agg(*[F.count_if(F.col(DIAGNOSED) == i).alias(name) for i, name in ((1, "sick"), (0, "well"))])
    ranked = running_totals(counts, ["column_name"], "value", ["sick", "well"])
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    # Both in whole numbers, so that ties are exact: sensitivity + specificity times both group sizes, and twice the pairs won.
    gain = (exact("sick_all") - exact("sick_before")) * exact("well_all") + exact("well_before") * exact("sick_all")
    pairs = exact("sick") * (2 * exact("well_before") + exact("well"))
    best = F.min(F.struct((-gain).alias("loss"), "value", "sick_before", "well_before")).alias("best")
    out = ranked.groupBy("column_name").agg(F.first("sick_all").alias("n_diagnosed"), F.first("well_all").alias("n_other"), F.sum(pairs).cast("double").alias("pairs"), best)
    both = (F.col("n_diagnosed") > 0) & (F.col("n_other") > 0)
    names = rows.sparkSession.createDataFrame([(x,) for x in measures], "measure string")
    sick, well = F.col("n_diagnosed").cast("double"), F.col("n_other").cast("double")
    figures = {"auc": F.try_divide("pairs", 2 * sick * well), "cutoff": F.col("best.value"),
               "sensitivity": F.try_divide(sick - F.col("best.sick_before"), sick), "specificity": F.try_divide(F.col("best.well_before").cast("double"), well)}
    return names.join(out, F.col("measure") == F.col("column_name"), "left").select(
        "measure", *[F.coalesce(x, F.lit(0)).alias(x) for x in ("n_diagnosed", "n_other")], *[F.when(both, x).alias(name) for name, x in figures.items()])


def upload_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each upload and numeric column, how far its distribution lies from that of the extract.

    The distance is the greatest difference between the shares of values up to any number, in the upload and among the
    visits of the extract.
    """
    return drift_of(intake_batch_load(spark, base_dir), visits(spark, base_dir, *NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def drift_of(uploads: DataFrame, extract: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``upload_drift`` of given rows: ``upload_id`` and ``columns`` against ``columns``.

    Between two values of an upload its own share is constant, so the greatest difference lies at one of its values or
    just below it. The extract's values and all uploads' values are ranked together, once.
    """
    keys = ["upload_id", "column_name"]
    sent = materialize(unpivot_columns(uploads, list(columns), keep=["upload_id"]).where("value is not null").groupBy(*keys, "value").agg(F.count("*").alias("n")), "upload-values")
    known = unpivot_columns(extract, list(columns)).where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("known"))
    places = known.unionByName(sent.select("column_name", "value", F.lit(0).cast("long").alias("known"))).groupBy("column_name", "value").agg(F.sum("known").alias("known"))
    shares = running_totals(places, ["column_name"], "value", ["known"]).where("known_all > 0")
    rows = running_totals(sent, keys, "value", ["n"]).join(shares, ["column_name", "value"])
    gap = lambda own, other: F.abs(own / F.col("n_all") - other / F.col("known_all"))
    here, below = gap(F.col("n_before") + F.col("n"), F.col("known_before") + F.col("known")), gap(F.col("n_before"), F.col("known_before"))
    return rows.groupBy(*keys).agg(F.first("n_all").alias("n"), F.max(F.greatest(here, below)).alias("distance"))


SCREENING_CUTOFFS_SQL = f"""WITH {VISITS_CTE},
long AS (UNPIVOT (SELECT diagnosed_diabetes AS d, {", ".join(f"{c}::DOUBLE AS {c}" for c in CLINICAL_COLUMNS)} FROM v WHERE diagnosed_diabetes IN (0, 1))
         ON {", ".join(CLINICAL_COLUMNS)} INTO NAME measure VALUE x),
c AS (SELECT measure, x, count(*) FILTER (d = 1) AS s, count(*) FILTER (d = 0) AS w FROM long GROUP BY ALL),
ranked AS (SELECT *, sum(s) OVER m AS sa, sum(w) OVER m AS wa, sum(s) OVER o - s AS sb, sum(w) OVER o - w AS wb
      FROM c WINDOW m AS (PARTITION BY measure), o AS (PARTITION BY measure ORDER BY x)),
b AS (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY (sa - sb) * wa + wb * sa DESC, x) AS place,
             sum(s * (wb + w / 2)) OVER (PARTITION BY measure) AS pairs FROM ranked)
SELECT measure, sa::BIGINT AS n_diagnosed, wa::BIGINT AS n_other, pairs / (sa * wa) AS auc, x AS cutoff, (sa - sb) / sa AS sensitivity, wb / wa AS specificity
FROM b WHERE place = 1"""
