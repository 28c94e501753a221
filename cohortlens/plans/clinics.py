"""Clinics and months: diagnoses beyond what patients' age and gender explain, and revisions by late records.

Each visit counts once, however often it was sent (see ``visits``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import EXACT_SUM_TYPE, round_even
from cohortlens.operators.binning import band_index
from cohortlens.plans.common import specs, sql_round
from cohortlens.plans.visits import VISITS_CTE, visits
from cohortlens.sources.tables import read_table
from cohortlens.study import AGE, DIAGNOSED, RISK


def clinic_expected_prevalence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clinic: diagnosed visits, the number that age and gender lead to expect, their ratio and a z-score.

    All visits are first counted by clinic, age band and gender. The expected number applies the rate of each band and
    gender over all clinics to the clinic's own visits.
    """
    band = band_index(AGE, specs(spark, base_dir)["age"]).alias("band")
    rows = visits(spark, base_dir, "site_id", AGE, "gender", DIAGNOSED).where(F.col(DIAGNOSED).isin(0, 1)).select("site_id", band, "gender", DIAGNOSED)
    cells = rows.dropna(subset=["band", "gender"]).groupBy("site_id", "band", "gender").agg(F.count("*").alias("n"), F.sum(DIAGNOSED).alias("sick"))
    rates = cells.groupBy("band", "gender").agg((F.sum("sick") / F.sum("n")).alias("rate"))
    clinics = cells.join(rates, ["band", "gender"]).groupBy("site_id").agg(
        F.sum("n").alias("n_visits"), F.sum("sick").alias("n_diagnosed"), F.sum(F.col("n") * F.col("rate")).alias("n_expected"),
        F.sqrt(F.sum(F.col("n") * F.col("rate") * (1 - F.col("rate")))).alias("deviation"))
    sites = read_table(spark, base_dir, "sites").select("site_id", "site_code", "country_code", "setting")
    return clinics.join(sites, "site_id", "left").select(
        "site_id", "site_code", "country_code", "setting", "n_visits", "n_diagnosed", "n_expected", F.try_divide("n_diagnosed", "n_expected").alias("ratio"),
        round_even(F.try_divide(F.col("n_diagnosed") - F.col("n_expected"), F.col("deviation")), 2).alias("z_score"))


def late_record_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per visit month and months of delay: visits that arrived then, and the month's figures as they stood.

    The last row of a month has its final figures.
    """
    number = lambda c: F.year(c) * 12 + F.month(c)
    month, delay = F.trunc("recorded_at", "MM").alias("visit_month"), (number("first_ingested_at") - number("recorded_at")).cast("int").alias("delay_months")
    rows = visits(spark, base_dir, "recorded_at", "first_ingested_at", RISK, DIAGNOSED)
    # Sums of decimals don't depend on the order of the rows.
    sums = {f"{c}_sum": F.sum(F.col(c).cast(EXACT_SUM_TYPE)) for c in (RISK, DIAGNOSED)} | {f"{c}_n": F.count(c) for c in (RISK, DIAGNOSED)}
    arrived = rows.groupBy(month, delay).agg(F.count("*").alias("n_new"), *[x.alias(name) for name, x in sums.items()])
    # One row per month and delay: a few hundred at most in each window.
    so_far = Window.partitionBy("visit_month").orderBy("delay_months")
    mean = lambda c: F.try_divide(F.sum(f"{c}_sum").over(so_far).cast("double"), F.sum(f"{c}_n").over(so_far))
    return arrived.select("visit_month", "delay_months", "n_new", F.sum("n_new").over(so_far).alias("n_so_far"), mean(RISK).alias("mean_risk"), (mean(DIAGNOSED) * 100).alias("prevalence_pct"))


CLINIC_EXPECTED_PREVALENCE_SQL = f"""WITH {VISITS_CTE},
k AS (SELECT site_id, band_index, gender, diagnosed_diabetes AS d FROM v JOIN band_edges b ON b.factor = 'age' AND age > lower AND age <= upper
      WHERE d IN (0, 1) AND gender IS NOT NULL),
s AS (SELECT *, avg(d) OVER (PARTITION BY band_index, gender) AS rate FROM k),
c AS (SELECT site_id, count(*) AS n_visits, sum(d)::BIGINT AS n_diagnosed, sum(rate) AS n_expected, sqrt(sum(rate * (1 - rate))) AS dev FROM s GROUP BY site_id)
SELECT site_id, site_code, country_code, setting, n_visits, n_diagnosed, n_expected, n_diagnosed / nullif(n_expected, 0) AS ratio,
       {sql_round("(n_diagnosed - n_expected) / nullif(dev, 0)", 2)} AS z_score
FROM c LEFT JOIN sites USING (site_id)"""

LATE_RECORD_REVISIONS_SQL = f"""WITH {VISITS_CTE},
a AS (SELECT date_trunc('month', recorded_at)::DATE AS visit_month, datediff('month', recorded_at, first_ingested_at)::INT AS delay_months,
             diabetes_risk_score AS risk, diagnosed_diabetes AS d FROM v),
k AS (SELECT DISTINCT visit_month, delay_months FROM a)
SELECT k.visit_month, k.delay_months, count(*) FILTER (a.delay_months = k.delay_months) AS n_new, count(*) AS n_so_far, avg(risk) AS mean_risk, avg(d) * 100 AS prevalence_pct
FROM k JOIN a ON a.visit_month = k.visit_month AND a.delay_months <= k.delay_months GROUP BY ALL"""
