"""Regression, cutoffs, drift and the monthly stream against brute force on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortlens.operators.cumulative import running_totals
from cohortlens.operators.logistic import logistic_regression
from cohortlens.plans.groups import trait_groups
from cohortlens.plans.screening import cutoffs_of, drift_of
from cohortlens.streaming import clinic_months


def test_regression_equals_a_direct_fit(spark):
    pick = np.random.default_rng(3)
    a, b = pick.normal(50, 12, 900), pick.integers(0, 2, 900).astype(float)
    y = (pick.random(900) < 1 / (1 + np.exp(-(0.05 * (a - 50) + 0.8 * b - 0.3)))).astype(float)
    rows = spark.createDataFrame([(float(p), float(q), float(r)) for p, q, r in zip(a, b, y, strict=True)], "a double, b double, y double")
    fit = logistic_regression(rows, "y", ["a", "b"])
    x, at = np.stack([np.ones(900), a, b], axis=1), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ at))
        information = (x * (p * (1 - p))[:, None]).T @ x
        at += np.linalg.solve(information, x.T @ (y - p))
    assert fit.n == 900 and [fit.coefficients[c] for c in "ab"] == pytest.approx(at[1:], rel=1e-7)
    assert [fit.errors[c] for c in "ab"] == pytest.approx(np.sqrt(np.diag(np.linalg.inv(information)))[1:], rel=1e-6)


@pytest.mark.parametrize("rows", [
    [(float(i), float(i % 3), float(i > 9)) for i in range(20)],  # the first factor separates the outcomes
    [(float(i), 2.0 * i + 1, float(i % 2)) for i in range(20)],  # the second follows from the first
    [(float(i), 4.0, float(i % 2)) for i in range(20)],  # the second is constant
    [(float(i), float(i * i % 5), 1.0) for i in range(20)],  # a single outcome
    [(float(i % 5), float(i % 4 == 0), float(i % 4 == 0 or i % 3 == 0)) for i in range(60)],  # one factor's 1 is always diagnosed
    [],
])
def test_no_fit_without_a_unique_finite_maximum(spark, rows):
    fit = logistic_regression(spark.createDataFrame(rows, "a double, b double, y double"), "y", ["a", "b"])
    assert fit.n == len(rows) and fit.coefficients is None


def test_running_totals_over_many_ranges(spark):
    rows = [(i % 3, i, i % 7) for i in range(500)]
    got = running_totals(spark.createDataFrame(rows, "g int, v int, n long").repartition(6), ["g"], "v", ["n"]).collect()
    assert len(got) == 500
    for r in got:
        assert (r.n_before, r.n_all) == (sum(n for g, v, n in rows if g == r.g and v < r.v), sum(n for g, _, n in rows if g == r.g))


def test_cutoffs_equal_all_pairs(spark):
    pick = random.Random(5)
    rows = [(pick.choice([0, 1, 1, None]), pick.choice([None, *range(8)]), pick.random()) for _ in range(120)]
    table = spark.createDataFrame(rows, "diagnosed_diabetes int, a int, b double").withColumn("c", F.lit(None).cast("double"))
    got = {r.measure: r for r in cutoffs_of(table, ("a", "b", "c")).collect()}
    assert tuple(got["c"]) == ("c", 0, 0, None, None, None, None)
    for i, name in ((1, "a"), (2, "b")):
        sick, well = ([r[i] for r in rows if r[0] == d and r[i] is not None] for d in (1, 0))
        auc = sum((s > w) + (s == w) / 2 for s in sick for w in well) / len(sick) / len(well)
        ways = [(-(sum(s >= c for s in sick) * len(well) + sum(w < c for w in well) * len(sick)), c) for c in {*sick, *well}]
        cutoff = min(ways)[1]
        want = (len(sick), len(well), auc, cutoff, sum(s >= cutoff for s in sick) / len(sick), sum(w < cutoff for w in well) / len(well))
        assert tuple(got[name])[1:] == pytest.approx(want)


def test_drift_equals_the_greatest_gap_of_shares(spark):
    pick = random.Random(6)
    extract = [(pick.choice([None, 1.0, 2.0, 3.0, 4.5]), float(i)) for i in range(80)]
    sent = [(pick.randint(1, 4), pick.choice([None, 0.5, 2.0, 3.0, 9.0]), None) for _ in range(60)]
    got = drift_of(spark.createDataFrame(sent, "upload_id long, a double, b double"), spark.createDataFrame(extract, "a double, b double"), ("a", "b")).collect()
    known = [a for a, _ in extract if a is not None]
    share = lambda xs, x: sum(v <= x for v in xs) / len(xs)
    assert {(r.upload_id, r.column_name) for r in got} == {(i, "a") for i in range(1, 5)}
    for r in got:
        own = [a for i, a, _ in sent if i == r.upload_id and a is not None]
        assert r.n == len(own) and r.distance == pytest.approx(max(abs(share(own, x) - share(known, x)) for x in {*own, *known}))


COLUMNS = "record_id long, ingested_at timestamp, site_id long, recorded_at timestamp, diabetes_risk_score double, diagnosed_diabetes long"


def test_monthly_figures_survive_a_stop_in_mid_batch(spark, tmp_path, monkeypatch):
    seen = [datetime(2024, 1 + i % 3, 2) for i in range(40)]
    rows = [(i, seen[i], i % 2, seen[i], float("nan") if i % 5 == 0 else i / 3, i % 4 if i % 4 < 2 else None) for i in range(40)]
    # Every visit returns later under another record id.
    again = [(100 + r[0], datetime(2025, 6, 1), *r[2:]) for r in rows]
    landing, figures, progress = (str(tmp_path / x) for x in ("landing", "figures", "progress"))
    schema = spark.createDataFrame([], COLUMNS).schema
    run = lambda: clinic_months.start_clinic_months(spark, landing, schema, figures, progress, max_files_per_trigger=1).awaitTermination()
    spark.createDataFrame(rows[:25] + again[:5], COLUMNS).coalesce(1).write.parquet(landing)
    run()
    spark.createDataFrame(rows[20:] + again[5:], COLUMNS).repartition(3).write.mode("append").parquet(landing)
    # The job fails while it writes a batch.
    whole = clinic_months.clinic_months

    def failing(records):
        out = whole(records)
        return out.withColumn("n_visits", F.when(F.lit(True), F.raise_error(F.lit("stopped"))).otherwise(F.col("n_visits")).cast("long"))

    monkeypatch.setattr(clinic_months, "clinic_months", failing)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(clinic_months, "clinic_months", whole)
    run()
    got = {tuple(r) for r in clinic_months.read_clinic_months(spark, figures).collect()}
    assert got == {tuple(r) for r in whole(spark.createDataFrame(rows, COLUMNS)).collect()} and len(got) == 6


@pytest.mark.parametrize("values", [3, 60])  # with 60 values a name, there are too many combinations for a counter each
def test_combinations_of_traits_are_counted_without_a_row_for_each(spark, values):
    pick = random.Random(values)
    rows = [(pick.randrange(2), [f"{name}={pick.randrange(values)}" for name in "abcde" if pick.random() < 0.8]) for _ in range(500)] + [(1, [])]
    visits, sick = Counter(), Counter()
    for flag, traits in rows:
        for group in (x for size in range(4) for x in combinations(traits, size)):
            visits[group] += 1
            sick[group] += flag
    groups = trait_groups(spark.createDataFrame(rows, "sick long, traits array<string>"))
    assert "Generate" not in groups._jdf.queryExecution().executedPlan().toString()
    got = groups.collect()
    assert len(got) == len(visits) and {tuple(r["traits"]): (r["n_visits"], r["n_diagnosed"]) for r in got} == {g: (n, sick[g]) for g, n in visits.items()}
