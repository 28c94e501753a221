"""Groups of patients, described by a few traits together, in which diabetes is clearly more frequent.

A trait is a name with one value, such as ``smoking_status=current``. Each visit has at most one trait of a
name, and every combination of up to three of its traits is counted. Each task numbers the traits that it meets
and counts the combinations of many visits at once as numbers, so a visit's several hundred combinations never
become rows. Spark adds up the counts of the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.binning import BandSpec, band_index, band_label
from cohortlens.plans.common import specs
from cohortlens.plans.visits import VISITS_CTE, visits
from cohortlens.session import materialize
from cohortlens.study import BMI, BMI_CLASS_CUTS, BMI_CLASS_LABELS, DIAGNOSED, TEXT_COLUMNS

HISTORIES = ("family_history_diabetes", "hypertension_history", "cardiovascular_history")
#: Standard errors on each side of a 95 % interval.
INTERVAL = 1.96
#: Visits whose combinations a task counts at once, and how many such slices it adds up before it passes the counts on.
SLICE, SLICES = 4096, 64
#: Combinations of more traits than this allows are sorted to count them, instead of having a counter each.
MAX_COUNTERS = 1 << 22


def visit_traits(bands: dict[str, BandSpec]) -> Column:
    """The traits of a visit in code-point order; a missing or unknown value gives none."""
    low, high = BMI_CLASS_CUTS
    classes = F.when(F.col(BMI) < low, BMI_CLASS_LABELS[0]).when(F.col(BMI) < high, BMI_CLASS_LABELS[1]).when(F.col(BMI) >= high, BMI_CLASS_LABELS[2])
    values = {factor: band_label(band_index(spec.measure, spec), spec) for factor, spec in bands.items()}
    values |= {BMI: classes} | {c: F.col(c) for c in TEXT_COLUMNS}
    values |= {c: F.when(F.col(c).isin(0, 1), F.col(c).cast("int").cast("string")) for c in HISTORIES}
    return F.array_sort(F.array_compact(F.array(*[F.concat(F.lit(f"{name}="), value) for name, value in values.items()])))


def _count_combinations(codes: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """The combinations of up to three codes in each column of ``codes``, as numbers to ``base``, and how often each occurs."""
    width, n = codes.shape
    singles = [np.zeros((1, n), np.int64), codes * base * base]
    pairs = [(codes[i] * base + codes[i + 1:]) * base for i in range(width - 1)]
    triples = [pair + codes[i + j + 2:] for i, rows in enumerate(pairs) for j, pair in enumerate(rows[:-1])]
    keys = np.concatenate(singles + pairs + triples).ravel()
    if base**3 > MAX_COUNTERS:
        return np.unique(keys, return_counts=True)
    counts = np.bincount(keys)
    found = counts.nonzero()[0]
    return found, counts[found]


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Visits and diagnosed ones for each combination (a, b, c) of up to three traits in the batches of one task."""
    # Code 0 stands for no further trait, 1 for the places after a visit's last trait.
    names: dict[str | None, int] = {None: 0, "": 1}
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> pa.RecordBatch:
        base, keys, visits, sick = len(names), [], [], []
        for flags, codes in waiting:
            for flag in np.unique(flags):
                found, n = _count_combinations(codes[:, flags == flag], base)
                keys.append(found), visits.append(n), sick.append(n * flag)
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = [np.zeros(len(found), np.int64) for _ in range(2)]
        for total, part in zip(totals, (visits, sick)):
            np.add.at(total, at, np.concatenate(part))
        traits = [found // base**2, found // base % base, found % base]
        real = np.all([x != 1 for x in traits], axis=0)
        texts = pa.array(list(names), pa.string())
        return pa.RecordBatch.from_arrays([*[texts.take(pa.array(x[real])) for x in traits], *[pa.array(x[real]) for x in totals]], ["a", "b", "c", "n_visits", "n_diagnosed"])

    for batch in batches:
        for start in range(0, len(batch), SLICE):
            part = batch.slice(start, SLICE)
            lists = part["traits"]
            flat, sizes = lists.flatten().dictionary_encode(), lists.value_lengths().to_numpy(zero_copy_only=False)
            known = np.array([names.setdefault(x, len(names)) for x in flat.dictionary.to_pylist()], np.int64)
            codes = np.ones((len(part), max(sizes.max(), 1)), np.int64)
            codes[np.arange(codes.shape[1]) < sizes[:, None]] = known[flat.indices.to_numpy()]
            waiting.append((part["sick"].to_numpy(), np.ascontiguousarray(codes.T)))
        if len(waiting) >= SLICES:
            yield counted()
            waiting.clear()
    if waiting:
        yield counted()


def trait_groups(rows: DataFrame) -> DataFrame:
    """Visits and diagnosed ones for each combination of up to three ``traits`` of ``rows`` (traits, sick).

    The group without a trait holds all rows.
    """
    counts = rows.select("sick", "traits").mapInArrow(_count_groups, "a string, b string, c string, n_visits long, n_diagnosed long")
    totals = counts.groupBy("a", "b", "c").agg(F.sum("n_visits").alias("n_visits"), F.sum("n_diagnosed").alias("n_diagnosed"))
    return totals.select(F.array_compact(F.array("a", "b", "c")).alias("traits"), "n_visits", "n_diagnosed")


def standing_out(groups: DataFrame) -> DataFrame:
    """The groups whose diagnosed share is surely above that of every group with one trait less.

    The lower end of the share's 95 % Wilson interval must exceed the other shares.
    """
    n, sick = F.col("n_visits").cast("double"), F.col("n_diagnosed").cast("double")
    share, square = sick / n, INTERVAL * INTERVAL
    lower = (share + square / (2 * n) - INTERVAL * F.sqrt(share * (1 - share) / n + square / (4 * n * n))) / (1 + square / n)
    rated = groups.select("*", (share * 100).alias("prevalence_pct"), F.when(sick > 0, lower * 100).otherwise(0.0).alias("lower_pct"))
    wider = F.expr("transform(sequence(0, size(traits) - 1), i -> filter(traits, (x, j) -> j != i))")
    pairs = rated.where(F.size("traits") > 0).select("*", F.explode(wider).alias("wider"))
    shares = rated.select(F.col("traits").alias("wider"), F.col("prevalence_pct").alias("wider_pct"))
    figures = ["n_visits", "n_diagnosed", "prevalence_pct", "lower_pct"]
    highest = pairs.join(shares, "wider").groupBy("traits", *figures).agg(F.max("wider_pct").alias("highest"))
    return highest.where("lower_pct > highest").select(F.array_join("traits", " & ").alias("traits"), *figures)


def high_prevalence_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of visits with one to three common traits in which diabetes is clearly more frequent than in any wider group."""
    bands = specs(spark, base_dir)
    columns = dict.fromkeys([DIAGNOSED, BMI, *TEXT_COLUMNS, *HISTORIES, *[x.measure for x in bands.values()]])
    rows = visits(spark, base_dir, *columns).where(F.col(DIAGNOSED).isin(0, 1))
    counted = trait_groups(rows.select(F.col(DIAGNOSED).cast("long").alias("sick"), visit_traits(bands).alias("traits")))
    return standing_out(materialize(counted, "trait-groups"))


_MEASURES = ("age", "physical_activity_minutes_per_week", "diet_score", "sleep_hours_per_day", "screen_time_hours_per_day", "alcohol_consumption_per_week", "bmi")

HIGH_PREVALENCE_GROUPS_SQL = f"""WITH {VISITS_CTE},
x AS (SELECT row_number() OVER () AS id, * FROM v WHERE diagnosed_diabetes IN (0, 1)),
m AS (UNPIVOT (SELECT id, {", ".join(f"{c}::DOUBLE AS {c}" for c in _MEASURES)} FROM x) ON {", ".join(_MEASURES)} INTO NAME measure VALUE y),
h AS (UNPIVOT (SELECT id, {", ".join(f"{c}::BIGINT AS {c}" for c in HISTORIES)} FROM x) ON {", ".join(HISTORIES)} INTO NAME measure VALUE y),
c AS (UNPIVOT (SELECT id, {", ".join(TEXT_COLUMNS)} FROM x) ON {", ".join(TEXT_COLUMNS)} INTO NAME measure VALUE y),
t AS (SELECT DISTINCT id, factor || '=' || label AS t FROM m JOIN band_edges b ON m.measure = b.measure AND y > lower AND y <= upper
      UNION ALL SELECT id, 'bmi=' || CASE WHEN y < 25 THEN 'under_or_normal' WHEN y < 30 THEN 'overweight' ELSE 'obese' END FROM m WHERE measure = 'bmi'
      UNION ALL SELECT id, measure || '=' || y FROM h WHERE y IN (0, 1)
      UNION ALL SELECT id, measure || '=' || y FROM c),
s AS (SELECT id, [] AS k FROM x UNION ALL SELECT id, [t] FROM t
      UNION ALL SELECT id, [a.t, b.t] FROM t a JOIN t b USING (id) WHERE a.t < b.t
      UNION ALL SELECT id, [a.t, b.t, c.t] FROM t a JOIN t b USING (id) JOIN t c USING (id) WHERE a.t < b.t AND b.t < c.t),
g AS (SELECT k, count(*) AS n, sum(diagnosed_diabetes)::BIGINT AS d, d / n AS p FROM s JOIN x USING (id) GROUP BY k),
w AS (SELECT *, CASE WHEN d = 0 THEN 0 ELSE (p + 1.9208 / n - 1.96 * sqrt(p * (1 - p) / n + 0.9604 / n / n)) / (1 + 3.8416 / n) END AS low,
             unnest(CASE len(k) WHEN 1 THEN [[]::VARCHAR[]] WHEN 2 THEN [[k[1]], [k[2]]] ELSE [[k[1], k[2]], [k[1], k[3]], [k[2], k[3]]] END) AS up
      FROM g WHERE len(k) > 0)
SELECT array_to_string(w.k, ' & ') AS traits, w.n AS n_visits, w.d AS n_diagnosed, w.p * 100 AS prevalence_pct, low * 100 AS lower_pct
FROM w JOIN g ON g.k = w.up GROUP BY ALL HAVING low > max(g.p)"""
