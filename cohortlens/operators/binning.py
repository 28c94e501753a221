"""Binning of measures into ordered bands.

Three kinds of band:

* fixed bands from a band table, right-closed ``(lower, upper]``;
* classes bounded by the data, left-closed ``[a, b)``, whose outer edges are
  the column's minimum and maximum (a value equal to the maximum gets none);
* equal-frequency groups from exact quantiles, right-closed with the minimum
  included, where equal values always share a group.

Fixed bands become a ``CASE`` chain evaluated in the scan stage; data-bounded
edges are scalar subqueries, computed once and inlined into the same chain.
Spark's ``Bucketizer`` and ``width_bucket`` are left-closed and ``ntile``
splits ties, so none of them fits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.quantiles import quantiles_wide


@dataclass(frozen=True)
class Band:
    index: int
    lower: float
    upper: float
    label: str


@dataclass(frozen=True)
class BandSpec:
    """The ordered bands of one factor and the measure they band."""

    factor: str
    measure: str
    bands: tuple[Band, ...]

    @property
    def labels(self) -> list[str]:
        return [b.label for b in self.bands]


def band_specs(bands: DataFrame) -> dict[str, BandSpec]:
    """Read a band table (factor, measure, band_index, lower, upper, label).

    The table is a fixed specification, so it is brought to the driver.
    Repeated rows count once.
    """
    rows = bands.select("factor", "measure", "band_index", "lower", "upper", "label").collect()
    by_factor: dict[str, dict[int, Band]] = {}
    measures: dict[str, str] = {}
    for r in rows:
        measures[r["factor"]] = r["measure"]
        by_factor.setdefault(r["factor"], {})[int(r["band_index"])] = Band(
            int(r["band_index"]), float(r["lower"]), float(r["upper"]), r["label"]
        )
    return {
        f: BandSpec(f, measures[f], tuple(b for _, b in sorted(bands_.items())))
        for f, bands_ in by_factor.items()
    }


def spec_from_edges(factor: str, measure: str, edges: Sequence[float], labels: Sequence[str]) -> BandSpec:
    """A band spec from ascending edges and one label per band."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    return BandSpec(factor, measure, tuple(
        Band(i, float(edges[i]), float(edges[i + 1]), labels[i]) for i in range(len(labels))
    ))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_index(value: Column | str, spec: BandSpec) -> Column:
    """Index of the band whose (lower, upper] holds the value, else NULL."""
    v = _col(value)
    expr = None
    for b in spec.bands:
        cond = (v > F.lit(b.lower)) & (v <= F.lit(b.upper))
        expr = F.when(cond, F.lit(b.index)) if expr is None else expr.when(cond, F.lit(b.index))
    return (expr if expr is not None else F.lit(None)).cast("int")


def band_label(index: Column | str, spec: BandSpec) -> Column:
    """Label of a band index, NULL for NULL."""
    i = _col(index)
    expr = None
    for b in spec.bands:
        expr = F.when(i == F.lit(b.index), F.lit(b.label)) if expr is None else expr.when(i == F.lit(b.index), F.lit(b.label))
    return expr if expr is not None else F.lit(None).cast("string")


def bin_fixed(df: DataFrame, spec: BandSpec, value_col: str | None = None,
              index_col: str = "band_index", label_col: str = "band_label") -> DataFrame:
    """Add the band index and label of ``spec`` for the measure (or ``value_col``)."""
    value = value_col or spec.measure
    idx = band_index(F.col(value), spec)
    return df.withColumn(index_col, idx).withColumn(label_col, band_label(F.col(index_col), spec))


def band_table(df: DataFrame, spec: BandSpec) -> DataFrame:
    """The bands of a spec as rows (band_index, band_label, lower, upper)."""
    rows = [(b.index, b.label, b.lower, b.upper) for b in spec.bands]
    return df.sparkSession.createDataFrame(rows, "band_index int, band_label string, lower double, upper double")


def bands_long(df: DataFrame, specs: Mapping[str, BandSpec], factors: Sequence[str],
               keep: Sequence[str], value_cols: Mapping[str, str] | None = None) -> DataFrame:
    """One row per input row and factor: keep..., factor, band_index, band_label.

    Each factor is banded on its own, so a row outside one factor's bands
    still counts for the others.  ``value_cols`` overrides the measure column
    of a factor (for renamed tables).
    """
    value_cols = dict(value_cols or {})
    indexes, label = [], F.lit(None).cast("string")
    for f in factors:
        spec = specs[f]
        idx = band_index(F.col(value_cols.get(f, spec.measure)), spec)
        indexes.append(F.struct(F.lit(f).alias("factor"), idx.alias("band_index")))
        label = F.when(F.col("factor") == f, band_label("band_index", spec)).otherwise(label)
    # Labels follow from the finished index. Within the array each would repeat all comparisons of its band.
    return df.select(*keep, F.inline(F.array(*indexes))).withColumn("band_label", label)


def data_bounded_class(value: Column | str, upper_bound: Column, cuts: Sequence[float]) -> Column:
    """Class of left-closed intervals [min, c1), [c1, c2), ..., [c_k, max).

    A value equal to ``upper_bound`` (the column maximum) gets no class, as
    with left-closed cuts whose last edge is the maximum.
    """
    v = _col(value)
    expr = F.when(v.isNull() | (v == upper_bound), F.lit(None))
    for i, cut in enumerate(cuts):
        expr = expr.when(v < F.lit(float(cut)), F.lit(i))
    return expr.otherwise(F.lit(len(cuts))).cast("int")


def quantile_edges(df: DataFrame, value_col: str, groups: int) -> DataFrame:
    """One row of edges e0..e_groups: exact quantiles at ranks (n-1)*i/groups."""
    probs = {f"e{i}": (i / groups) for i in range(groups + 1)}
    return quantiles_wide(df, [], value_col, probs)


def quantile_group(value: Column | str, edges: Column, groups: int) -> Column:
    """Index of the first group whose upper edge is >= the value.

    ``edges`` is a struct with fields e0..e_groups (a scalar subquery).  Equal
    values always share a group and a group collapsed by tied edges stays
    empty.
    """
    v = _col(value)
    expr = F.when(v.isNull(), F.lit(None))
    for i in range(1, groups + 1):
        expr = expr.when(v <= edges[f"e{i}"], F.lit(i - 1))
    return expr.cast("int")
