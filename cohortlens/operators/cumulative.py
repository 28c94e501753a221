"""Running totals over sorted values that no single task has to hold.

The values are cut into sorted ranges, which are totalled side by side. The totals of the ranges before it
give each range its start, so that a group of any size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize


def running_totals(df: DataFrame, groups: Sequence[str], order: str, totals: Sequence[str]) -> DataFrame:
    """``df`` with ``<total>_before`` and ``<total>_all`` of each column in ``totals``.

    These are its sums over the group's rows with a lower ``order`` and over the whole group. The group columns and
    ``order`` have no nulls, and no two rows of a group are equal in ``order``.
    """
    g = list(groups)
    ranges = materialize(df.repartitionByRange(*g, order).withColumn("_range", F.spark_partition_id()), "sorted-ranges")
    sums = ranges.groupBy(*g, "_range").agg(*[F.sum(t).alias(t) for t in totals])
    earlier = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*g, "_range", *[F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(f"_{t}_start") for t in totals],
                         *[F.sum(t).over(Window.partitionBy(*g)).alias(f"{t}_all") for t in totals])
    within = Window.partitionBy(*g, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = ranges.withColumns({f"{t}_before": F.coalesce(F.sum(t).over(within), F.lit(0)) for t in totals}).join(starts, [*g, "_range"])
    return rows.withColumns({f"{t}_before": F.col(f"{t}_before") + F.col(f"_{t}_start") for t in totals}).drop("_range", *[f"_{t}_start" for t in totals])
