"""Reuse of a stored table: read it when a finished copy exists, else build it.

A copy counts as finished when the writer's ``_SUCCESS`` marker is present,
so a half-written folder from a failed run is rebuilt instead of read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.csv import csv_scan, csv_sink


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(x.getPath().getName() for x in store.listStatus(folder))


def load_or_build(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    fmt: str = "parquet",
    refresh: bool = False,
) -> DataFrame:
    """The table stored at ``path``, building and storing it first if needed.

    ``build`` is called only when no finished copy exists or ``refresh`` is
    set.  The result is always read back from storage, so later queries start
    from the stored table and not from the lineage that built it.
    """
    done = f"{path.rstrip('/')}/_SUCCESS"
    if refresh or not path_exists(spark, done):
        built = build()
        if fmt == "csv":
            csv_sink(built, path)
        else:
            built.write.mode("overwrite").format(fmt).save(path)
    if fmt == "csv":
        return csv_scan(spark, path, quoted_line_breaks=True)
    return spark.read.format(fmt).load(path)
