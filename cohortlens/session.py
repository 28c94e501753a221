"""Session settings and the shared checkpoint folder.

``build_session`` is a convenience for local runs and tests; on a cluster the
session comes from the platform and only ``checkpoint_root`` is used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators are planned for: adaptive execution re-plans joins
# and partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "cohortlens",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings (for local use and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        conf["spark.driver.memory"] = "8g"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: a machine-local folder would
    not survive the loss of the machine.  In local mode an unset value is
    replaced by a fresh temporary folder for this session.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        spark.sparkContext.setCheckpointDir(conf_value)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="cohortlens-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as parquet to a new folder in the shared checkpoint root and read it back.

    Later plans start from the stored table: the lineage that built it is
    cut, a lost executor costs a re-read instead of a recomputation, and
    the optimiser sees the table's real size.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
