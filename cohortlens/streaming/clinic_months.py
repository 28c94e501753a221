"""Each clinic's monthly figures, kept current while visit records arrive.

The job is a Structured Streaming query over a folder in which record files land. Its state holds a 128-bit hash of every
visit seen, without a time limit, so a visit counts once however late it returns, and the running sums of each clinic
and month. Both live in the query's checkpoint. For long histories set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which keeps the state on disk.

Each micro-batch writes the new figures of the clinics and months that it touched to ``<output>/update=<batch id>``, and a
batch that is repeated after a stop writes the same folder again. The latest figures of a clinic and month count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortlens.functions.numeric import exact_mean, normalize_nan
from cohortlens.plans.visits import VISITS_CTE, content_key
from cohortlens.study import DIAGNOSED, RISK


def clinic_months(records: DataFrame) -> DataFrame:
    """Per clinic and month of the visit: visits, mean risk, visits tested and diagnosed share, of a table or a stream."""
    rows = normalize_nan(records)
    visits = rows.select(*content_key(rows), "site_id", F.trunc("recorded_at", "MM").alias("month"), RISK, DIAGNOSED).dropDuplicates(["_visit0", "_visit1"])
    return visits.groupBy("site_id", "month").agg(
        F.count("*").alias("n_visits"), exact_mean(RISK).alias("mean_risk"), F.count(DIAGNOSED).alias("n_tested"), (exact_mean(DIAGNOSED) * 100).alias("prevalence_pct"))


def start_clinic_months(spark: SparkSession, landing_dir: str, schema: StructType, output_dir: str, checkpoint_dir: str,
                        processing_time: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start counting the record files (parquet, of ``schema``) in ``landing_dir``.

    Without ``processing_time`` the query takes what has landed and stops; started again, it goes on from there.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output_dir}/update={batch_id}")

    writer = clinic_months(reader.parquet(landing_dir)).writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()


def read_clinic_months(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current figures: the last update of each clinic and month."""
    rows = spark.read.option("basePath", output_dir).parquet(f"{output_dir}/update=*")
    figures = [c for c in rows.columns if c not in ("site_id", "month", "update")]
    return rows.groupBy("site_id", "month").agg(F.max(F.struct("update", *figures)).alias("last")).select("site_id", "month", *[f"last.{c}" for c in figures])


CLINIC_MONTHS_SQL = f"""WITH {VISITS_CTE}
SELECT site_id, date_trunc('month', recorded_at)::DATE AS month, count(*) AS n_visits, avg(diabetes_risk_score) AS mean_risk,
       count(diagnosed_diabetes) AS n_tested, avg(diagnosed_diabetes) * 100 AS prevalence_pct
FROM v GROUP BY ALL"""
