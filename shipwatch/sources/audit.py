"""The append-only audit trail of reconciliation verdicts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECK_ID = "check_id"


class AuditTrail:
    """Verdict rows stored as Parquet, one partition per check.

    Appending a check writes only that check's partition (dynamic partition
    overwrite), so a retried append replaces its own rows and earlier checks
    are never changed or removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = None  # of the last append, so that a trail without rows reads as an empty frame

    def append(self, verdicts: DataFrame) -> DataFrame:
        """Append verdicts that carry a ``checked_at`` column; returns what was written."""
        self.schema = verdicts.schema
        check = F.unix_micros("checked_at").cast("string")
        (verdicts.withColumn(CHECK_ID, check)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(CHECK_ID).parquet(self.path))
        return verdicts

    def read(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path).drop(CHECK_ID)
        except AnalysisException:
            return None if self.schema is None else self.spark.createDataFrame([], self.schema)
