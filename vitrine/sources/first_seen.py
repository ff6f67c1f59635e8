"""Distinct rows by the batch that brought them first, so that each counts once however often it comes.

What has been seen lies in a table, not in memory. A batch is compared only
with stored rows within its own span of one column, by which Parquet leaves
out the rest: rows that come roughly in order meet little of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BATCH = "batch"


class FirstSeen:
    """``schema`` names the columns, none of which may be null; ``span`` is the one that grows over time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, span: str) -> None:
        self.spark, self.path, self.schema, self.span = spark, path.rstrip("/"), schema, span
        self._stored = T.StructType([*schema.fields, T.StructField(_BATCH, T.LongType(), False)])

    def create(self) -> None:
        """Create the empty table; an existing one is left as it is."""
        self.spark.createDataFrame([], self._stored).write.mode("ignore").partitionBy(_BATCH).parquet(self.path)

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(self._stored).parquet(self.path)

    def add(self, batch: int, rows: DataFrame) -> DataFrame:
        """Store the rows that no batch below ``batch`` brought, and return them. To repeat a batch writes the same again."""
        names, earlier = self.schema.names, self._rows().where(F.col(_BATCH) < batch)
        new = rows.select(*names).distinct()
        if not earlier.isEmpty():
            low, high = rows.agg(F.min(self.span), F.max(self.span)).first()
            new = new.join(earlier.where(F.col(self.span).between(F.lit(low), F.lit(high))), names, "left_anti")
        new.withColumn(_BATCH, F.lit(batch).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(_BATCH).parquet(self.path)
        return self._rows().where(F.col(_BATCH) == batch).select(*names)
