"""Deletions marked beside a stored snapshot and applied whenever it is read.

A deletion writes only the sequence numbers and keys of the rows it reaches,
table by table, and counts once its name is in the log. So readers see all
of a deletion or nothing of it, and the stored tables are not touched. When
many rows are marked, the snapshot is written anew without them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.cascade import deleted_rows, survivors
from vitrine.session import new_run_id
from vitrine.sources.snapshot import SnapshotStore
from vitrine.spec import Schema

_MARKS = "seq bigint, key string, attempt string, table_name string"
_LOG = "deletion string, attempt string"


class MarkedSnapshot:
    """One version of a store, less the rows marked as deleted under ``path``."""

    def __init__(self, store: SnapshotStore, version: str, schema: Schema, path: str) -> None:
        self.store, self.version, self.schema = store, version, schema
        self.spark, self.path = store.spark, path.rstrip("/")

    def create(self) -> None:
        """Create the empty folders of marks; existing ones are left as they are."""
        self.spark.createDataFrame([], _MARKS).write.mode("ignore").partitionBy("attempt", "table_name").parquet(f"{self.path}/marks")
        self.spark.createDataFrame([], _LOG).write.mode("ignore").parquet(f"{self.path}/log")

    def _log(self) -> DataFrame:
        return self.spark.read.schema(_LOG).parquet(f"{self.path}/log")

    def _marks(self, table: str) -> DataFrame:
        return self.spark.read.schema(_MARKS).parquet(f"{self.path}/marks").where(F.col("table_name") == table)

    def deleted(self, table: str) -> DataFrame:
        """deletion and seq of the table's rows that have been deleted."""
        return self._marks(table).join(self._log(), "attempt").select("deletion", "seq")

    def accepted(self, table: str) -> DataFrame:
        """The table's accepted rows that have not been deleted."""
        spec = self.schema[table]
        return survivors(self.store.accepted(self.version, spec), self.deleted(table).withColumnRenamed("seq", spec.sequence), spec.sequence)

    def delete(self, deletion: str, requested: Mapping[str, DataFrame]) -> None:
        """Delete the rows with the ``requested`` keys (by table) and all that depend on them.

        A deletion already in the log is not carried out again. One that failed
        before it got there leaves marks that nobody reads.
        """
        if not self._log().where(F.col("deletion") == deletion).isEmpty():
            return
        attempt = new_run_id()
        deleted_rows(self.schema, {t: self.accepted(t) for t in self.schema.names}, requested, self._marker(attempt))
        self.spark.createDataFrame([(deletion, attempt)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _marker(self, attempt: str) -> Callable[[str, DataFrame], DataFrame]:
        def mark(table: str, rows: DataFrame) -> DataFrame:
            spec = self.schema[table]
            marks = rows.select(F.col(spec.sequence).alias("seq"), F.col(spec.key[0]).alias("key"))
            marks.withColumns({"attempt": F.lit(attempt), "table_name": F.lit(table)}).write.mode("append").partitionBy(
                "attempt", "table_name"
            ).parquet(f"{self.path}/marks")
            return self._marks(table).where(F.col("attempt") == attempt).select("seq", F.col("key").alias(spec.key[0]))
        return mark

    def compact(self, target: SnapshotStore) -> str:
        """Write and publish a snapshot without the deleted rows, and return its version. The marks stay with the old one."""
        version = target.new_version()
        for spec in self.schema.tables:
            target.write_accepted(version, spec, self.accepted(spec.name))
        target.write_rejected(version, self.store.rejected(self.version))
        target.publish(version)
        return version
