"""Versioned snapshots of judged tables in Parquet.

Layout under a store root::

    snapshots/<version>/<table>/accepted=true|false/part-*.parquet
    snapshots/<version>/rejected/part-*.parquet
    published/part-*.parquet          one row per published version

A snapshot is written once into a fresh version folder and never
overwritten, so readers of an older version are never disturbed. It becomes
current only when a row naming it is appended to ``published``, after every
table is written. Parquet has no multi-table transaction; this publish step
is what makes a snapshot appear all at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import new_run_id
from vitrine.spec import TableSpec

PUBLISHED_SCHEMA = T.StructType(
    [T.StructField("version", T.StringType(), False),
     T.StructField("published_at", T.TimestampType(), False)]
)


def judged_schema(spec: TableSpec) -> T.StructType:
    """Stored columns plus ``reasons``, then the ``accepted`` partition column."""
    return T.StructType(
        list(spec.stored_schema.fields)
        + [T.StructField("reasons", T.ArrayType(T.StringType(), False), False),
           T.StructField("accepted", T.BooleanType(), False)]
    )


class SnapshotStore:
    """A folder of versioned museum snapshots."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def new_version(self) -> str:
        return new_run_id()

    def table_path(self, version: str, table: str) -> str:
        return f"{self.root}/snapshots/{version}/{table}"

    def write_judged(self, version: str, spec: TableSpec, judged: DataFrame) -> None:
        """Write judged rows once, split by verdict into two partitions.

        A table with ``cluster_by`` columns is range-partitioned on them first
        (boundaries from a sample), then on the sequence, so that rows without
        a value, or with the same one, still spread. This keeps each file to
        a narrow span of values: a filter on one day of visits then skips
        every other file from its Parquet statistics.
        """
        rows = judged.select(spec.sequence, *spec.columns, "reasons", "accepted")
        if spec.cluster_by:
            rows = rows.repartitionByRange(*spec.cluster_by, spec.sequence)
        # Ids and times hardly repeat, and this codec stores them in fewer bytes than the default one.
        rows.write.mode("errorifexists").partitionBy("accepted").option("compression", "zstd").parquet(
            self.table_path(version, spec.name))

    def write_accepted(self, version: str, spec: TableSpec, rows: DataFrame) -> None:
        """Write rows that are all accepted."""
        self.write_judged(version, spec, rows.withColumns({"reasons": F.array().cast("array<string>"), "accepted": F.lit(True)}))

    def judged(self, version: str, spec: TableSpec) -> DataFrame:
        """Every stored row of a table with ``accepted`` and ``reasons``."""
        return self.spark.read.schema(judged_schema(spec)).parquet(self.table_path(version, spec.name))

    def accepted(self, version: str, spec: TableSpec) -> DataFrame:
        """The accepted table; only the ``accepted=true`` partition is read."""
        return self.judged(version, spec).where(F.col("accepted")).select(spec.sequence, *spec.columns)

    def write_rejected(self, version: str, rejected: DataFrame) -> None:
        rejected.write.mode("errorifexists").parquet(f"{self.root}/snapshots/{version}/rejected")

    def rejected(self, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/snapshots/{version}/rejected")

    def write_extra(self, version: str, name: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{self.root}/snapshots/{version}/{name}")

    def extra(self, version: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/snapshots/{version}/{name}")

    def settle(self, version: str, name: str, df: DataFrame) -> DataFrame:
        """Write rows beside the version's tables and read them back."""
        self.write_extra(version, name, df)
        return self.extra(version, name)

    def publish(self, version: str) -> None:
        """Make ``version`` current: append one row to the publish log."""
        row = self.spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc))], PUBLISHED_SCHEMA
        ).coalesce(1)
        row.write.mode("append").parquet(f"{self.root}/published")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{self.root}/published")
        except AnalysisException:
            # Nothing has been published under this root yet.
            return None

    def published_versions(self) -> list[str]:
        """Every published version, the oldest first."""
        log = self._log()
        return [] if log is None else sorted(row["version"] for row in log.select("version").collect())

    def current_version(self) -> str | None:
        """The latest published version, or None before the first publish."""
        log = self._log()
        top = None if log is None else log.agg(F.max("version")).first()
        return top[0] if top else None
