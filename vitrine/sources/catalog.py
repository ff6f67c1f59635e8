"""Typed tables in the session catalog, created and dropped in reference order.

``create_tables`` registers one external Parquet table per spec, with the
stored schema, at a location the caller names (a shared folder on a
cluster). ``drop_tables`` drops them children first and ignores tables that
do not exist. Dropping an external table removes only its catalog entry;
the files stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.spec import Schema


def create_tables(spark: SparkSession, schema: Schema, location: str) -> list[str]:
    """Create an empty typed table per spec, parents first; returns the table names."""
    created = []
    for name in schema.load_order():
        spec = schema[name]
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(
                name, path=f"{location.rstrip('/')}/{name}", source="parquet",
                schema=spec.stored_schema,
            )
        created.append(name)
    return created


def drop_tables(spark: SparkSession, schema: Schema) -> list[str]:
    """Drop every table of the schema, children before parents; missing tables are skipped."""
    order = list(reversed(schema.load_order()))
    for name in order:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    return order


def append_accepted(spark: SparkSession, schema: Schema, name: str, rows) -> None:
    """Append accepted rows to a catalog table, by column name."""
    spec = schema[name]
    rows.select(spec.sequence, *spec.columns).write.insertInto(name)


def describe_tables(spark: SparkSession, schema: Schema) -> DataFrame:
    """One row per stored table and column: its place and type, the table's rows, and how many have a value."""
    described = None
    for name in schema.names:
        stored = spark.table(name)
        counts = stored.agg(F.count("*").alias("rows"), *(F.count(c).alias(f"n_{c}") for c in stored.columns))
        columns = F.array(*(
            F.struct(
                F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"n_{f.name}").alias("filled"),
            )
            for i, f in enumerate(stored.schema.fields, 1)
        ))
        rows = counts.select(F.lit(name).alias("table_name"), "rows", F.inline(columns)).select(
            "table_name", "position", "column_name", "data_type", "rows", "filled"
        )
        described = rows if described is None else described.unionByName(rows)
    return described
