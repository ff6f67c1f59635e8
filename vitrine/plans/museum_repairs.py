"""Correct values that miss a valid one only by case or outer spaces, before a load.

What a column may hold is its domain, or the keys sent for the table it refers
to. A value is corrected if exactly one valid value equals it without case and
outer spaces. Distinct values are compared first; only the few that change are
then joined with the feed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.lookup import lookup
from vitrine.plans.museum_spec import MUSEUM
from vitrine.spec import TableSpec


def _folded(value: Column | str) -> Column:
    return F.lower(F.trim(value))


def _valid_values(feeds: Mapping[str, DataFrame], spec: TableSpec) -> dict[str, DataFrame]:
    """For each column that can be corrected its valid values, in a column ``valid``."""
    spark = feeds[spec.name].sparkSession
    values = {column: spark.createDataFrame([(v,) for v in domain], "valid string") for column, domain in spec.domains.items()}
    for ref in spec.references:
        keys = feeds[ref.parent].select(F.col(ref.parent_key).alias("valid"))
        values[ref.column] = keys.where(F.col("valid") != "").distinct()
    return values


def corrections(sent: DataFrame, valid: DataFrame) -> DataFrame:
    """value and corrected, for the values of ``sent`` (one column) that are to be replaced by one of ``valid``.

    ``valid`` has distinct values. One that equals another but for case and
    spaces replaces nothing. Nulls stay.
    """
    single = valid.groupBy(_folded("valid").alias("folded")).agg(
        F.min("valid").alias("corrected"), F.count("*").alias("n")
    ).where(F.col("n") == 1).drop("n")
    values = sent.toDF("value").where(F.col("value").isNotNull()).distinct()
    return values.withColumn("folded", _folded("value")).join(single, "folded").where(
        F.col("value") != F.col("corrected")
    ).select("value", "corrected")


def repaired_feeds(
    feeds: Mapping[str, DataFrame], settle: Callable[[str, DataFrame], DataFrame]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The feeds with corrected values, and a list of what was corrected: table_name, seq, column_name, sent_value, corrected_value.

    ``settle(name, rows)`` writes each column's corrections and reads them
    back, so that Spark knows their size when it joins them.
    """
    repaired, listed = dict(feeds), None
    for spec in MUSEUM.tables:
        for column, valid in _valid_values(feeds, spec).items():
            wrong = settle(f"{spec.name}_{column}", corrections(feeds[spec.name].select(column), valid))
            changed = feeds[spec.name].join(wrong, F.col(column) == F.col("value")).dropDuplicates([spec.sequence]).select(
                F.lit(spec.name).alias("table_name"), F.col(spec.sequence).alias("seq"), F.lit(column).alias("column_name"),
                F.col("value").alias("sent_value"), F.col("corrected").alias("corrected_value"),
            )
            listed = changed if listed is None else listed.unionByName(changed)
            rows = repaired[spec.name]
            others = [F.coalesce("corrected", column).alias(column) if c == column else F.col(c) for c in rows.columns]
            repaired[spec.name] = lookup(rows, column, wrong, "value", spec.sequence).select(*others)
    return repaired, listed
