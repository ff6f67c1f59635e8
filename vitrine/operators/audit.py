"""Audits of raw feeds against a table spec.

Each audit reports violations instead of filtering them, so it can run on a
feed before any load. Records count once per distinct sequence number and
empty strings count as NULL, as in the loads. Counts are exact distinct
counts of sequence numbers; Spark plans each as an aggregation on
(group, sequence) pairs combined map-side, so hot values are never gathered
in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.rules import normalize
from vitrine.spec import TableSpec


def _long_rows(df: DataFrame, spec: TableSpec, pairs: list[tuple[str, Column]], value_col: str):
    """Unpivot one aggregated row of (name, value) pairs into rows."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), v.alias(value_col)) for n, v in pairs])
        ).alias("__p")
    ).select(F.lit(spec.name).alias("table_name"), "__p.column_name", f"__p.{value_col}")


def missing_values(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Per required column: distinct records whose value is NULL or empty (0 when none)."""
    df = normalize(feed, spec)
    seq = spec.sequence
    pairs = [
        (c, F.count_distinct(F.when(F.col(c).isNull(), F.col(seq)))) for c in spec.required
    ]
    aggregated = df.agg(*[v.alias(f"__{i}") for i, (_, v) in enumerate(pairs)])
    return _long_rows(
        aggregated, spec, [(n, F.col(f"__{i}")) for i, (n, _) in enumerate(pairs)], "null_rows"
    ).select("table_name", "column_name", F.col("null_rows").cast("bigint"))


def over_width(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Per text column with a width: records over it and the longest length seen.

    Only columns with at least one over-long value appear.
    """
    df = normalize(feed, spec)
    seq = spec.sequence
    widths = [(c, w) for c, w in spec.widths.items() if spec.field(c).kind == "text"]
    aggs = []
    for i, (c, w) in enumerate(widths):
        aggs.append(F.count_distinct(F.when(F.length(c) > w, F.col(seq))).alias(f"__o{i}"))
        aggs.append(F.max(F.length(c)).alias(f"__l{i}"))
    aggregated = df.agg(*aggs)
    rows = aggregated.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(w).alias("max_width"),
                        F.col(f"__o{i}").cast("bigint").alias("over_rows"),
                        F.col(f"__l{i}").cast("int").alias("longest"),
                    )
                    for i, (c, w) in enumerate(widths)
                ]
            )
        ).alias("__p")
    )
    return rows.select(
        F.lit(spec.name).alias("table_name"),
        "__p.column_name", "__p.max_width", "__p.over_rows", "__p.longest",
    ).where(F.col("over_rows") > 0)


def _value_counts(df: DataFrame, spec: TableSpec, column: str, bad: Column) -> DataFrame:
    return (
        df.where(F.coalesce(bad, F.lit(False)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count_distinct(spec.sequence).alias("rows"))
        .select(
            F.lit(spec.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "value",
            "rows",
        )
    )


def outside_domain(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Per column with a domain: each non-NULL value outside it and its record count."""
    df = normalize(feed, spec)
    parts = [
        _value_counts(df, spec, c, F.col(c).isNotNull() & ~F.col(c).isin(list(values)))
        for c, values in spec.domains.items()
    ]
    return _union(parts)


def unreadable_values(
    feed: DataFrame, spec: TableSpec, validators: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Per column: each non-NULL value the validator rejects and its record count."""
    df = normalize(feed, spec)
    parts = [
        _value_counts(df, spec, c, F.col(c).isNotNull() & ~valid(F.col(c)))
        for c, valid in validators.items()
    ]
    return _union(parts)


def orphan_references(
    feed: DataFrame, spec: TableSpec, parent_feeds: Mapping[str, DataFrame],
    parent_specs: Mapping[str, TableSpec],
) -> DataFrame:
    """Per reference: each non-NULL value equal to the key of no parent record.

    The parent's validity does not matter here. Values are aggregated first
    (distinct records per value), and only the distinct values meet the parent
    keys, so the join is as small as the set of referenced values.
    """
    df = normalize(feed, spec)
    parts = []
    for ref in spec.references:
        pspec = parent_specs[ref.parent]
        keys = normalize(parent_feeds[ref.parent], pspec).select(
            F.col(ref.parent_key).alias("value")
        ).where(F.col("value").isNotNull()).distinct()
        per_value = (
            df.where(F.col(ref.column).isNotNull())
            .groupBy(F.col(ref.column).alias("value"))
            .agg(F.count_distinct(spec.sequence).alias("rows"))
        )
        parts.append(
            per_value.join(keys, "value", "left_anti").select(
                F.lit(spec.name).alias("table_name"),
                F.lit(ref.column).alias("column_name"),
                "value",
                "rows",
            )
        )
    return _union(parts)


def repeated_keys(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values held by more than one distinct record.

    ``copies`` counts distinct records, ``versions`` distinct combinations of the
    other columns (NULLs equal to each other) and ``first_seq`` is the earliest.
    Redelivered copies share a sequence number, so they never make a row alone.
    """
    if len(spec.key) != 1:
        raise ValueError("repeated_keys reports single-column keys")
    (key,) = spec.key
    seq = spec.sequence
    others = [c for c in spec.columns if c != key]
    df = normalize(feed, spec)
    return (
        df.where(F.col(key).isNotNull())
        .dropDuplicates([seq])
        .groupBy(F.col(key).alias("key_value"), *others)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(seq).alias("first_seq"))
        .groupBy("key_value")
        .agg(
            F.sum("copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("first_seq").alias("first_seq"),
        )
        .where(F.col("copies") > 1)
        .select(F.lit(spec.name).alias("table_name"), "key_value", "copies", "versions", "first_seq")
    )


def rule_counts(judged: DataFrame, table: str) -> DataFrame:
    """Records per rule in a judged table; a record with two reasons counts under both."""
    return (
        judged.select(F.explode("reasons").alias("rule"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "rule", "rows")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
