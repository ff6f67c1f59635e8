"""Cascading deletes over a graph of foreign keys.

Tables are visited parents first. A row goes when its own key was
requested or when any reference points at a deleted parent row; a NULL
reference never matches, so it survives. Deleted key sets are small next to
the tables, but they are joined, not forced into a broadcast: Spark picks a
broadcast only when its statistics prove them small.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.lookup import lookup
from vitrine.spec import Schema


def deleted_rows(
    schema: Schema,
    tables: Mapping[str, DataFrame],
    requested: Mapping[str, DataFrame],
    settle: Callable[[str, DataFrame], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """The rows each table loses, visiting parents before children.

    ``requested`` maps a table to a DataFrame of requested key values, in the
    table's key column(s); NULL keys and repeats do nothing extra.
    ``settle(table, rows)`` may write each table's deleted rows and read them
    back before the children use them, which cuts the lineage of a deep
    cascade and lets a lost executor recompute only one level.
    """
    gone: dict[str, DataFrame] = {}
    for name in schema.load_order():
        spec = schema[name]
        df = tables[name]
        hits: list[Column] = []
        if name in requested:
            keys = requested[name].select(*spec.key).dropna().distinct()
            df = df.join(keys.withColumn("__requested", F.lit(True)), list(spec.key), "left")
            hits.append(F.col("__requested").isNotNull())
        for ref in spec.references:
            if ref.parent not in gone:
                continue
            key_alias, flag = f"__gone_key_{ref.column}", f"__gone_{ref.column}"
            parent_gone = gone[ref.parent].select(
                F.col(ref.parent_key).alias(key_alias), F.lit(True).alias(flag)
            ).distinct()
            df = lookup(df, ref.column, parent_gone, key_alias, spec.sequence)
            hits.append(F.col(flag).isNotNull())
        if not hits:
            rows = tables[name].limit(0)
        else:
            deleted = hits[0]
            for h in hits[1:]:
                deleted = deleted | h
            rows = df.where(deleted).select(*tables[name].columns)
        gone[name] = settle(name, rows) if settle else rows
    return gone


def survivors(table: DataFrame, gone: DataFrame, by: str) -> DataFrame:
    """The rows of ``table`` that were not deleted."""
    return table.join(gone.select(by), by, "left_anti")
