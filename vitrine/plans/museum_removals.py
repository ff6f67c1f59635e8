"""Deletion requests carried out in order, with a receipt for each.

A row goes with the first request that reaches it, directly or through a row it
refers to. So instead of carrying out one request after another, every row gets
the earliest request among its own and those of its parents, parents first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.lookup import lookup
from vitrine.operators.rules import normalize
from vitrine.plans.museum_snapshot import REMOVABLE, REMOVAL
from vitrine.plans.museum_spec import MUSEUM

COUNTED = {"visits": "visit", "artworks": "artwork", "sculptures": "sculpture", "paintings": "painting"}


def _requests(removals: DataFrame) -> DataFrame:
    """seq, entity and entity_id as sent, the key asked for (null if the request is invalid), and the request's turn."""
    rows = removals.select("seq", "entity", "entity_id", F.struct("requested_at", "seq").alias("turn"))
    keys = normalize(removals, REMOVAL).where(F.col("entity").isin(*REMOVABLE)).select("seq", F.col("entity_id").alias("asked"))
    return rows.join(keys, "seq", "left")


def deletion_turns(
    tables: Mapping[str, DataFrame], removals: DataFrame, settle: Callable[[str, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """For each table seq, key and ``turn`` of the rows that the requests delete.

    ``settle(table, rows)`` writes them and reads them back before the
    children use them.
    """
    requests = _requests(removals)
    gone: dict[str, DataFrame] = {}
    for name in MUSEUM.load_order():
        spec, rows, turns = MUSEUM[name], tables[name], []
        if name in REMOVABLE:
            asked = requests.where((F.col("entity") == name) & F.col("asked").isNotNull()).groupBy("asked").agg(F.min("turn").alias("turn_own"))
            rows = rows.join(asked, F.col(spec.key[0]) == F.col("asked"), "left")
            turns.append("turn_own")
        for ref in spec.references:
            turns.append(f"turn_{ref.column}")
            parents = gone[ref.parent].select(F.col(ref.parent_key).alias("__parent"), F.col("turn").alias(turns[-1]))
            rows = lookup(rows, ref.column, parents, "__parent", spec.sequence)
        first = F.array_min(F.array_compact(F.array(*turns)))
        gone[name] = settle(name, rows.select(spec.sequence, *spec.key, first.alias("turn")).where(F.col("turn").isNotNull()))
    return gone


def removal_receipts(removals: DataFrame, tables: Mapping[str, DataFrame], gone: Mapping[str, DataFrame]) -> DataFrame:
    """Each request with its outcome and how many visits, artworks, sculptures and paintings it deleted."""
    requests = _requests(removals)
    targets = counts = None
    for name in REMOVABLE:
        key = MUSEUM[name].key[0]
        known = tables[name].select("seq", F.col(key).alias("asked")).join(gone[name].select("seq", F.col("turn").alias("gone_at")), "seq", "left")
        rows = known.select(F.lit(name).alias("entity"), "asked", "gone_at")
        targets = rows if targets is None else targets.unionByName(rows)
    for column, name in COUNTED.items():
        rows = gone[name].groupBy("turn").agg(F.count("*").alias("n")).withColumn("column", F.lit(column))
        counts = rows if counts is None else counts.unionByName(rows)
    counts = counts.groupBy("turn").agg(*(F.sum(F.when(F.col("column") == c, F.col("n"))).alias(c) for c in COUNTED))
    outcome = (
        F.when(F.col("asked").isNull(), "invalid").when(F.col("gone_at").isNull(), "unknown")
        .when(F.col("gone_at") == F.col("turn"), "deleted").otherwise("gone")
    )
    return requests.join(targets, ["entity", "asked"], "left").join(counts, "turn", "left").select(
        "seq", "entity", "entity_id", outcome.alias("outcome"), *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTED)
    )
