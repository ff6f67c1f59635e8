"""Whole-database jobs: build a museum snapshot from the raw feeds, then apply deletions.

Both jobs write every table into a fresh snapshot version and publish it
only at the end, so a reader sees the old snapshot or the new one, never a
mix. Each child table is judged against its parents' accepted rows as
written, which also cuts the lineage between load levels.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.cascade import deleted_rows, survivors
from vitrine.operators.rules import judge, normalize
from vitrine.plans.museum_spec import LOAD_INSTANT, MUSEUM, TABLE_ORDER, checks_for
from vitrine.sources.snapshot import SnapshotStore
from vitrine.spec import Field, TableSpec

#: Entities a removal request may name, each with the table whose key it names.
REMOVABLE = ("visitor", "artist", "artwork", "room", "movement")

REMOVAL = TableSpec(
    "removal",
    (
        Field("entity", required=True),
        Field("entity_id", required=True),
        Field("requested_at", kind="timestamp", required=True),
    ),
    key=("seq",),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_snapshot(
    store: SnapshotStore, feeds: Mapping[str, DataFrame], as_of: dt.datetime = LOAD_INSTANT
) -> str:
    """Judge the eight feeds parents first, write every table, then publish; returns the version."""
    version = store.new_version()
    accepted: dict[str, DataFrame] = {}
    for table in MUSEUM.load_order():
        spec = MUSEUM[table]
        parents = {r.parent: accepted[r.parent] for r in spec.references}
        store.write_judged(version, spec, judge(
            feeds[table], spec, parents, checks_for(table, as_of), settle=partial(store.settle, version)))
        accepted[table] = store.accepted(version, spec)
    store.write_rejected(version, rejections(store, version))
    store.write_extra(version, "load_counts", load_counts(store, version))
    store.publish(version)
    return version


def rejections(store: SnapshotStore, version: str) -> DataFrame:
    """Every rejected record of a version: table name, sequence and reasons."""
    return _union([
        store.judged(version, MUSEUM[t]).where(~F.col("accepted"))
        .select(F.lit(t).alias("table_name"), "seq", "reasons")
        for t in TABLE_ORDER
    ])


def load_counts(store: SnapshotStore, version: str) -> DataFrame:
    """Per table: distinct input records, accepted and rejected rows."""
    return _union([
        store.judged(version, MUSEUM[t]).agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count(F.when(F.col("accepted"), 1)).alias("accepted_rows"),
            F.count(F.when(~F.col("accepted"), 1)).alias("rejected_rows"),
        ).select(F.lit(t).alias("table_name"), "input_rows", "accepted_rows", "rejected_rows")
        for t in TABLE_ORDER
    ])


def requested_keys(removals: DataFrame) -> dict[str, DataFrame]:
    """Requested keys per table; other entity names and NULL keys request nothing."""
    req = normalize(removals, REMOVAL).where(F.col("entity_id").isNotNull())
    out = {}
    for entity in REMOVABLE:
        (key,) = MUSEUM[entity].key
        out[entity] = req.where(F.col("entity") == F.lit(entity)).select(F.col("entity_id").alias(key))
    return out


def apply_removals(
    store: SnapshotStore, removals: DataFrame, version: str | None = None,
    target: SnapshotStore | None = None,
) -> str:
    """Delete the requested rows and everything that depends on them, into a new snapshot.

    Reads ``version`` (by default the current one) of ``store`` and writes
    the new snapshot into ``target`` (by default ``store`` itself). Deleted
    rows of each table are written first and read back before its children
    use them; survivors are then the accepted rows minus the deleted ones, by
    sequence number. Returns the new version, whose ``deleted`` table lists
    (table_name, seq) of every deleted row.
    """
    old = version or store.current_version()
    if old is None:
        raise ValueError("no published snapshot to delete from")
    source, store = store, target or store
    new = store.new_version()
    tables = {t: source.accepted(old, MUSEUM[t]) for t in TABLE_ORDER}

    def settle(name: str, rows: DataFrame) -> DataFrame:
        store.write_extra(new, f"deleted_rows/{name}", rows)
        return store.extra(new, f"deleted_rows/{name}")

    gone = deleted_rows(MUSEUM, tables, requested_keys(removals), settle)
    for t in TABLE_ORDER:
        spec = MUSEUM[t]
        kept = survivors(tables[t], gone[t], spec.sequence).select(
            spec.sequence, *spec.columns,
            F.array().cast("array<string>").alias("reasons"), F.lit(True).alias("accepted"),
        )
        store.write_judged(new, spec, kept)
    store.write_rejected(new, source.rejected(old))
    store.write_extra(new, "deleted", _union([
        gone[t].select(F.lit(t).alias("table_name"), F.col("seq")) for t in TABLE_ORDER
    ]))
    store.publish(new)
    return new

