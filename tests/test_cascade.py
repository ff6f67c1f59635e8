"""Cascading deletes through written snapshots."""

# The rows below are made up for the tests; their dirty values (padding, wrong case,
# impossible dates, unknown keys) are deliberate.

import datetime as dt

from pyspark.sql import functions as F

from museum_feeds import load_of
from vitrine.plans.museum_snapshot import apply_removals, build_snapshot
from vitrine.plans.museum_spec import MUSEUM, TABLE_ORDER
from vitrine.sources.snapshot import SnapshotStore

T0 = dt.datetime(2024, 1, 1, 10)


def _museum(spark):
    return load_of(
        spark,
        room=[(1, "SAL1", "a", "OUVERTE"), (2, "SAL2", "b", "FERMEE")],
        movement=[(1, "M1", "p")],
        artist=[(1, "A1", "n", None, None, "P, Europe")],
        visitor=[(1, "V1", "NORMAL"), (2, "V2", "ENFANT")],
        artwork=[(1, "W1", "t", "1900", "1x1", "SAL2", "A1", "M1"),
                 (2, "W2", "t", "1900", "1x1", None, None, None),
                 (3, "W3", "t", "1900", "1x1", "SAL1", None, "M1")],
        sculpture=[(1, "W1", "Bronze"), (2, "W2", "Bronze")],
        painting=[(1, "W1", "Huile"), (2, "W3", "Huile")],
        visit=[(1, "V1", "SAL1", T0), (2, "V1", "SAL2", T0), (3, "V2", "SAL1", T0)],
    )


def _deleted(store, version):
    return sorted((r["table_name"], r["seq"]) for r in store.extra(version, "deleted").collect())


def test_room_deletion_cascades_and_null_references_survive(spark, scratch):
    store = SnapshotStore(spark, scratch)
    build_snapshot(store, _museum(spark).feeds)
    removals = spark.createDataFrame(
        [(1, "room", "SAL2", T0), (2, "room", "SAL2", T0), (3, "Visitor", "V1", T0),
         (4, "room", None, T0), (5, "artist", "A404", T0)],
        "seq bigint, entity string, entity_id string, requested_at timestamp_ntz")
    new = apply_removals(store, removals)
    assert _deleted(store, new) == [("artwork", 1), ("painting", 1), ("room", 2),
                                    ("sculpture", 1), ("visit", 2)]
    assert store.current_version() == new
    # Survivors hold no orphan.
    acc = {t: store.accepted(new, MUSEUM[t]) for t in TABLE_ORDER}
    for t in TABLE_ORDER:
        for ref in MUSEUM[t].references:
            orphans = acc[t].where(F.col(ref.column).isNotNull()).join(
                acc[ref.parent].select(F.col(ref.parent_key).alias(ref.column)), ref.column, "left_anti")
            assert orphans.count() == 0, (t, ref.column)
    assert acc["artwork"].where("artwork_id = 'W2'").count() == 1


def test_deleting_every_room_keeps_roomless_artworks(spark, scratch):
    store = SnapshotStore(spark, scratch)
    build_snapshot(store, _museum(spark).feeds)
    removals = spark.createDataFrame(
        [(1, "room", "SAL1", T0), (2, "room", "SAL2", T0)],
        "seq bigint, entity string, entity_id string, requested_at timestamp_ntz")
    new = apply_removals(store, removals)
    left = store.accepted(new, MUSEUM["artwork"]).collect()
    assert [r["artwork_id"] for r in left] == ["W2"]
    assert store.accepted(new, MUSEUM["visit"]).count() == 0


def test_snapshot_counts_add_up(spark, scratch):
    store = SnapshotStore(spark, scratch)
    version = build_snapshot(store, _museum(spark).feeds)
    for r in store.extra(version, "load_counts").collect():
        assert r["input_rows"] == r["accepted_rows"] + r["rejected_rows"]
