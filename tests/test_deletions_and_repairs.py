"""Marked deletions, corrected feeds, insert scripts and sets of rooms. All records are made up for the tests."""

import datetime as dt
from collections import Counter
from itertools import combinations
from math import prod

from museum_feeds import load_of
from vitrine.plans import museum_stays
from vitrine.plans.museum_repairs import repaired_feeds
from vitrine.plans.museum_script import insert_statements, write_script
from vitrine.plans.museum_snapshot import apply_removals, build_snapshot, requested_keys
from vitrine.plans.museum_spec import MUSEUM, TABLE_ORDER
from vitrine.sources.deletion_marks import MarkedSnapshot
from vitrine.sources.snapshot import SnapshotStore

T0 = dt.datetime(2024, 1, 1, 10)
REMOVALS = "seq bigint, entity string, entity_id string, requested_at timestamp_ntz"


def _museum(spark):
    return load_of(
        spark,
        room=[(1, "SAL1", "l'entrée", "OUVERTE"), (2, "SAL2", None, "FERMEE")],
        artist=[(1, "A1", "n", "5-3-1925", None, "P, Europe")],
        visitor=[(i, f"V{i}", "NORMAL") for i in range(300)],
        artwork=[(1, "W1", "t;\n", "0950", "1x1", "SAL2", "A1", None), (2, "W2", "t", None, "1x1", None, None, None)],
        sculpture=[(1, "W1", "Bronze"), (2, "W2", "Bronze")],
        visit=[(i, f"V{i}", f"SAL{1 + i % 2}", T0) for i in range(300)],
    )


def test_marked_deletions_read_like_a_rewritten_snapshot(spark, scratch):
    store = SnapshotStore(spark, scratch + "/store")
    version = build_snapshot(store, _museum(spark).feeds)
    marked = MarkedSnapshot(store, version, MUSEUM, scratch + "/marks")
    marked.create()
    rows = lambda read: {t: sorted(read(t).collect()) for t in TABLE_ORDER}
    assert rows(marked.accepted) == rows(lambda t: store.accepted(version, MUSEUM[t]))
    requests = [(1, "visitor", "V7", T0), (2, "artist", "A1", T0), (3, "visitor", "V404", T0), (4, "room", "SAL2", T0)]
    asked = lambda part: requested_keys(spark.createDataFrame(part, REMOVALS))
    marked.delete("first", asked(requests[:1]))
    marked.delete("first", asked(requests[3:]))
    assert {t: marked.deleted(t).count() for t in ("visitor", "visit", "artwork")} == {"visitor": 1, "visit": 1, "artwork": 0}
    # As much is written as was deleted, whatever the tables hold.
    assert marked.spark.read.parquet(scratch + "/marks/marks").count() == 2
    marked.delete("second", asked(requests[1:]))
    rewritten = apply_removals(store, spark.createDataFrame(requests, REMOVALS), version)
    want = rows(lambda t: store.accepted(rewritten, MUSEUM[t]))
    assert rows(marked.accepted) == want
    target = SnapshotStore(spark, scratch + "/compact")
    compact = marked.compact(target)
    assert rows(lambda t: target.accepted(compact, MUSEUM[t])) == want


def test_values_are_corrected_only_if_one_valid_value_fits(spark):
    feeds = load_of(
        spark,
        room=[(1, "SAL1", None, "ouverte "), (2, "SAL2", None, "open"), (3, "sal2", None, None)],
        visitor=[(1, "V1", " Normal"), (2, " v1", "ENFANT")],
        visit=[(1, "V1", "sal1", T0), (1, "V1", "sal1", T0), (2, "v1 ", "SAL1 ", T0), (3, None, "Sal2", T0), (4, " v1", "SAL1", T0)],
    ).feeds
    repaired, corrected = repaired_feeds(feeds, lambda name, rows: rows)
    # V1 and " v1" are both keys, so neither stands for another spelling; nor do SAL2 and sal2.
    assert sorted(tuple(r) for r in corrected.collect()) == [
        ("room", 1, "status", "ouverte ", "OUVERTE"), ("visit", 1, "room_id", "sal1", "SAL1"),
        ("visit", 2, "room_id", "SAL1 ", "SAL1"), ("visitor", 1, "tariff", " Normal", "NORMAL"),
    ]
    assert Counter((r.seq, r.visitor_id, r.room_id) for r in repaired["visit"].collect()) == {
        (1, "V1", "SAL1"): 2, (2, "v1 ", "SAL1"): 1, (3, None, "Sal2"): 1, (4, " v1", "SAL1"): 1,
    }
    assert [r.room_id for r in repaired["room"].orderBy("seq").collect()] == ["SAL1", "SAL2", "sal2"]


def test_scripts_quote_values_and_put_parents_first(spark, scratch):
    load = _museum(spark)
    statements = insert_statements({t: load.accepted(t) for t in TABLE_ORDER})
    got = {(r.table_name, r.seq): r.statement for r in statements.collect()}
    assert got["room", 1] == "INSERT INTO SALLE VALUES ('SAL1', 'l''entrée', 'OUVERTE');"
    assert got["artist", 1] == "INSERT INTO ARTISTE VALUES ('A1', 'n', '05-03-1925', NULL, 'P, Europe');"
    assert got["artwork", 1] == "INSERT INTO OEUVRE VALUES ('W1', 't;\n', 950, '1x1', 'SAL2', 'A1', NULL);"
    assert got["visit", 2] == "INSERT INTO VISITE VALUES ('V2', 'SAL1', TO_DATE('01-01-2024 10:00:00', 'DD-MM-YYYY HH24:MI:SS'));"
    write_script(statements, scratch + "/script")
    written = spark.read.text(scratch + "/script").where("value LIKE 'INSERT %'")
    parts = [r.into for r in written.selectExpr("part", "split(value, ' ')[2] AS into").distinct().orderBy("part").collect()]
    assert parts == ["SALLE", "ARTISTE", "VISITEUR", "OEUVRE", "SCULPTURE", "VISITE"]


def test_sets_of_rooms_match_all_subsets(spark):
    trips = [("AB", 5), ("ABC", 4), ("C", 7), ("BD", 2), ("ABCD", 1), ("D", 1)]
    rooms = [set(names) for names, n in trips for _ in range(n)]
    stays = [(trip, room) for trip, names in enumerate(rooms) for room in [*names, min(names)]]
    got = museum_stays.rooms_seen_together(spark.createDataFrame(stays, "trip_id long, room_id string"), one_in=5).collect()
    share = lambda group: sum(set(group) <= names for names in rooms) / len(rooms)
    want = {g: share(g) for size in (2, 3, 4) for g in combinations("ABCD", size) if share(g) >= 1 / 5}
    assert {tuple(r.rooms): (r.trips, round(r.share, 9), round(r.lift, 9)) for r in got} == {
        g: (round(s * len(rooms)), round(s, 9), round(s / prod(map(share, g)), 9)) for g, s in want.items()
    }


def test_each_table_of_a_script_is_written_from_its_own_rows(spark, scratch):
    # Made-up tables with one row each.
    from vitrine.plans.museum_script import insert_statements, script_parts, write_script
    from vitrine.plans.museum_spec import MUSEUM

    tables = {t.name: spark.createDataFrame([], t.stored_schema) for t in MUSEUM.tables}
    tables["room"] = spark.createDataFrame([(1, "R1", None, "OUVERTE")], MUSEUM["room"].stored_schema)
    tables["visitor"] = spark.createDataFrame([(1, "V1", "NORMAL")], MUSEUM["visitor"].stored_schema)
    statements = insert_statements(tables)
    parts = script_parts(statements)
    assert sorted(parts)[0] == "part=1-room" and len(parts) == 8
    assert "Union" not in parts["part=4-visitor"]._jdf.queryExecution().optimizedPlan().toString()
    write_script(statements, f"{scratch}/script")
    written = {r.part: r.value for r in spark.read.text(f"{scratch}/script").collect()}
    assert written == {"1-room": "INSERT INTO SALLE VALUES ('R1', NULL, 'OUVERTE');", "4-visitor": "INSERT INTO VISITEUR VALUES ('V1', 'NORMAL');"}
