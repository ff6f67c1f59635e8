"""Plan shape: built-in expressions only, no Cartesian products, filters reach the scan."""

import pytest

from museum_feeds import data_dir
from vitrine.plans import jobs

LAZY = ["load_visits", "sculptures_by_origin", "frequent_movements", "fullest_room_artworks",
        "visitors_of_all_rooms", "visitors_of_every_room", "multi_movement_artists",
        "daily_statistics", "monthly_statistics", "busiest_days_with_ties", "visitor_history",
        "room_attendance_ranking", "audit_primary_keys", "audit_foreign_keys", "artwork_catalog",
        "daily_visitors_approx", "integrity_audit"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_suffix_filter_reaches_the_scan_of_a_stored_snapshot(spark, scratch):
    # On raw feeds the filter must wait for the first-valid-record ranking; on
    # stored accepted tables it is pushed into the Parquet scan.
    from vitrine.plans.museum_load import MuseumLoad
    from vitrine.plans.museum_queries import sculptures_by_origin
    from vitrine.plans.museum_snapshot import build_snapshot
    from vitrine.plans.museum_spec import MUSEUM
    from vitrine.sources.snapshot import SnapshotStore

    store = SnapshotStore(spark, scratch)
    version = build_snapshot(store, MuseumLoad.from_dir(spark, data_dir("sf0.001")).feeds)
    acc = {t: store.accepted(version, MUSEUM[t]) for t in ("sculpture", "artwork", "artist")}
    plan = _plan(sculptures_by_origin(acc["sculpture"], acc["artwork"], acc["artist"]))
    assert "StringEndsWith(nationality,Afrique)" in plan
    assert "PartitionFilters: [isnotnull(accepted" in plan


def test_scans_read_only_needed_columns(spark):
    # From the stored visit table, the attendance count needs neither seq nor reasons.
    plan = _plan(jobs.room_daily_attendance(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<visitor_id:string,room_id:string,visited_at:timestamp_ntz>" in plan
    assert "PartitionFilters: [isnotnull(accepted" in plan
    # The raw-feed audit of visit keys reads the four feed columns and nothing else.
    plan = _plan(jobs.audit_visit_key(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<seq:bigint,visitor_id:string,room_id:string,visited_at:timestamp_ntz>" in plan


def test_stored_visits_are_clustered_by_time(spark, scratch):
    from pyspark.sql import functions as F

    from vitrine.plans.museum_load import MuseumLoad
    from vitrine.plans.museum_snapshot import build_snapshot
    from vitrine.plans.museum_spec import MUSEUM
    from vitrine.sources.snapshot import SnapshotStore

    store = SnapshotStore(spark, scratch)
    version = build_snapshot(store, MuseumLoad.from_dir(spark, data_dir("sf0.01")).feeds)
    spans = (store.accepted(version, MUSEUM["visit"])
             .groupBy(F.input_file_name().alias("f"))
             .agg(F.min("visited_at").alias("lo"), F.max("visited_at").alias("hi"))
             .collect())
    assert len(spans) > 1
    ordered = sorted(spans, key=lambda r: r["lo"])
    # Files cover disjoint, consecutive spans of time.
    assert all(a["hi"] <= b["lo"] for a, b in zip(ordered, ordered[1:]))


def test_hot_reference_is_split_by_adaptive_execution(spark):
    # Made-up visits where one visitor holds a third of all rows; broadcasts are
    # disabled and skew thresholds lowered so the small test data counts as skewed.
    import datetime as dt

    from pyspark.sql import functions as F

    from vitrine.operators.rules import judge
    from vitrine.plans.museum_spec import VISIT, checks_for

    n = 60000
    visits = spark.range(n).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("V0"))
        .otherwise(F.concat(F.lit("V"), (F.col("id") % 5000).cast("string"))).alias("visitor_id"),
        F.concat(F.lit("SAL"), (F.col("id") % 7).cast("string")).alias("room_id"),
        F.lit(dt.datetime(2024, 1, 1, 10)).cast("timestamp_ntz").alias("visited_at"),
    )
    visitors = spark.range(5000).select(
        F.col("id").alias("seq"), F.concat(F.lit("V"), F.col("id").cast("string")).alias("visitor_id"),
        F.lit("NORMAL").alias("tariff"))
    rooms = spark.range(7).select(
        F.col("id").alias("seq"), F.concat(F.lit("SAL"), F.col("id").cast("string")).alias("room_id"),
        F.lit("x").alias("name"), F.lit("OUVERTE").alias("status"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        judged = judge(visits, VISIT, {"visitor": visitors, "room": rooms}, checks_for("visit"))
        rows = judged.collect()
        plan = _plan(judged)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == n
    pairs = {("V0" if i % 3 == 0 else f"V{i % 5000}", f"SAL{i % 7}") for i in range(n)}
    assert sum(1 for r in rows if r["accepted"]) == len(pairs)
    assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan


def test_references_are_sorted_by_number(spark):
    # In a join that sorts, comparing structs or texts takes most of the time.
    from vitrine.operators.lookup import lookup

    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, None)], "seq long, ref string")
    parents = spark.createDataFrame([("a", 7), (None, 8)], "id string, size int")
    found = lookup(rows, "ref", parents.hint("merge"), "id", "seq")
    assert sorted(found.collect()) == [(1, "a", 7), (2, None, None), (3, "b", None), (4, None, None)]
    assert "Sort [__lookup_ref" in _plan(found) and "struct" not in _plan(found)


def test_small_distinct_counts_copy_and_shuffle_no_rows(spark):
    # Made-up visits: rooms and days are counted once each, whatever comes twice.
    from vitrine.plans.museum_queries import visitor_history
    from vitrine.plans.museum_stays import museum_trips

    visits = spark.sql("""SELECT * FROM VALUES ('V1', 'A', timestamp_ntz'2024-01-01 10:00'), ('V1', 'A', timestamp_ntz'2024-01-02 10:00'),
        ('V1', 'B', timestamp_ntz'2024-01-02 11:00') AS t(visitor_id, room_id, visited_at)""")
    history = visitor_history(spark.sql("SELECT 'V1' AS visitor_id, 'NORMAL' AS tariff"), visits)
    assert [(r.entries, r.rooms, r.days, r.paid) for r in history.collect()] == [(3, 2, 2, 24)]
    assert "Expand" not in _plan(history)
    stays = visits.selectExpr("1 AS trip_id", "1L AS seq", "*", "visited_at AS entered_at", "visited_at AS left_at", "60 AS seconds")
    trips = museum_trips(stays.repartition(2))
    assert _plan(trips).count("Exchange hashpartitioning") == 1
    assert [(r.stays, r.rooms) for r in trips.collect()] == [(3, 2)]


def test_attendance_shuffles_rooms_and_days_not_visits(spark):
    # Made-up accepted visits: a visitor enters each room once.
    from vitrine.plans.museum_reports import room_daily_attendance

    visits = spark.range(1000).selectExpr(
        "id AS seq", "concat('V', id % 500) AS visitor_id", "if(id < 500, 'A', 'B') AS room_id", "timestamp_ntz'2024-01-01 10:00' AS visited_at")
    counted = room_daily_attendance(visits.repartition(3))
    assert _plan(counted).count("Exchange hashpartitioning") == 1
    assert sorted((r.room_id, r.visitors) for r in counted.collect()) == [("A", 500), ("B", 500)]


def test_records_are_shuffled_once_to_find_the_first_of_each_key(spark):
    # Made-up visits, each sent twice. The second of a key, an unknown visitor and a missing one are refused.
    import datetime as dt

    from museum_feeds import feed, verdicts
    from vitrine.operators.rules import judge
    from vitrine.plans.museum_spec import VISIT, checks_for

    at = dt.datetime(2024, 1, 1, 10)
    visits = [(1, "V1", "A", at), (2, "V1", "A", at), (3, None, "A", at), (4, "V9", "A", at), (5, "V9", "A", at)]
    parents = {
        "visitor": spark.sql("SELECT 1L AS seq, 'V1' AS visitor_id, 'NORMAL' AS tariff"),
        "room": spark.sql("SELECT 1L AS seq, 'A' AS room_id, 'x' AS name, 'OUVERTE' AS status"),
    }
    judged = judge(feed(spark, "visit", visits * 2), VISIT, parents, checks_for("visit"))
    assert _plan(judged).count("Exchange hashpartitioning") == 1
    assert judged.count() == 5
    assert verdicts(judged) == {1: [], 2: ["primary_key"], 3: ["not_null"], 4: ["foreign_key"], 5: ["foreign_key"]}
