"""Hand-worked cases of stays, live occupancy, corrections and catalog tables. All records are made up for the tests."""

import datetime as dt

from museum_feeds import feed, load_of
from vitrine.plans import museum_history, museum_stays
from vitrine.plans.museum_spec import MUSEUM
from vitrine.sources.catalog import append_accepted, create_tables, describe_tables, drop_tables
from vitrine.streaming.occupancy_stream import RoomOccupancyStream

DAY = dt.datetime(2026, 6, 30)


def at(hour, minute=0, day=0):
    return DAY + dt.timedelta(days=day, hours=hour, minutes=minute)


def _stay_feed(spark, rows):
    return spark.createDataFrame(rows, museum_stays.STAY_FEED.feed_schema)


def test_stays_are_judged_and_counted(spark):
    visits = feed(spark, "visit", [
        (1, "V1", "A", at(23, 30)), (2, "V2", "A", at(23, 40)), (3, "V1", "B", at(0, 10, 1)), (4, "", "A", at(9)), (5, "V3", "A", at(9)),
    ])
    stays = _stay_feed(spark, [(1, 7, 600), (1, 7, 600), (2, 8, 3600), (3, 7, 0), (4, 9, 5), (5, None, -1), (6, 9, 90_000)])
    reasons = {r.seq: r.reasons for r in museum_stays.judged_stays(stays, visits).collect()}
    assert reasons == {1: [], 2: [], 3: [], 4: ["foreign_key"], 5: ["not_null", "time_order"], 6: ["foreign_key", "width"]}
    accepted = museum_stays.accepted_stays(stays, visits)
    peaks = {(r.room_id, r.day.day): (r.peak, r.peak_at) for r in museum_stays.room_peak_occupancy(accepted).collect()}
    # Who leaves as another enters doesn't meet them; a stay over midnight counts on both days.
    assert peaks == {("A", 30): (1, at(23, 30)), ("A", 1): (1, at(0, 0, 1))}
    assert [tuple(r) for r in museum_stays.room_transitions(accepted).collect()] == [("A", "B", 1, 1.0)]
    trips = {r.trip_id: (r.stays, r.seconds_in_rooms, r.over_midnight) for r in museum_stays.museum_trips(accepted).collect()}
    assert trips == {7: (2, 600, True), 8: (1, 3600, True)}


def test_occupancy_goes_on_after_a_stop(spark, scratch):
    job = RoomOccupancyStream(spark, f"{scratch}/out", DAY.date())

    def read(visits, stays):
        feed(spark, "visit", visits).write.mode("append").parquet(f"{scratch}/visit")
        _stay_feed(spark, stays).write.mode("append").parquet(f"{scratch}/stay")
        for query in job.start(f"{scratch}/visit", f"{scratch}/stay"):
            query.awaitTermination()
        return {r.room_id: (r.inside, r.longest_since) for r in job.occupancy(at(17)).collect()}

    # The exit of visit 3 arrives before its entry.
    assert read([(1, "V1", "A", at(9)), (2, "V2", "A", at(10)), (9, "V9", "A", at(18))], [(3, 1, 5)]) == {"A": (2, at(9))}
    assert read([(3, "V1", "B", at(11)), (2, "V2", "A", at(10))], []) == {"A": (1, at(10))}


def test_only_the_last_refused_correction_counts(spark):
    m = load_of(spark, visitor=[(1, "V1", "NORMAL"), (2, "V1", "ENFANT"), (3, "V1", "NORMAL"), (4, "V2", "NORMAL"), (5, "V2", "ENFANT")])
    judged = {t: m.judged(t) for t in museum_history.CORRECTED_TABLES}
    assert [tuple(r) for r in museum_history.refused_corrections(judged).collect()] == [("visitor", "V2", "tariff", "NORMAL", "ENFANT")]


def test_described_tables_include_empty_ones(spark, scratch):
    m = load_of(spark, room=[(1, "A", None, "OUVERTE")])
    drop_tables(spark, MUSEUM)
    create_tables(spark, MUSEUM, scratch)
    append_accepted(spark, MUSEUM, "room", m.accepted("room"))
    rows = {(r.table_name, r.column_name): (r.position, r.data_type, r.rows, r.filled) for r in describe_tables(spark, MUSEUM).collect()}
    assert rows["room", "name"] == (3, "string", 1, 0) and rows["visit", "visited_at"] == (4, "timestamp_ntz", 0, 0)
    drop_tables(spark, MUSEUM)
