"""Museum jobs over a directory of raw feeds: one function per query, taking (spark, feed_dir).

Audits of raw feeds read the feeds with their declared schemas. Every other
question is answered from the published tables of the feed folder (see
:mod:`vitrine.plans.museum_catalog`): the first job to need a table judges its
feed and those it refers to, and publishes them; later jobs read them. Each
function returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.cascade import survivors
from vitrine.operators.metrics import entities_of_month_ranges, return_summary
from vitrine.plans import museum_audits as a
from vitrine.plans import museum_history as h
from vitrine.plans import museum_queries as q
from vitrine.plans import museum_removals as d
from vitrine.plans import museum_reports as r
from vitrine.plans import museum_snapshot as s
from vitrine.plans import museum_sql as sql
from vitrine.plans import museum_stays as t
from vitrine.plans.museum_catalog import StoredMuseum, stored_museum
from vitrine.plans.museum_load import MuseumLoad
from vitrine.plans.museum_repairs import repaired_feeds
from vitrine.plans.museum_script import insert_statements, write_script
from vitrine.plans.museum_spec import FIRST_DAY, LAST_DAY, LOAD_INSTANT, MUSEUM, VISIT
from vitrine.session import new_run_id, shared_dir
from vitrine.sources.catalog import append_accepted, create_tables, describe_tables, drop_tables
from vitrine.sources.deletion_marks import MarkedSnapshot
from vitrine.sources.feeds import read_feed, stream_path
from vitrine.sources.keyed_table import KeyedTable
from vitrine.sources.snapshot import SnapshotStore
from vitrine.streaming.occupancy_stream import RoomOccupancyStream
from vitrine.streaming.visit_stream import (
    DailyStatisticsStream,
    RoomAttendanceStream,
    VisitLoadStream,
)

#: A backlog is worked off in micro-batches of so many files.
FILES_PER_TRIGGER = 100


def _judged(spark: SparkSession, feed_dir: str, table: str, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    return stored_museum(spark, feed_dir, as_of).judged(table)


def load_rooms(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Judge the room feed: key, widths and the status domain."""
    return _judged(spark, feed_dir, "room")


def load_movements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Judge the art movement feed: key and widths."""
    return _judged(spark, feed_dir, "movement")


def load_artists(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Judge the artist feed: dates, key, widths and birth before death."""
    return _judged(spark, feed_dir, "artist")


def load_visitors(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Judge the visitor feed: key, widths and the tariff domain."""
    return _judged(spark, feed_dir, "visitor")


def load_artworks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Judge the artwork feed against accepted rooms, artists and movements."""
    return _judged(spark, feed_dir, "artwork")


def load_sculptures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Judge the sculpture feed against accepted artworks."""
    return _judged(spark, feed_dir, "sculpture")


def load_paintings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Judge the painting feed against accepted artworks."""
    return _judged(spark, feed_dir, "painting")


def load_visits(spark: SparkSession, feed_dir: str, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """Judge the visit feed: key pair, references and the closed-room rule at the load instant."""
    return _judged(spark, feed_dir, "visit", as_of)


# Collection and visitor questions over accepted tables.

def _load(spark: SparkSession, feed_dir: str) -> StoredMuseum:
    return stored_museum(spark, feed_dir)


def _feeds(spark: SparkSession, feed_dir: str):
    return MuseumLoad.from_dir(spark, feed_dir).feeds


def sculptures_by_origin(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sculptures by artists whose nationality ends with Afrique."""
    m = _load(spark, feed_dir)
    return q.sculptures_by_origin(
        m.accepted("sculpture"), m.accepted("artwork"), m.accepted("artist"), "Afrique"
    )


def frequent_movements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Movements with at least two accepted artworks, largest first."""
    return q.frequent_movements(_load(spark, feed_dir).accepted("artwork"), 2)


def multi_movement_artists(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Artists with works in at least two movements."""
    m = _load(spark, feed_dir)
    return q.multi_movement_artists(m.accepted("artist"), m.accepted("artwork"))


def fullest_room_artworks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Titles in the room or rooms holding the most artworks."""
    return q.fullest_room_artworks(_load(spark, feed_dir).accepted("artwork"))


def visitors_of_all_rooms(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Visitors who entered every room anyone entered."""
    m = _load(spark, feed_dir)
    return q.visitors_of_all_rooms(m.accepted("visitor"), m.accepted("visit"))


def visitors_of_every_room(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Visitors who entered every accepted room."""
    m = _load(spark, feed_dir)
    return q.visitors_of_every_room(m.accepted("visitor"), m.accepted("visit"), m.accepted("room"))


def artist_full_views(spark: SparkSession, feed_dir: str) -> DataFrame:
    """For each artist, the visitors who have seen every room with works of theirs."""
    m = _load(spark, feed_dir)
    return q.artist_full_views(m.accepted("artist"), m.accepted("artwork"), m.accepted("visit"))


def unvisited_rooms(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rooms no accepted visit entered."""
    m = _load(spark, feed_dir)
    return q.unvisited_rooms(m.accepted("room"), m.accepted("visit"))


def inactive_visitors(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Visitors with no accepted visit."""
    m = _load(spark, feed_dir)
    return q.inactive_visitors(m.accepted("visitor"), m.accepted("visit"))


def returning_visitors(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Visitors seen on two or more days."""
    m = _load(spark, feed_dir)
    return q.returning_visitors(m.accepted("visitor"), m.accepted("visit"))


def visitor_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per-visitor summary of accepted visits."""
    m = _load(spark, feed_dir)
    return q.visitor_history(m.accepted("visitor"), m.accepted("visit"))


def enriched_visits(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Accepted visits with day, tariff, price and room details."""
    m = _load(spark, feed_dir)
    return q.enriched_visits(m.accepted("visit"), m.accepted("visitor"), m.accepted("room"))


def audit_subtypes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Accepted artworks with both subtypes or none."""
    m = _load(spark, feed_dir)
    return q.audit_subtypes(m.accepted("artwork"), m.accepted("sculpture"), m.accepted("painting"))


def movement_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile of each accepted movement."""
    m = _load(spark, feed_dir)
    return q.movement_summary(
        m.accepted("movement"), m.accepted("artwork"), m.accepted("sculpture"), m.accepted("painting")
    )


def room_collection_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile of each accepted room's collection."""
    m = _load(spark, feed_dir)
    return q.room_collection_summary(
        m.accepted("room"), m.accepted("artwork"), m.accepted("sculpture"), m.accepted("painting")
    )


def artwork_catalog(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Full catalogue of accepted artworks."""
    m = _load(spark, feed_dir)
    return q.artwork_catalog(
        m.accepted("artwork"), m.accepted("room"), m.accepted("artist"), m.accepted("movement"),
        m.accepted("sculpture"), m.accepted("painting"),
    )


# Attendance and revenue reports.

def daily_visitors(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct visitors per day, 2019-01-01 through 2026-06-30."""
    m = _load(spark, feed_dir)
    return r.daily_visitors(m.accepted("visit"), m.accepted("visitor"), r.report_days(spark))


def daily_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ticket revenue per day, 2019-01-01 through 2026-06-30."""
    m = _load(spark, feed_dir)
    return r.daily_revenue(m.accepted("visit"), m.accepted("visitor"), r.report_days(spark))


def daily_statistics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The daily report with French labels and report lines, written as a table keyed by day."""
    m = _load(spark, feed_dir)
    report = r.daily_statistics(m.accepted("visit"), m.accepted("visitor"), r.report_days(spark))
    table = KeyedTable(spark, f"{shared_dir(spark)}/vitrine/daily-report-{new_run_id()}",
                       r.DAILY_REPORT_SCHEMA, ["day"])
    table.create()
    table.merge(0, report)
    return table.current()


def statistics_for_day(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The report of 7 December 2025."""
    m = _load(spark, feed_dir)
    return r.statistics_for_day(spark, m.accepted("visit"), m.accepted("visitor"), dt.date(2025, 12, 7))


def monthly_statistics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly visitors, visitor-days and revenue."""
    m = _load(spark, feed_dir)
    return r.monthly_statistics(spark, m.accepted("visit"), m.accepted("visitor"))


def daily_revenue_by_tariff(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily visitors and revenue split by tariff."""
    m = _load(spark, feed_dir)
    return r.daily_revenue_by_tariff(m.accepted("visit"), m.accepted("visitor"))


def busiest_days_with_ties(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The busiest day or days."""
    m = _load(spark, feed_dir)
    return r.busiest_days_with_ties(m.accepted("visit"), m.accepted("visitor"), r.report_days(spark))


def room_daily_attendance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct visitors per room and day."""
    return r.room_daily_attendance(_load(spark, feed_dir).accepted("visit"))


def room_attendance_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rooms ranked by distinct visitors."""
    m = _load(spark, feed_dir)
    return r.room_attendance_ranking(m.accepted("room"), m.accepted("visit"))


def daily_visitors_approx(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct visitors per day."""
    return r.daily_visitors_approx(_load(spark, feed_dir).accepted("visit"), r.report_days(spark))


def room_visitors_approx(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct visitors per room."""
    m = _load(spark, feed_dir)
    return r.room_visitors_approx(m.accepted("room"), m.accepted("visit"))


def visitors_between(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store a summary of returning visitors, and count from it the different people of every range of months."""
    path = f"{shared_dir(spark)}/vitrine/returns-{new_run_id()}"
    return_summary(_load(spark, feed_dir).accepted("visit"), "visitor_id", "visited_at").write.parquet(path)
    return entities_of_month_ranges(spark.read.parquet(path), FIRST_DAY, LAST_DAY)


# Audits of the raw feeds and of a load.

def audit_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Missing values per required column."""
    return a.audit_not_null(_feeds(spark, feed_dir))


def audit_widths(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Over-long values per column with a width."""
    return a.audit_widths(_feeds(spark, feed_dir))


def audit_domains(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Values outside the room status and tariff lists."""
    return a.audit_domains(_feeds(spark, feed_dir))


def audit_foreign_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """References to no parent record."""
    return a.audit_foreign_keys(_feeds(spark, feed_dir))


def audit_primary_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Keys sent by more than one record."""
    return a.audit_primary_keys(_feeds(spark, feed_dir))


def audit_parse(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Unreadable date and year texts."""
    return a.audit_parse(_feeds(spark, feed_dir))


def audit_visit_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Visitor and room pairs entered more than once."""
    return a.audit_visit_key(_feeds(spark, feed_dir))


def audit_artist_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Artists born after dying."""
    return a.audit_artist_dates(_feeds(spark, feed_dir))


def audit_room_open(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Visits at the load instant into closed rooms."""
    m = _load(spark, feed_dir)
    return a.audit_room_open(m.feeds, m.accepted("room"), m.as_of)


def closed_room_same_day(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Visits on the load day into closed rooms."""
    m = _load(spark, feed_dir)
    return a.closed_room_same_day(m.feeds, m.accepted("room"), m.as_of)


def integrity_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rejected records per table and rule of a full load."""
    m = _load(spark, feed_dir)
    return a.integrity_audit({t: m.judged(t) for t in m.schema.names})


# Whole-database jobs that write snapshots into the shared folder.

def _fresh_store(spark: SparkSession) -> SnapshotStore:
    return SnapshotStore(spark, f"{shared_dir(spark)}/vitrine/museum-{new_run_id()}")


def load_museum_snapshot(spark: SparkSession, feed_dir: str, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """Build and publish a snapshot of the eight tables; returns its load counts."""
    store = _fresh_store(spark)
    version = s.build_snapshot(store, _feeds(spark, feed_dir), as_of)
    return store.extra(version, "load_counts")


def cascade_delete(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Apply the removal requests with cascades to the published snapshot; returns the deleted rows.

    The surviving tables go to a new snapshot in a store of their own, so the
    feed folder's published snapshot stays as it was.
    """
    m = _load(spark, feed_dir)
    target = _fresh_store(spark)
    removals = read_feed(spark, feed_dir, s.REMOVAL)
    return target.extra(s.apply_removals(m.store, removals, m.version, target), "deleted")


def removal_receipts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Carry out the removal requests in order, write the surviving tables, and return a receipt for each request."""
    m = _load(spark, feed_dir)
    store = _fresh_store(spark)
    version = store.new_version()
    tables = {t: m.accepted(t) for t in MUSEUM.names}
    removals = read_feed(spark, feed_dir, s.REMOVAL)

    def settle(name: str, rows: DataFrame) -> DataFrame:
        store.write_extra(version, f"deleted_rows/{name}", rows)
        return store.extra(version, f"deleted_rows/{name}")

    gone = d.deletion_turns(tables, removals, settle)
    for name, rows in tables.items():
        store.write_accepted(version, MUSEUM[name], survivors(rows, gone[name], MUSEUM[name].sequence))
    store.write_extra(version, "receipts", d.removal_receipts(removals, tables, gone))
    store.publish(version)
    return store.extra(version, "receipts")


def marked_removals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Carry out the removal requests without rewriting a table, and count what each table lost and still holds."""
    m = _load(spark, feed_dir)
    marked = MarkedSnapshot(m.store, m.version, MUSEUM, f"{shared_dir(spark)}/vitrine/marks-{new_run_id()}")
    marked.create()
    marked.delete("requests", s.requested_keys(read_feed(spark, feed_dir, s.REMOVAL)))
    rows = lambda name, kind, df: df.select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"))
    found = [rows(t, kind, df) for t in MUSEUM.names for kind, df in (("deleted", marked.deleted(t)), ("left", marked.accepted(t)))]
    return reduce(DataFrame.unionByName, found).groupBy("table_name").agg(
        F.count_if(F.col("kind") == "deleted").alias("deleted_rows"), F.count_if(F.col("kind") == "left").alias("rows_left")
    )


def repaired_load(spark: SparkSession, feed_dir: str, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """Load the feeds with corrected case and spaces into a new snapshot; returns each correction and whether its row was accepted."""
    store = _fresh_store(spark)

    def settle(name: str, rows: DataFrame) -> DataFrame:
        path = f"{store.root}/corrections/{name}"
        rows.write.parquet(path)
        return spark.read.parquet(path)

    feeds, corrected = repaired_feeds(_feeds(spark, feed_dir), settle)
    version = s.build_snapshot(store, feeds, as_of)
    verdicts = reduce(DataFrame.unionByName, (
        store.judged(version, MUSEUM[t]).select(F.lit(t).alias("table_name"), "seq", "accepted") for t in MUSEUM.names
    ))
    return corrected.join(verdicts, ["table_name", "seq"]).select(*corrected.columns, "accepted")


def export_insert_script(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the accepted tables as an SQL script, and return its statements."""
    m = _load(spark, feed_dir)
    statements = insert_statements({t: m.accepted(t) for t in MUSEUM.names})
    write_script(statements, f"{shared_dir(spark)}/vitrine/script-{new_run_id()}")
    return statements


def flagship(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the whole load into a published snapshot, then list sculptures of African artists from it."""
    m = _load(spark, feed_dir)
    return q.sculptures_by_origin(
        m.accepted("sculpture"), m.accepted("artwork"), m.accepted("artist"), "Afrique"
    )


# Streams over the visit feed, run until the feed folder is consumed.

def _stored_parents(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    """Accepted visitors and rooms as written tables, so each micro-batch reads them cheaply."""
    m = _load(spark, feed_dir)
    return {t: m.accepted(t) for t in ("visitor", "room")}


def _stream_run(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/vitrine/{name}-{new_run_id()}"


def visit_load_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the visit feed as a stream with the batch rules; returns every judged row."""
    run = _stream_run(spark, "visit-stream")
    parents = _stored_parents(spark, feed_dir)
    job = VisitLoadStream(spark, f"{run}/out", parents["visitor"], parents["room"])
    job.start(stream_path(feed_dir, "visit"), f"{run}/checkpoint", max_files_per_trigger=FILES_PER_TRIGGER).awaitTermination()
    return job.judged().select("seq", "visitor_id", "room_id", "visited_at", "accepted", "reasons")


def daily_statistics_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Live daily visitors and revenue from the raw visit stream; returns the stored report."""
    run = _stream_run(spark, "daily-stream")
    parents = _stored_parents(spark, feed_dir)
    job = DailyStatisticsStream(spark, f"{run}/out", parents["visitor"])
    job.start(stream_path(feed_dir, "visit"), f"{run}/checkpoint", max_files_per_trigger=FILES_PER_TRIGGER).awaitTermination()
    return job.current()


def room_attendance_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Live distinct visitors per room and day from the raw visit stream."""
    run = _stream_run(spark, "room-stream")
    job = RoomAttendanceStream(spark, f"{run}/out")
    job.start(stream_path(feed_dir, "visit"), f"{run}/checkpoint", max_files_per_trigger=FILES_PER_TRIGGER).awaitTermination()
    return job.current()


# Daily routines callable by name from SQL.

def sql_daily_routines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Register nbr_visite, recette_journee and statistiques, then call the first two per day."""
    m = _load(spark, feed_dir)
    sql.register_daily_routines(spark, m.accepted("visit"), m.accepted("visitor"))
    return sql.daily_figures_by_sql(spark, r.report_days(spark))


def weekday_attendance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Attendance and revenue by weekday over the report calendar."""
    m = _load(spark, feed_dir)
    return r.weekday_attendance(m.accepted("visit"), m.accepted("visitor"), r.report_days(spark))


def artist_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile of each accepted artist's works."""
    m = _load(spark, feed_dir)
    return q.artist_summary(
        m.accepted("artist"), m.accepted("artwork"), m.accepted("sculpture"), m.accepted("painting")
    )


# Typed tables in the session catalog.

def rebuild_museum_tables(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Drop the eight tables, create and fill them anew from the feeds, and describe what they hold."""
    m = _load(spark, feed_dir)
    drop_tables(spark, MUSEUM)
    for table in create_tables(spark, MUSEUM, f"{shared_dir(spark)}/vitrine/tables-{new_run_id()}"):
        append_accepted(spark, MUSEUM, table, m.accepted(table))
    return describe_tables(spark, MUSEUM)


# Stays: exit scans with their visits.

def load_stays(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Judge the exit scans, store accepted and rejected rows apart, and return them all."""
    judged = t.judged_stays(read_feed(spark, feed_dir, t.STAY_FEED), read_feed(spark, feed_dir, VISIT))
    store = _fresh_store(spark)
    version = store.new_version()
    store.write_judged(version, t.STAY, judged)
    stored = store.judged(version, t.STAY)
    store.write_rejected(version, stored.where("not accepted").select("seq", "reasons"))
    store.publish(version)
    return stored.select("seq", *t.STAY.columns, "accepted", "reasons")


def _stays(spark: SparkSession, feed_dir: str) -> DataFrame:
    return t.accepted_stays(read_feed(spark, feed_dir, t.STAY_FEED), read_feed(spark, feed_dir, VISIT))


def museum_trips(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips through the museum, put together from stays."""
    return t.museum_trips(_stays(spark, feed_dir))


def room_peak_occupancy(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The most people in each room at once, per day."""
    return t.room_peak_occupancy(_stays(spark, feed_dir))


def room_transitions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Moves from room to room within trips."""
    return t.room_transitions(_stays(spark, feed_dir))


def room_stay_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How long visitors stay in each room."""
    return t.room_stay_times(_stays(spark, feed_dir))


def visitor_cohorts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How many visitors come back, by the month of their first trip."""
    return t.visitor_cohorts(museum_trips(spark, feed_dir))


def rooms_seen_together(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sets of rooms that at least one in 200 trips includes."""
    return t.rooms_seen_together(_stays(spark, feed_dir))


def room_highlights(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How often each room held visitors longest."""
    return t.room_highlights(t.judged_stays(read_feed(spark, feed_dir, t.STAY_FEED), read_feed(spark, feed_dir, VISIT)))


def live_room_occupancy(spark: SparkSession, feed_dir: str, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """Visitors inside each room at ``as_of``, from the entry and exit feeds read as streams."""
    job = RoomOccupancyStream(spark, _stream_run(spark, "occupancy-stream"), as_of.date())
    for query in job.start(stream_path(feed_dir, "visit"), stream_path(feed_dir, "stay"), FILES_PER_TRIGGER):
        query.awaitTermination()
    return job.occupancy(as_of)


# Changes over time.

def refused_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Values that later records would have changed, had the loads taken them."""
    m = _load(spark, feed_dir)
    return h.refused_corrections({table: m.judged(table) for table in h.CORRECTED_TABLES})


def room_visit_closures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Visits into rooms that were closed at that time."""
    return h.room_visit_closures(read_feed(spark, feed_dir, VISIT), read_feed(spark, feed_dir, h.ROOM_STATUS))


def room_status_timeline(spark: SparkSession, feed_dir: str) -> DataFrame:
    """When each room was open and closed, written as a table."""
    path = f"{shared_dir(spark)}/vitrine/room-status-{new_run_id()}"
    h.room_status_timeline(read_feed(spark, feed_dir, h.ROOM_STATUS)).write.parquet(path)
    return spark.read.parquet(path)


def visitor_tariff_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Visitors sent with more than one tariff."""
    m = _load(spark, feed_dir)
    return h.visitor_tariff_changes(m.feeds["visitor"], m.accepted("visitor"))


def artist_career_span(spark: SparkSession, feed_dir: str) -> DataFrame:
    """First and last dated work of each artist, and their age then."""
    m = _load(spark, feed_dir)
    return h.artist_career_span(m.accepted("artist"), m.accepted("artwork"))


def movement_pioneers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The oldest dated works of each movement."""
    m = _load(spark, feed_dir)
    return h.movement_pioneers(m.accepted("artwork"), m.accepted("artist"))
