"""Audits of the museum's raw feeds and of a full load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import calendar_day, is_dmy_date, parse_dmy_date
from vitrine.functions.numbers import parse_year
from vitrine.operators import audit
from vitrine.operators.rules import normalize
from vitrine.plans.museum_spec import CLOSED, LOAD_INSTANT, MUSEUM, TABLE_ORDER, ntz_literal

#: Tables whose feed has a single-column key.
SINGLE_KEY_TABLES = ("room", "movement", "artist", "visitor", "artwork", "sculpture", "painting")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_not_null(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values in every required column of the eight feeds (0 when none)."""
    return _union([audit.missing_values(feeds[t], MUSEUM[t]) for t in TABLE_ORDER])


def audit_widths(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Over-long values per column with a declared width."""
    return _union([audit.over_width(feeds[t], MUSEUM[t]) for t in TABLE_ORDER])


def audit_domains(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Room statuses and visitor tariffs outside their lists, with their record counts."""
    return _union([audit.outside_domain(feeds[t], MUSEUM[t]) for t in ("room", "visitor")])


def audit_foreign_keys(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """References in the feeds that point at no record of the parent feed."""
    specs = {t: MUSEUM[t] for t in TABLE_ORDER}
    return _union(
        [
            audit.orphan_references(feeds[t], MUSEUM[t], feeds, specs)
            for t in ("artwork", "sculpture", "painting", "visit")
        ]
    )


def audit_primary_keys(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Key values sent by more than one record, with copies, versions and the first record."""
    return _union([audit.repeated_keys(feeds[t], MUSEUM[t]) for t in SINGLE_KEY_TABLES])


def audit_parse(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Date and year texts that cannot be read as their declared types."""
    return _union(
        [
            audit.unreadable_values(
                feeds["artist"], MUSEUM["artist"], {"born_on": is_dmy_date, "died_on": is_dmy_date}
            ),
            audit.unreadable_values(
                feeds["artwork"], MUSEUM["artwork"], {"year": lambda c: parse_year(c).isNotNull()}
            ),
        ]
    )


def audit_visit_key(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Visitor and room pairs entered by more than one record."""
    visits = normalize(feeds["visit"], MUSEUM["visit"])
    per_day = (
        visits.where(F.col("visitor_id").isNotNull() & F.col("room_id").isNotNull())
        .dropDuplicates(["seq"])
        .groupBy("visitor_id", "room_id", calendar_day("visited_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("seq").alias("first_seq"),
            F.min("visited_at").alias("first_visit"),
            F.max("visited_at").alias("last_visit"),
        )
    )
    return (
        per_day.groupBy("visitor_id", "room_id")
        .agg(
            F.sum("entries").alias("entries"),
            F.count("day").alias("days"),
            F.min("first_seq").alias("first_seq"),
            F.min("first_visit").alias("first_visit"),
            F.max("last_visit").alias("last_visit"),
        )
        .where(F.col("entries") > 1)
    )


def audit_artist_dates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Artist records born after they died, both dates valid."""
    artists = normalize(feeds["artist"], MUSEUM["artist"]).select(
        "seq", "artist_id", "name",
        parse_dmy_date(F.col("born_on")).alias("born_on"),
        parse_dmy_date(F.col("died_on")).alias("died_on"),
    )
    return artists.where(F.col("born_on") > F.col("died_on")).distinct()


def _visits_into_closed_rooms(
    feeds: Mapping[str, DataFrame], rooms: DataFrame, when
) -> DataFrame:
    closed = rooms.where(F.col("status") == F.lit(CLOSED)).select("room_id")
    visits = normalize(feeds["visit"], MUSEUM["visit"])
    return (
        visits.where(when(F.col("visited_at")))
        .join(closed, "room_id", "left_semi")
        .select("seq", "visitor_id", "room_id", "visited_at")
        .distinct()
    )


def audit_room_open(
    feeds: Mapping[str, DataFrame], rooms: DataFrame, as_of: dt.datetime = LOAD_INSTANT
) -> DataFrame:
    """Visit records stamped exactly at ``as_of`` in a room whose accepted status is closed."""
    return _visits_into_closed_rooms(feeds, rooms, lambda ts: ts == ntz_literal(as_of))


def closed_room_same_day(
    feeds: Mapping[str, DataFrame], rooms: DataFrame, as_of: dt.datetime = LOAD_INSTANT
) -> DataFrame:
    """Visit records on the calendar day of ``as_of`` in a closed room: the rule by day."""
    day = as_of.date()
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    # A half-open range on the timestamp itself reaches the scan as pushed filters.
    return _visits_into_closed_rooms(
        feeds, rooms, lambda ts: (ts >= ntz_literal(start)) & (ts < ntz_literal(end))
    )


def integrity_audit(judged: Mapping[str, DataFrame]) -> DataFrame:
    """Records per table and rule of a full load."""
    return _union([audit.rule_counts(judged[t], t) for t in TABLE_ORDER])
