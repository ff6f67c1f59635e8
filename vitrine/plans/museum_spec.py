"""The museum's eight tables, their rules and constants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.operators.rules import Check
from vitrine.spec import Field, Reference, Schema, TableSpec

#: Allowed room statuses: open and closed.
ROOM_STATUSES = ("OUVERTE", "FERMEE")
CLOSED = "FERMEE"

#: Visitor tariffs and their ticket prices; any other tariff pays 0.
TARIFF_PRICES = {"NORMAL": 12, "ETUDIANT": 10, "MINEUR": 8, "ENFANT": 0}

#: The instant the feeds were loaded; a visit stamped exactly then in a closed room is refused.
LOAD_INSTANT = dt.datetime(2026, 6, 30, 17, 45, 0)

#: First and last day of the visit history covered by the daily reports.
FIRST_DAY = dt.date(2019, 1, 1)
LAST_DAY = dt.date(2026, 6, 30)

ROOM = TableSpec(
    "room",
    (
        Field("room_id", width=10, required=True),
        Field("name", width=25),
        Field("status", width=10, required=True, domain=ROOM_STATUSES),
    ),
    key=("room_id",),
)

MOVEMENT = TableSpec(
    "movement",
    (
        Field("movement", width=25, required=True),
        Field("period", width=25, required=True),
    ),
    key=("movement",),
)

ARTIST = TableSpec(
    "artist",
    (
        Field("artist_id", width=10, required=True),
        Field("name", width=25, required=True),
        Field("born_on", kind="dmy_date"),
        Field("died_on", kind="dmy_date"),
        Field("nationality", width=50, required=True),
    ),
    key=("artist_id",),
    checks=("date_order",),
)

VISITOR = TableSpec(
    "visitor",
    (
        Field("visitor_id", width=10, required=True),
        Field("tariff", width=25, required=True, domain=tuple(TARIFF_PRICES)),
    ),
    key=("visitor_id",),
)

ARTWORK = TableSpec(
    "artwork",
    (
        Field("artwork_id", width=10, required=True),
        Field("title", width=75),
        Field("year", kind="year"),
        Field("dimensions", width=25, required=True),
        Field("room_id", width=10),
        Field("artist_id", width=10),
        Field("movement", width=25),
    ),
    key=("artwork_id",),
    references=(
        Reference("room_id", "room", "room_id"),
        Reference("artist_id", "artist", "artist_id"),
        Reference("movement", "movement", "movement"),
    ),
)

SCULPTURE = TableSpec(
    "sculpture",
    (
        Field("artwork_id", width=10, required=True),
        Field("material", width=25, required=True),
    ),
    key=("artwork_id",),
    references=(Reference("artwork_id", "artwork", "artwork_id"),),
)

PAINTING = TableSpec(
    "painting",
    (
        Field("artwork_id", width=10, required=True),
        Field("technique", width=50, required=True),
    ),
    key=("artwork_id",),
    references=(Reference("artwork_id", "artwork", "artwork_id"),),
)

VISIT = TableSpec(
    "visit",
    (
        Field("visitor_id", width=10, required=True),
        Field("room_id", width=10, required=True),
        Field("visited_at", kind="timestamp", required=True),
    ),
    key=("visitor_id", "room_id"),
    references=(
        Reference("visitor_id", "visitor", "visitor_id", large=True),
        Reference("room_id", "room", "room_id"),
    ),
    checks=("room_closed",),
    cluster_by=("visited_at",),
)

MUSEUM = Schema((ROOM, MOVEMENT, ARTIST, VISITOR, ARTWORK, SCULPTURE, PAINTING, VISIT))

#: Tables in the order the snapshot lists them.
TABLE_ORDER = ("room", "movement", "artist", "visitor", "artwork", "sculpture", "painting", "visit")


def current_instant() -> dt.datetime:
    """Local museum time now, cut to the second: take it once per job and pass it as ``as_of``.

    Reading the clock once removes the race between several reads of it
    during one load.
    """
    return dt.datetime.now().replace(microsecond=0)


def ntz_literal(instant: dt.datetime) -> Column:
    """A zone-less timestamp literal; text is cast so no session time zone applies."""
    return F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")


def date_order_check() -> Check:
    """An artist may not be born after dying; equal or missing dates pass."""
    return Check("date_order", lambda r: r.col("born_on") > r.col("died_on"))


def room_closed_check(as_of: dt.datetime = LOAD_INSTANT, by_day: bool = False) -> Check:
    """A visit stamped at ``as_of`` may not enter a room whose accepted status is closed.

    With ``by_day`` the rule covers the whole calendar day of ``as_of``.
    """
    stamp = ntz_literal(as_of)

    def closed_now(r):
        if by_day:
            when = F.to_date(r.col("visited_at")) == F.to_date(stamp)
        else:
            when = r.col("visited_at") == stamp
        return when & (r.parent("room_id", "status") == F.lit(CLOSED))

    return Check("room_closed", closed_now, parent_columns=(("room_id", "status"),))


def checks_for(table: str, as_of: dt.datetime = LOAD_INSTANT) -> list[Check]:
    """The business rules a museum table's spec names, built for one load instant."""
    builders = {
        "date_order": date_order_check,
        "room_closed": lambda: room_closed_check(as_of),
    }
    return [builders[name]() for name in MUSEUM[table].checks]
