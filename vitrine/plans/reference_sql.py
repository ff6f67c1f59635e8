"""Reference SQL for the museum queries, for a second engine to check results.

Each query's SQL is its own ``.sql`` file beside this module. It is appended
to ``museum_accepted.sql``, which states the accepted tables directly from
the load rules, so the text runs over the raw feeds registered as views under
their table names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PREFIX, _STAYS = "museum_accepted", "museum_stays"
#: Queries whose SQL also needs the judged stays.
_OVER_STAYS = (
    "load_stays", "museum_trips", "room_peak_occupancy", "room_transitions", "room_stay_times", "room_highlights",
    "visitor_cohorts",
)


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in (_PREFIX, _STAYS))


def accepted_prelude() -> str:
    """The common table expressions that state the accepted tables."""
    return (_HERE / f"{_PREFIX}.sql").read_text()


def reference_sql(name: str) -> str:
    """Full SQL text of a query: the accepted-table prelude, then its body."""
    parts = [_STAYS, name] if name in _OVER_STAYS else [name]
    return "\n".join([accepted_prelude(), *((_HERE / f"{part}.sql").read_text() for part in parts)])
