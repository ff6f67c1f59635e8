"""Properties of the bulk load, checked on generated feeds.

The model inserts distinct records one at a time in ``seq`` order, as
single-row inserts into a constrained table would: a record is refused with
every row rule it breaks, and otherwise when its key is already held.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from museum_feeds import feed
from vitrine.operators.rules import judge
from vitrine.plans.museum_spec import MUSEUM, TARIFF_PRICES, VISIT, checks_for

# Keys and tariffs include made-up dirty values: empty, padded, wrong case, too long.
VISITOR_IDS = ["V1", "V2", "V3", "v1", " V1", "", None, "V" * 11]
TARIFFS = ["NORMAL", "ETUDIANT", "ENFANT", "normal", "NORMAL ", "", None, "SENIOR", "X" * 26]
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

records = st.dictionaries(
    st.integers(min_value=1, max_value=40),
    st.tuples(st.sampled_from(VISITOR_IDS), st.sampled_from(TARIFFS)),
    min_size=0, max_size=25,
)


def _visitor_model(rows: dict[int, tuple]) -> dict[int, list[str]]:
    held, out = set(), {}
    for seq in sorted(rows):
        vid, tariff = (None if v == "" else v for v in rows[seq])
        reasons = []
        if vid is None or tariff is None:
            reasons.append("not_null")
        if (vid is not None and len(vid) > 10) or (tariff is not None and len(tariff) > 25):
            reasons.append("width")
        if tariff is not None and tariff not in TARIFF_PRICES:
            reasons.append("domain")
        if not reasons and vid in held:
            reasons.append("primary_key")
        if not reasons:
            held.add(vid)
        out[seq] = sorted(reasons)
    return out


@SETTINGS
@given(rows=records, copies=st.lists(st.integers(min_value=1, max_value=40), max_size=5),
       parts=st.integers(min_value=1, max_value=5))
def test_bulk_visitor_load_equals_row_by_row_inserts(spark, rows, copies, parts):
    data = [(s, *v) for s, v in rows.items()] + [(s, *rows[s]) for s in copies if s in rows]
    df = feed(spark, "visitor", data).repartition(parts)
    got = {r["seq"]: list(r["reasons"]) for r in judge(df, MUSEUM["visitor"]).collect()}
    assert got == _visitor_model(rows)


T = dt.datetime(2026, 6, 30, 17, 45, 0)
visit_rows = st.dictionaries(
    st.integers(min_value=1, max_value=30),
    st.tuples(st.sampled_from(["V1", "V2", "V9", None]), st.sampled_from(["SAL1", "SAL2", "sal1", None]),
              st.sampled_from([T, T - dt.timedelta(seconds=1), T - dt.timedelta(days=3), None])),
    max_size=20,
)


def _visit_model(rows):
    visitors, rooms = {"V1", "V2"}, {"SAL1": "OUVERTE", "SAL2": "FERMEE"}
    held, out = set(), {}
    for seq in sorted(rows):
        vid, room, at = rows[seq]
        reasons = []
        if vid is None or room is None or at is None:
            reasons.append("not_null")
        if (vid is not None and vid not in visitors) or (room is not None and room not in rooms):
            reasons.append("foreign_key")
        if at == T and rooms.get(room) == "FERMEE":
            reasons.append("room_closed")
        if not reasons and (vid, room) in held:
            reasons.append("primary_key")
        if not reasons:
            held.add((vid, room))
        out[seq] = sorted(reasons)
    return out


@SETTINGS
@given(rows=visit_rows, parts=st.integers(min_value=1, max_value=4))
def test_bulk_visit_load_equals_row_by_row_inserts(spark, rows, parts):
    visitors = feed(spark, "visitor", [(1, "V1", "NORMAL"), (2, "V2", "ENFANT")])
    rooms = feed(spark, "room", [(1, "SAL1", "Hall", "OUVERTE"), (2, "SAL2", "G", "FERMEE")])
    parents = {"visitor": judge(visitors, MUSEUM["visitor"]).where("accepted"),
               "room": judge(rooms, MUSEUM["room"]).where("accepted")}
    df = feed(spark, "visit", [(s, *v) for s, v in rows.items()]).repartition(parts)
    got = {r["seq"]: list(r["reasons"]) for r in judge(df, VISIT, parents, checks_for("visit", T)).collect()}
    assert got == _visit_model(rows)
