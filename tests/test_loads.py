"""Load rules on small hand-made feeds, including the odd cases a bulk load must get right."""

# The rows below are made up for the tests; their dirty values (padding, wrong case,
# impossible dates, unknown keys) are deliberate.

import datetime as dt

from museum_feeds import load_of, verdicts

AS_OF = dt.datetime(2026, 6, 30, 17, 45, 0)
ROOMS = [(1, "SAL1", "Hall", "OUVERTE"), (2, "SAL2", "Galerie", "FERMEE")]
VISITORS = [(1, "V1", "NORMAL"), (2, "V2", "ENFANT"), (3, "V3", "ETUDIANT")]


def test_first_valid_record_of_a_key_wins(spark):
    # The first record of R1 breaks the domain, so the second one takes the key.
    m = load_of(spark, room=[(1, "R1", None, "ouverte"), (2, "R1", "n", "OUVERTE"),
                             (3, "R1", "m", "FERMEE")])
    assert verdicts(m.judged("room")) == {1: ["domain"], 2: [], 3: ["primary_key"]}


def test_copies_count_once_and_empty_strings_are_null(spark):
    m = load_of(spark, room=[(1, "R1", "", "OUVERTE"), (1, "R1", "", "OUVERTE"),
                             (2, "", "x", "OUVERTE")])
    rows = {r["seq"]: r for r in m.judged("room").collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["name"] is None and rows[1]["accepted"]
    assert list(rows[2]["reasons"]) == ["not_null"]


def test_tariff_null_breaks_not_null_only_and_case_breaks_domain(spark):
    m = load_of(spark, visitor=[(1, "V1", None), (2, "V2", "normal"), (3, "V3", " NORMAL"),
                                (4, "V4", "GRATUIT"), (5, "V5", "ENFANT")])
    assert verdicts(m.judged("visitor")) == {
        1: ["not_null"], 2: ["domain"], 3: ["domain"], 4: ["domain"], 5: []}


def test_widths_and_five_digit_year(spark):
    m = load_of(
        spark,
        artist=[(1, "A1", "x" * 26, None, None, "Pays, Europe"),
                (2, "A2", "x" * 25, None, None, "Pays, Europe")],
        artwork=[(1, "W1", "t", "10000", "61x73", None, None, None),
                 (2, "W2", "t", "vers 1890", "61x73", None, None, None),
                 (3, "W3", "t", "-0044", "61x73", None, None, None)],
    )
    assert verdicts(m.judged("artist")) == {1: ["width"], 2: []}
    years = {r["seq"]: (r["year"], list(r["reasons"])) for r in m.judged("artwork").collect()}
    assert years == {1: (None, ["width"]), 2: (None, ["parse"]), 3: (-44, [])}


def test_artist_dates(spark):
    m = load_of(spark, artist=[
        (1, "A1", "n", "01-01-2020", "01-01-1200", "P, Europe"),   # born after dying
        (2, "A2", "n", "5-3-1925", "5-3-1925", "P, Europe"),       # equal dates pass
        (3, "A3", "n", None, "5-3-1925", "P, Europe"),             # missing birth passes
        (4, "A4", "n", "31-02-2020", None, "P, Europe"),           # not a real day
        (5, "A5", "n", "1890", "vers 1950", "P, Afrique"),         # other layouts
        (6, "A6", "n", "12-3-1925", None, "P, Asie"),              # living artist
    ])
    rows = {r["seq"]: r for r in m.judged("artist").collect()}
    assert {s: list(r["reasons"]) for s, r in rows.items()} == {
        1: ["date_order"], 2: [], 3: [], 4: ["parse"], 5: ["parse"], 6: []}
    assert rows[6]["born_on"] == dt.date(1925, 3, 12) and rows[6]["died_on"] is None
    assert rows[4]["born_on"] is None


def test_child_of_rejected_parent_is_rejected(spark):
    m = load_of(
        spark,
        room=[(1, "SAL1", "x", "OUVERTE"), (2, "SAL9", "x", "ouverte")],
        artwork=[(1, "W1", "t", "1900", "1x1", "SAL9", None, None),
                 (2, "W2", "t", "1900", "1x1", "SAL1", None, None),
                 (3, "W3", "t", "1900", "1x1", None, None, None),
                 (4, "W4", "t", "1900", "1x1", "sal1", None, None)],
        sculpture=[(1, "W1", "Bronze"), (2, "W2", "Bronze"), (3, "W2", "Marbre")],
    )
    assert verdicts(m.judged("artwork")) == {1: ["foreign_key"], 2: [], 3: [], 4: ["foreign_key"]}
    assert verdicts(m.judged("sculpture")) == {1: ["foreign_key"], 2: [], 3: ["primary_key"]}


def test_visit_key_pair_and_closed_room_rule(spark):
    m = load_of(
        spark, room=ROOMS, visitor=VISITORS,
        visit=[
            (1, "V1", "SAL1", dt.datetime(2024, 5, 1, 10, 0, 0)),
            (2, "V1", "SAL1", dt.datetime(2024, 6, 1, 10, 0, 0)),   # return another day
            (3, "V1", "SAL2", AS_OF - dt.timedelta(seconds=1)),    # closed, a second early
            (4, "V2", "SAL2", AS_OF),                               # closed, at the load instant
            (5, "V3", "SAL1", AS_OF),                               # open room
            (6, "V9", "SAL2", AS_OF),                               # unknown visitor too
            (7, None, "SAL1", dt.datetime(2024, 5, 1, 10, 0, 0)),
        ],
    )
    assert verdicts(m.judged("visit")) == {
        1: [], 2: ["primary_key"], 3: [], 4: ["room_closed"], 5: [],
        6: ["foreign_key", "room_closed"], 7: ["not_null"]}


def test_closed_room_rule_by_day(spark):
    from vitrine.operators.rules import judge
    from vitrine.plans.museum_spec import VISIT, room_closed_check

    m = load_of(spark, room=ROOMS, visitor=VISITORS,
                visit=[(1, "V1", "SAL2", AS_OF - dt.timedelta(seconds=1))])
    judged = judge(m.feeds["visit"], VISIT,
                   {"visitor": m.accepted("visitor"), "room": m.accepted("room")},
                   [room_closed_check(AS_OF, by_day=True)])
    assert verdicts(judged) == {1: ["room_closed"]}


def test_accepted_plus_rejected_is_every_distinct_record(spark):
    from museum_feeds import data_dir
    from vitrine.plans.museum_load import MuseumLoad

    m = MuseumLoad.from_dir(spark, data_dir("odd"))
    for t in m.schema.names:
        judged = m.judged(t)
        distinct = m.feeds[t].select("seq").distinct().count()
        assert judged.count() == distinct
        assert m.accepted(t).count() + m.rejected(t).count() == distinct
        # Accepted keys are unique.
        spec = m.schema[t]
        assert m.accepted(t).groupBy(*spec.key).count().where("count > 1").count() == 0


def test_visits_meet_only_the_unknown_visitors(spark, scratch):
    # Made-up visits: V9 and V8 are unknown, and one visit has no visitor.
    from vitrine.operators.rules import judge
    from vitrine.plans.museum_spec import VISIT, checks_for

    at = dt.datetime(2024, 1, 1, 10)
    visits = [(1, "V1", "R1", at), (2, "V9", "R1", at), (3, "V9", "R2", None), (4, None, "R1", at), (5, "V1", "R1", at), (6, "V8", "R7", at)]
    load = load_of(spark, visitor=[(1, "V1", "NORMAL")], room=[(1, "R1", "a", "OUVERTE"), (2, "R2", "b", "OUVERTE")], visit=visits)
    settled = {}

    def settle(name, rows):
        rows.write.parquet(f"{scratch}/{name}")
        settled[name] = sorted(r[0] for r in rows.collect())
        return spark.read.parquet(f"{scratch}/{name}")

    parents = {t: load.accepted(t) for t in ("visitor", "room")}
    judged = judge(load.feeds["visit"], VISIT, parents, checks_for("visit"), settle=settle)
    assert settled == {"unknown_visitor_id": ["V8", "V9"]}
    assert verdicts(judged) == verdicts(load.judged("visit")) == {
        1: [], 2: ["foreign_key"], 3: ["foreign_key", "not_null"], 4: ["not_null"], 5: ["primary_key"], 6: ["foreign_key"]}
