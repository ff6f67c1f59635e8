"""Questions on the collection, worked out by hand on a few rows."""

from pyspark.sql import functions as F

from museum_feeds import load_of
from vitrine.plans import museum_queries as q
from vitrine.plans.museum_audits import audit_parse

ARTWORKS = "artwork_id string, title string, room_id string, artist_id string, movement string"


def _works(spark, rows):
    return spark.createDataFrame(rows, ARTWORKS)


def test_sculptures_by_origin_compares_exactly_and_keeps_equal_rows(spark):
    works = _works(spark, [("1", "Mask", None, "A", None), ("2", "Mask", None, "A", None), ("3", "Owl", None, "B", None),
                           ("4", "Boat", None, "C", None), ("5", "Reed", None, "D", None), ("6", "Lost", None, None, None)])
    artists = spark.createDataFrame(
        [("A", "Ada", "Mali, Afrique"), ("B", "Bo", "Mali, afrique"), ("C", "Cy", "Mali, Afrique "), ("D", "Di", None)],
        "artist_id string, name string, nationality string")
    sculptures = works.select("artwork_id", F.lit("wood").alias("material"))
    got = [tuple(r) for r in q.sculptures_by_origin(sculptures, works, artists).collect()]
    assert got == [("Mask", "wood", "Ada")] * 2


def test_frequent_movements_skip_missing_and_single_ones(spark):
    works = _works(spark, [(str(i), "t", None, None, m) for i, m in enumerate(
        ["Cubism", "Cubism", "Cubism", "Fauvism", "Fauvism", "fauvism", "Fauvism ", None, None])])
    assert [tuple(r) for r in q.frequent_movements(works).collect()] == [("Cubism", 3), ("Fauvism", 2)]


def test_fullest_room_keeps_ties_and_ignores_works_without_room(spark):
    works = _works(spark, [("1", "a", "R1", None, None), ("2", "b", "R1", None, None), ("3", "c", "R2", None, None),
                           ("4", "c", "R2", None, None), ("5", "e", "R3", None, None)] + [(str(i), "x", None, None, None) for i in range(6, 10)])
    assert sorted(r.title for r in q.fullest_room_artworks(works).collect()) == ["a", "b", "c", "c"]


def test_anti_joins_ask_for_each_key_once(spark):
    visits = spark.createDataFrame([("V1", "R1")] * 50 + [(None, None)], "visitor_id string, room_id string")
    rooms = spark.createDataFrame([("R1", "a", "OUVERTE"), ("R2", "b", "OUVERTE")], "room_id string, name string, status string")
    left = q.unvisited_rooms(rooms, visits)
    assert [r.room_id for r in left.collect()] == ["R2"]
    assert "HashAggregate" in left._jdf.queryExecution().executedPlan().toString()
    visitors = spark.createDataFrame([("V1", "NORMAL"), ("V2", "NORMAL")], "visitor_id string, tariff string")
    assert [r.visitor_id for r in q.inactive_visitors(visitors, visits).collect()] == ["V2"]


def test_a_year_with_a_line_feed_is_unreadable(spark):
    rows = [(1, "OE1", "t", "1982\n", None, None, None, None), (2, "OE2", "t", "198\n", None, None, None, None)]
    load = load_of(spark, artwork=rows)
    assert all("parse" in r.reasons and "width" not in r.reasons for r in load.judged("artwork").collect())
    assert {r["value"] for r in audit_parse(load.feeds).collect()} == {"1982\n", "198\n"}
