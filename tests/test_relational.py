"""Division, largest groups with ties, multi-valued keys and >= ALL on small inputs."""

# The rows below are made up for the tests; their dirty values (padding, wrong case,
# impossible dates, unknown keys) are deliberate.
from vitrine.plans import museum_queries as q


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_divide_against_visited_and_all_rooms(spark):
    visitors = _df(spark, [("V1", "NORMAL"), ("V2", "ENFANT"), ("V3", "MINEUR")],
                   "visitor_id string, tariff string")
    visits = _df(spark, [("V1", "R1"), ("V1", "R2"), ("V2", "R1"), ("V3", "R2")],
                 "visitor_id string, room_id string")
    rooms = _df(spark, [("R1",), ("R2",), ("R3",)], "room_id string")
    assert [r[0] for r in q.visitors_of_all_rooms(visitors, visits).collect()] == ["V1"]
    # R3 is never entered: nobody entered every room.
    assert q.visitors_of_every_room(visitors, visits, rooms).count() == 0
    no_visits = visits.limit(0)
    assert q.visitors_of_all_rooms(visitors, no_visits).count() == 3
    assert q.visitors_of_every_room(visitors, no_visits, rooms.limit(0)).count() == 3


def test_divide_neither_shuffles_pairs_by_item_nor_keeps_sets_of_them(spark):
    visitors = _df(spark, [("V1", "NORMAL"), ("V2", "ENFANT")], "visitor_id string, tariff string")
    visits = _df(spark, [("V1", "R1"), ("V2", "R1"), ("V1", "R2")], "visitor_id string, room_id string").repartition(2)
    found = q.visitors_of_all_rooms(visitors, visits)
    assert [r[0] for r in found.collect()] == ["V1"]
    # A distinct count would first group by visitor and room, and a join would put all visits of a room in one task.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "count(distinct" not in plan and "LeftSemi" not in plan
