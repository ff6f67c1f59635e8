"""Typed tables created from the spec, filled from a load, and dropped children first."""

from museum_feeds import load_of
from vitrine.plans.museum_spec import MUSEUM
from vitrine.sources.catalog import append_accepted, create_tables, drop_tables


def test_create_fill_and_drop(spark, scratch):
    names = create_tables(spark, MUSEUM, scratch)
    assert names.index("room") < names.index("artwork") < names.index("sculpture")
    visit = {f.name: f.dataType.simpleString() for f in spark.table("visit").schema.fields}
    assert visit == {"seq": "bigint", "visitor_id": "string", "room_id": "string",
                     "visited_at": "timestamp_ntz"}
    artist = {f.name: f.dataType.simpleString() for f in spark.table("artist").schema.fields}
    assert artist["born_on"] == "date"
    m = load_of(spark, room=[(1, "SAL1", "Hall", "OUVERTE"), (2, "SAL1", "Bis", "FERMEE")])
    append_accepted(spark, MUSEUM, "room", m.accepted("room"))
    assert [(r["room_id"], r["name"]) for r in spark.table("room").collect()] == [("SAL1", "Hall")]
    order = drop_tables(spark, MUSEUM)
    assert order.index("visit") < order.index("visitor")
    assert not spark.catalog.tableExists("room")
    drop_tables(spark, MUSEUM)
