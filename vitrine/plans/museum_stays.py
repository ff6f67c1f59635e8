"""Stays in rooms: exit scans matched with their visits, and what they tell about trips, routes and crowds."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import calendar_day
from vitrine.operators.rules import normalize
from vitrine.plans.museum_spec import VISIT
from vitrine.spec import Field, TableSpec

#: The exit scans as sent; ``seq`` is that of the visit that ends.
STAY_FEED = TableSpec("stay", (Field("trip_id", kind="long"), Field("seconds", kind="long")), key=())

#: A stay as it is stored.
STAY = TableSpec(
    "stay",
    (
        Field("trip_id", kind="long"), Field("visitor_id"), Field("room_id"),
        Field("entered_at", kind="timestamp"), Field("left_at", kind="timestamp"),
    ),
    key=(),
)

LONGEST_STAY = 86_400


def judged_stays(stays: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per exit scan with its visit's values, ``seconds``, ``accepted`` and sorted ``reasons``.

    Both feeds are joined on ``seq``, which is unique once copies are gone,
    so no key is hot and one shuffle serves both steps.
    """
    entries = normalize(visits, VISIT).withColumnRenamed("visited_at", "entered_at").dropDuplicates(["seq"])
    missing = F.col("visitor_id").isNull() | F.col("room_id").isNull() | F.col("entered_at").isNull()
    reasons = F.array_compact(F.array(
        F.when(missing, "foreign_key"),
        F.when(F.col("trip_id").isNull() | F.col("seconds").isNull(), "not_null"),
        F.when(F.col("seconds") < 0, "time_order"),
        F.when(F.col("seconds") > LONGEST_STAY, "width"),
    ))
    left_at = F.col("entered_at") + F.make_dt_interval(secs=F.col("seconds"))
    return (
        stays.select("seq", "trip_id", "seconds").dropDuplicates(["seq"]).join(entries, "seq", "left")
        .withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)
        .withColumn("left_at", F.when(F.col("accepted"), left_at))
        .select("seq", *STAY.columns, "seconds", "accepted", "reasons")
    )


def accepted_stays(stays: DataFrame, visits: DataFrame) -> DataFrame:
    return judged_stays(stays, visits).where("accepted").drop("accepted", "reasons")


def museum_trips(stays: DataFrame) -> DataFrame:
    """One row per trip: who, from when to when, and the rooms seen. The first stay names the visitor.

    A trip's rooms are few, so they are collected as a set, which takes one shuffle where a distinct count takes two.
    """
    return (
        stays.groupBy("trip_id").agg(
            F.min(F.struct("entered_at", "seq", "visitor_id")).alias("first"),
            F.max("left_at").alias("ended_at"), F.count("*").alias("stays"),
            F.size(F.collect_set("room_id")).cast("long").alias("rooms"), F.sum("seconds").alias("seconds_in_rooms"),
        )
        .select(
            "trip_id", "first.visitor_id", F.col("first.entered_at").alias("started_at"), "ended_at",
            "stays", "rooms", "seconds_in_rooms",
            (calendar_day("first.entered_at") != calendar_day("ended_at")).alias("over_midnight"),
        )
    )


def room_peak_occupancy(stays: DataFrame) -> DataFrame:
    """The most people in each room at once, per day, and when that was first so.

    Comings and goings are summed per second before they are put in order,
    so a room's day never has more than 86,401 rows, however many came.
    """
    midnight = (F.date_add(calendar_day("entered_at"), 1)).cast("timestamp_ntz")
    inside = lambda start, end: F.struct(calendar_day(start).alias("day"), start.alias("start"), end.alias("end"))
    parts = F.array(
        inside(F.col("entered_at"), F.least("left_at", midnight)),
        F.when(F.col("left_at") > midnight, inside(midnight, F.col("left_at"))),
    )
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"))
    changes = (
        stays.where(F.col("seconds") > 0).select("room_id", F.explode(F.array_compact(parts)).alias("part"))
        .select("room_id", "part.day", F.explode(F.array(change("part.start", 1), change("part.end", -1))).alias("change"))
        .groupBy("room_id", "day", "change.at").agg(F.sum("change.by").alias("by"))
    )
    so_far = Window.partitionBy("room_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        changes.withColumn("inside", F.sum("by").over(so_far))
        .groupBy("room_id", "day").agg(F.min(F.struct((-F.col("inside")).alias("less"), "at")).alias("top"))
        .select("room_id", "day", (-F.col("top.less")).alias("peak"), F.col("top.at").alias("peak_at"))
    )


def room_transitions(stays: DataFrame) -> DataFrame:
    """How often visitors go from one room to the next within a trip, and the share of all moves from that room."""
    following = F.lead("room_id").over(Window.partitionBy("trip_id").orderBy("entered_at", "seq"))
    moves = (
        stays.select(F.col("room_id").alias("from_room"), following.alias("to_room"))
        .where(F.col("to_room").isNotNull()).groupBy("from_room", "to_room").agg(F.count("*").alias("moves"))
    )
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_room")))


def room_stay_times(stays: DataFrame) -> DataFrame:
    """Mean, median and longest time in each room. Equal times are counted first, which bounds what a room holds."""
    times = stays.groupBy("room_id", "seconds").agg(F.count("*").alias("n"))
    return times.groupBy("room_id").agg(
        F.sum("n").alias("stays"), (F.sum(F.col("seconds") * F.col("n")) / F.sum("n")).alias("mean_seconds"),
        F.percentile("seconds", 0.5, F.col("n")).alias("median_seconds"), F.max("seconds").alias("longest_seconds"),
    )


def room_highlights(judged: DataFrame) -> DataFrame:
    """How often each room got at least as much time as every other room of the trip.

    This is ``time >= ALL (times of the trip's rooms)`` for each trip: one
    unknown stay leaves the trip's comparison open, so the trip doesn't count,
    nor does a trip of one room. ``judged`` holds accepted and rejected stays.
    """
    times = judged.where(F.col("trip_id").isNotNull()).groupBy("trip_id", "room_id").agg(
        F.sum("seconds").alias("seconds"), F.bool_and("accepted").alias("known")
    )
    trips = times.groupBy("trip_id").agg(
        F.max("seconds").alias("most"), F.bool_and("known").alias("known"), F.count("room_id").alias("rooms")
    ).where(F.col("known") & (F.col("rooms") > 1))
    won = F.col("seconds") == F.col("most")
    return times.select("trip_id", "room_id", "seconds").join(trips, "trip_id").groupBy("room_id").agg(
        F.count("*").alias("trips"), F.count_if(won).alias("wins"), (F.count_if(won) / F.count("*")).alias("share")
    )


def visitor_cohorts(trips: DataFrame) -> DataFrame:
    """How many visitors of each first month came again, by the number of months between.

    Trips of one visitor and month count once, so no visitor has more rows
    than the museum has months.
    """
    months = trips.select("visitor_id", F.trunc("started_at", "month").alias("month")).distinct()
    came = months.withColumn("cohort", F.min("month").over(Window.partitionBy("visitor_id")))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = came.groupBy("cohort", later.alias("months_later")).agg(F.count("*").alias("visitors"))
    # The first month has every visitor of its cohort.
    return counts.withColumn("share", F.col("visitors") / F.max("visitors").over(Window.partitionBy("cohort")))


def rooms_seen_together(stays: DataFrame, one_in: int = 200) -> DataFrame:
    """Sets of two or more rooms that at least one in ``one_in`` trips includes, with their lift.

    ``lift`` compares the share of trips with the one expected if visitors
    chose each room regardless of the others.
    """
    trips = stays.groupBy("trip_id").agg(F.collect_set("room_id").alias("rooms")).select("rooms").checkpoint()
    total = trips.count()
    # The bound is taken exactly below; the miner's own one is rounded.
    sets = FPGrowth(itemsCol="rooms", minSupport=0.999 / one_in).fit(trips).freqItemsets.select(
        F.array_sort("items").alias("rooms"), F.col("freq").alias("trips")
    ).where(F.col("trips") * one_in >= total).checkpoint()
    single = sets.where(F.size("rooms") == 1).select(F.get("rooms", F.lit(0)).alias("room"), (F.col("trips") / total).alias("own"))
    return (
        sets.where(F.size("rooms") > 1).select("rooms", "trips", F.explode("rooms").alias("room")).join(single, "room")
        .groupBy("rooms", "trips").agg(F.product("own").alias("by_chance"))
        .select("rooms", "trips", (F.col("trips") / total).alias("share"), (F.col("trips") / total / F.col("by_chance")).alias("lift"))
    )
