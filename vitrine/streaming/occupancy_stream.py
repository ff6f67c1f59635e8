"""Who is in which room now, from the live feeds of entries and exits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.dates import calendar_day
from vitrine.operators.rules import normalize
from vitrine.plans.museum_spec import VISIT, ntz_literal
from vitrine.plans.museum_stays import STAY_FEED
from vitrine.sources.feeds import read_feed_stream


class RoomOccupancyStream:
    """Entries since the start of a day and all exits, each kept current by a stream of its own.

    Spark's file sink adds every micro-batch exactly once, also after a stop.
    The two feeds only meet when the occupancy is asked for, so it doesn't
    matter which runs ahead, nor whether a record is sent again.
    """

    def __init__(self, spark: SparkSession, out: str, since: dt.date) -> None:
        self.spark = spark
        self.out = out.rstrip("/")
        self.since = since
        self._schemas = {"entries": VISIT.feed_schema, "exits": T.StructType([STAY_FEED.feed_schema["seq"]])}

    def start(self, visits: str, stays: str, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
        """Start both streams; they stop once their folders are read. Starting again goes on from there."""
        entries = normalize(read_feed_stream(self.spark, visits, VISIT, None, max_files_per_trigger), VISIT).where(
            F.col("visitor_id").isNotNull() & F.col("room_id").isNotNull()
            & (F.col("visited_at") >= ntz_literal(dt.datetime.combine(self.since, dt.time())))
        )
        exits = read_feed_stream(self.spark, stays, STAY_FEED, None, max_files_per_trigger).select("seq")
        return [
            rows.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
            .option("checkpointLocation", f"{self.out}/checkpoint-{name}").start(f"{self.out}/{name}")
            for name, rows in (("entries", entries), ("exits", exits))
        ]

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._schemas[name]).parquet(f"{self.out}/{name}")

    def occupancy(self, as_of: dt.datetime) -> DataFrame:
        """room_id, how many are inside at ``as_of``, and since when the first of them."""
        now = ntz_literal(as_of)
        latest = (
            self._stored("entries")
            .where((F.col("visited_at") <= now) & (calendar_day("visited_at") == F.to_date(now)))
            .groupBy("visitor_id").agg(F.max(F.struct("visited_at", "seq", "room_id")).alias("visit")).select("visit.*")
        )
        # The exits are many and the day's visits few: cut the exits down to those visits first.
        left = self._stored("exits").join(latest.select("seq"), "seq", "left_semi")
        return latest.join(left, "seq", "left_anti").groupBy("room_id").agg(
            F.count("*").alias("inside"), F.min("visited_at").alias("longest_since")
        )
