"""What changed over time: corrections the loads refused, room closures, and the dates of artists' works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import format_iso_date
from vitrine.operators.rules import normalize
from vitrine.plans.museum_spec import CLOSED, MUSEUM, ROOM_STATUSES, VISIT, VISITOR
from vitrine.spec import Field, TableSpec

ROOM_STATUS = TableSpec(
    "room_status",
    (
        Field("room_id"), Field("status"),
        Field("valid_from", kind="timestamp"), Field("valid_to", kind="timestamp"),
    ),
    key=(),
)

CORRECTED_TABLES = ("room", "movement", "artist", "visitor", "artwork", "sculpture", "painting")

#: Room periods are sent to every executor up to this number (under 20 MB), else joined by shuffle.
MOST_BROADCAST = 200_000


def refused_corrections(judged: Mapping[str, DataFrame]) -> DataFrame:
    """Kept and latest value of every column in which a record's last refused correction differs."""
    found = None
    for table in CORRECTED_TABLES:
        spec, rows = MUSEUM[table], judged[table]
        key, values = spec.key[0], [c for c in spec.columns if c not in spec.key]
        latest = (
            rows.where(F.col("reasons") == F.array(F.lit("primary_key")))
            .groupBy(key).agg(F.max(F.struct("seq", *values)).alias("latest"))
        )
        text = lambda side, c: (
            format_iso_date(F.col(f"{side}.{c}")) if spec.field(c).kind == "dmy_date" else F.col(f"{side}.{c}").cast("string")
        )
        columns = F.array(*(
            F.struct(F.lit(c).alias("column_name"), text("kept", c).alias("kept_value"), text("latest", c).alias("latest_value"))
            for c in values
        ))
        differing = (
            rows.where("accepted").select(key, F.struct(*values).alias("kept")).join(latest, key)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("record_key"), F.inline(columns))
            .where(~F.col("kept_value").eqNullSafe(F.col("latest_value")))
        )
        found = differing if found is None else found.unionByName(differing)
    return found


def visitor_tariff_changes(feed: DataFrame, visitors: DataFrame) -> DataFrame:
    """Visitors sent with several tariffs: the one kept, and the others in order of arrival."""
    sent = (
        normalize(feed, VISITOR).where(F.col("visitor_id").isNotNull() & F.col("tariff").isNotNull())
        .groupBy("visitor_id", "tariff").agg(F.min("seq").alias("first"))
        .groupBy("visitor_id").agg(F.sort_array(F.collect_list(F.struct("first", "tariff")))["tariff"].alias("sent"))
        .where(F.size("sent") > 1)
    )
    kept = visitors.select("visitor_id", F.col("tariff").alias("kept_tariff"))
    refused = F.filter("sent", lambda t: ~t.eqNullSafe(F.col("kept_tariff")))
    return sent.join(kept, "visitor_id", "left").select("visitor_id", "kept_tariff", refused.alias("refused_tariffs"))


def status_periods(statuses: DataFrame) -> DataFrame:
    """Each room's history without overlaps: room_id, since, until (null: no end), and the period in force.

    Of periods that overlap, the one that began last is in force, then the
    one of smallest seq.
    """
    periods = normalize(statuses, ROOM_STATUS).dropDuplicates(["seq"]).where(
        F.col("room_id").isNotNull() & F.col("valid_from").isNotNull() & F.col("status").isin(*ROOM_STATUSES)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    )
    changes = periods.select("room_id", F.explode(F.array("valid_from", "valid_to")).alias("since")).where(
        F.col("since").isNotNull()
    ).distinct()
    until = F.lead("since").over(Window.partitionBy("room_id").orderBy("since"))
    covers = (F.col("valid_from") <= F.col("since")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("since")))
    return (
        changes.withColumn("until", until).join(periods, "room_id").where(covers)
        .groupBy("room_id", "since", "until")
        .agg(F.max(F.struct("valid_from", -F.col("seq"), "valid_to", "status")).alias("period"))
        .select("room_id", "since", "until", "period.valid_from", "period.valid_to", "period.status")
    )


def room_status_timeline(statuses: DataFrame) -> DataFrame:
    """Each room's open and closed times without overlaps or gaps: room_id, starts_at, ends_at (null: no end), status.

    The status is null between two periods where none is in force.
    """
    by_time = Window.partitionBy("room_id").orderBy("since")
    stretches = status_periods(statuses).select("room_id", "since", "until", "status")
    following = F.lead("since").over(by_time)
    gap = F.when(F.col("until") < F.col("following"), F.struct(F.col("until").alias("since"), F.lit(None).cast("string").alias("status")))
    pieces = stretches.withColumn("following", following).withColumn(
        "ends_at", F.when(F.col("following").isNull(), F.col("until"))
    ).select("room_id", "ends_at", F.explode(F.array_compact(F.array(F.struct("since", "status"), gap))).alias("piece")).select(
        "room_id", "piece.*", "ends_at"
    )
    changes = pieces.withColumn("before", F.lag(F.struct("status")).over(by_time)).withColumn(
        "last_end", F.last("ends_at").over(by_time.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ).where(F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status")))
    return changes.select(
        "room_id", F.col("since").alias("starts_at"), F.coalesce(F.lead("since").over(by_time), F.col("last_end")).alias("ends_at"), "status"
    )


def room_visit_closures(visits: DataFrame, statuses: DataFrame) -> DataFrame:
    """Visits into rooms that were closed at that time, with the closure.

    The periods don't overlap, so a visit meets one at most and the visits
    need no shuffle where the closures are few.
    """
    closed = status_periods(statuses).where(F.col("status") == CLOSED).withColumnRenamed("room_id", "closed_room").checkpoint()
    closed = F.broadcast(closed) if closed.count() <= MOST_BROADCAST else closed
    during = (
        (F.col("room_id") == F.col("closed_room")) & (F.col("visited_at") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("visited_at") < F.col("until")))
    )
    return normalize(visits, VISIT).join(closed, during).select(
        "seq", "visitor_id", "room_id", "visited_at",
        F.col("valid_from").alias("closed_from"), F.col("valid_to").alias("closed_to"),
    ).dropDuplicates(["seq"])


def artist_career_span(artists: DataFrame, artworks: DataFrame) -> DataFrame:
    """Years of each artist's first and last dated work, and their age then where the dates allow one."""
    years = artworks.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    born, died = F.year("born_on"), F.year("died_on")
    age = lambda year: F.when((F.col(year) >= born) & (died.isNull() | (F.col(year) <= died)), F.col(year) - born)
    return artists.join(years, "artist_id", "left").select(
        "artist_id", "name", "first_year", "last_year",
        age("first_year").alias("age_first"), age("last_year").alias("age_last"),
    )


def movement_pioneers(artworks: DataFrame, artists: DataFrame) -> DataFrame:
    """The oldest dated works of each movement, ties kept, with their artists."""
    dated = artworks.where(F.col("movement").isNotNull() & F.col("year").isNotNull())
    oldest = dated.groupBy("movement").agg(F.min("year").alias("year"))
    return dated.join(oldest, ["movement", "year"]).join(
        artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left"
    ).select("movement", "artwork_id", "title", "year", "artist_name")
