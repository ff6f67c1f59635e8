"""Questions about the collection and its visitors, over accepted museum tables.

Every function takes accepted DataFrames (as :class:`MuseumLoad` or a
stored snapshot gives them) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import calendar_day
from vitrine.functions.prices import price_of
from vitrine.operators.relational import divide, divide_by_each, frequent_groups, multi_valued, rows_of_top_groups
from vitrine.plans.museum_spec import TARIFF_PRICES


def sculptures_by_origin(
    sculptures: DataFrame, artworks: DataFrame, artists: DataFrame, suffix: str = "Afrique"
) -> DataFrame:
    """Sculptures whose artist's nationality ends with ``suffix`` (exact, case-sensitive).

    The suffix filter runs on the artists before the joins. Equal rows from
    different sculptures are all kept.
    """
    origin = artists.where(F.col("nationality").endswith(suffix)).select(
        "artist_id", F.col("name").alias("artist_name")
    )
    return (
        sculptures.select("artwork_id", "material")
        .join(artworks.select("artwork_id", "title", "artist_id"), "artwork_id")
        .join(origin, "artist_id")
        .select("title", "material", "artist_name")
    )


def frequent_movements(artworks: DataFrame, min_count: int = 2) -> DataFrame:
    """Movements carried by at least ``min_count`` artworks, largest first."""
    return frequent_groups(artworks, "movement", min_count, count_col="artworks").select(
        "movement", "artworks"
    )


def multi_movement_artists(artists: DataFrame, artworks: DataFrame) -> DataFrame:
    """Names of artists with works in at least two different non-NULL movements.

    Two qualifying artists who share a name give two rows.
    """
    keys = multi_valued(artworks, "artist_id", "movement")
    return artists.join(keys, "artist_id", "left_semi").select("name")


def fullest_room_artworks(artworks: DataFrame) -> DataFrame:
    """Titles of the artworks in the room or rooms holding the most artworks.

    Rooms are a fixed, small set, so the largest count is taken over the
    per-room counts in one window rather than by a second pass over artworks.
    """
    return rows_of_top_groups(artworks, "room_id", few_groups=True).select("title")


def visitors_of_all_rooms(visitors: DataFrame, visits: DataFrame) -> DataFrame:
    """Visitors who entered every room that anyone entered. Accepted visits have each visitor and room once."""
    return divide(
        visitors.select("visitor_id", "tariff"), visits, None,
        "visitor_id", "room_id", once=True,
    )


def visitors_of_every_room(
    visitors: DataFrame, visits: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Visitors who entered every room of the museum, visited or not. Accepted visits have each visitor and room once."""
    return divide(
        visitors.select("visitor_id", "tariff"), visits, rooms.select("room_id"),
        "visitor_id", "room_id", once=True,
    )


def unvisited_rooms(rooms: DataFrame, visits: DataFrame) -> DataFrame:
    """Rooms no visit has entered."""
    return rooms.join(visits.select("room_id").distinct(), "room_id", "left_anti").select(
        "room_id", "name", "status"
    )


def inactive_visitors(visitors: DataFrame, visits: DataFrame) -> DataFrame:
    """Visitors with no visit."""
    return visitors.join(visits.select("visitor_id").distinct(), "visitor_id", "left_anti").select(
        "visitor_id", "tariff"
    )


def returning_visitors(visitors: DataFrame, visits: DataFrame) -> DataFrame:
    """Visitors whose visits cover at least two calendar days, with first and last day."""
    per_visitor = (
        visits.select("visitor_id", calendar_day("visited_at").alias("day"))
        .groupBy("visitor_id")
        .agg(
            F.countDistinct("day").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .where(F.col("days") >= 2)
    )
    return visitors.select("visitor_id", "tariff").join(per_visitor, "visitor_id").select(
        "visitor_id", "tariff", "days", "first_day", "last_day"
    )


def visitor_history(visitors: DataFrame, visits: DataFrame) -> DataFrame:
    """Per visitor with visits: entries, rooms, days, first and last entry, and what they paid.

    A visitor pays the tariff's price once per calendar day. Rooms and days are
    collected as sets, which have few members, so that visits aren't copied for
    each count.
    """
    per_visitor = visits.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.size(F.collect_set("room_id")).cast("long").alias("rooms"),
        F.size(F.collect_set(calendar_day("visited_at"))).cast("long").alias("days"),
        F.min("visited_at").alias("first_visit"),
        F.max("visited_at").alias("last_visit"),
    )
    return (
        visitors.select("visitor_id", "tariff")
        .join(per_visitor, "visitor_id")
        .select(
            "visitor_id", "tariff", "entries", "rooms", "days", "first_visit", "last_visit",
            (F.col("days") * price_of("tariff", TARIFF_PRICES)).cast("bigint").alias("paid"),
        )
    )


def enriched_visits(visits: DataFrame, visitors: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each visit with its calendar day, the visitor's tariff and price, and the room's name and status."""
    return (
        visits.join(visitors.select("visitor_id", "tariff"), "visitor_id", "left")
        .join(
            rooms.select("room_id", F.col("name").alias("room_name"),
                         F.col("status").alias("room_status")),
            "room_id",
            "left",
        )
        .select(
            "seq", "visitor_id", "room_id", "visited_at",
            calendar_day("visited_at").alias("visit_day"),
            "tariff",
            price_of("tariff", TARIFF_PRICES).alias("price"),
            "room_name", "room_status",
        )
    )


def _subtype_flags(artworks: DataFrame, sculptures: DataFrame, paintings: DataFrame) -> DataFrame:
    """Artworks with ``has_sculpture`` and ``has_painting`` flags."""
    s = sculptures.select("artwork_id", F.lit(True).alias("has_sculpture")).distinct()
    p = paintings.select("artwork_id", F.lit(True).alias("has_painting")).distinct()
    return (
        artworks.join(s, "artwork_id", "left")
        .join(p, "artwork_id", "left")
        .withColumn("has_sculpture", F.coalesce("has_sculpture", F.lit(False)))
        .withColumn("has_painting", F.coalesce("has_painting", F.lit(False)))
    )


def audit_subtypes(artworks: DataFrame, sculptures: DataFrame, paintings: DataFrame) -> DataFrame:
    """Artworks that are both a sculpture and a painting, or neither."""
    flagged = _subtype_flags(artworks.select("artwork_id", "title"), sculptures, paintings)
    kind = (
        F.when(F.col("has_sculpture") & F.col("has_painting"), F.lit("both"))
        .when(~F.col("has_sculpture") & ~F.col("has_painting"), F.lit("neither"))
    )
    return flagged.select("artwork_id", "title", kind.alias("kind")).where(F.col("kind").isNotNull())


def _collection_profile(
    groups: DataFrame, group_key: str, artworks: DataFrame, sculptures: DataFrame,
    paintings: DataFrame,
) -> DataFrame:
    flagged = _subtype_flags(artworks.select("artwork_id", group_key, "artist_id"),
                             sculptures, paintings)
    per_group = (
        flagged.where(F.col(group_key).isNotNull())
        .groupBy(group_key)
        .agg(
            F.count(F.lit(1)).alias("artworks"),
            F.countDistinct("artist_id").alias("artists"),
            F.count(F.when(F.col("has_sculpture"), 1)).alias("sculptures"),
            F.count(F.when(F.col("has_painting"), 1)).alias("paintings"),
        )
    )
    out = groups.join(per_group, group_key, "left")
    for c in ("artworks", "artists", "sculptures", "paintings"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


def movement_summary(
    movements: DataFrame, artworks: DataFrame, sculptures: DataFrame, paintings: DataFrame
) -> DataFrame:
    """Per movement: period, artworks, distinct artists, sculptures and paintings."""
    return _collection_profile(
        movements.select("movement", "period"), "movement", artworks, sculptures, paintings
    ).select("movement", "period", "artworks", "artists", "sculptures", "paintings")


def room_collection_summary(
    rooms: DataFrame, artworks: DataFrame, sculptures: DataFrame, paintings: DataFrame
) -> DataFrame:
    """Per room: artworks, sculptures, paintings and distinct artists on show."""
    return _collection_profile(
        rooms.select("room_id", "name", "status"), "room_id", artworks, sculptures, paintings
    ).select("room_id", "name", "status", "artworks", "sculptures", "paintings", "artists")


def artwork_catalog(
    artworks: DataFrame, rooms: DataFrame, artists: DataFrame, movements: DataFrame,
    sculptures: DataFrame, paintings: DataFrame,
) -> DataFrame:
    """Each artwork with its room, artist, movement and subtype details side by side."""
    return (
        artworks.select("artwork_id", "title", "year", "dimensions", "room_id", "artist_id", "movement")
        .join(rooms.select("room_id", F.col("name").alias("room_name"),
                           F.col("status").alias("room_status")), "room_id", "left")
        .join(artists.select("artist_id", F.col("name").alias("artist_name"), "nationality"),
              "artist_id", "left")
        .join(movements.select("movement", "period"), "movement", "left")
        .join(sculptures.select("artwork_id", "material"), "artwork_id", "left")
        .join(paintings.select("artwork_id", "technique"), "artwork_id", "left")
        .select(
            "artwork_id", "title", "year", "dimensions", "room_id", "room_name", "room_status",
            "artist_id", "artist_name", "nationality", "movement", "period", "material", "technique",
        )
    )


def artist_summary(
    artists: DataFrame, artworks: DataFrame, sculptures: DataFrame, paintings: DataFrame
) -> DataFrame:
    """Per artist: artworks, rooms and movements they appear in, sculptures and paintings.

    Artists with no artwork appear with zeros.
    """
    flagged = _subtype_flags(
        artworks.select("artwork_id", "artist_id", "room_id", "movement"), sculptures, paintings
    )
    per_artist = (
        flagged.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("artworks"),
            F.countDistinct("room_id").alias("rooms"),
            F.countDistinct("movement").alias("movements"),
            F.count(F.when(F.col("has_sculpture"), 1)).alias("sculptures"),
            F.count(F.when(F.col("has_painting"), 1)).alias("paintings"),
        )
    )
    out = artists.select("artist_id", "name", "nationality").join(per_artist, "artist_id", "left")
    for c in ("artworks", "rooms", "movements", "sculptures", "paintings"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


def artist_full_views(artists: DataFrame, artworks: DataFrame, visits: DataFrame) -> DataFrame:
    """For each artist with works on show, the number of rooms they hang in and the visitors who have seen them all."""
    views = divide_by_each(artworks, visits, "artist_id", "visitor_id", "room_id")
    return artists.select("artist_id", "name").join(views, "artist_id").select(
        "artist_id", "name", F.col("n_items").alias("rooms"), F.col("n_keys").alias("visitors")
    )
