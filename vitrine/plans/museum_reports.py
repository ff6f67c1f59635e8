"""Daily and monthly attendance and revenue of the museum, over accepted visits and visitors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.dates import FRENCH_WEEKDAYS, calendar_day, french_long_date
from vitrine.functions.text import concat_text
from vitrine.operators.metrics import (
    approx_distinct_per_group,
    calendar,
    daily_totals,
    distinct_per_group,
    entity_days,
    month_calendar,
    monthly_totals,
    priced_entity_days,
)
from vitrine.operators.relational import rank_descending, rows_with_max
from vitrine.plans.museum_spec import FIRST_DAY, LAST_DAY, TARIFF_PRICES

#: Columns of the stored daily report, keyed by day.
DAILY_REPORT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType(), False),
    T.StructField("day_label", T.StringType(), False),
    T.StructField("visitors", T.LongType(), False),
    T.StructField("revenue", T.LongType(), False),
    T.StructField("report_text", T.StringType(), False),
])

#: Sketch size of the distinct-visitor estimates: 2**14 registers, a relative
#: standard error near 0.8%, so a 5% error is six standard errors away.
APPROX_LG_K = 14


def visitor_days(visits: DataFrame, visitors: DataFrame) -> DataFrame:
    """Distinct (day, visitor) pairs with the visitor's tariff and price."""
    return priced_entity_days(visits, visitors, "visitor_id", "visited_at", "tariff", TARIFF_PRICES)


def report_days(
    spark: SparkSession, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY
) -> DataFrame:
    """The days a daily report covers."""
    return calendar(spark, first, last)


def daily_statistics_figures(
    visits: DataFrame, visitors: DataFrame, days: DataFrame
) -> DataFrame:
    """Per day of ``days``: distinct visitors and revenue (0 and 0 for an empty day).

    Both figures come from one aggregation over distinct (day, visitor) pairs;
    each visitor pays the tariff's price once a day, children pay 0, and a
    visitor unknown to ``visitors`` counts but pays 0.
    """
    return daily_totals(visitor_days(visits, visitors), days)


def daily_visitors(visits: DataFrame, visitors: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct visitors per day of ``days``; a visitor need not be known to ``visitors``."""
    counts = entity_days(visits, "visitor_id", "visited_at").groupBy("day").agg(F.count(F.lit(1)).alias("visitors"))
    return days.join(counts, "day", "left").select("day", F.coalesce("visitors", F.lit(0)).cast("long").alias("visitors"))


def daily_revenue(visits: DataFrame, visitors: DataFrame, days: DataFrame) -> DataFrame:
    """Ticket revenue per day."""
    return daily_statistics_figures(visits, visitors, days).select("day", "revenue")


def with_report_text(figures: DataFrame) -> DataFrame:
    """Add the French day label and the three report lines to daily figures."""
    label = french_long_date("day")
    return figures.select(
        "day",
        label.alias("day_label"),
        "visitors",
        "revenue",
        F.concat_ws(
            "\n",
            concat_text(F.lit("Statistiques du "), label, F.lit(":")),
            concat_text(F.lit("Nombre de visiteurs: "), F.col("visitors")),
            concat_text(F.lit("Recettes totales: "), F.col("revenue")),
        ).alias("report_text"),
    )


def daily_statistics(visits: DataFrame, visitors: DataFrame, days: DataFrame) -> DataFrame:
    """The daily report: day, French label, visitors, revenue and its three lines."""
    return with_report_text(daily_statistics_figures(visits, visitors, days))


def statistics_for_day(
    spark: SparkSession, visits: DataFrame, visitors: DataFrame, day: dt.date
) -> DataFrame:
    """The report of one day; only that day's visits are read (the filter is a pushed range)."""
    that_day = visits.where(calendar_day("visited_at") == F.lit(day))
    return daily_statistics(that_day, visitors, calendar(spark, day, day))


def monthly_statistics(
    spark: SparkSession, visits: DataFrame, visitors: DataFrame,
    first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY,
) -> DataFrame:
    """Per month: distinct visitors, visitor-days and revenue; empty months give zeros."""
    return monthly_totals(visitor_days(visits, visitors), month_calendar(spark, first, last), "visitor_id")


def daily_revenue_by_tariff(visits: DataFrame, visitors: DataFrame) -> DataFrame:
    """Per day and tariff with visitors: distinct visitors and their revenue."""
    return (
        visitor_days(visits, visitors)
        .groupBy("day", "tariff")
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.sum("price").cast("bigint").alias("revenue"),
        )
    )


def busiest_days_with_ties(visits: DataFrame, visitors: DataFrame, days: DataFrame) -> DataFrame:
    """The day or days with the most distinct visitors, every tie kept."""
    # The days are bounded by the calendar, so one window finds the maximum.
    return rows_with_max(daily_visitors(visits, visitors, days), "visitors", few_rows=True)


def room_daily_attendance(visits: DataFrame) -> DataFrame:
    """Distinct visitors per room and day with visits.

    Visitor and room are the key of accepted visits, so no visitor comes twice
    in a group and a plain count is exact. It shuffles a row for each room and
    day, not one for each visit.
    """
    return visits.groupBy("room_id", calendar_day("visited_at").alias("day")).agg(F.count("visitor_id").alias("visitors"))


def room_attendance_ranking(rooms: DataFrame, visits: DataFrame) -> DataFrame:
    """Rooms ranked by distinct visitors, ties sharing a rank.

    The visits are aggregated per room first; only the bounded set of rooms
    is ranked.
    """
    per_room = distinct_per_group(visits, ["room_id"], "visitor_id")
    counted = rooms.select("room_id", "name").join(per_room, "room_id", "left").select(
        "room_id", "name", F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors")
    )
    return rank_descending(counted, "visitors").select(
        "room_id", "name", "visitors", F.col("rank").cast("int")
    )


def daily_visitors_approx(
    visits: DataFrame, days: DataFrame, lg_config_k: int = APPROX_LG_K
) -> DataFrame:
    """Estimated distinct visitors per day; an empty day gives exactly 0."""
    per_day = visits.select("visitor_id", calendar_day("visited_at").alias("day"))
    est = approx_distinct_per_group(per_day, ["day"], "visitor_id", lg_config_k, "estimated_visitors")
    return days.join(est, "day", "left").select(
        "day", F.coalesce("estimated_visitors", F.lit(0.0)).alias("estimated_visitors")
    )


def room_visitors_approx(
    rooms: DataFrame, visits: DataFrame, lg_config_k: int = APPROX_LG_K
) -> DataFrame:
    """Estimated distinct visitors per room; a room with no visit gives exactly 0."""
    est = approx_distinct_per_group(visits, ["room_id"], "visitor_id", lg_config_k, "estimated_visitors")
    return rooms.select("room_id").join(est, "room_id", "left").select(
        "room_id", F.coalesce("estimated_visitors", F.lit(0.0)).alias("estimated_visitors")
    )


def weekday_attendance(visits: DataFrame, visitors: DataFrame, days: DataFrame) -> DataFrame:
    """Per weekday (1 Monday to 7 Sunday): calendar days, visitor-days, revenue and daily average.

    Built on the daily figures, so empty days count in the average with 0.
    """
    daily = daily_statistics_figures(visits, visitors, days)
    weekday = (F.weekday("day") + 1).alias("weekday")
    names = F.array(*[F.lit(w) for w in FRENCH_WEEKDAYS])
    return (
        daily.groupBy(weekday)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("visitors").cast("bigint").alias("visitor_days"),
            F.sum("revenue").cast("bigint").alias("revenue"),
        )
        .select(
            F.col("weekday").cast("int"),
            F.element_at(names, F.col("weekday")).alias("weekday_label"),
            "days", "visitor_days", "revenue",
            (F.col("visitor_days") / F.col("days")).alias("average_visitors"),
        )
    )
