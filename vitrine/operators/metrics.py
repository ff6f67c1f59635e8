"""Daily and monthly attendance metrics over event tables.

An event (a visit) belongs to an entity (a visitor) who belongs to a
category (a tariff) with a price. An entity seen on a day pays its price
once that day, however many events it has. Everything reduces to the
distinct (day, entity) pairs first, an aggregation Spark combines map-side,
so an entrance hall or a frequent visitor never puts all their rows in one
task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import calendar_day
from vitrine.functions.prices import price_of


def calendar(spark: SparkSession, first: dt.date, last: dt.date, col: str = "day") -> DataFrame:
    """One row per calendar day from ``first`` through ``last``."""
    n = (last - first).days + 1
    return spark.range(n).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(col))


def month_calendar(spark: SparkSession, first: dt.date, last: dt.date, col: str = "month") -> DataFrame:
    """One row per calendar month touching ``first`` through ``last``, as its first day."""
    n = (last.year - first.year) * 12 + (last.month - first.month) + 1
    start = first.replace(day=1)
    return spark.range(n).select(F.add_months(F.lit(start), F.col("id").cast("int")).alias(col))


def entity_days(events: DataFrame, entity: str, ts: str, day_col: str = "day") -> DataFrame:
    """Distinct (day, entity) pairs of events with a non-NULL entity and time."""
    return (
        events.where(F.col(entity).isNotNull() & F.col(ts).isNotNull())
        .select(calendar_day(ts).alias(day_col), F.col(entity))
        .distinct()
    )


def priced_entity_days(
    events: DataFrame,
    entities: DataFrame,
    entity: str,
    ts: str,
    category: str,
    prices: Mapping[str, int],
) -> DataFrame:
    """Distinct (day, entity) pairs with the entity's category and price.

    An entity missing from ``entities`` still counts, with a NULL category and
    price 0. The join runs on distinct pairs, not on raw events.
    """
    days = entity_days(events, entity, ts)
    cats = entities.select(entity, category)
    return days.join(cats, entity, "left").select(
        "day", entity, category, price_of(category, prices).alias("price")
    )


def daily_totals(
    priced_days: DataFrame,
    days: DataFrame,
    count_col: str = "visitors",
    revenue_col: str = "revenue",
) -> DataFrame:
    """Distinct entities and revenue per day of ``days``; a day with no event gives 0 and 0."""
    totals = priced_days.groupBy("day").agg(
        F.count(F.lit(1)).alias(count_col), F.sum("price").cast("bigint").alias(revenue_col)
    )
    return days.join(totals, "day", "left").select(
        "day",
        F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col),
        F.coalesce(F.col(revenue_col), F.lit(0)).cast("bigint").alias(revenue_col),
    )


def monthly_totals(priced_days: DataFrame, months: DataFrame, entity: str) -> DataFrame:
    """Per month: distinct entities, distinct entity-days and revenue; empty months give zeros."""
    totals = (
        priced_days.withColumn("month", F.trunc("day", "month"))
        .groupBy("month")
        .agg(
            F.countDistinct(entity).alias("visitors"),
            F.count(F.lit(1)).alias("visitor_days"),
            F.sum("price").cast("bigint").alias("revenue"),
        )
    )
    return months.join(totals, "month", "left").select(
        "month",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("visitors", "visitor_days", "revenue")
        ],
    )


def distinct_per_group(
    events: DataFrame, group: list[str], entity: str, count_col: str = "visitors"
) -> DataFrame:
    """Exact distinct entities per group."""
    return (
        events.where(F.col(entity).isNotNull())
        .groupBy(*group)
        .agg(F.countDistinct(entity).alias(count_col))
    )


def approx_distinct_per_group(
    events: DataFrame, group: list[str], entity: str, lg_config_k: int, count_col: str
) -> DataFrame:
    """Estimated distinct entities per group, from mergeable HyperLogLog sketches.

    Apache DataSketches HLL sketches (``hll_sketch_agg``) keep an exact list
    of hashed coupons while a group is small and switch to ``2**lg_config_k``
    registers as it grows, so small groups come out exact and large ones
    within about ``1.04 / sqrt(2**lg_config_k)`` relative standard error.
    Sketches merge map-side and do not depend on row order or partitioning,
    so the estimate costs one small buffer per group instead of a shuffle of
    every (group, entity) pair.
    """
    return (
        events.where(F.col(entity).isNotNull())
        .groupBy(*group)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(entity, lg_config_k))
             .cast("double").alias(count_col))
    )


def return_summary(events: DataFrame, entity: str, ts: str) -> DataFrame:
    """How many entities were seen on a day after having last been seen on an earlier one: day, previous, n.

    ``previous`` is null on an entity's first day. The summary has a row for
    each pair of days at most, however many entities there are, and tells how
    many different ones were seen in any period: each counts on its first day
    in the period, the one whose previous day lies before it.
    """
    days = entity_days(events, entity, ts)
    before = F.lag("day").over(Window.partitionBy(entity).orderBy("day"))
    return days.select("day", before.alias("previous")).groupBy("day", "previous").agg(F.count("*").alias("n"))


def entities_between(summary: DataFrame, first: dt.date, last: dt.date) -> int:
    """Different entities seen from ``first`` through ``last``, from a return summary."""
    within = F.col("day").between(F.lit(first), F.lit(last)) & (F.col("previous").isNull() | (F.col("previous") < F.lit(first)))
    return summary.where(within).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def entities_of_month_ranges(summary: DataFrame, first: dt.date, last: dt.date, count_col: str = "visitors") -> DataFrame:
    """Different entities of every range of calendar months within ``first`` through ``last``: from_month, to_month and their number."""
    month = lambda c: F.trunc(c, "month")
    start = F.greatest(F.coalesce(F.add_months(month("previous"), 1), F.lit(first.replace(day=1))), F.lit(first.replace(day=1)))
    # Somebody seen in a month counts in it for all ranges that begin after the month before it in which they were seen.
    newly = (
        summary.where(F.col("day").between(F.lit(first), F.lit(last))).select(month("day").alias("to_month"), start.alias("start"), "n")
        .where(F.col("start") <= F.col("to_month")).groupBy("start", "to_month").agg(F.sum("n").alias("n"))
        .select(F.explode(F.sequence("start", "to_month", F.expr("interval 1 month"))).alias("from_month"), "to_month", "n")
        .groupBy("from_month", "to_month").agg(F.sum("n").alias("n"))
    )
    months = month_calendar(summary.sparkSession, first, last, "from_month")
    ranges = months.select("from_month", F.explode(F.sequence("from_month", F.lit(last.replace(day=1)), F.expr("interval 1 month"))).alias("to_month"))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.join(newly, ["from_month", "to_month"], "left").select(
        "from_month", "to_month", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias(count_col)
    )
