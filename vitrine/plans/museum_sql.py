"""The daily routines as SQL functions callable by name.

``nbr_visite(date)`` gives a day's distinct visitors, ``recette_journee(date)``
its revenue, and ``statistiques(date)`` the day's report row. They are SQL
functions over a temporary view of distinct (day, visitor, price) rows, so a
query calling them per day is decorrelated by Spark into one aggregation and
a join, not run once per row. A timestamp argument is cast to its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.dates import FRENCH_MONTHS, FRENCH_WEEKDAYS
from vitrine.plans.museum_reports import visitor_days

VISITOR_DAYS_VIEW = "museum_visitor_days"
REPORT_DAYS_VIEW = "museum_report_days"


def _sql_array(words) -> str:
    return "array(" + ", ".join(f"'{w}'" for w in words) + ")"


def french_label_sql(arg: str) -> str:
    """SQL text of the French long date of ``arg``, as :func:`french_long_date` builds it."""
    return (
        f"concat_ws(' ', element_at({_sql_array(FRENCH_WEEKDAYS)}, weekday({arg}) + 1), "
        f"cast(day({arg}) AS STRING), element_at({_sql_array(FRENCH_MONTHS)}, month({arg})), "
        f"date_format({arg}, 'yyyy'))"
    )


def register_daily_routines(spark: SparkSession, visits: DataFrame, visitors: DataFrame) -> None:
    """Register the three routines over the given accepted visits and visitors."""
    visitor_days(visits, visitors).createOrReplaceTempView(VISITOR_DAYS_VIEW)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION nbr_visite(date_cible DATE) RETURNS BIGINT
        RETURN (SELECT count(DISTINCT visitor_id) FROM {VISITOR_DAYS_VIEW} WHERE day = date_cible)
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION recette_journee(date_cible DATE) RETURNS BIGINT
        RETURN (SELECT coalesce(sum(price), 0) FROM {VISITOR_DAYS_VIEW} WHERE day = date_cible)
    """)
    label = french_label_sql("date_cible")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION statistiques(date_cible DATE)
        RETURNS TABLE (day DATE, day_label STRING, visitors BIGINT, revenue BIGINT, report_text STRING)
        RETURN SELECT date_cible, {label}, nbr_visite(date_cible), recette_journee(date_cible),
               concat_ws(char(10),
                         concat('Statistiques du ', {label}, ':'),
                         concat('Nombre de visiteurs: ', cast(nbr_visite(date_cible) AS STRING)),
                         concat('Recettes totales: ', cast(recette_journee(date_cible) AS STRING)))
    """)


def daily_figures_by_sql(spark: SparkSession, days: DataFrame) -> DataFrame:
    """Per day of ``days``: visitors and revenue, by calling the routines from SQL text."""
    days.select("day").createOrReplaceTempView(REPORT_DAYS_VIEW)
    return spark.sql(
        f"SELECT day, nbr_visite(day) AS visitors, recette_journee(day) AS revenue "
        f"FROM {REPORT_DAYS_VIEW}"
    )
