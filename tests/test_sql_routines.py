"""The daily routines called by name from SQL text."""

# The rows below are made up for the tests; their dirty values (padding, wrong case,
# impossible dates, unknown keys) are deliberate.

import datetime as dt

from vitrine.plans.museum_sql import register_daily_routines

VISITORS = [("V1", "NORMAL"), ("V2", "ENFANT"), ("V3", "MINEUR")]


def test_routines_by_name(spark):
    visitors = spark.createDataFrame(VISITORS, "visitor_id string, tariff string")
    visits = spark.createDataFrame(
        [("V1", "R1", dt.datetime(2022, 12, 4, 10)), ("V1", "R2", dt.datetime(2022, 12, 4, 11)),
         ("V3", "R1", dt.datetime(2022, 12, 4, 23, 59, 59))],
        "visitor_id string, room_id string, visited_at timestamp_ntz")
    register_daily_routines(spark, visits, visitors)
    row = spark.sql(
        "SELECT nbr_visite(DATE'2022-12-04') AS n, recette_journee(DATE'2022-12-04') AS r, "
        "nbr_visite(TIMESTAMP_NTZ'2022-12-04 18:30:00') AS n_ts, "
        "nbr_visite(DATE'2022-12-05') AS empty_n, recette_journee(DATE'2022-12-05') AS empty_r"
    ).first()
    assert (row["n"], row["r"], row["n_ts"], row["empty_n"], row["empty_r"]) == (2, 20, 2, 0, 0)
    report = spark.sql("SELECT * FROM statistiques(DATE'2022-12-04')").collect()
    assert len(report) == 1
    assert report[0]["day_label"] == "dimanche 4 décembre 2022"
    assert report[0]["report_text"] == (
        "Statistiques du dimanche 4 décembre 2022:\nNombre de visiteurs: 2\nRecettes totales: 20")
