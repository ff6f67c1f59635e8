"""Daily and monthly figures: one charge per visitor and day, zeros for empty days."""

# The rows below are made up for the tests; their dirty values (padding, wrong case,
# impossible dates, unknown keys) are deliberate.

import datetime as dt

from vitrine.operators.metrics import calendar
from vitrine.plans import museum_reports as r

VISITORS = [("V1", "NORMAL"), ("V2", "ENFANT"), ("V3", "MINEUR"), ("V4", "ETUDIANT")]


def _visits(spark, rows):
    return spark.createDataFrame(rows, "visitor_id string, room_id string, visited_at timestamp_ntz")


def test_daily_statistics_charges_once_per_day(spark):
    visitors = spark.createDataFrame(VISITORS, "visitor_id string, tariff string")
    visits = _visits(spark, [
        ("V1", "R1", dt.datetime(2022, 12, 4, 10, 0)), ("V1", "R2", dt.datetime(2022, 12, 4, 11, 0)),
        ("V2", "R1", dt.datetime(2022, 12, 4, 12, 0)), ("V3", "R1", dt.datetime(2022, 12, 4, 23, 59, 59)),
        ("V3", "R2", dt.datetime(2022, 12, 5, 0, 0, 0)), ("V9", "R1", dt.datetime(2022, 12, 5, 9, 0)),
    ])
    days = calendar(spark, dt.date(2022, 12, 3), dt.date(2022, 12, 5))
    got = {x["day"]: (x["visitors"], x["revenue"], x["day_label"], x["report_text"])
           for x in r.daily_statistics(visits, visitors, days).collect()}
    assert got[dt.date(2022, 12, 3)][:2] == (0, 0)
    assert got[dt.date(2022, 12, 4)] == (
        3, 20, "dimanche 4 décembre 2022",
        "Statistiques du dimanche 4 décembre 2022:\nNombre de visiteurs: 3\nRecettes totales: 20")
    # The visitor seen at 23:59:59 pays again one second later; unknown V9 counts and pays 0.
    assert got[dt.date(2022, 12, 5)][:2] == (2, 8)


def test_monthly_and_busiest_days(spark):
    visitors = spark.createDataFrame(VISITORS, "visitor_id string, tariff string")
    visits = _visits(spark, [
        ("V1", "R1", dt.datetime(2020, 1, 1, 10)), ("V1", "R1", dt.datetime(2020, 1, 2, 10)),
        ("V4", "R1", dt.datetime(2020, 1, 2, 10)), ("V2", "R1", dt.datetime(2020, 1, 3, 10)),
        ("V3", "R1", dt.datetime(2020, 1, 3, 10)),
    ])
    months = {x["month"]: (x["visitors"], x["visitor_days"], x["revenue"])
              for x in r.monthly_statistics(spark, visits, visitors, dt.date(2020, 1, 1),
                                            dt.date(2020, 2, 10)).collect()}
    assert months == {dt.date(2020, 1, 1): (4, 5, 12 + 12 + 10 + 0 + 8), dt.date(2020, 2, 1): (0, 0, 0)}
    days = calendar(spark, dt.date(2020, 1, 1), dt.date(2020, 1, 5))
    assert sorted(x["day"] for x in r.busiest_days_with_ties(visits, visitors, days).collect()) == \
        [dt.date(2020, 1, 2), dt.date(2020, 1, 3)]
    empty = r.busiest_days_with_ties(visits.limit(0), visitors, days)
    assert empty.count() == 5


def test_statistics_for_one_day_pushes_the_day_filter(spark):
    from museum_feeds import data_dir
    from vitrine.plans.museum_load import MuseumLoad

    m = MuseumLoad.from_dir(spark, data_dir("sf0.001"))
    one = r.statistics_for_day(spark, m.accepted("visit"), m.accepted("visitor"), dt.date(2025, 12, 7))
    rows = one.collect()
    assert len(rows) == 1 and rows[0]["day_label"] == "dimanche 7 décembre 2025"
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "visited_at" in plan and "PushedFilters" in plan


def test_approximate_counts_are_close(spark):
    from museum_feeds import data_dir
    from vitrine.plans.museum_load import MuseumLoad

    m = MuseumLoad.from_dir(spark, data_dir("sf0.01"))
    visits = m.accepted("visit")
    days = r.report_days(spark)
    exact = {x["day"]: x["visitors"] for x in r.daily_visitors(visits, m.accepted("visitor"), days).collect()}
    est = {x["day"]: x["estimated_visitors"] for x in r.daily_visitors_approx(visits, days).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        if n == 0:
            assert est[d] == 0.0
        else:
            assert abs(est[d] - n) <= 0.10 * n


def test_room_estimates_are_close(spark):
    from museum_feeds import data_dir
    from vitrine.plans.museum_load import MuseumLoad

    m = MuseumLoad.from_dir(spark, data_dir("sf0.01"))
    rooms, visits = m.accepted("room"), m.accepted("visit")
    exact = {x["room_id"]: x["visitors"] for x in r.room_attendance_ranking(rooms, visits).collect()}
    est = {x["room_id"]: x["estimated_visitors"] for x in r.room_visitors_approx(rooms, visits).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert (est[k] == 0.0) if n == 0 else abs(est[k] - n) <= 0.05 * n
