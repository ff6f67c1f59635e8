# The rows below are made up for the tests; their dirty values (padding, wrong case,
# impossible dates, unknown keys) are deliberate.

import datetime as dt

from pyspark.sql import functions as F

from vitrine.functions import (
    concat_text, empty_as_null, french_long_date, parse_dmy_date, parse_year, price_of,
    year_too_wide,
)
from vitrine.plans.museum_spec import TARIFF_PRICES


def test_parse_dmy_date(spark):
    cases = {
        "5-3-1925": dt.date(1925, 3, 5),
        "05-03-1925": dt.date(1925, 3, 5),
        "29-02-2000": dt.date(2000, 2, 29),
        "1-1-1200": dt.date(1200, 1, 1),
        "30-02-1890": None,
        "29-02-1900": None,
        "31-02-2020": None,
        "12-13-1900": None,
        "1890": None,
        "vers 1890": None,
        "1890-03-02": None,
        "005-3-1925": None,
        " 5-3-1925": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_dmy_date(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_parse_year(spark):
    cases = {"1890": (1890, False), "-44": (-44, False), "00042": (42, False),
             "10000": (None, True), "vers 1890": (None, False), "c.1750": (None, False),
             "XIXe": (None, False), "9999": (9999, False), "-": (None, False)}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {
        r["s"]: (r["y"], r["w"])
        for r in df.select("s", parse_year(F.col("s")).alias("y"),
                           year_too_wide(F.col("s")).alias("w")).collect()
    }
    assert got == cases


def test_french_long_date(spark):
    df = spark.createDataFrame([(dt.date(2022, 12, 4),), (dt.date(2025, 12, 7),),
                                (dt.date(2019, 8, 12),)], "d date")
    got = [r[0] for r in df.select(french_long_date("d")).collect()]
    assert got == ["dimanche 4 décembre 2022", "dimanche 7 décembre 2025", "lundi 12 août 2019"]


def test_price_of_and_unknown_categories(spark):
    df = spark.createDataFrame([("NORMAL",), ("ETUDIANT",), ("MINEUR",), ("ENFANT",),
                                ("SENIOR",), (None,)], "t string")
    got = [r[0] for r in df.select(price_of("t", TARIFF_PRICES)).collect()]
    assert got == [12, 10, 8, 0, 0, 0]


def test_concat_text_treats_null_as_empty(spark):
    df = spark.createDataFrame([("a", None, 3)], "a string, b string, n int")
    assert df.select(concat_text("a", "b", "n")).first()[0] == "a3"


def test_empty_as_null_keeps_spaces(spark):
    df = spark.createDataFrame([("",), (" ",), ("x",)], "s string")
    assert [r[0] for r in df.select(empty_as_null("s")).collect()] == [None, " ", "x"]
