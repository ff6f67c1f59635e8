"""Small feeds, loads of them, and the folders of test tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans.museum_load import MuseumLoad
from vitrine.plans.museum_spec import MUSEUM


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def feed(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """A raw feed of ``table`` from tuples in feed-schema order (seq first)."""
    return spark.createDataFrame(rows, MUSEUM[table].feed_schema)


def empty_feeds(spark: SparkSession) -> dict[str, DataFrame]:
    return {t.name: feed(spark, t.name, []) for t in MUSEUM.tables}


def load_of(spark: SparkSession, as_of: dt.datetime | None = None, **tables) -> MuseumLoad:
    """A MuseumLoad over small feeds; tables not given are empty."""
    feeds = empty_feeds(spark)
    for name, rows in tables.items():
        feeds[name] = feed(spark, name, rows)
    return MuseumLoad(feeds) if as_of is None else MuseumLoad(feeds, as_of)


def verdicts(df: DataFrame) -> dict[int, list[str]]:
    """seq -> reasons of a judged table."""
    return {r["seq"]: list(r["reasons"]) for r in df.collect()}
