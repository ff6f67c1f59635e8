"""Every job with reference SQL gives the same rows as DuckDB over the same feeds."""

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest

from museum_feeds import data_dir
from vitrine.plans import jobs
from vitrine.plans.reference_sql import reference_names, reference_sql

FEEDS = ["room", "movement", "artist", "visitor", "visit", "artwork", "sculpture", "painting", "removal", "stay", "room_status"]
# Streams and whole-database jobs write tables; they are checked here too, on the small folder.
NAMES = [n for n in reference_names() if hasattr(jobs, n)]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = data_dir(request.param)
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, folder, name):
    path, con = folder
    got = Counter(tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, path).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in con.execute(reference_sql(name)).fetchall())
    assert got == want
