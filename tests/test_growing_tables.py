"""Tables that grow by merges, batches and deliveries equal those made in one go. All records are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T
from vitrine.operators.metrics import entities_between, return_summary
from vitrine.plans.museum_spec import LOAD_INSTANT


MUSEUM_ROWS = {
    "room": [(1, "A", "x", "OUVERTE"), (2, "B", "x", "FERMEE"), (5, "B", "x", "OUVERTE"), (6, "C", None, "FERMEE")],
    "movement": [(1, "M", "p"), (2, "N", "p")],
    "artist": [(1, "R1", "n", "1-1-1900", "1-1-1800", "F"), (2, "R1", "n", "1-1-1800", "x", "F"), (3, "R1", "n", "1-1-1800", None, "F"), (4, "R2", "m", None, None, "F")],
    "visitor": [(1, "V1", "NORMAL"), (2, "V2", "SENIOR"), (3, "V2", "ENFANT"), (4, "V3", "NORMAL")],
    "artwork": [(1, "W1", "t", "1900", "1x1", "A", "R1", "M"), (2, "W1", "t", "1900", "1x1", None, "R2", None), (3, "W2", "t", "19000", "1x1", "B", None, None),
                (4, "W2", "t", "1900", "1x1", "B", None, "N"), (5, None, "t", "1900", "1x1", "C", None, "N")],
    "sculpture": [(1, "W1", "Bronze"), (2, "W2", "Bronze"), (3, "W2", "Bois"), (4, "W9", "Bois")],
    "painting": [(1, "W2", "Huile"), (2, "W1", None)],
    "visit": [(i, v, r, LOAD_INSTANT if i % 3 else LOAD_INSTANT - dt.timedelta(days=i)) for i, (v, r) in enumerate(
        [(v, r) for _ in range(2) for v in ("V1", "V2", "V3", None) for r in ("A", "B", "C")], 1)],
}


def test_a_return_summary_counts_the_people_of_any_period(spark):
    rng, start = random.Random(4), dt.date(2025, 1, 30)
    seen = [(f"V{rng.randrange(9)}", start + dt.timedelta(days=rng.randrange(12))) for _ in range(40)]
    rows = [(v, dt.datetime.combine(day, dt.time(12))) for v, day in seen] + [(None, dt.datetime(2025, 2, 1)), ("V1", None)]
    summary = return_summary(spark.createDataFrame(rows, "visitor_id string, visited_at timestamp_ntz"), "visitor_id", "visited_at").cache()
    for first, last in [(0, 11), (3, 3), (2, 7), (9, 11), (40, 50)]:
        first, last = start + dt.timedelta(days=first), start + dt.timedelta(days=last)
        assert entities_between(summary, first, last) == len({v for v, day in seen if first <= day <= last})
