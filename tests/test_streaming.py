"""Streams over a folder of visit files: micro-batches, restarts and redelivered copies."""

# The rows below are made up for the tests; their dirty values (padding, wrong case,
# impossible dates, unknown keys) are deliberate.

import datetime as dt
import os

from museum_feeds import data_dir, feed
from vitrine.plans import jobs
from vitrine.plans.museum_snapshot import REMOVAL
from vitrine.plans.museum_spec import MUSEUM

T = dt.datetime(2024, 3, 1, 10, 0, 0)
ROOMS = [(1, "SAL1", "Hall", "OUVERTE"), (2, "SAL2", "Galerie", "FERMEE")]
VISITORS = [(1, "V1", "NORMAL"), (2, "V2", "ENFANT"), (3, "V3", "ETUDIANT")]
AS_OF = dt.datetime(2026, 6, 30, 17, 45, 0)

PARTS = [
    [(1, "V1", "SAL1", T), (2, "V1", "SAL2", T), (3, "V2", "SAL1", T), (4, "", "SAL1", T)],
    [(5, "V1", "SAL1", T + dt.timedelta(days=3)), (6, "V3", "SAL2", AS_OF),
     (7, "V9", "SAL1", T), (2, "V1", "SAL2", T)],
    [(8, "V3", "SAL1", T - dt.timedelta(days=90)), (9, "V2", " SAL1", T),
     (1, "V1", "SAL1", T), (10, "V3", "SAL1", T + dt.timedelta(days=1))],
]


def _write_part(spark, folder, i):
    feed(spark, "visit", PARTS[i]).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _src(scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    return src


def test_stream_jobs_read_a_feed_of_one_file_or_of_many(spark, scratch):
    folder = f"{scratch}/feeds"
    for table in [*MUSEUM.tables, REMOVAL]:
        rows = spark.read.parquet(data_dir(f"sf0.001/{table.name}.parquet"))
        if table.name == "visit":
            rows = rows.where("seq % 4 = 0").repartition(3)
        rows.write.parquet(f"{folder}/{table.name}.parquet")
    for _ in range(2):
        want = sorted(map(str, jobs.load_visits(spark, folder).collect()))
        assert want and sorted(map(str, jobs.visit_load_stream(spark, folder).collect())) == want
        assert jobs.room_attendance_stream(spark, folder).count() > 0
        spark.read.parquet(data_dir("sf0.001/visit.parquet")).where("seq % 4 = 1").write.mode("append").parquet(f"{folder}/visit.parquet")
    assert jobs.daily_statistics_stream(spark, data_dir("sf0.001")).where("visitors > 0").count() > 0
