"""Loading the museum's raw feeds into accepted and rejected rows.

Parents are judged before children and every child is checked against its
parents' *accepted* rows, so a child of a rejected parent is rejected too.
All of it is lazy: a query that needs accepted visits builds one plan that
judges visitors, rooms and visits, and Spark shares what the plan repeats.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.rules import accepted_rows, judge, rejected_rows
from vitrine.plans.museum_spec import LOAD_INSTANT, MUSEUM, checks_for
from vitrine.sources.feeds import read_feed
from vitrine.spec import Schema


class MuseumLoad:
    """Judged, accepted and rejected rows of the museum tables, built on demand.

    ``feeds`` maps table names to raw feed DataFrames (any subset; a table is
    judged only when asked for, with its ancestors).
    """

    def __init__(
        self,
        feeds: Mapping[str, DataFrame],
        as_of: dt.datetime = LOAD_INSTANT,
        schema: Schema = MUSEUM,
    ) -> None:
        self.feeds = dict(feeds)
        self.as_of = as_of
        self.schema = schema
        self._judged: dict[str, DataFrame] = {}

    @classmethod
    def from_dir(
        cls, spark: SparkSession, feed_dir: str, as_of: dt.datetime = LOAD_INSTANT
    ) -> MuseumLoad:
        """Read every museum feed of ``feed_dir`` with its declared schema."""
        return cls({t.name: read_feed(spark, feed_dir, t) for t in MUSEUM.tables}, as_of)

    def judged(self, table: str) -> DataFrame:
        """Every distinct record of a feed with ``accepted`` and ``reasons``."""
        if table not in self._judged:
            spec = self.schema[table]
            parents = {r.parent: self.accepted(r.parent) for r in spec.references}
            self._judged[table] = judge(
                self.feeds[table], spec, parents, checks_for(table, self.as_of)
            )
        return self._judged[table]

    def accepted(self, table: str) -> DataFrame:
        """The accepted table: sequence plus stored columns."""
        return accepted_rows(self.judged(table), self.schema[table])

    def rejected(self, table: str) -> DataFrame:
        """Rejected records of a table: table name, sequence and reasons."""
        return rejected_rows(self.judged(table), self.schema[table])

    def tables(self) -> dict[str, DataFrame]:
        """Every accepted table, by name."""
        return {name: self.accepted(name) for name in self.schema.names}
