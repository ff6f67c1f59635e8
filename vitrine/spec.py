"""Declarative table descriptions: columns, keys, widths, domains and references.

A table spec is plain data. Loaders, audits, cascading deletes and table
creation all read the same spec, so a rule is stated once and enforced
everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

#: Column kinds. ``text`` stays a string; ``dmy_date`` is day-month-year text
#: read as a date; ``year`` is digit text read as an integer; ``timestamp`` is a
#: zone-less timestamp; ``long`` is a 64-bit integer.
KINDS = ("text", "dmy_date", "year", "timestamp", "long")


@dataclass(frozen=True)
class Field:
    """One column of a table, as the feed sends it and as the table stores it."""

    name: str
    kind: str = "text"
    width: int | None = None
    required: bool = False
    domain: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown column kind {self.kind!r}")

    @property
    def feed_type(self) -> T.DataType:
        """Type of the column in the raw feed."""
        return {
            "timestamp": T.TimestampNTZType(),
            "long": T.LongType(),
        }.get(self.kind, T.StringType())

    @property
    def stored_type(self) -> T.DataType:
        """Type of the column in the accepted table."""
        return {
            "dmy_date": T.DateType(),
            "year": T.IntegerType(),
            "timestamp": T.TimestampNTZType(),
            "long": T.LongType(),
        }.get(self.kind, T.StringType())


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child points at ``parent_key`` of ``parent``.

    With ``large`` both tables are too large to join row by row at little cost.
    """

    column: str
    parent: str
    parent_key: str
    large: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table: its columns, primary key and foreign keys.

    ``sequence`` names the feed column that orders records by arrival; the
    first valid record of a key wins. ``cluster_by`` names columns whose
    values should stay close together in stored files (a range partitioning
    at write time), so filters on them skip whole files.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    references: tuple[Reference, ...] = ()
    sequence: str = "seq"
    checks: tuple[str, ...] = field(default=())
    cluster_by: tuple[str, ...] = ()

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(f"{self.name} has no column {name!r}")

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def feed_schema(self) -> T.StructType:
        """Declared schema of the raw feed: the sequence plus every column."""
        return T.StructType(
            [T.StructField(self.sequence, T.LongType(), False)]
            + [T.StructField(f.name, f.feed_type, True) for f in self.fields]
        )

    @property
    def stored_schema(self) -> T.StructType:
        """Schema of the accepted table; key and required columns are not nullable."""
        return T.StructType(
            [T.StructField(self.sequence, T.LongType(), False)]
            + [
                T.StructField(f.name, f.stored_type, not (f.required or f.name in self.key))
                for f in self.fields
            ]
        )

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required or f.name in self.key]

    @property
    def widths(self) -> dict[str, int]:
        return {f.name: f.width for f in self.fields if f.width is not None}

    @property
    def domains(self) -> dict[str, tuple[str, ...]]:
        return {f.name: f.domain for f in self.fields if f.domain}


@dataclass(frozen=True)
class Schema:
    """A set of tables whose references form an acyclic graph."""

    tables: tuple[TableSpec, ...]

    def __getitem__(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [t.name for t in self.tables]

    def load_levels(self) -> list[list[str]]:
        """Table names in levels: the parents of every table are in levels before its own."""
        levels: list[list[str]] = []
        pending = {t.name: {r.parent for r in t.references} for t in self.tables}
        while pending:
            ready = sorted(n for n, parents in pending.items() if not parents & pending.keys())
            if not ready:
                raise ValueError(f"reference cycle among {sorted(pending)}")
            levels.append(ready)
            for n in ready:
                del pending[n]
        return levels

    def load_order(self) -> list[str]:
        """Table names with every parent before its children."""
        return [name for level in self.load_levels() for name in level]

    def children(self, parent: str) -> list[tuple[TableSpec, Reference]]:
        """Every (child table, reference) pair pointing at ``parent``."""
        return [
            (t, r) for t in self.tables for r in t.references if r.parent == parent
        ]
