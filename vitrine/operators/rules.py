"""Judge feed records against a table spec.

Every rule yields a boolean column; a record that breaks a rule gets the
rule's name in its ``reasons`` array. The record is accepted when ``reasons``
is empty. Rules run in three tiers:

1. row-local rules (``not_null``, ``width``, ``domain``, ``parse`` and custom
   checks such as a date order) in one projection;
2. references, as one left join per foreign key against the accepted parent
   keys, plus checks that need a parent column (a looked-up status); NULL
   references are spread over many partitions (see :mod:`lookup`). Of a large
   reference the distinct values without a parent may be looked for first, so
   that records meet these few and not all parents;
3. the primary key: among records that broke nothing else, the smallest
   sequence number of each key wins and later ones get ``primary_key``.

Tier 3 shuffles the records once, by their key. Records that broke a rule take
no part and are dealt by their sequence number, so unset or unknown keys never
gather in one task. Redelivered copies share their sequence number and all
their values; they meet there too, and one of them stays.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import parse_dmy_date
from vitrine.functions.numbers import is_digit_run, parse_year, year_too_wide
from vitrine.functions.text import empty_as_null, longer_than
from vitrine.operators.lookup import lookup
from vitrine.spec import TableSpec

NOT_NULL = "not_null"
WIDTH = "width"
DOMAIN = "domain"
PARSE = "parse"
FOREIGN_KEY = "foreign_key"
PRIMARY_KEY = "primary_key"


class Record:
    """Column accessors handed to a custom check."""

    def col(self, name: str) -> Column:
        """The typed value of a column of the record."""
        return F.col(name)

    def raw(self, name: str) -> Column:
        """The feed text of a column, after empty strings became NULL."""
        return F.col(_raw(name))

    def parent(self, reference_column: str, parent_column: str) -> Column:
        """A column of the parent row that ``reference_column`` points at (NULL if none)."""
        return F.col(_looked_up(reference_column, parent_column))


@dataclass(frozen=True)
class Check:
    """A custom rule: ``condition(record)`` is true when the record breaks it.

    ``parent_columns`` lists (reference column, parent column) pairs the
    condition reads through :meth:`Record.parent`. A NULL condition passes.
    """

    rule: str
    condition: Callable[[Record], Column]
    parent_columns: tuple[tuple[str, str], ...] = ()


def _raw(name: str) -> str:
    return f"__raw_{name}"


def _looked_up(reference_column: str, parent_column: str) -> str:
    return f"__parent_{reference_column}_{parent_column}"


def _breaks(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _any(conditions: Sequence[Column]) -> Column | None:
    out = None
    for c in conditions:
        c = _breaks(c)
        out = c if out is None else (out | c)
    return out


def normalize(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns from a feed, empty strings as NULL."""
    cols = [F.col(spec.sequence)]
    for f in spec.fields:
        c = F.col(f.name)
        cols.append((empty_as_null(c) if f.feed_type.typeName() == "string" else c).alias(f.name))
    return rows.select(*cols)


def typed_value(name: str, kind: str) -> Column:
    """The stored value of a normalized feed column."""
    c = F.col(name)
    if kind == "dmy_date":
        return parse_dmy_date(c)
    if kind == "year":
        return parse_year(c)
    return c


def row_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """Row-local rules of a spec over normalized feed columns, as (rule, breaks) pairs."""
    rules: list[tuple[str, Column]] = []
    required = [F.col(n).isNull() for n in spec.required]
    if required:
        rules.append((NOT_NULL, _any(required)))
    too_long = [longer_than(n, w) for n, w in spec.widths.items()
                if spec.field(n).kind == "text"]
    too_long += [year_too_wide(F.col(f.name)) for f in spec.fields if f.kind == "year"]
    if too_long:
        rules.append((WIDTH, _any(too_long)))
    outside = [F.col(n).isNotNull() & ~F.col(n).isin(list(values))
               for n, values in spec.domains.items()]
    if outside:
        rules.append((DOMAIN, _any(outside)))
    unreadable = []
    for f in spec.fields:
        c = F.col(f.name)
        if f.kind == "dmy_date":
            unreadable.append(c.isNotNull() & parse_dmy_date(c).isNull())
        elif f.kind == "year":
            unreadable.append(c.isNotNull() & ~is_digit_run(c))
    if unreadable:
        rules.append((PARSE, _any(unreadable)))
    return rules


def _flags(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the broken rules; most records break none, so the array is only put together for those that do."""
    none = F.array().cast("array<string>")
    if not rules:
        return none
    broken = F.array_compact(F.array(*[F.when(_breaks(cond), F.lit(rule)) for rule, cond in rules]))
    return F.when(_any([cond for _, cond in rules]), broken).otherwise(none)


def judge(
    rows: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame] | None = None,
    checks: Sequence[Check] = (),
    held_keys: DataFrame | None = None,
    settle: Callable[[str, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Judge every feed record; one output row per distinct sequence number.

    ``parents`` maps a parent table name to its accepted rows. ``held_keys``
    holds keys already taken by stored accepted rows: a record with such a key
    breaks the primary key even if it is the first valid one in ``rows``.
    ``settle(name, rows)`` writes rows and reads them back. With it, unknown
    values of large references are found first, and Spark knows their size when
    it joins them.

    Output: the sequence, every column with its stored type (NULL when it
    could not be read), ``accepted`` and the sorted ``reasons``.
    """
    parents = parents or {}
    seq = spec.sequence
    df = normalize(rows, spec)

    # Tier 1: row-local rules, evaluated on the feed text. Inside one select
    # the rules read the normalized input, while the outputs take stored types.
    df = df.select(
        F.col(seq),
        *[F.col(f.name).alias(_raw(f.name)) for f in spec.fields],
        *[typed_value(f.name, f.kind).alias(f.name) for f in spec.fields],
        _flags(row_rules(spec)).alias("__row_reasons"),
    )
    return _judge_tiers(df, spec, parents, checks, held_keys, settle)


def _judge_tiers(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    checks: Sequence[Check],
    held_keys: DataFrame | None,
    settle: Callable[[str, DataFrame], DataFrame] | None,
) -> DataFrame:
    seq = spec.sequence
    record = Record()

    # Tier 2: references and checks that read parent columns.
    wanted: dict[str, list[str]] = {}
    for chk in checks:
        for ref_col, parent_col in chk.parent_columns:
            wanted.setdefault(ref_col, []).append(parent_col)
    found_flags = []
    for ref in spec.references:
        if ref.parent not in parents:
            raise ValueError(f"{spec.name}.{ref.column} needs accepted {ref.parent} rows")
        key_alias = f"__key_{ref.column}"
        found = f"__found_{ref.column}"
        if ref.large and settle and ref.column not in wanted:
            keys = parents[ref.parent].select(F.col(ref.parent_key).alias(key_alias))
            sent = df.select(F.col(ref.column).alias(key_alias)).where(F.col(key_alias).isNotNull()).distinct()
            unknown = settle(f"unknown_{ref.column}", sent.join(keys, key_alias, "left_anti"))
            df = lookup(df, ref.column, unknown.withColumn(found, F.lit(False)), key_alias, seq)
            found_flags.append(~F.col(found))
            continue
        extra = [F.col(p).alias(_looked_up(ref.column, p)) for p in wanted.get(ref.column, [])]
        parent = parents[ref.parent].select(
            F.col(ref.parent_key).alias(key_alias), F.lit(True).alias(found), *extra
        )
        df = lookup(df, ref.column, parent, key_alias, seq)
        found_flags.append(F.col(ref.column).isNotNull() & F.col(found).isNull())
    later = []
    if found_flags:
        later.append((FOREIGN_KEY, _any(found_flags)))
    later += [(chk.rule, chk.condition(record)) for chk in checks]
    reasons = F.array_union(F.col("__row_reasons"), _flags(later)) if later else F.col("__row_reasons")
    df = df.withColumn("__reasons", reasons)

    # Tier 3: the first valid record of each key wins. Sound records have number 0, and others an odd one.
    key, sound = list(spec.key), F.col("__number") == 0
    df = df.withColumn("__number", F.when(F.size("__reasons") == 0, 0).otherwise(F.hash(seq).bitwiseOR(1)))
    free = sound
    if held_keys is not None:
        held = held_keys.select(*key, F.lit(0).alias("__number"), F.lit(True).alias("__held"))
        df = df.join(held, [*key, "__number"], "left")
        free = sound & F.col("__held").isNull()
    in_order = Window.partitionBy(*key, "__number").orderBy(seq)
    df = df.withColumns({"__place": F.row_number().over(in_order), "__previous": F.lag(seq).over(in_order)})
    df = df.where(~F.col("__previous").eqNullSafe(F.col(seq)))
    first = free & (F.col("__place") == 1)
    final = (
        F.when(~sound, F.array_sort(F.array_distinct("__reasons")))
        .when(first, F.col("__reasons")).otherwise(F.array(F.lit(PRIMARY_KEY)))
    )
    return df.select(
        seq,
        *[F.col(f.name).cast(f.stored_type).alias(f.name) for f in spec.fields],
        first.alias("accepted"),
        final.alias("reasons"),
    )


def accepted_rows(judged: DataFrame, spec: TableSpec) -> DataFrame:
    """The accepted table: accepted records with the sequence and stored columns."""
    return judged.where(F.col("accepted")).select(spec.sequence, *spec.columns)


def rejected_rows(judged: DataFrame, spec: TableSpec) -> DataFrame:
    """Rejected records: table name, sequence and reasons."""
    return judged.where(~F.col("accepted")).select(
        F.lit(spec.name).alias("table_name"), F.col(spec.sequence).alias("seq"), "reasons"
    )
