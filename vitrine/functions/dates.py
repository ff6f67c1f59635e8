"""Date expressions: day-month-year parsing, calendar days and French long dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One or two digits, hyphen, one or two digits, hyphen, four digits.
DMY_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"

#: French weekday names, Monday first.
FRENCH_WEEKDAYS = ("lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche")

#: French month names, January first.
FRENCH_MONTHS = (
    "janvier", "février", "mars", "avril", "mai", "juin",
    "juillet", "août", "septembre", "octobre", "novembre", "décembre",
)


def parse_dmy_date(c: Column) -> Column:
    """Day-month-year text (``5-3-1925`` or ``05-03-1925``) as a date.

    NULL unless the text has the exact shape and names a real proleptic
    Gregorian day, so ``30-02-1890``, ``1890`` and ISO text give NULL.
    """
    return F.when(c.rlike(DMY_SHAPE), F.try_to_date(c, "d-M-yyyy"))


def is_dmy_date(c: Column) -> Column:
    """True when the text is a valid day-month-year date."""
    return parse_dmy_date(c).isNotNull()


def calendar_day(ts: Column | str) -> Column:
    """Calendar day of a zone-less timestamp, time of day ignored."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)


def format_iso_date(d: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "yyyy-MM-dd")


def french_long_date(d: Column | str) -> Column:
    """A date in long French form, lower case: ``dimanche 4 décembre 2022``.

    The names come from fixed arrays, so the text does not depend on the JVM's
    locale data.
    """
    d = F.col(d) if isinstance(d, str) else d
    weekdays = F.array(*[F.lit(w) for w in FRENCH_WEEKDAYS])
    months = F.array(*[F.lit(m) for m in FRENCH_MONTHS])
    return F.concat_ws(
        " ",
        F.element_at(weekdays, F.weekday(d) + 1),
        F.dayofmonth(d).cast("string"),
        F.element_at(months, F.month(d)),
        F.date_format(d, "yyyy"),
    )
