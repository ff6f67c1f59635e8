"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_as_null(c: Column | str) -> Column:
    """The empty string becomes NULL; every other value, spaces included, is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != F.lit(""), c)


def longer_than(c: Column | str, width: int) -> Column:
    """True when the text has more than ``width`` characters (NULL stays NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.length(c) > F.lit(width)


def concat_text(*parts: Column | str) -> Column:
    """Concatenate texts and numbers, treating NULL as empty text.

    Spark's ``||`` returns NULL when any part is NULL; a report line should
    still print its other parts.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("", *[c.cast("string") for c in cols])
