"""Numeric text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An optional minus sign followed by at least one digit, nothing else.
DIGIT_RUN = r"^-?[0-9]+\z"


def is_digit_run(c: Column) -> Column:
    """True when the text is an optionally minus-signed run of digits."""
    return c.rlike(DIGIT_RUN)


def year_too_wide(c: Column, digits: int = 4) -> Column:
    """True for a digit run whose magnitude needs more than ``digits`` digits.

    Leading zeros do not count, so ``00042`` fits and ``10000`` does not.
    """
    significant = F.regexp_replace(F.regexp_replace(c, r"^-", ""), r"^0+(?=[0-9])", "")
    return is_digit_run(c) & (F.length(significant) > F.lit(digits))


def parse_year(c: Column, digits: int = 4) -> Column:
    """The year as an integer, or NULL when the text is not a digit run that fits."""
    return F.when(is_digit_run(c) & ~year_too_wide(c, digits), c.cast("int"))
