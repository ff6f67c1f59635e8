"""Scalar column expressions built from Spark's own functions (no Python UDFs)."""

from vitrine.functions.dates import (
    calendar_day,
    format_iso_date,
    french_long_date,
    is_dmy_date,
    parse_dmy_date,
)
from vitrine.functions.numbers import is_digit_run, parse_year, year_too_wide
from vitrine.functions.prices import price_of
from vitrine.functions.text import concat_text, empty_as_null, longer_than

__all__ = [
    "calendar_day",
    "concat_text",
    "empty_as_null",
    "format_iso_date",
    "french_long_date",
    "is_digit_run",
    "is_dmy_date",
    "longer_than",
    "parse_dmy_date",
    "parse_year",
    "price_of",
    "year_too_wide",
]
