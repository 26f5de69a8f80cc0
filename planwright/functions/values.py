"""Parsing exported text values and reading period codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number, optionally signed, with surrounding white space.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text) -> Column:
    """The text read as a double; NULL for NULL, blank, 'n/a', comma decimals and the like.

    The pattern check keeps Spark-only spellings ('1d', 'NaN', hex) out, so every
    engine that reads plain numbers agrees on the result.
    """
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), F.trim(t, F.lit(" \t\n\r")).try_cast("double"))


def is_month(period) -> Column:
    """The monthly grain test of the wide build: a period code of exactly 7 characters."""
    return F.length(_col(period)) == 7


def year_of(period) -> Column:
    """First four characters of a period code."""
    return F.substring(_col(period), 1, 4)


def month_of(period) -> Column:
    """Last two characters of a period code."""
    return F.substring(_col(period), -2, 2)


def month_key(date) -> Column:
    """A date as 'YYYY-MM', comparable as text with month codes."""
    return F.date_format(_col(date), "yyyy-MM")


def add_months_key(month, n: int) -> Column:
    """The 'YYYY-MM' code n calendar months after a 'YYYY-MM' code."""
    return month_key(F.add_months(F.try_to_date(F.concat(_col(month), F.lit("-01"))), n))


def period_grain(period) -> Column:
    """Grain of a period code: month, year, ytd, ytg or other."""
    p = _col(period)
    return (
        F.when(F.length(p) == 7, F.lit("month"))
        .when(p.rlike(r"^[0-9]{4}$"), F.lit("year"))
        .when(p.endswith("_YTD"), F.lit("ytd"))
        .when(p.endswith("_YTG"), F.lit("ytg"))
        .otherwise(F.lit("other"))
    )
