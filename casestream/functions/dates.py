"""Date parsing for the extract's text dates. All parses are lenient: unreadable text gives null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_first_date(col: Column | str) -> Column:
    """Day-first ``d/M/yyyy`` text (leading zeros optional) to a date; anything else is null.

    Impossible dates (``31/02/2015``), other layouts (``2016-03-04``), surrounding text and
    blanks all give null.
    """
    return F.try_to_date(F.col(col) if isinstance(col, str) else col, "d/M/yyyy")


def day_month_name_date(col: Column | str) -> Column:
    """``20feb2014``-style text (day, English three-letter month in any case, year) to a date."""
    return F.try_to_date(F.col(col) if isinstance(col, str) else col, "dMMMyyyy")


def years_before(date: Column, years: int) -> Column:
    """Calendar years before ``date``; 29 February lands on 28 February."""
    return F.add_months(date, -12 * years)


def first_of_year(year: Column) -> Column:
    """1 January of ``year`` (null stays null)."""
    return F.make_date(year, F.lit(1), F.lit(1))
