"""Parsing dates and instants held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted payment-time layouts, in the order they are tried: ISO-8601 with
# a zone (Z or an offset like +02:00), ISO with a space and no zone (UTC),
# and day/month/year with hours and minutes (UTC).
INSTANT_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ssXXX",
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy HH:mm",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c: str | Column) -> Column:
    """Date from 'year-month-day' text with 1- or 2-digit month and day.

    Anything else - surrounding spaces, other layouts, impossible dates
    such as 2022-02-30, NULL - gives NULL.
    """
    col = _col(c)
    well_formed = col.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    return F.when(well_formed, F.try_to_date(col, "yyyy-M-d"))


def parse_instant(c: str | Column, formats=INSTANT_FORMATS) -> Column:
    """Timestamp from text in any of ``formats``; NULL when none fits.

    Layouts without a zone are read in the session time zone, which the
    jobs set to UTC.
    """
    col = _col(c)
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(f)) for f in formats])
