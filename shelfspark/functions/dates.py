"""Date expressions: day keys, text dates and Saturday-anchored weeks.

A day key counts days since 1970-01-01.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def day_key_to_date(day_key: Column | str) -> Column:
    """The calendar date of a day key."""
    return F.date_add(_epoch(), F.col(day_key) if isinstance(day_key, str) else day_key)


def date_to_day_key(date: Column | str) -> Column:
    """The day key (days since 1970-01-01) of a date."""
    return F.datediff(F.col(date) if isinstance(date, str) else date, _epoch())


def saturday_on_or_before(date: Column | str) -> Column:
    """The latest Saturday on or before ``date``; the weekly feed's anchor."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_sub(F.next_day(d, "SAT"), 7)


def yyyymmdd(date: Column | str) -> Column:
    """A date written as ``yyyyMMdd`` text."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "yyyyMMdd")


def parse_text_date(text: Column | str) -> Column:
    """A date from ``yyyy-MM-dd`` or ``yyyyMMdd`` text; null when empty or impossible.

    The text must match one form exactly (no surrounding spaces) and name a
    real calendar day, so ``20240230`` gives null.
    """
    t = F.col(text) if isinstance(text, str) else text
    dashed = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    compact = t.rlike(r"^[0-9]{8}\z")
    return (
        F.when(dashed, F.try_to_date(t, "yyyy-MM-dd"))
        .when(compact, F.try_to_date(t, "yyyyMMdd"))
    )


def calendar_date(day_key: int) -> date:
    """The calendar date of a day-key parameter."""
    return date(1970, 1, 1) + timedelta(days=day_key)


def day_key_of(d: date) -> int:
    """The day key of a date parameter."""
    return (d - date(1970, 1, 1)).days
