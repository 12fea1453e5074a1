"""Date expressions: ISO text for storage, strict parsing, retention cutoffs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantsync.functions.text import trim_text

EPOCH_TEXT = "1970-01-01"
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """The calendar date of a timestamp as ``yyyy-MM-dd`` text; NULL becomes 1970-01-01."""
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd"), F.lit(EPOCH_TEXT))


def parse_iso_date(c: Column | str) -> Column:
    """Parse stored ``yyyy-MM-dd`` text strictly.

    Outer white space is ignored. Anything else - another layout, an
    impossible day such as 2024-02-30, a time part, blank text or NULL -
    gives NULL, so such rows can be kept and reported rather than guessed.
    """
    t = trim_text(_col(c))
    return F.when(t.rlike(_ISO_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))


def due_date_problem(c: Column | str) -> Column:
    """Why stored date text cannot be read: ``blank``, ``malformed`` or NULL when fine.

    A NULL value is not a problem of the text; it is reported as NULL.
    """
    x = _col(c)
    t = trim_text(x)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(t == "", F.lit("blank"))
        .when(parse_iso_date(x).isNull(), F.lit("malformed"))
    )


def months_before(as_of: dt.date | str, months: int) -> Column:
    """``as_of`` minus ``months`` calendar months, clamped to the month's end."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.add_months(F.lit(as_of), -months)
