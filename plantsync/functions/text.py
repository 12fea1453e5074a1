"""Text expressions: trimming, code keys and keyword tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as a JavaScript-style trim sees it: ASCII white space,
# every Unicode separator (spaces, line and paragraph separators) and the BOM.
_OUTER_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip all leading and trailing white space, tabs and Unicode spaces included.

    Spark's ``trim`` removes only the space character, so a regular expression
    is used instead.
    """
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """Trim, then turn the empty string into NULL."""
    return F.nullif(trim_text(c), F.lit(""))


def upper_text(c: Column | str) -> Column:
    return F.upper(_col(c))


def code_key(c: Column | str) -> Column:
    """A code as the ERP compares it: trailing spaces do not count."""
    return F.rtrim(_col(c))


def contains_text(c: Column | str, keyword: str) -> Column:
    """Case-insensitive ``LIKE '%keyword%'``; NULL text gives NULL."""
    return upper_text(c).contains(keyword.upper())


def keyword_filter(c: Column | str, include: Iterable[str], exclude: Iterable[str]) -> Column:
    """True when the text holds every ``include`` keyword and no ``exclude`` one.

    Case is ignored; accents and spacing count as written. NULL text is false.
    """
    cond = _col(c).isNotNull()
    for k in include:
        cond = cond & contains_text(c, k)
    for k in exclude:
        cond = cond & ~contains_text(c, k)
    return cond
