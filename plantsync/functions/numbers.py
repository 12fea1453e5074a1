"""Numeric expressions: defaults, narrowing to storage types, percentages.

ANSI mode is on, so every narrowing uses ``try_cast``: an out-of-range value
becomes NULL (and can be reported) instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_default(c: Column | str, value) -> Column:
    """``ISNULL(c, value)``."""
    return F.coalesce(_col(c), F.lit(value))


def narrow(c: Column | str, type_name: str) -> Column:
    """Narrow to a storage type; NULL when the value does not fit.

    Casting a decimal or double to an integral type truncates toward zero.
    """
    return _col(c).try_cast(type_name)


def overflows(c: Column | str, type_name: str) -> Column:
    """True when a non-NULL value does not fit ``type_name``."""
    x = _col(c)
    return x.isNotNull() & x.try_cast(type_name).isNull()


def percent(part: Column | str, total: Column | str) -> Column:
    """``part * 100 / total`` rounded half up to two decimals; NULL when total is 0."""
    p = _col(part).cast("decimal(38,0)") * F.lit(100)
    t = F.nullif(_col(total).cast("decimal(38,0)"), F.lit(0))
    return F.round(F.try_divide(p, t), 2).cast("double")
