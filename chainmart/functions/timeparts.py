"""Calendar helpers for wall-clock (``timestamp_ntz``) times.

They use field extraction and date arithmetic only, so results never depend on the
session time zone (a time-zone round trip would move times inside a daylight-saving
gap or shift differences across it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: Column | str) -> Column:
    """The wall-clock hour containing ``ts``."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def week_start(ts: Column | str) -> Column:
    """The Monday (a date) of the week containing ``ts``."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))
