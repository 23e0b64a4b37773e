"""UTC calendar helpers that do not depend on the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; these work
on microseconds since the epoch, so a job gives the same days and hours on any
cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the whole UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
