"""Clock and calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Widest offset of any civil time zone from UTC, in seconds (UTC+14).
_MAX_ZONE_OFFSET = 14 * 3600


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(epoch_seconds: ColumnOrName, tz: str = "UTC") -> Column:
    """Epoch seconds to the wall-clock time (``TIMESTAMP_NTZ``) in zone ``tz``.

    The repeated hour at a clock change falls into one bucket; fractions below
    a microsecond are truncated.
    """
    instant = F.timestamp_seconds(_col(epoch_seconds))
    return F.convert_timezone(None, F.lit(tz), instant.cast("timestamp_ntz"))


def day_of(ts: ColumnOrName) -> Column:
    return F.to_date(_col(ts))


def hour_of(ts: ColumnOrName) -> Column:
    return F.hour(_col(ts))


def start_of_day(day: ColumnOrName, tz: str = "UTC") -> Column:
    """Epoch seconds at which ``day`` begins in zone ``tz``."""
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(day).cast("timestamp_ntz"))
    return (F.unix_date(F.to_date(utc)).cast("bigint") * 86400
            + F.hour(utc) * 3600 + F.minute(utc) * 60 + F.second(utc))


def format_day(day: ColumnOrName) -> Column:
    """Day as ``yyyy/M/d`` without zero padding, e.g. ``2024/3/5``."""
    return F.date_format(_col(day), "yyyy/M/d")


def run_stamp(run_ts: dt.datetime | None = None) -> Column:
    """The run time: a fixed instant when given, else the query's start."""
    if run_ts is None:
        return F.current_timestamp()
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(run_ts).cast("timestamp")


def epoch_of_day(day: dt.date) -> float:
    """Epoch seconds of midnight UTC at the start of ``day``."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()


def epoch_window(day_from: dt.date | None, day_to: dt.date | None,
                 epoch_col: ColumnOrName) -> Column | None:
    """A loose literal bound on raw epoch seconds that covers local days
    ``day_from <= day < day_to`` in every zone.

    It lets Parquet skip row groups by min/max statistics; the exact day test
    on the converted time still runs afterwards.
    """
    c = _col(epoch_col)
    cond = None
    if day_from is not None:
        cond = c >= F.lit(epoch_of_day(day_from) - _MAX_ZONE_OFFSET - 3600)
    if day_to is not None:
        upper = c < F.lit(epoch_of_day(day_to) + _MAX_ZONE_OFFSET + 3600)
        cond = upper if cond is None else cond & upper
    return cond


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
