"""Turning raw state text into readings.

The recorder stores every state as text. Runtime sensors report hours so far
today (signed decimals, white space tolerated); temperature sensors must hold a
plain unsigned decimal between 0 and 150. Anything else is set aside.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.numeric import (EXACT, is_signed_decimal, is_unsigned_decimal,
                                      unsigned_within_0_150)
from hearth.functions.text import trim_space
from hearth.functions.time import day_of, epoch_window, hour_of, local_time
from hearth.operators.filters import is_sentinel

# Sensors whose state is runtime hours so far today.
RUNTIME_IDS = (1, 2, 3, 4, 5)
# Sensors whose state is a temperature in degrees Fahrenheit.
TEMPERATURE_IDS = (21, 23, 30, 36, 45, 70, 237, 257, 263)

# The reporting day of the sample backups and the fixed stamp of its run.
DEFAULT_AS_OF = dt.date(2024, 3, 31)
DEFAULT_RUN_TS = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def rejection_reason(state: Column) -> Column:
    """Why a state is not a valid temperature reading, or NULL when it is.

    Checked in order: a missing value or sentinel text, text that is not a
    plain unsigned decimal, a value outside [0, 150].
    """
    return (F.when(is_sentinel(state), F.lit("missing"))
             .when(~is_unsigned_decimal(state), F.lit("not_numeric"))
             .when(~unsigned_within_0_150(state), F.lit("out_of_range")))


def is_valid_temperature(state: Column) -> Column:
    return is_unsigned_decimal(state) & unsigned_within_0_150(state)


def runtime_value(state: Column) -> Column:
    """The runtime reading of a state, NULL when the trimmed text is not a
    signed decimal."""
    trimmed = trim_space(state)
    return F.when(is_signed_decimal(trimmed), trimmed.try_cast(EXACT))


def with_local_day(df: DataFrame, tz: str, with_hour: bool = False,
                   ts_col: str = "last_updated_ts") -> DataFrame:
    local = local_time(ts_col, tz)
    df = df.withColumn("day", day_of(local))
    if with_hour:
        df = df.withColumn("hour", hour_of(local))
    return df


def in_days(df: DataFrame, day_from: dt.date | None, day_to: dt.date | None,
            ts_col: str = "last_updated_ts") -> DataFrame:
    """Keep ``day_from <= day < day_to`` (either end optional).

    A loose literal bound on the raw epoch column goes first so that the
    Parquet scan can skip row groups; the exact test uses the local day.
    """
    loose = epoch_window(day_from, day_to, ts_col)
    if loose is not None:
        df = df.where(loose)
    if day_from is not None:
        df = df.where(F.col("day") >= F.lit(day_from))
    if day_to is not None:
        df = df.where(F.col("day") < F.lit(day_to))
    return df


def newest(df: DataFrame, col: str):
    """The largest value of ``col`` (NULL for an empty table) as a Python value.

    One aggregate row reaches the driver; turning the mark into a literal lets
    the scan of the log prune by it.
    """
    return df.agg(F.max(col).alias("m")).first()["m"]


def temperature_readings(states: DataFrame, ids=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid temperature readings: state_id, metadata_id, last_updated_ts, the
    columns in ``keep``, value."""
    df = states.select("state_id", "metadata_id", "state", "last_updated_ts", *keep)
    if ids is not None:
        df = df.where(F.col("metadata_id").isin(list(ids)))
    return (df.where(is_valid_temperature(F.col("state")))
              .select("state_id", "metadata_id", "last_updated_ts", *keep,
                      F.col("state").try_cast(EXACT).alias("value")))


def runtime_readings(states: DataFrame, ids=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Numeric runtime states: state_id, metadata_id, last_updated_ts, the columns
    in ``keep``, value."""
    df = states.select("state_id", "metadata_id", "state", "last_updated_ts", *keep)
    if ids is not None:
        df = df.where(F.col("metadata_id").isin(list(ids)))
    return (df.withColumn("value", runtime_value(F.col("state")))
              .where(F.col("value").isNotNull())
              .select("state_id", "metadata_id", "last_updated_ts", *keep, "value"))
