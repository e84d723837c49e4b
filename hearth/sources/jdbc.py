"""Relational databases over JDBC: parallel range scans, keyed appends and
backup marks.

Callers pass the JDBC URL and connection options (user, password, driver);
nothing here loads credentials. Every read pushes its SQL to the database:
catalog views are filtered remotely, a preview's row limit is part of the
remote query, and a backup mark is one ``MAX`` computed by the database.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_bounds(low, high, parts: int) -> list[tuple]:
    """Split the closed range [low, high] of an integer column into at most
    ``parts`` half-open ranges ``[lo, hi)`` (the last one closed) of nearly
    equal width. Used to check how a scan will be split."""
    if low is None or high is None:
        return []
    parts = max(1, min(parts, high - low + 1))
    width, extra = divmod(high - low + 1, parts)
    out, lo = [], low
    for i in range(parts):
        hi = lo + width + (1 if i < extra else 0)
        out.append((lo, hi))
        lo = hi
    return out


def _reader(spark: SparkSession, url: str, options: Mapping[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def scan_query(spark: SparkSession, url: str, query: str,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """The rows of one SQL query, run by the database (one task)."""
    return _reader(spark, url, options).option("query", query).load()


def scan_ranges(spark: SparkSession, url: str, table_or_subquery: str, column: str,
                parts: int, options: Mapping[str, str] | None = None,
                bounds: tuple | None = None) -> DataFrame:
    """Read a table (or ``(subquery) alias``) in ``parts`` parallel range
    scans on an integer, date or timestamp ``column``. Bounds, when not
    given, come from one ``MIN``/``MAX`` query run by the database, so the
    ranges cover every row; rows with NULL in ``column`` land in the first
    range, as Spark's JDBC source arranges."""
    if bounds is None:
        probe = scan_query(spark, url,
                           f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table_or_subquery}",
                           options).first()
        bounds = (probe["lo"], probe["hi"]) if probe else (None, None)
    lo, hi = bounds
    reader = _reader(spark, url, options).option("dbtable", table_or_subquery)
    if lo is None or hi is None or parts <= 1:
        return reader.load()
    return (reader.option("partitionColumn", column)
                  .option("lowerBound", str(lo))
                  .option("upperBound", str(hi))
                  .option("numPartitions", str(parts))
                  .load())


def preview_query(table: str, n: int, order_by: Sequence[str] | None = None,
                  dialect: str = "ansi") -> str:
    """SQL for the first ``n`` rows of ``table``, limited by the database.
    ``dialect`` picks the limit syntax: ``ansi`` (FETCH FIRST), ``top``
    (SQL Server) or ``limit`` (PostgreSQL and friends)."""
    order = f" ORDER BY {', '.join(order_by)}" if order_by else ""
    if dialect == "top":
        return f"SELECT TOP {n} * FROM {table}{order}"
    if dialect == "limit":
        return f"SELECT * FROM {table}{order} LIMIT {n}"
    return f"SELECT * FROM {table}{order} FETCH FIRST {n} ROWS ONLY"


def read_mark(spark: SparkSession, url: str, table: str, column: str,
              options: Mapping[str, str] | None = None) -> dt.date | None:
    """The newest value of ``column`` in a remote backup table (None when
    empty); the database computes the maximum."""
    row = scan_query(spark, url, f"SELECT MAX({column}) AS mark FROM {table}", options).first()
    return None if row is None else row["mark"]


def append_new(df: DataFrame, url: str, table: str, keys: Sequence[str],
               options: Mapping[str, str] | None = None, mark_column: str | None = None,
               batch_size: int = 10000) -> int:
    """Append the rows of ``df`` whose key is not in the remote table yet,
    so that a retried run adds nothing. Only remote keys at or after the
    smallest ``mark_column`` value of ``df`` are read back when a mark column
    is given. Returns the number of rows written."""
    spark = df.sparkSession
    where = ""
    if mark_column is not None:
        first = df.agg(F.min(mark_column)).first()[0]
        if first is None:
            return 0
        where = f" WHERE {mark_column} >= '{first}'"
    stored = scan_query(spark, url, f"SELECT {', '.join(keys)} FROM {table}{where}", options)
    cond = [df[k].eqNullSafe(stored[k]) for k in keys]
    new = df.join(stored, cond, "left_anti").persist()
    try:
        written = new.count()
        if written:
            writer = new.write.format("jdbc").option("url", url).option("dbtable", table)
            writer = writer.option("batchsize", str(batch_size))
            for key, value in (options or {}).items():
                writer = writer.option(key, value)
            writer.mode("append").save()
        return written
    finally:
        new.unpersist()
