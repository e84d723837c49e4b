"""Tables whose months are replaced one by one.

A landed table stays as it is. A replacement writes only the months that it changes,
as a new folder below a root of its own, named for its number and its months:
``000002_2024-02_2024-03/month=2024-02``. Of every month, readers take the newest
finished folder, and months never replaced come from the landed table. So nothing is
overwritten, and what a replacement costs doesn't grow with the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.time import as_date
from hearth.sources.sinks import finished_folders, path_exists


def months_between(day_from: dt.date, day_to: dt.date) -> list[str]:
    """The months, as yyyy-MM, that the days ``day_from <= day < day_to`` touch."""
    first, last = (12 * d.year + d.month - 1 for d in (day_from, day_to - dt.timedelta(days=1)))
    return [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(first, last + 1)]


def _replacements(spark: SparkSession, root: str) -> dict[str, str]:
    """Month -> the newest finished folder that replaced it."""
    found = {}
    for name in finished_folders(spark, root):
        _, first, last = name.split("_")
        days = dt.date.fromisoformat(f"{first}-01"), dt.date.fromisoformat(f"{last}-02")
        found |= {month: f"{root.rstrip('/')}/{name}/month={month}" for month in months_between(*days)}
    return found


def with_months(landed: DataFrame, root: str, day_col: str, months: list[str] | None = None) -> DataFrame:
    """The landed table with its replaced months, or only some ``months`` of it."""
    spark = landed.sparkSession
    replaced = _replacements(spark, root)
    rest = landed.where(~F.coalesce(_in_months(day_col, list(replaced)), F.lit(False)))
    if months is not None:
        rest = rest.where(_in_months(day_col, months))
        replaced = {month: path for month, path in replaced.items() if month in months}
    # A month that was replaced by nothing has no folder.
    paths = [path for path in replaced.values() if path_exists(spark, path)]
    return rest.unionByName(spark.read.schema(landed.schema).parquet(*paths)) if paths else rest


def _in_months(day_col: str, months: list[str]) -> Column:
    """Whether a day lies in one of the months, as ranges of days that scans can prune by."""
    inside = F.lit(False)
    for month in months:
        first = dt.date.fromisoformat(f"{month}-01")
        after = (first + dt.timedelta(days=31)).replace(day=1)
        inside = inside | ((F.col(day_col) >= F.lit(first)) & (F.col(day_col) < F.lit(after)))
    return inside


def replace_days(landed: DataFrame, rows: DataFrame, root: str, day_col: str, day_from, day_to) -> DataFrame:
    """Make ``rows`` all that the days ``day_from <= day < day_to`` hold, and return
    these days as stored. Days without new rows end up empty; other days and rows
    without a day stay. Only the months of these days are read and written."""
    spark, day_from, day_to = landed.sparkSession, as_date(day_from), as_date(day_to)
    months = months_between(day_from, day_to)
    day = F.col(day_col)
    inside = (day >= F.lit(day_from)) & (day < F.lit(day_to))
    kept = with_months(landed, root, day_col, months).where(~inside)
    taken = finished_folders(spark, root, unfinished=True)
    number = int(taken[-1].split("_")[0]) + 1 if taken else 1
    path = f"{root.rstrip('/')}/{number:06d}_{months[0]}_{months[-1]}"
    (kept.unionByName(rows.select(*landed.columns)).withColumn("month", F.date_format(day_col, "yyyy-MM"))
         .repartition("month").write.mode("errorifexists").partitionBy("month").parquet(path))
    return with_months(landed, root, day_col, months).where(inside)
