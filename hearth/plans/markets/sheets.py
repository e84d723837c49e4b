"""Import of a price history kept in a spreadsheet and exported as CSV."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans.markets.prices import PRICE_FIELDS
from hearth.sources.sinks import replace_table

CSV = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
BROKEN = "_broken_line"


def sheet_date(text: Column) -> Column:
    """A date written ``yyyy-MM-dd`` or ``M/d/yyyy``; NULL for any other text."""
    return (F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
             .when(text.rlike(r"\A\d{1,2}/\d{1,2}/\d{4}\z"), F.try_to_date(text, "M/d/yyyy")))


def price_sheet_import(spark: SparkSession, sheet: str, out_root: str) -> DataFrame:
    """Write the lines of ``sheet`` as the typed table ``price_history`` below
    ``out_root`` and return it. Column names come from the first line (each file
    of a split sheet repeats it), so their order is free. Lines with too many or
    few cells, or with a date or number that can't be read, go whole to the
    table ``rejected_lines``."""
    names = spark.read.csv(sheet, header=True, **CSV).columns
    missing = {"name", "date", *PRICE_FIELDS} - set(names)
    if missing:
        raise ValueError(f"the sheet has no column {', '.join(sorted(missing))}")
    schema = ", ".join(f"`{n}` STRING" for n in [*names, BROKEN])
    lines = spark.read.csv(sheet, schema=schema, header=True, columnNameOfCorruptRecord=BROKEN, **CSV)
    typed = [F.col(f).try_cast("double").alias(f) for f in PRICE_FIELDS]
    readable = F.col(BROKEN).isNull() & sheet_date(F.col("date")).isNotNull()
    for f in PRICE_FIELDS:
        readable = readable & (F.col(f).isNull() | F.col(f).try_cast("double").isNotNull())
    replace_table(lines.where(~readable), os.path.join(out_root, "rejected_lines"))
    path = replace_table(lines.where(readable).select("name", sheet_date(F.col("date")).alias("date"), *typed),
                         os.path.join(out_root, "price_history"))
    return spark.read.parquet(path)
