"""The monthly snapshot run: append stock and fund attributes to their
histories, replace the actions and earnings tables, set aside bad responses,
and report the rows each target received."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.time import as_date
from hearth.plans.snapshots.attributes import (DEFAULT_RUN_DATE, FUND_ITEMS, STOCK_ITEMS,
                                               corporate_actions_refresh,
                                               earnings_calendar_refresh, fund_info_snapshot,
                                               payload_quarantine, stock_info_snapshot)
from hearth.session import fresh_folder
from hearth.sources.sinks import append_new_rows, replace_table
from hearth.sources.tables import Tables

REPORT_SCHEMA = "target STRING, mode STRING, rows_written BIGINT"
TARGETS = ("stock_info", "fund_info", "actions", "calendar", "quarantine")


def monthly_info_run(tickers: DataFrame, payloads: DataFrame, out_root: str,
                     run_date=DEFAULT_RUN_DATE, stock_items=tuple(STOCK_ITEMS),
                     fund_items=tuple(FUND_ITEMS)) -> DataFrame:
    """Write one month's snapshots below ``out_root`` (one table folder per
    target) and return the report. Attribute histories take every returned
    row (an item listed twice is meant to appear twice) of tickers that have
    none for the date yet, so a month run again adds nothing; actions and earnings
    are replaced by a new version; bad responses are appended to the
    quarantine table once each."""
    spark = payloads.sparkSession
    day = F.lit(as_date(run_date))
    run = payloads.where(F.col("fetched_on") == day)
    path = {t: os.path.join(out_root, t) for t in TARGETS}
    report = [
        ("stock_info", "append",
         append_new_rows(stock_info_snapshot(tickers, run, stock_items, run_date), path["stock_info"],
                         ["ticker", "date"], within=F.col("date") == day)),
        ("fund_info", "append",
         append_new_rows(fund_info_snapshot(tickers, run, fund_items, run_date), path["fund_info"],
                         ["ticker", "date"], within=F.col("date") == day)),
    ]
    for target, rows in [("actions", corporate_actions_refresh(tickers, run, run_date)),
                         ("calendar", earnings_calendar_refresh(tickers, run, run_date))]:
        written = replace_table(rows, path[target])
        report.append((target, "replace", spark.read.schema(rows.schema).parquet(written).count()))
    append_new_rows(payload_quarantine(run), path["quarantine"], within=F.col("fetched_on") == day)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def monthly_info_run_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the month on the landed tables; output goes to a fresh folder below
    the session's work folder unless ``out_root`` is given."""
    t = Tables(spark, root)
    return monthly_info_run(t.ticker_list, t.ticker_payloads,
                            out_root or fresh_folder(spark, "monthly-info"))
