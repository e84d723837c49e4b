"""What is known about each ticker, in order of days: dividends and splits, earnings
dates and company attributes, from the responses of all runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.json import json_array, json_object
from hearth.operators.unions import union_widening
from hearth.plans.snapshots.attributes import earnings_dates
from hearth.sources.tables import Tables

ACTION = "date STRING, dividends DOUBLE, stock_splits DOUBLE"
TIMELINE_COLUMNS = ["ticker", "day", "event", "dividends", "stock_splits", "info_item", "value"]


def _real_day(text: Column | str) -> Column:
    """A text written yyyy-MM-dd as a date; NULL if it isn't one."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def ticker_timeline(payloads: DataFrame) -> DataFrame:
    """One row per distinct event of a ticker, with the day of the first response that
    reports it (``first_seen``).

    An 'action' has dividends and stock splits, an 'attribute' has its name and value
    on the day it was fetched, and an 'earnings' date has only its day. Responses that
    can't be read and events without a real day give nothing. The events themselves
    are grouped, not the tickers, so a ticker with many events is no hot key.
    """
    def responses(kind: str) -> DataFrame:
        return payloads.where(F.col("kind") == kind)

    action = F.from_json("action", ACTION)
    actions = (responses("actions").select("ticker", "fetched_on", F.explode(json_array(F.col("payload"))).alias("action"))
               .where(F.col("action").startswith("{"))
               .select("ticker", "fetched_on", action.alias("action"))
               .select("ticker", "fetched_on", F.lit("action").alias("event"), _real_day("action.date").alias("day"),
                       "action.dividends", "action.stock_splits"))
    earnings = (responses("calendar").select("ticker", "fetched_on", F.explode(earnings_dates(F.col("payload"))).alias("date"))
                .select("ticker", "fetched_on", F.lit("earnings").alias("event"), _real_day("date").alias("day")))
    attributes = responses("info").select(
        "ticker", "fetched_on", F.lit("attribute").alias("event"), F.col("fetched_on").alias("day"),
        F.explode(json_object(F.col("payload"))).alias("info_item", "value"))
    return (union_widening([actions, earnings, attributes]).where(F.col("day").isNotNull())
            .groupBy(*TIMELINE_COLUMNS).agg(F.min("fetched_on").alias("first_seen")))


def ticker_timeline_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return ticker_timeline(Tables(spark, root).ticker_payloads)
