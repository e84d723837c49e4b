"""Studies over the stored price history: risk figures, prices with the company
figures known at the time, and closes adjusted for dividends and splits.

What is looked up per instrument (its responses, its dividends and splits) is
at most one entry a day, so it is gathered into one short row per name. The
history itself is joined to those rows and never sorted by instrument as a
whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.json import STRICT_JSON, is_json
from hearth.functions.numeric import nan_to_null
from hearth.functions.time import as_date
from hearth.plans.snapshots.attributes import ACTIONS_SCHEMA, DEFAULT_RUN_DATE, run_responses
from hearth.session import fresh_folder
from hearth.sources.sinks import read_versioned, replace_table
from hearth.sources.tables import Tables, schema_of

# Response key of each figure.
FIGURES = {"market_cap": "marketCap", "trailing_pe": "trailingPE", "beta": "beta",
           "dividend_yield": "dividendYield"}
# Groups of the ticker list whose prices drive others.
DRIVER_GROUPS = ("Commodities", "Index", "FX")
SAME_RETURN = 1e-12


def daily_prices(history: DataFrame) -> DataFrame:
    """(name, date, price) with the mean adjusted close of each priced day."""
    price = nan_to_null("adj_close")
    return history.where(price > 0).groupBy("name", "date").agg(F.avg("adj_close").alias("price"))


def instrument_risk_report(history: DataFrame) -> DataFrame:
    """Return, volatility and deepest fall per instrument. Repeated days are
    averaged first, so the window over a name holds one row a day."""
    daily = daily_prices(history)
    by_day = Window.partitionBy("name").orderBy("date")
    steps = daily.select("name", "date", "price",
                         (F.col("price") / F.lag("price").over(by_day) - 1).alias("change"),
                         (1 - F.col("price") / F.max("price").over(by_day)).alias("fall"))
    return steps.groupBy("name").agg(
        F.count(F.lit(1)).alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        (F.max_by("price", "date") / F.min_by("price", "date") - 1).alias("total_return"),
        F.stddev_samp("change").alias("volatility"), F.max("fall").alias("max_drawdown"))


def instrument_risk_report_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return instrument_risk_report(Tables(spark, root).price_history)


def price_driver_sensitivity(history: DataFrame, tickers: DataFrame, groups=DRIVER_GROUPS) -> DataFrame:
    """How each instrument's returns go with those of each driver (the listed names of
    ``groups``): ``returns`` counted, their ``correlation`` and ``beta``.

    A return runs from one day on which both have a price to the next. Pairs with
    fewer than two returns give no row. Where all returns of a side are equal but for
    rounding, there is nothing to compare and both figures are NULL.
    """
    prices = daily_prices(history)
    drivers = tickers.where(F.col("ticker_group").isin(list(groups))).select(F.col("name").alias("driver")).distinct()
    driver_prices = prices.join(drivers, F.col("name") == F.col("driver"), "inner").select(
        "driver", "date", F.col("price").alias("driver_price"))
    both = prices.join(driver_prices, "date").where("name <> driver")
    # A pair's window holds one row a day.
    by_day = Window.partitionBy("name", "driver").orderBy("date")
    steps = both.select("name", "driver", *[(F.col(c) / F.lag(c).over(by_day) - 1).alias(r) for c, r in
                                            (("price", "own"), ("driver_price", "other"))]).where("own IS NOT NULL")
    moves = (F.max("own") - F.min("own") > SAME_RETURN) & (F.max("other") - F.min("other") > SAME_RETURN)
    spread = steps.groupBy("name", "driver").agg(
        F.count(F.lit(1)).alias("returns"), moves.alias("moves"), F.covar_pop("own", "other").alias("together"),
        F.var_pop("own").alias("own"), F.var_pop("other").alias("other"))
    return spread.where("returns >= 2").select(
        "name", "driver", "returns", F.when(F.col("moves"), F.col("together") / F.sqrt(F.col("own") * F.col("other"))).alias("correlation"),
        F.when(F.col("moves"), F.col("together") / F.col("other")).alias("beta"))


def price_driver_sensitivity_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_driver_sensitivity(t.price_history, t.ticker_list)


def _is_object(payload: Column) -> Column:
    return payload.rlike(r"\A\s*\{") & is_json(payload)


def price_fundamentals_asof(history: DataFrame, tickers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every stored price with the newest company figures known on its day.
    A figure that the response lacks stays missing."""
    fields = ", ".join(f"{key}: double" for key in FIGURES.values())
    daily = (payloads.where((F.col("kind") == "info") & _is_object(F.col("payload")))
                     .groupBy("ticker", F.col("fetched_on").alias("info_on"))
                     .agg(F.max(F.struct("fetched_at", "payload"))["payload"].alias("payload")))
    parsed = daily.select("ticker", "info_on",
                          F.from_json("payload", f"struct<{fields}>", STRICT_JSON).alias("f"))
    known = parsed.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("info_on", "f"))).alias("known"))
    instruments = tickers.select("name", "ticker").distinct().join(known, "ticker", "left")
    newest = F.try_element_at(F.filter("known", lambda r: r["info_on"] <= F.col("date")), F.lit(-1))
    return (history.select("name", "date", nan_to_null("close").alias("close"))
                   .join(instruments, "name")
                   .withColumn("newest", newest)
                   .select("name", "ticker", "date", "close", F.col("newest.info_on").alias("info_on"),
                           *[F.col(f"newest.f.{key}").alias(name) for name, key in FIGURES.items()]))


def price_fundamentals_asof_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_fundamentals_asof(t.price_history, t.ticker_list, t.ticker_payloads)


def _action_factors(history: DataFrame, actions: DataFrame) -> DataFrame:
    """(name, day, factor) of each action that changes earlier prices.

    An action's price is the newest close before it. A name's action days cut
    its history into slots; each slot gives its newest close, and an action
    takes the last one found in its own slot or an earlier one.
    """
    days = actions.groupBy("name").agg(F.array_sort(F.collect_set("day")).alias("days"))
    quoted = history.select("name", "date", nan_to_null("close").alias("close")).join(days, "name")
    slot = F.size(F.filter("days", lambda d: d <= F.col("date")))
    slots = (quoted.groupBy("name", slot.alias("slot"))
                   .agg(F.max("date").alias("newest"),
                        F.max(F.when(F.col("close").isNotNull(), F.struct("date", "close")))["close"].alias("close")))
    by_slot = Window.partitionBy("name").orderBy("slot")
    priced = (days.select("name", F.posexplode("days").alias("slot", "day"))
                  .join(slots, ["name", "slot"], "full")
                  .select("name", "day", F.last("close", ignorenulls=True).over(by_slot).alias("close"),
                          F.max("newest").over(Window.partitionBy("name")).alias("newest"))
                  .where(F.col("day") <= F.col("newest")))
    dividends = F.coalesce("dividends", F.lit(0.0))
    splits = F.when(F.col("stock_splits") != 0, F.col("stock_splits")).otherwise(1.0)
    return (actions.join(priced, ["name", "day"])
                   .where(dividends < F.col("close"))
                   .select("name", "day", (F.try_divide(F.col("close") - dividends, "close") / splits).alias("factor"))
                   .where(F.col("factor").isNotNull()))


def adjusted_close_refresh(history: DataFrame, tickers: DataFrame, payloads: DataFrame,
                           run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The price history with adjusted closes recomputed from one run's
    dividends and splits. Names without a usable response keep theirs."""
    payload = F.col("payload")
    responses = (run_responses(payloads, "actions", as_date(run_date))
                 .where(payload.rlike(r"\A\s*\[") & is_json(payload))
                 .join(tickers.select("name", "ticker").distinct(), "ticker"))
    actions = (responses.select("name", F.explode(F.from_json(payload, ACTIONS_SCHEMA)).alias("a"))
                        .select("name", F.col("a.date").try_cast("date").alias("day"), "a.dividends", "a.stock_splits")
                        .where(F.col("day").isNotNull()).distinct())
    factors = (_action_factors(history, actions).groupBy("name")
               .agg(F.array_sort(F.collect_list(F.struct("day", "factor"))).alias("factors")))
    refreshed = (responses.select("name").distinct().join(factors, "name", "left")
                 .select("name", F.coalesce("factors", F.array().cast("array<struct<day:date,factor:double>>"))
                         .alias("factors")))
    later = F.aggregate("factors", F.lit(1.0), lambda product, f: F.when(f["day"] > F.col("date"), product * f["factor"])
                        .otherwise(product))
    return (history.join(refreshed, "name", "left")
                   .withColumn("adj_close", F.when(F.col("factors").isNull(), F.col("adj_close"))
                               .otherwise(nan_to_null("close") * later))
                   .select(*history.columns))


def adjusted_close_refresh_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store the refreshed history as the next version of the table below
    ``out_root`` (the landed history is its first) and return it."""
    t = Tables(spark, root)
    path = os.path.join(out_root or fresh_folder(spark, "adjusted-closes"), "price_history")
    stored = read_versioned(spark, path, schema_of("price_history"))
    history = t.price_history if stored is None else stored
    replace_table(adjusted_close_refresh(history, t.ticker_list, t.ticker_payloads), path)
    return read_versioned(spark, path, schema_of("price_history"))
