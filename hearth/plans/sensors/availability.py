"""How long sensors were up and down, and how many outages began, per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.time import start_of_day
from hearth.operators.filters import is_sentinel
from hearth.plans.sensors.readings import with_local_day
from hearth.sources.tables import Tables


def sensor_availability(states: DataFrame, tz: str = "UTC") -> DataFrame:
    """Seconds up and down and outages begun per sensor and local day.

    States are put in order within a sensor's day, so a busy sensor spreads over
    many tasks. What lasts from a day's newest state to the sensor's next one is
    then found among one row per sensor and day, and divided at each midnight.
    Copies of a state follow each other at once: they add no time and no outage.
    Times are whole microseconds, so sums are exact.
    """
    keyed = with_local_day(states.select("metadata_id", "state_id", "state", "last_updated_ts"), tz).select(
        "metadata_id", "day", "state_id", F.round(F.col("last_updated_ts") * 1_000_000).cast("bigint").alias("at"),
        is_sentinel("state").alias("down"))
    in_day = Window.partitionBy("metadata_id", "day").orderBy("at", "state_id")
    ordered = keyed.select("*", (F.lead("at").over(in_day) - F.col("at")).alias("length"),
                           (F.col("down") & ~F.lag("down").over(in_day)).alias("begins"))
    state = F.struct("at", "state_id", "down")
    days = ordered.groupBy("metadata_id", "day").agg(
        F.sum(F.when(~F.col("down"), F.col("length"))).alias("up"),
        F.sum(F.when(F.col("down"), F.col("length"))).alias("down"),
        F.count_if("begins").alias("outages"), F.min(state).alias("first"), F.max(state).alias("last"))
    by_day = Window.partitionBy("metadata_id").orderBy("day")
    follows_down = F.coalesce(F.lag("last.down").over(by_day), F.lit(False))
    days = days.select("*", F.lead("first.at").over(by_day).alias("until"), F.lead("day").over(by_day).alias("next_day"),
                       (F.col("first.down") & ~follows_down).cast("int").alias("first_begins"))
    within = days.select("metadata_id", "day", "up", "down", (F.col("outages") + F.col("first_begins")).alias("outages"))
    across = (days.where(F.col("until").isNotNull())
                  .select("metadata_id", F.explode(F.sequence("day", "next_day")).alias("day"), "last", "until"))
    midnight, next_midnight = (start_of_day(d, tz) * 1_000_000 for d in (F.col("day"), F.date_add("day", 1)))
    part = F.least("until", next_midnight) - F.greatest("last.at", midnight)
    across = across.select("metadata_id", "day", F.when(~F.col("last.down"), part).alias("up"),
                           F.when(F.col("last.down"), part).alias("down"), F.lit(0).cast("bigint").alias("outages"))
    total = within.unionByName(across).groupBy("metadata_id", "day").agg(
        F.coalesce(F.sum("up"), F.lit(0)).alias("up"), F.coalesce(F.sum("down"), F.lit(0)).alias("down"),
        F.sum("outages").alias("outages"))
    return total.where(F.col("up") + F.col("down") > 0).select(
        "metadata_id", "day", (F.col("up") / 1_000_000).alias("up_seconds"),
        (F.col("down") / 1_000_000).alias("down_seconds"), "outages")


def sensor_availability_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return sensor_availability(Tables(spark, root).sensor_states)
