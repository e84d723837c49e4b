"""Checks on the state log: reading validation for quarantine, unnamed and
replayed states, states that arrived behind the backup marks, entity labels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.numeric import EXACT
from hearth.functions.text import location_code, nth_token, title_case
from hearth.operators.joins import literal_table
from hearth.plans.sensors.readings import (RUNTIME_IDS, TEMPERATURE_IDS, in_days, newest,
                                           rejection_reason, with_local_day)
from hearth.session import fresh_folder
from hearth.sources.sinks import add_batch
from hearth.sources.tables import Tables


def classify_states(states: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every state row with its verdict: state_id, metadata_id, state, valid,
    reason, value (the exact reading when valid) and the columns in ``keep``.
    Row-local, no shuffle."""
    reason = rejection_reason(F.col("state"))
    return (states.select("state_id", "metadata_id", "state", *keep)
                  .withColumn("reason", reason)
                  .select("state_id", "metadata_id", "state",
                          F.col("reason").isNull().alias("valid"), "reason",
                          F.when(F.col("reason").isNull(), F.col("state").try_cast(EXACT))
                           .alias("value"), *keep))


def state_reading_validation(states: DataFrame) -> DataFrame:
    """One verdict per distinct state_id (replays are identical copies, so any
    copy stands for all)."""
    return classify_states(states.dropDuplicates(["state_id"]))


def state_reading_validation_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the verdicts in one pass, clean readings to the folder ``valid=true``
    and rejected rows to ``valid=false``, and return both as stored."""
    rows = state_reading_validation(Tables(spark, root).sensor_states)
    return add_batch(rows, out_root or fresh_folder(spark, "validated-states"), ["valid"])


def orphan_state_audit(states: DataFrame, meta: DataFrame) -> DataFrame:
    """Sensor ids that record states but have no name.

    The log is reduced to one row per id before it meets ``states_meta``.
    """
    per_id = (states.groupBy("metadata_id")
                    .agg(F.count_distinct("state_id").alias("rows"),
                         F.min("last_updated_ts").alias("first_ts"),
                         F.max("last_updated_ts").alias("last_ts")))
    return per_id.join(meta.select("metadata_id"), "metadata_id", "left_anti")


def orphan_state_audit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orphan_state_audit(t.sensor_states, t.states_meta)


def sensor_entity_labels(meta: DataFrame) -> DataFrame:
    """Domain, object, location code and action label of every named sensor."""
    e = F.col("entity_id")
    dot = F.instr(e, ".")
    return meta.select(
        "metadata_id", "entity_id",
        F.substring_index(e, ".", 1).alias("domain"),
        F.when(dot > 0, F.expr("substr(entity_id, instr(entity_id, '.') + 1)"))
         .otherwise(F.lit("")).alias("object"),
        location_code(e).alias("location"),
        title_case(nth_token(e, "_", 2)).alias("action"),
    )


def sensor_entity_labels_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return sensor_entity_labels(Tables(spark, root).states_meta)


def state_replay_audit(states: DataFrame) -> DataFrame:
    """State ids delivered more than once, and whether every copy is the same.

    Copies are compared by a SHA-256 digest of the whole row (as JSON, so NULL
    fields compare equal), which keeps the shuffle narrow even when rows carry
    large attribute documents.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in states.columns])), 256)
    return (states.select("state_id", digest.alias("digest"))
                  .groupBy("state_id")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.count_distinct("digest").alias("variants"))
                  .where(F.col("copies") > 1)
                  .withColumn("identical", F.col("variants") == 1))


def state_replay_audit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return state_replay_audit(Tables(spark, root).sensor_states)


def late_state_audit(states: DataFrame, runtime_history: DataFrame,
                     temperature_history: DataFrame, runtime_ids=RUNTIME_IDS,
                     temperature_ids=TEMPERATURE_IDS, tz: str = "UTC") -> DataFrame:
    """States per sensor and day on or before its backup's mark: rows that a
    nightly rollup will never pick up because the mark has passed them."""
    spark = states.sparkSession
    runtime_mark = newest(runtime_history, "ac_date")
    temperature_mark = newest(temperature_history, "temp_date")
    marks = ([(int(i), runtime_mark) for i in runtime_ids]
             + [(int(i), temperature_mark) for i in temperature_ids])
    mark_table = literal_table(spark, marks, "metadata_id BIGINT, mark DATE")
    ids = [i for i, _ in marks]
    keyed = with_local_day(states.select("state_id", "metadata_id", "last_updated_ts")
                                 .where(F.col("metadata_id").isin(ids)), tz)
    newest_mark = max((m for _, m in marks if m), default=None)
    if newest_mark:
        # Lets the scan skip what was logged after both marks.
        keyed = in_days(keyed, None, newest_mark + dt.timedelta(days=1))
    return (keyed.join(mark_table, "metadata_id", "inner")
                 .where(F.col("day") <= F.col("mark"))
                 .groupBy("metadata_id", "day", "mark")
                 .agg(F.count_distinct("state_id").alias("rows")))


def late_state_audit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late_state_audit(t.sensor_states, t.runtime_history, t.temperature_history)
