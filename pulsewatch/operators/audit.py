"""Holding published alarms against the heartbeats: outages reported, missed, and alarms without one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions.timeutil import seconds_between
from pulsewatch.operators.sequences import latest_before
from pulsewatch.schemas import POSITION, UNHEALTHY

REPORTED, MISSED, UNFOUNDED = "reported", "missed", "unfounded"
# Width of the time ranges in which alarms look for an earlier row first.
HOUR_MICROS = 3_600_000_000


def alarms(changes: DataFrame) -> DataFrame:
    """The alarms among distinct published changes: machine_name, alarm_time."""
    return changes.where(F.col("status") == UNHEALTHY).select("machine_name", F.col("last_status_change_time").alias("alarm_time"))


def audit_alarms(alarms: DataFrame, outages: DataFrame) -> DataFrame:
    """One row per outage, reported or missed, and one per alarm that belongs to none.

    An alarm belongs to its machine's outage if it is from ``down_from`` to
    before ``back_at`` (without end if null).  Outages of a machine don't
    overlap, so the latest one that began by then is the only candidate.
    """
    begun = outages.select("machine_name", F.col("down_from").alias("time"), F.struct("down_from", "back_at").alias("found"))
    placed = latest_before(alarms.withColumnRenamed("alarm_time", "time"), begun, "machine_name", HOUR_MICROS)
    back = F.col("found.back_at")
    inside = F.coalesce(F.col("found").isNotNull() & (back.isNull() | (F.col("time") < back)), F.lit(False))
    placed = placed.select("machine_name", "time", F.when(inside, F.col("found.down_from")).alias("down_from"))
    counted = placed.where("down_from is not null").groupBy("machine_name", "down_from").agg(
        F.count("*").alias("alarms"), F.min("time").alias("first_alarm")
    )
    known = outages.select("machine_name", "down_from", "back_at").join(counted, ["machine_name", "down_from"], "left").select(
        "machine_name",
        "down_from",
        "back_at",
        F.when(F.col("alarms").isNotNull(), REPORTED).otherwise(MISSED).alias("verdict"),
        F.coalesce("alarms", F.lit(0)).cast("long").alias("alarms"),
        "first_alarm",
        seconds_between("first_alarm", "down_from").alias("delay_seconds"),
    )
    return known.unionByName(
        placed.where("down_from is null").select(
            "machine_name", F.lit(UNFOUNDED).alias("verdict"), F.lit(1).cast("long").alias("alarms"), F.col("time").alias("first_alarm")
        ),
        allowMissingColumns=True,
    )


def last_beats_before(alarms: DataFrame, beats: DataFrame) -> DataFrame:
    """Each alarm with its machine's last heartbeat at or before it: when it came, its place in the log, and its body.

    ``beats`` has machine_name, enqueued_time, the log position and body.  Of
    beats at the same time, the one latest in the log counts.  Bodies are
    fetched for the beats found only.
    """
    place = F.struct("enqueued_time", *POSITION)
    sent = beats.join(alarms.select("machine_name").distinct(), "machine_name", "left_semi")
    found = latest_before(
        alarms.withColumnRenamed("alarm_time", "time"),
        sent.select("machine_name", F.col("enqueued_time").alias("time"), place.alias("found")),
        "machine_name",
        HOUR_MICROS,
    ).select("machine_name", F.col("time").alias("alarm_time"), "found.*")
    wanted = found.select(*POSITION).distinct()
    bodies = beats.join(wanted, list(POSITION), "left_semi").select(*POSITION, "body").dropDuplicates(list(POSITION))
    return found.join(bodies, list(POSITION), "left").select(
        "machine_name",
        "alarm_time",
        F.col("enqueued_time").alias("last_beat"),
        seconds_between("alarm_time", "enqueued_time").alias("silent_seconds"),
        *POSITION,
        F.col("body").cast("string").alias("body"),
    )
