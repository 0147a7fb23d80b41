"""The status feed: decoding published changes and checking, timing and folding them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions.codec import status_json, status_struct
from pulsewatch.functions.labels import severity, status_line
from pulsewatch.functions.timeutil import seconds_between
from pulsewatch.schemas import HEALTHY, INITIALIZING, STATUSES, UNHEALTHY

# Allowed steps between consecutive published statuses of one machine (None: no earlier change).
ALLOWED_STEPS = (
    (None, INITIALIZING),
    (INITIALIZING, HEALTHY),
    (INITIALIZING, UNHEALTHY),
    (HEALTHY, UNHEALTHY),
    (UNHEALTHY, INITIALIZING),
)


def decode_statuses(status_log: DataFrame, strict: bool = False) -> DataFrame:
    """Decode status messages into typed rows, dropping bodies that do not decode.

    With ``strict=True`` the job fails on the first body that does not decode.
    """
    decoded = status_log.select(
        "hub", "partition_id", "sequence_number", "enqueued_time", status_struct("body").alias("s")
    )
    keep = F.col("s.decodes")
    if strict:
        failure = F.raise_error(
            F.concat(
                F.lit("status body does not decode at "),
                F.col("hub"),
                F.lit("/"),
                F.col("partition_id"),
                F.lit("/"),
                F.col("sequence_number").cast("string"),
            )
        )
        keep = F.when(keep, F.lit(True)).otherwise(failure.cast("boolean"))
    return decoded.where(keep).select(
        "hub",
        "partition_id",
        "sequence_number",
        "enqueued_time",
        F.col("s.machine_name").alias("machine_name"),
        F.col("s.last_status_change_time").alias("last_status_change_time"),
        F.col("s.status").alias("status"),
    )


def encode_statuses(changes: DataFrame) -> DataFrame:
    """Add the status log ``body`` (UTF-8 JSON bytes) for changes (machine_name, change_time, status)."""
    return changes.withColumn("body", status_json("machine_name", "change_time", "status").cast("binary"))


def with_severity(decoded: DataFrame) -> DataFrame:
    """Add the consumer's severity colour to decoded changes."""
    return decoded.withColumn("severity", severity("status"))


def feed_high_water_marks(status_log: DataFrame) -> DataFrame:
    """Last position, last arrival and message count of each status log partition."""
    return status_log.groupBy("hub", "partition_id").agg(
        F.max("sequence_number").alias("last_sequence_number"),
        F.max("enqueued_time").alias("last_enqueued_time"),
        F.count("*").alias("messages"),
    )


def status_lines(status_log: DataFrame, high_water_partition: str = "0") -> DataFrame:
    """One printable line per decodable message, with its position and the hub's high-water mark.

    The high-water mark is the last sequence number of partition
    ``high_water_partition`` of the same hub; it is one row per hub and is
    broadcast back after a size check.
    """
    decoded = with_severity(decode_statuses(status_log))
    marks = (
        status_log.where(F.col("partition_id") == high_water_partition)
        .groupBy("hub")
        .agg(F.max("sequence_number").alias("high_water"))
    )
    joined = decoded.join(marks, "hub", "left")
    return joined.select(
        "hub",
        "partition_id",
        "sequence_number",
        "machine_name",
        "status",
        "last_status_change_time",
        "severity",
        "high_water",
        status_line("sequence_number", "high_water", "machine_name", "status", "last_status_change_time").alias("line"),
    )


def dedup_changes(decoded: DataFrame) -> DataFrame:
    """Distinct published changes with how often and where they were delivered."""
    complete = decoded.where(
        F.col("machine_name").isNotNull() & F.col("last_status_change_time").isNotNull() & F.col("status").isNotNull()
    )
    return complete.groupBy("machine_name", "last_status_change_time", "status").agg(
        F.count("*").alias("copies"),
        F.countDistinct("hub", "partition_id", "sequence_number").alias("positions"),
        F.min("enqueued_time").alias("first_enqueued"),
    )


def _feed_order():
    return Window.partitionBy("machine_name").orderBy("last_status_change_time", "first_enqueued", "status")


def sequence_violations(changes: DataFrame) -> DataFrame:
    """Changes whose step from the machine's previous change is not allowed."""
    prev = F.lag("status").over(_feed_order())
    stepped = changes.select("machine_name", F.col("last_status_change_time").alias("change_time"),
                             prev.alias("prev_status"), "status")
    allowed = F.lit(False)
    for before, after in ALLOWED_STEPS:
        cond = F.col("status") == after
        cond = cond & (F.col("prev_status").isNull() if before is None else F.col("prev_status") == before)
        allowed = allowed | F.coalesce(cond, F.lit(False))
    return stepped.where(~allowed)


def status_durations(changes: DataFrame) -> DataFrame:
    """Time each machine spent in each published status; the last change lasts until the feed's end."""
    end = changes.agg(F.max("last_status_change_time")).scalar()
    nxt = F.lead("last_status_change_time").over(_feed_order())
    timed = changes.select("machine_name", "status", "last_status_change_time", nxt.alias("until"))
    lasted = seconds_between(F.coalesce(F.col("until"), end), "last_status_change_time")
    return timed.groupBy("machine_name", "status").agg(
        F.count("*").alias("changes"), F.sum(lasted).alias("seconds")
    )


def publish_lag(decoded: DataFrame) -> DataFrame:
    """Delay between a change and its arrival on the log, per partition."""
    lag = seconds_between("enqueued_time", "last_status_change_time")
    timed = decoded.where(F.col("last_status_change_time").isNotNull())
    return timed.groupBy("hub", "partition_id").agg(
        F.count("*").alias("messages"), F.min(lag).alias("min_lag"), F.avg(lag).alias("mean_lag"),
        F.max(lag).alias("max_lag"),
    )


def latest_published(decoded: DataFrame) -> DataFrame:
    """Each machine's latest valid published change (the state an upserted table converges to).

    Later change time wins; ties go to the later arrival, then the larger
    hub, partition and sequence number.
    """
    valid = decoded.where(
        F.col("machine_name").isNotNull()
        & F.col("last_status_change_time").isNotNull()
        & F.col("status").isin(*STATUSES)
    )
    order = F.struct("last_status_change_time", "enqueued_time", "hub", "partition_id", "sequence_number")
    row = F.struct("status", "last_status_change_time", "hub", "partition_id", "sequence_number")
    return valid.groupBy("machine_name").agg(F.max_by(row, order).alias("r")).select("machine_name", "r.*")


def reconcile(feed_current: DataFrame, beat_current: DataFrame) -> DataFrame:
    """Compare published current status with the status heartbeats imply, per machine."""
    f = feed_current.select(
        "machine_name", F.col("status").alias("feed_status"), F.col("last_status_change_time").alias("feed_since")
    )
    b = beat_current.select("machine_name", F.col("status").alias("beat_status"), F.col("since").alias("beat_since"))
    joined = f.join(b, "machine_name", "full_outer")
    agree = F.coalesce(F.col("feed_status") == F.col("beat_status"), F.lit(False))
    return joined.select("machine_name", "feed_status", "feed_since", "beat_status", "beat_since", agree.alias("agree"))


