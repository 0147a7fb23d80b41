"""Heartbeat envelopes: projection, parsing, validation and encoding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions.clock import parse_sender_time
from pulsewatch.functions.codec import heartbeat_body, heartbeat_json
from pulsewatch.functions.payload import bad_beat_reason, body_text, heartbeat_struct
from pulsewatch.functions.timeutil import utc_date
from pulsewatch.schemas import POSITION


def envelope_projection(beat_log: DataFrame) -> DataFrame:
    """Keep sequence number and arrival time, and view the body as text.

    Bytes that are not valid UTF-8 have each bad sequence replaced by U+FFFD.
    """
    return beat_log.select("sequence_number", "enqueued_time", F.make_valid_utf8(body_text("body")).alias("body"))


def envelope_text(beat_log: DataFrame) -> DataFrame:
    """All envelope columns with the body viewed as text (bad UTF-8 sequences replaced)."""
    return beat_log.select(
        "hub",
        "partition_id",
        "sequence_number",
        "enqueued_time",
        "landed_at",
        F.make_valid_utf8(body_text("body")).alias("body"),
    )


def parse_heartbeats(beat_log: DataFrame, keep=("hub", "partition_id", "sequence_number")) -> DataFrame:
    """Parse each body against the fixed heartbeat schema.

    Returns the ``keep`` columns, ``event_time`` (the log's arrival time) and
    the parsed ``machine_name`` and ``machine_time``; unreadable bodies give
    NULLs rather than errors.
    """
    return beat_log.select(*keep, F.col("enqueued_time").alias("event_time"), F.inline(F.array(heartbeat_struct("body"))))


def with_heartbeat(beat_log: DataFrame) -> DataFrame:
    """All envelope columns plus the parsed ``machine_name`` and ``machine_time``.

    The body is parsed in a generator so that a later filter on the machine
    name is not pushed below it, which would parse every body twice.
    """
    return beat_log.select("*", F.inline(F.array(heartbeat_struct("body"))))


def valid_beats(beat_log: DataFrame, *extra: str) -> DataFrame:
    """Beats whose body names a machine: machine_name, event_time and positions.

    Rows are not deduplicated here; callers decide what counts once.
    """
    return (
        parse_heartbeats(beat_log, keep=(*POSITION, *extra))
        .where(F.col("machine_name").isNotNull())
    )


def quarantine(beat_log: DataFrame) -> DataFrame:
    """Messages from which no machine name can be read, with the first reason that applies."""
    parsed = with_heartbeat(beat_log)
    return parsed.where(F.col("machine_name").isNull()).select(
        "hub",
        "partition_id",
        "sequence_number",
        "enqueued_time",
        "landed_at",
        bad_beat_reason("body", "machine_name").alias("reason"),
        "body",
    )


def encode_heartbeats(beats: DataFrame, as_text: bool = False) -> DataFrame:
    """Add the sender's heartbeat ``body`` for ``machine_name`` and ``event_time``."""
    body = heartbeat_json() if as_text else heartbeat_body()
    return beats.withColumn("body", body)


def machine_times(beat_log: DataFrame) -> DataFrame:
    """The sender's own clock of each readable heartbeat, as a UTC timestamp."""
    return (
        parse_heartbeats(beat_log)
        .where(F.col("machine_name").isNotNull())
        .select(
            "hub",
            "partition_id",
            "sequence_number",
            "machine_name",
            "machine_time",
            parse_sender_time("machine_time").alias("machine_time_utc"),
        )
    )


def typed_beats(beat_log: DataFrame) -> DataFrame:
    """Clean typed heartbeat rows, one per log position, for the heartbeat table.

    Copies at one position are identical, so any one of them stands for it.
    """
    parsed = with_heartbeat(beat_log).where(F.col("machine_name").isNotNull())
    return parsed.dropDuplicates(list(POSITION)).select(
        "hub",
        "partition_id",
        "sequence_number",
        "enqueued_time",
        "landed_at",
        "machine_name",
        "machine_time",
        parse_sender_time("machine_time").alias("machine_time_utc"),
        utc_date("enqueued_time").alias("event_date"),
    )
