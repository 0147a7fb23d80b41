"""Encoding and decoding message bodies.

Heartbeats are written as ``{"machine_name":NAME,"machine_time":TIME}`` and
status changes as ``{"machine_name":NAME,"last_status_change_time":TIME,
"status":STATUS}``: compact JSON, keys in that order, non-ASCII kept, NULL
fields left out.  ``to_json`` produces exactly that form.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsewatch.functions.clock import ISO_INSTANT_ANY_FRACTION_PATTERN, parse_iso_instant
from pulsewatch.functions.payload import body_text, is_json, parse_object
from pulsewatch.functions.timeutil import format_utc
from pulsewatch.schemas import STATUS_BODY_DDL

# Sender clock format: UTC with microseconds.
HEARTBEAT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
# Tracker clock format on the status log: UTC with milliseconds.
STATUS_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def heartbeat_json(machine_name="machine_name", machine_time="event_time") -> Column:
    """Heartbeat body text for a machine name and a UTC timestamp."""
    return F.to_json(
        F.struct(
            _c(machine_name).alias("machine_name"),
            format_utc(_c(machine_time), HEARTBEAT_TIME_FORMAT).alias("machine_time"),
        )
    )


def heartbeat_body(machine_name="machine_name", machine_time="event_time") -> Column:
    """Heartbeat body as UTF-8 bytes."""
    return heartbeat_json(machine_name, machine_time).cast("binary")


def status_json(
    machine_name="machine_name", change_time="change_time", status="status"
) -> Column:
    """Status change body text; the change time is cut to milliseconds."""
    return F.to_json(
        F.struct(
            _c(machine_name).alias("machine_name"),
            format_utc(_c(change_time), STATUS_TIME_FORMAT).alias("last_status_change_time"),
            _c(status).alias("status"),
        )
    )


def status_struct(body="body") -> Column:
    """Decode a status body into ``struct<machine_name, last_status_change_time, status, decodes>``.

    ``decodes`` is true when the body is UTF-8 text holding one JSON object
    whose ``last_status_change_time``, when present, is zoned ISO text.
    """
    text = body_text(body)
    is_object = F.coalesce(F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull() & is_json(text), F.lit(False))
    parsed = parse_object(text, STATUS_BODY_DDL)
    raw_time = parsed.getField("last_status_change_time")
    change_time = parse_iso_instant(raw_time, ISO_INSTANT_ANY_FRACTION_PATTERN)
    time_ok = raw_time.isNull() | change_time.isNotNull()
    decodes = is_object & F.coalesce(time_ok, F.lit(False))
    return F.struct(
        F.when(decodes, parsed.getField("machine_name")).alias("machine_name"),
        F.when(decodes, change_time).alias("last_status_change_time"),
        F.when(decodes, parsed.getField("status")).alias("status"),
        decodes.alias("decodes"),
    )


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col
