"""Fixed schemas of the message envelopes and bodies, and the status names.

Schemas are applied on read; nothing is inferred.
"""

from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The three statuses a machine can be in, as published on the status log.
INITIALIZING = "Initializing"
HEALTHY = "Healthy"
UNHEALTHY = "Unhealthy"
STATUSES = (INITIALIZING, HEALTHY, UNHEALTHY)

# Envelope of an archived heartbeat message.
BEAT_LOG_SCHEMA = StructType(
    [
        StructField("hub", StringType(), True),
        StructField("partition_id", StringType(), True),
        StructField("sequence_number", LongType(), True),
        StructField("enqueued_time", TimestampType(), True),
        StructField("body", BinaryType(), True),
        StructField("landed_at", TimestampType(), True),
    ]
)

# Envelope of an archived status change message.
STATUS_LOG_SCHEMA = StructType(
    [
        StructField("hub", StringType(), True),
        StructField("partition_id", StringType(), True),
        StructField("sequence_number", LongType(), True),
        StructField("enqueued_time", TimestampType(), True),
        StructField("body", BinaryType(), True),
    ]
)

# Saved read positions, one per log partition.
START_MARKS_SCHEMA = StructType(
    [
        StructField("hub", StringType(), True),
        StructField("partition_id", StringType(), True),
        StructField("sequence_number", LongType(), True),
        StructField("taken_at", TimestampType(), True),
    ]
)

# Message broker record layout (topic, partition, offset, timestamp, key, value).
BROKER_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", LongType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)

# Body of a heartbeat as sent by a machine.
HEARTBEAT_BODY_DDL = "machine_name STRING, machine_time STRING"

# Body of a status change as written by the tracker.
STATUS_BODY_DDL = "machine_name STRING, last_status_change_time STRING, status STRING"

# Position of a message in a log.
POSITION = ("hub", "partition_id", "sequence_number")
