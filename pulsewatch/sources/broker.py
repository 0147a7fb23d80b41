"""Mapping between a message broker's record layout and the log envelopes.

A broker topic delivers records as (key, value, topic, partition, offset,
timestamp).  Reading heartbeats from one is a projection onto the envelope;
publishing changes to one is the reverse, keyed by machine so a machine's
changes stay in order within one broker partition.  The broker connector
itself (``format("kafka")``) must be on the classpath to read or write a
live broker.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions.codec import status_json


def envelopes_from_records(records: DataFrame) -> DataFrame:
    """Broker records as heartbeat envelopes; the landing time is when the record was read."""
    return records.select(
        F.col("topic").alias("hub"),
        F.col("partition").cast("string").alias("partition_id"),
        F.col("offset").cast("long").alias("sequence_number"),
        F.col("timestamp").alias("enqueued_time"),
        F.col("value").alias("body"),
        F.current_timestamp().alias("landed_at"),
    )


def read_broker_stream(spark: SparkSession, servers: str, topics: str, starting: str = "latest") -> DataFrame:
    """Records of a live broker topic, for ``envelopes_from_records``; ``starting="latest"`` skips the backlog."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .load()
    )


def records_from_changes(changes: DataFrame, topic: str) -> DataFrame:
    """Status changes as broker records: key = machine name, value = the status body."""
    return changes.select(
        F.col("machine_name").cast("binary").alias("key"),
        status_json("machine_name", "change_time", "status").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )
