"""Streaming aggregations and deduplication over heartbeat envelopes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions.payload import machine_name_once
from pulsewatch.schemas import POSITION


def dedup_envelopes(envelopes: DataFrame, delay_seconds: int = 30) -> DataFrame:
    """Drop redelivered messages (same log position) within the watermark.

    Seen positions stay in the state store only until the watermark passes
    their arrival time; a copy arriving later than that is late anyway.
    """
    marked = envelopes.withWatermark("enqueued_time", f"{int(delay_seconds)} seconds")
    return marked.dropDuplicatesWithinWatermark(list(POSITION))


def beat_counts(envelopes: DataFrame, delay_seconds: int = 30, window: str = "1 minute") -> DataFrame:
    """Beats per machine and window, each window emitted once the watermark closes it.

    Copies at one log position count once.  Output: machine_name,
    window_start, window_end, beats (append mode).
    """
    unique = dedup_envelopes(envelopes, delay_seconds)
    beats = unique.select("enqueued_time", machine_name_once()).where(F.col("machine_name").isNotNull())
    counted = beats.groupBy(F.window("enqueued_time", window).alias("w"), "machine_name").agg(
        F.count("*").alias("beats")
    )
    return counted.select(
        "machine_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "beats"
    )
