"""Streaming jobs wired end to end: source folder in, checkpointed query, sink folder out."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql import functions as F

from pulsewatch.functions.labels import severity, status_line
from pulsewatch.functions.payload import machine_name_once
from pulsewatch.operators.feed import decode_statuses
from pulsewatch.schemas import BROKER_RECORD_SCHEMA, STATUSES
from pulsewatch.sources.broker import envelopes_from_records, records_from_changes
from pulsewatch.sources.archive import read_status_log
from pulsewatch.functions.timeutil import MICROS_PER_SECOND
from pulsewatch.operators.heartbeats import envelope_text, valid_beats
from pulsewatch.schemas import BEAT_LOG_SCHEMA, STATUS_LOG_SCHEMA
from pulsewatch.sources.archive import stream_log
from pulsewatch.sources.publish import heartbeat_log_writer, log_ends
from pulsewatch.streaming.silence import track_with_silence
from pulsewatch.streaming.sinks import batch_folder_writer, status_log_writer, write_batch_once
from pulsewatch.streaming.trackers import (
    beat_stream,
    parse_envelopes,
    presence_stream,
    track_by_event_time,
    track_by_watermark,
)
from pulsewatch.streaming.upserts import SNAPSHOT_PREFIX, read_table, upsert_writer
from pulsewatch.streaming.warm_start import resume_by_event_time, runs_in_progress
from pulsewatch.streaming.windows import beat_counts, dedup_envelopes


# The state store that timers and initial state need.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(stream: DataFrame, writer, checkpoint: str, name: str, output_mode: str, bounded: bool,
           state_partitions: int | None = None, state_store: str | None = None) -> StreamingQuery:
    """Start a checkpointed query with a ``foreachBatch`` sink.

    Stateful operators keep one state partition per shuffle partition, and
    the first run's checkpoint fixes the count.  It is set here from
    ``state_partitions`` (default: the cluster's cores) for this query only,
    rather than inherited from the session's batch setting, which may be far
    larger or smaller than the stream needs.  So is the kind of state store.
    """
    spark = stream.sparkSession
    settings = {"spark.sql.shuffle.partitions": str(int(state_partitions or spark.sparkContext.defaultParallelism))}
    if state_store:
        settings["spark.sql.streaming.stateStore.providerClass"] = state_store
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if bounded else w.trigger(processingTime="0 seconds")
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return w.foreachBatch(writer).start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def start_watermark_tracker(
    spark: SparkSession,
    source: str,
    status_log_path: str,
    checkpoint: str,
    delay_seconds: int = 30,
    grace_ms: int = 1000,
    files_per_batch: int | None = 1,
    bounded: bool = True,
    state_partitions: int | None = None,
    name: str = "watermark_tracker",
) -> StreamingQuery:
    """Run the watermark-clock tracker over a folder of heartbeat envelopes.

    Every message counts (unreadable ones as the machine named NULL), so a
    broken sender still shows up.  Changes go to ``status_log_path`` as status
    messages.  ``bounded`` processes what is available and stops; otherwise
    micro-batches run back to back until the query is stopped.
    """
    envelopes = stream_log(spark, source, BEAT_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    changes = track_by_watermark(presence_stream(parse_envelopes(envelopes), delay_seconds), grace_ms,
                                 output_mode="update")
    return _start(changes, status_log_writer(status_log_path), checkpoint, name, "update", bounded, state_partitions)


def start_event_tracker(
    spark: SparkSession,
    source: str,
    status_log_path: str,
    checkpoint: str,
    delay_seconds: int = 30,
    timeout_seconds: float = 90,
    files_per_batch: int | None = 1,
    bounded: bool = True,
    state_partitions: int | None = None,
    name: str = "event_tracker",
) -> StreamingQuery:
    """Run the event-clock tracker over a folder of heartbeat envelopes.

    Messages without a readable machine name are dropped before tracking.
    """
    envelopes = stream_log(spark, source, BEAT_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    beats = beat_stream(parse_envelopes(envelopes), delay_seconds)
    changes = track_by_event_time(beats, timeout_seconds, output_mode="append")
    return _start(changes, status_log_writer(status_log_path), checkpoint, name, "append", bounded, state_partitions)


def start_warm_tracker(
    spark: SparkSession,
    archive: DataFrame,
    source: str,
    status_log_path: str,
    checkpoint: str,
    delay_seconds: int = 30,
    timeout_seconds: float = 90,
    files_per_batch: int | None = 1,
    bounded: bool = True,
    state_partitions: int | None = None,
    name: str = "warm_tracker",
) -> StreamingQuery:
    """Run the event-clock tracker over a folder of envelopes, starting from the state that an archive implies.

    ``archive`` holds the envelopes that landed before those of ``source``.
    The tracker takes over ``delay_seconds`` before the archive's latest
    message: it publishes changes from then on, and drops older messages as
    late.  The starting state is saved beside the checkpoint at the first
    start; restarts go on from the checkpoint alone.
    """
    saved = f"{checkpoint.rstrip('/')}-start"
    beats = valid_beats(archive).select("machine_name", "event_time")

    def start_time() -> DataFrame:
        latest = F.coalesce(F.unix_micros(F.max("enqueued_time")) - int(delay_seconds) * MICROS_PER_SECOND, F.lit(0))
        return archive.agg(latest.alias("start"))

    _save_once(spark, f"{saved}-time", start_time)
    start = spark.read.parquet(f"{saved}-time").first()["start"]
    _save_once(spark, f"{saved}-state", lambda: runs_in_progress(beats, start, timeout_seconds))
    envelopes = stream_log(spark, source, BEAT_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    # Older messages still move the watermark.
    fresh = beat_stream(parse_envelopes(envelopes), delay_seconds).where(F.unix_micros("event_time") >= start)
    changes = resume_by_event_time(fresh, spark.read.parquet(f"{saved}-state"), timeout_seconds)
    return _start(changes, status_log_writer(status_log_path), checkpoint, name, "append", bounded, state_partitions, ROCKSDB)


def start_silence_tracker(
    spark: SparkSession,
    source: str,
    status_log_path: str,
    checkpoint: str,
    delay_seconds: int = 30,
    timeout_seconds: float = 90,
    look_seconds: float | None = None,
    files_per_batch: int | None = 1,
    state_partitions: int | None = None,
    name: str = "silence_tracker",
) -> StreamingQuery:
    """Run the event-clock tracker until stopped, reporting machines even if no message arrives any more.

    A silence of the whole fleet shows after two looks; by default these take
    as long as the timeout and the watermark's delay together.
    """
    envelopes = stream_log(spark, source, BEAT_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    # The deduplication also drops late messages, which the wall clock's timers would not.
    beats = parse_envelopes(dedup_envelopes(envelopes, delay_seconds)).where(F.col("machine_name").isNotNull())
    look_seconds = look_seconds or (timeout_seconds + delay_seconds) / 2
    changes = track_with_silence(beats, timeout_seconds, look_seconds)
    return _start(changes, status_log_writer(status_log_path), checkpoint, name, "append", False, state_partitions, ROCKSDB)


def start_beat_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    delay_seconds: int = 30,
    window: str = "1 minute",
    files_per_batch: int | None = 1,
    bounded: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count beats per machine and closed window into ``output`` (one folder per batch)."""
    envelopes = stream_log(spark, source, BEAT_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    counts = beat_counts(envelopes, delay_seconds, window)
    return _start(counts, batch_folder_writer(output), checkpoint, "beat_counts", "append", bounded, state_partitions)


def start_dedup(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    delay_seconds: int = 30,
    files_per_batch: int | None = 1,
    bounded: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Copy heartbeat envelopes to ``output`` without redelivered copies."""
    envelopes = stream_log(spark, source, BEAT_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    unique = dedup_envelopes(envelopes, delay_seconds)
    return _start(unique, batch_folder_writer(output), checkpoint, "beat_dedup", "append", bounded, state_partitions)


def start_envelope_copy(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    bounded: bool = True,
) -> StreamingQuery:
    """Read heartbeat envelopes as a stream with the fixed schema; write them with the body as text."""
    envelopes = stream_log(spark, source, BEAT_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    return _start(envelope_text(envelopes), batch_folder_writer(output), checkpoint, "envelope_copy", "append",
                  bounded)


def start_heartbeat_publisher(
    spark: SparkSession,
    source: str,
    log: str,
    checkpoint: str,
    name: str = "heartbeats",
    hub: str = "heartbeat",
    partitions: int = 4,
    files_per_batch: int | None = None,
    bounded: bool = True,
) -> StreamingQuery:
    """Publish the readable heartbeats of a stream of envelopes to a log that may hold messages already.

    Where the log ends is saved beside the checkpoint at the first start;
    positions go on from there.  Copies at one source position within a
    micro-batch are published once.  ``name`` tells the streams that publish
    to one log apart; they run one after the other.
    """
    ends = f"{checkpoint.rstrip('/')}-log-ends"
    _save_once(spark, ends, lambda: log_ends(spark, log))
    envelopes = stream_log(spark, source, BEAT_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    writer = heartbeat_log_writer(log, ends, name, hub, partitions)
    return _start(envelopes, writer, checkpoint, f"publish_{name}", "append", bounded)


def start_status_decoder(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    bounded: bool = True,
) -> StreamingQuery:
    """Decode status messages as they arrive and append the typed rows to ``output``."""
    messages = stream_log(spark, source, STATUS_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    return _start(decode_statuses(messages), batch_folder_writer(output), checkpoint, "status_decoder", "append",
                  bounded)


def start_latest_heartbeat_upsert(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    delay_seconds: int = 30,
    files_per_batch: int | None = 1,
    bounded: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep a table of each machine's latest heartbeat current from the heartbeat stream.

    Late messages (older than the watermark) and redelivered copies are
    dropped first; each batch is then folded into the table, newest beat
    (arrival time, then hub, partition, sequence number) winning.
    """
    envelopes = stream_log(spark, source, BEAT_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    unique = dedup_envelopes(envelopes, delay_seconds)
    beats = unique.select(
        machine_name_once(),
        F.col("enqueued_time").alias("event_time"),
        "hub",
        "partition_id",
        "sequence_number",
    ).where(F.col("machine_name").isNotNull())
    writer = upsert_writer(table, "machine_name", ["event_time", "hub", "partition_id", "sequence_number"])
    return _start(beats, writer, checkpoint, "latest_heartbeat_upsert", "append", bounded, state_partitions)


def start_current_status_upsert(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    bounded: bool = True,
) -> StreamingQuery:
    """Keep a table of each machine's current status current from the status feed.

    Only complete changes with one of the three statuses count.  The newest
    change wins (change time, then arrival, hub, partition, sequence number),
    whatever order the changes arrive in.
    """
    messages = stream_log(spark, source, STATUS_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    changes = decode_statuses(messages).where(
        F.col("machine_name").isNotNull()
        & F.col("last_status_change_time").isNotNull()
        & F.col("status").isin(*STATUSES)
    )
    rows = changes.select(
        "machine_name", "status", "last_status_change_time", "hub", "partition_id", "sequence_number", "enqueued_time"
    )
    writer = upsert_writer(
        table, "machine_name", ["last_status_change_time", "enqueued_time", "hub", "partition_id", "sequence_number"]
    )
    return _start(rows, writer, checkpoint, "current_status_upsert", "append", bounded)


def status_reader_writer(marks_path: str, output: str, high_water_partition: str = "0"):
    """A ``foreachBatch`` function printing decoded changes as lines with their log position.

    The high-water mark beside each line is the last sequence number of the
    hub's partition ``high_water_partition``: the larger of the mark saved
    from the whole log at the first start and the positions read since.
    Each batch saves the marks it reached, so they never fall.
    The marks are one row per hub, so they are broadcast.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _print_lines(batch, batch_id, marks_path, output, high_water_partition)
        finally:
            batch.unpersist()

    return write


def _print_lines(batch: DataFrame, batch_id: int, marks_path: str, output: str, high_water_partition: str) -> None:
    spark = batch.sparkSession
    advanced = read_table(spark, f"{marks_path}-read", before=batch_id)
    saved = (spark.read.parquet(marks_path) if advanced is None else advanced).select("hub", "high_water")
    seen = (
        batch.where(F.col("partition_id") == high_water_partition)
        .groupBy("hub")
        .agg(F.max("sequence_number").alias("high_water"))
    )
    marks = saved.unionByName(seen).groupBy("hub").agg(F.max("high_water").alias("high_water"))
    lines = batch.withColumn("severity", severity("status")).join(F.broadcast(marks), "hub", "left")
    out = lines.select(
        "hub", "partition_id", "sequence_number", "machine_name", "status", "last_status_change_time",
        "severity", "high_water",
        status_line("sequence_number", "high_water", "machine_name", "status", "last_status_change_time")
        .alias("line"),
    )
    write_batch_once(out, output, batch_id)
    marks.write.mode("overwrite").parquet(f"{marks_path}-read/{SNAPSHOT_PREFIX}{int(batch_id):012d}")


def _save_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> None:
    """Write ``make()`` to ``path`` unless a complete copy is already there."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        make().write.mode("overwrite").parquet(path)


def start_status_reader(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    bounded: bool = True,
) -> StreamingQuery:
    """The status feed consumer: decode each message, colour it and print one line per change.

    At the first start the log's high-water marks are saved beside the
    checkpoint; later batches advance them with the positions they read, so
    the log is not rescanned per batch.
    """
    marks_path = f"{checkpoint.rstrip('/')}-high-water"
    _save_once(spark, marks_path, lambda: _partition_marks(read_status_log(spark, source)))
    messages = stream_log(spark, source, STATUS_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    return _start(decode_statuses(messages), status_reader_writer(marks_path, output), checkpoint, "status_reader",
                  "append", bounded)


def _partition_marks(log: DataFrame, high_water_partition: str = "0") -> DataFrame:
    return (
        log.where(F.col("partition_id") == high_water_partition)
        .groupBy("hub")
        .agg(F.max("sequence_number").alias("high_water"))
    )


def start_tail_reader(
    spark: SparkSession,
    source: str,
    marks: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    bounded: bool = True,
) -> StreamingQuery:
    """Read the heartbeat log after saved start positions, skipping the backlog.

    The marks are saved beside the checkpoint at the first start and read
    from there on every restart; after a restart the stream continues from
    its checkpoint, so the marks only ever trim the first backlog.
    """
    saved = f"{checkpoint.rstrip('/')}-start-marks"
    _save_once(spark, saved, lambda: marks.select("hub", "partition_id", "sequence_number"))
    kept_marks = spark.read.parquet(saved).select(
        "hub", "partition_id", F.col("sequence_number").alias("_mark")
    )
    envelopes = stream_log(spark, source, BEAT_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    joined = envelopes.join(kept_marks, ["hub", "partition_id"], "left")
    new = joined.where(F.col("_mark").isNull() | (F.col("sequence_number") > F.col("_mark"))).select(
        "hub", "partition_id", "sequence_number", "enqueued_time", "body", "landed_at"
    )
    return _start(new, batch_folder_writer(output), checkpoint, "tail_reader", "append", bounded)


def start_broker_scan(
    spark: SparkSession,
    records: DataFrame,
    output: str,
    checkpoint: str,
    bounded: bool = True,
) -> StreamingQuery:
    """Map a stream of broker records onto heartbeat envelopes and append them to ``output``.

    ``records`` is a streaming DataFrame in the broker layout, from
    ``sources.broker.read_broker_stream`` or a folder of exported records.
    """
    return _start(envelopes_from_records(records), batch_folder_writer(output), checkpoint, "broker_scan", "append",
                  bounded)


def broker_record_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A folder of exported broker records read as a stream with the broker record schema."""
    return stream_log(spark, folder, BROKER_RECORD_SCHEMA, max_files_per_trigger=files_per_batch)


def broker_writer(output: str | None, topic: str, fmt: str | None = None, options: dict[str, str] | None = None):
    """A ``foreachBatch`` function publishing each batch's changes as broker records.

    With ``fmt``, records are appended through that Spark format, for instance
    ``"kafka"`` with ``{"kafka.bootstrap.servers": ...}``.  A batch replayed
    after a failure is then sent again; each record's key and value are the
    same, so consumers can drop it.  Without ``fmt``, records go to the folder
    ``output``, one folder per batch, and a complete batch is skipped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        records = records_from_changes(batch, topic)
        if fmt:
            records.write.format(fmt).options(**(options or {})).mode("append").save()
        else:
            write_batch_once(records, output, batch_id)

    return write


def start_tracker_to_broker(
    spark: SparkSession,
    source: str,
    output: str | None,
    checkpoint: str,
    topic: str = "state",
    fmt: str | None = None,
    options: dict[str, str] | None = None,
    delay_seconds: int = 30,
    grace_ms: int = 1000,
    files_per_batch: int | None = 1,
    bounded: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """The watermark-clock tracker in update mode, publishing its changes as broker records (see ``broker_writer``)."""
    envelopes = stream_log(spark, source, BEAT_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    changes = track_by_watermark(presence_stream(parse_envelopes(envelopes), delay_seconds), grace_ms,
                                 output_mode="update")
    return _start(changes, broker_writer(output, topic, fmt, options), checkpoint, "tracker_to_broker", "update", bounded, state_partitions)


def start_live_tail(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    bounded: bool = True,
) -> StreamingQuery:
    """The status feed consumer attached to the live end of the log.

    The log's current last positions are saved beside the checkpoint at the
    first start; only messages after them are printed, and a restart goes on
    from the checkpoint.
    """
    from pulsewatch.operators.feed import feed_high_water_marks

    saved = f"{checkpoint.rstrip('/')}-start-marks"
    _save_once(
        spark,
        saved,
        lambda: feed_high_water_marks(read_status_log(spark, source)).select(
            "hub", "partition_id", F.col("last_sequence_number").alias("_mark")
        ),
    )
    kept = spark.read.parquet(saved)
    messages = stream_log(spark, source, STATUS_LOG_SCHEMA, max_files_per_trigger=files_per_batch)
    joined = messages.join(kept, ["hub", "partition_id"], "left")
    fresh = joined.where(F.col("_mark").isNull() | (F.col("sequence_number") > F.col("_mark"))).drop("_mark")
    marks_path = f"{checkpoint.rstrip('/')}-high-water"
    _save_once(spark, marks_path, lambda: _partition_marks(read_status_log(spark, source)))
    return _start(decode_statuses(fresh), status_reader_writer(marks_path, output), checkpoint, "live_tail", "append",
                  bounded)
