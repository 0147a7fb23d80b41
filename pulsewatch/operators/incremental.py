"""Keeping the status history table current increment by increment.

Rebuilding the history from the whole archive every hour repeats work.  An
increment of newly landed heartbeats can only change the history of

* machines with beats in the increment: a late beat may fill a gap and
  withdraw an earlier Unhealthy change; and
* machines whose last run was still open and whose deadline (last beat +
  timeout) the new end of data (``as_of``) has now passed.

The stored changes and each machine's last beat tell when each run began and
ended, so an increment's own runs are joined with those.  Earlier beats are
not read again, however long a run lasts.  The history and the last beats are
tables in buckets by machine, of which only those with machines concerned are
rewritten.  Merging an increment again leaves the result unchanged.

The beats are kept as well, by UTC date and the increment that brought them,
for building a history with another timeout.
"""

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions.timeutil import MICROS_PER_SECOND, micros, utc_date
from pulsewatch.operators import runs as R
from pulsewatch.operators.heartbeats import valid_beats
from pulsewatch.session import path_exists
from pulsewatch.sources.stored import BUCKET, bucket_of_key, change_parts, read_parts, start_parts

# Parts of the stored tables; a table keeps their number for life.
BUCKETS = 16


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    return read_parts(spark, path, BUCKET).drop(BUCKET) if path_exists(spark, path) else None


def _change(spark: SparkSession, path: str, machines: DataFrame, change: Callable[[DataFrame | None], DataFrame]) -> None:
    """Rewrite the buckets of a table that hold the given machines; ``change`` gets None for a new table."""
    dealt = lambda df: df.withColumn(BUCKET, bucket_of_key("machine_name", BUCKETS))
    if path_exists(spark, path):
        change_parts(spark, path, BUCKET, dealt(machines.select("machine_name")), lambda old: dealt(change(old.drop(BUCKET))))
    else:
        start_parts(dealt(change(None)), path, BUCKET)


def merge_increment(
    spark: SparkSession, increment: DataFrame, root: str, version: int, timeout_seconds: float = R.DEFAULT_TIMEOUT_SECONDS
) -> DataFrame:
    """Fold one increment of the heartbeat archive into the history kept under ``root``.

    ``increment`` holds archive rows; ``version`` numbers increments in
    landing order.  Returns the new history (machine_name, change_time,
    status, run_start).
    """
    root = root.rstrip("/")
    beats = valid_beats(increment).select("machine_name", "event_time").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    new_runs = R.machine_runs(beats, timeout_seconds).select("machine_name", "run_start", "healthy_at", "last_beat").persist()
    try:
        (
            beats.withColumn("event_date", utc_date("event_time")).withColumn("increment", F.lit(int(version)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date", "increment")
            .parquet(f"{root}/beats")
        )
        return _merge(spark, new_runs, root, timeout_seconds)
    finally:
        new_runs.unpersist()
        beats.unpersist()


def _merge(spark: SparkSession, new_runs: DataFrame, root: str, timeout_seconds: float) -> DataFrame:
    last = _read(spark, f"{root}/last_beats")
    newest = new_runs.groupBy("machine_name").agg(F.max("last_beat").alias("last_beat"))

    # Instants travel as microseconds, which no local time zone can shift.
    latest = [df.agg(F.max(micros("last_beat"))).first()[0] for df in (last, new_runs) if df is not None]
    new_as_of = max((t for t in latest if t is not None), default=0)
    as_of = F.timestamp_micros(F.lit(new_as_of))

    touched = newest.select("machine_name")
    if last is not None and latest[0] is not None:
        deadline = micros("last_beat") + int(round(timeout_seconds * MICROS_PER_SECOND))
        closing = last.where((deadline >= latest[0]) & (deadline < new_as_of))
        touched = touched.union(closing.select("machine_name")).distinct()
    touched = touched.persist()

    def history(old: DataFrame | None) -> DataFrame:
        if old is None:
            return R.changes_from_runs(R.with_silence(new_runs, timeout_seconds, as_of))
        known = old.join(touched, "machine_name", "left_semi")
        if last is not None:
            known = known.join(last, "machine_name", "left")
        else:
            known = known.withColumn("last_beat", F.lit(None).cast("timestamp"))
        runs = R.join_runs(R.runs_from_changes(known, timeout_seconds).unionByName(new_runs), timeout_seconds)
        changes = R.changes_from_runs(R.with_silence(runs, timeout_seconds, as_of))
        return old.join(touched, "machine_name", "left_anti").select(*changes.columns).unionByName(changes)

    def last_beats(old: DataFrame | None) -> DataFrame:
        return newest if old is None else old.unionByName(newest).groupBy("machine_name").agg(F.max("last_beat").alias("last_beat"))

    try:
        _change(spark, f"{root}/history", touched, history)
        _change(spark, f"{root}/last_beats", newest, last_beats)
    finally:
        touched.unpersist()
    return _read(spark, f"{root}/history")
