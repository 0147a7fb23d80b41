"""Event-clock status history: runs of heartbeats and the changes they imply.

A machine's distinct beat times, in order, split into *runs*: a beat starts a
new run when it is the machine's first or comes more than ``timeout`` after
the previous beat (a gap of exactly ``timeout`` continues the run).  A run
emits ``Initializing`` at its first beat, ``Healthy`` at its second (if any)
and ``Unhealthy`` at ``last beat + timeout`` when that is before ``as_of``.

How it scales
-------------
A sort per machine would put a chatty machine (or many cloned hosts sharing
one name) into a single task.  Instead, time is cut into buckets exactly
``timeout`` wide.  Two beats in one bucket are less than ``timeout`` apart, so
only a bucket's first beat can start a run, and every bucket belongs to one
run.  The work then has two levels:

1. per (machine, bucket): first, second and last distinct beat and the number
   of distinct beats; the sort is bounded by the bucket's width;
2. per machine over its buckets (at most span / timeout rows, however many
   beats it sends): whether the bucket starts a run, and which run it is in.

Runs are then a hash aggregate of bucket summaries.  ``as_of`` is a scalar
subquery over the summaries, so no single-row cross join and no
second pass over the log is needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions.timeutil import MICROS_PER_SECOND, bucket_of, micros, seconds_between
from pulsewatch.schemas import HEALTHY, INITIALIZING, UNHEALTHY

DEFAULT_TIMEOUT_SECONDS = 90


def _timeout_micros(timeout_seconds: float) -> int:
    t = int(round(timeout_seconds * MICROS_PER_SECOND))
    if t <= 0:
        raise ValueError("timeout must be positive")
    return t


def bucket_summaries(
    beats: DataFrame, timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS, key: str = "machine_name", time: str = "event_time"
) -> DataFrame:
    """Per (key, bucket of width ``timeout``): first, second and last distinct beat, and their number."""
    width = _timeout_micros(timeout_seconds)
    # Many hosts can share a name and beat at the same time; repeats go before the sort.
    b = beats.select(F.col(key).alias("key"), F.col(time).alias("t")).distinct().withColumn("bucket", bucket_of("t", width))
    ranked = b.withColumn("r", F.row_number().over(Window.partitionBy("key", "bucket").orderBy("t")))
    return ranked.groupBy("key", "bucket").agg(
        F.min("t").alias("first_beat"),
        F.min(F.when(F.col("r") == 2, F.col("t"))).alias("second_beat"),
        F.max("t").alias("last_beat"),
        F.max("r").cast("long").alias("beats"),
    )


def runs_from_buckets(summaries: DataFrame, timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """Group bucket summaries into runs: key, run_start, healthy_at, last_beat, beats."""
    width = _timeout_micros(timeout_seconds)
    w = Window.partitionBy("key").orderBy("bucket")
    prev_last = F.lag("last_beat").over(w)
    starts = prev_last.isNull() | ((micros("first_beat") - micros(prev_last)) > F.lit(width))
    flagged = summaries.withColumn("starts_run", starts)
    located = flagged.withColumn(
        "run_start",
        F.last(F.when(F.col("starts_run"), F.col("first_beat")), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).withColumn(
        "healthy_candidate", F.when(F.col("starts_run"), F.col("second_beat")).otherwise(F.col("first_beat"))
    )
    return located.groupBy("key", "run_start").agg(
        F.min("healthy_candidate").alias("healthy_at"),
        F.max("last_beat").alias("last_beat"),
        F.sum("beats").cast("long").alias("beats"),
    )


def as_of_latest(beats: DataFrame, time: str = "event_time") -> Column:
    """The latest beat time, as a scalar subquery column."""
    return beats.agg(F.max(time)).scalar()


def machine_runs(
    beats: DataFrame,
    timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS,
    as_of: Column | None = None,
    key: str = "machine_name",
    time: str = "event_time",
) -> DataFrame:
    """Uninterrupted runs of each machine's beats.

    ``beats`` holds valid beats (``key`` and ``time``; repeats allowed).
    ``as_of`` defaults to the latest beat time; beats after it are ignored.
    Columns: machine_name, run_start, healthy_at, last_beat, beats, silent_at.
    """
    if as_of is not None:
        beats = beats.where(F.col(time) <= as_of)
    summaries = bucket_summaries(beats, timeout_seconds, key, time)
    if as_of is None:
        as_of = summaries.agg(F.max("last_beat")).scalar()
    runs = runs_from_buckets(summaries, timeout_seconds)
    return with_silence(runs.withColumnRenamed("key", key), timeout_seconds, as_of)


def with_silence(runs: DataFrame, timeout_seconds: float, as_of: Column) -> DataFrame:
    """Add ``silent_at``: when each run's timeout passed, or NULL if it had not before ``as_of``."""
    silent = F.timestamp_micros(micros("last_beat") + F.lit(_timeout_micros(timeout_seconds)))
    return runs.withColumn("silent_at", F.when(silent < as_of, silent))


def join_runs(runs: DataFrame, timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS, key: str = "machine_name") -> DataFrame:
    """The runs of all beats, from the runs of several sets of them: ``key``, run_start, healthy_at, last_beat.

    Runs that overlap or lie no more than the timeout apart are one.  Its
    second beat is among the first two beats of its parts.
    """
    w = Window.partitionBy(key).orderBy("run_start")
    reached = F.max("last_beat").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = reached.isNull() | (micros("run_start") - micros(reached) > F.lit(_timeout_micros(timeout_seconds)))
    flagged = runs.withColumn("starts", starts)
    start = F.last(F.when(F.col("starts"), F.col("run_start")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    second = F.when(F.col("run_start") > F.col("start"), F.col("run_start")).otherwise(F.col("healthy_at"))
    joined = flagged.withColumn("start", start).withColumn("second", second)
    return joined.groupBy(key, F.col("start").alias("run_start")).agg(
        F.min("second").alias("healthy_at"), F.max("last_beat").alias("last_beat")
    )


def changes_from_runs(runs: DataFrame, key: str = "machine_name") -> DataFrame:
    """One row per status change of each run: machine_name, change_time, status, run_start."""
    events = F.array(
        F.struct(F.col("run_start").alias("change_time"), F.lit(INITIALIZING).alias("status")),
        F.struct(F.col("healthy_at").alias("change_time"), F.lit(HEALTHY).alias("status")),
        F.struct(F.col("silent_at").alias("change_time"), F.lit(UNHEALTHY).alias("status")),
    )
    exploded = runs.select(key, "run_start", F.inline(events))
    return exploded.where(F.col("change_time").isNotNull()).select(key, "change_time", "status", "run_start")


def runs_from_changes(changes: DataFrame, timeout_seconds: float, key: str = "machine_name") -> DataFrame:
    """The runs behind the changes of ``changes_from_runs``: ``key``, run_start, healthy_at, last_beat.

    ``changes`` also holds each machine's ``last_beat``, with which its open run ends.
    """
    at = lambda status: F.max(F.when(F.col("status") == status, F.col("change_time")))
    runs = changes.groupBy(key, "run_start").agg(
        at(HEALTHY).alias("healthy_at"), at(UNHEALTHY).alias("silent_at"), F.max("last_beat").alias("latest")
    )
    ended = F.timestamp_micros(micros("silent_at") - F.lit(_timeout_micros(timeout_seconds)))
    last_beat = F.coalesce(ended, F.greatest("run_start", "healthy_at", "latest"))
    return runs.select(key, "run_start", "healthy_at", last_beat.alias("last_beat"))


def status_changes(
    beats: DataFrame,
    timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS,
    as_of: Column | None = None,
    key: str = "machine_name",
    time: str = "event_time",
) -> DataFrame:
    """Every status change implied by the beats, under the event clock."""
    return changes_from_runs(machine_runs(beats, timeout_seconds, as_of, key, time), key)


def current_status(runs: DataFrame, key: str = "machine_name") -> DataFrame:
    """Each machine's latest change: machine_name, status, since, last_beat.

    The latest change comes from the machine's last run: Unhealthy once it
    fell silent, else Healthy after a second beat, else Initializing.
    """
    latest = runs.groupBy(key).agg(
        F.max_by(F.struct("run_start", "healthy_at", "last_beat", "silent_at"), F.col("run_start")).alias("r")
    )
    r = F.col("r")
    status = (
        F.when(r.silent_at.isNotNull(), F.lit(UNHEALTHY))
        .when(r.healthy_at.isNotNull(), F.lit(HEALTHY))
        .otherwise(F.lit(INITIALIZING))
    )
    since = F.coalesce(r.silent_at, r.healthy_at, r.run_start)
    return latest.select(key, status.alias("status"), since.alias("since"), r.last_beat.alias("last_beat"))


def outage_intervals(runs: DataFrame, key: str = "machine_name") -> DataFrame:
    """Silences longer than the timeout: machine_name, down_from, back_at, down_seconds."""
    w = Window.partitionBy(key).orderBy("run_start")
    nxt = runs.withColumn("back_at", F.lead("run_start").over(w))
    return nxt.where(F.col("silent_at").isNotNull()).select(
        key,
        F.col("silent_at").alias("down_from"),
        "back_at",
        seconds_between("back_at", "silent_at").alias("down_seconds"),
    )


def up_until(timeout_seconds: float, as_of: Column) -> Column:
    """End of a run's up time: the earlier of last beat + timeout and ``as_of``."""
    width = _timeout_micros(timeout_seconds)
    return F.least(F.timestamp_micros(micros("last_beat") + F.lit(width)), as_of)
