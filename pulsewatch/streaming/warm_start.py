"""Starting the event-clock tracker on a running fleet, from what an archive implies.

A tracker's checkpoint fixes its number of state partitions and cannot be read
by a changed tracker.  A new one would announce every machine again.  Here the
new tracker starts from each machine's run in progress, worked out from the
stored heartbeats, and keeps its own checkpoint from then on.
"""

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from pulsewatch.functions.timeutil import MICROS_PER_SECOND, micros
from pulsewatch.operators.runs import machine_runs
from pulsewatch.streaming.trackers import EVENT_OUTPUT, EVENT_STATE, machine_group, settle_group, to_changes

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def runs_in_progress(beats: DataFrame, start_micros: int, timeout_seconds: float = 90) -> DataFrame:
    """What the event-clock tracker knows of each machine at a point in time: machine_name and its state.

    ``beats`` has machine_name and event_time.  Beats before the start are
    settled into runs; later ones wait for the tracker.  A machine that fell
    silent before the start has no state.
    """
    start, width = F.timestamp_micros(F.lit(int(start_micros))), int(round(timeout_seconds * MICROS_PER_SECOND))
    runs = machine_runs(beats.where(F.col("event_time") < start), timeout_seconds)
    last = runs.groupBy("machine_name").agg(F.max_by(F.struct("last_beat", "healthy_at"), "run_start").alias("r"))
    open_runs = last.where(micros("r.last_beat") + width >= int(start_micros)).select(
        "machine_name", micros("r.last_beat").alias("last_beat"), F.col("r.healthy_at").isNotNull().alias("healthy")
    )
    later = beats.where(F.col("event_time") >= start)
    # Times are whole microseconds of the watermark's delay, so a busy machine's set stays bounded.
    waiting = later.groupBy("machine_name").agg(F.collect_set(micros("event_time")).alias("pending"))
    both = open_runs.join(waiting, "machine_name", "full")
    return both.select(
        "machine_name",
        F.coalesce("pending", F.array().cast("array<bigint>")).alias("pending"),
        "last_beat",
        F.coalesce("healthy", F.lit(False)).alias("healthy"),
        F.col("last_beat").isNull().alias("closed"),
    )


class RunTracker(StatefulProcessor):
    """The event clock's rules for a group of machines, with a timer at its next possible change."""

    def __init__(self, timeout_us: int):
        self.timeout_us = timeout_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("group", EVENT_STATE)

    def advance(self, runs, batches, watermark_us: int) -> list:
        changes, runs, due = settle_group(runs, batches, watermark_us, self.timeout_us)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if runs:
            self.state.update((runs,))
            self.handle.registerTimer(max(due, watermark_us) // 1000 + 1)
        else:
            self.state.clear()
        return changes

    def handleInitialState(self, key, initialState, timerValues) -> None:
        # Where one machine has no last beat yet, pandas turns those of the others into floats, which the state drops.
        runs = [run | {"last_beat": None if run["closed"] else int(run["last_beat"])} for run in initialState["runs"].iloc[0]]
        self.advance([tuple(run.values()) for run in runs], [], 0)

    def handleInputRows(self, key, rows, timerValues):
        runs = self.state.get()[0] if self.state.exists() else []
        changes = self.advance(runs, rows, max(timerValues.getCurrentWatermarkInMs(), 0) * 1000)
        if changes:
            yield to_changes(changes)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield from self.handleInputRows(key, [], timerValues)

    def close(self) -> None:
        pass


def resume_by_event_time(beats: DataFrame, known: DataFrame, timeout_seconds: float = 90) -> DataFrame:
    """The event-clock tracker over a stream of beats, starting from ``runs_in_progress``.

    Needs Spark's RocksDB state store.
    """
    rows = beats.select("machine_name", "event_time", micros("event_time").alias("t"), machine_group())
    run = F.struct("machine_name", "pending", "last_beat", "healthy", "closed")
    groups = known.groupBy(machine_group()).agg(F.collect_list(run).alias("runs"))
    return rows.groupBy("machine_group").transformWithStateInPandas(
        RunTracker(int(round(timeout_seconds * MICROS_PER_SECOND))),
        EVENT_OUTPUT,
        "append",
        "EventTime",
        initialState=groups.groupBy("machine_group"),
    )
