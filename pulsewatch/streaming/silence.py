"""The event-clock tracker for a fleet that may fall silent as a whole.

The watermark moves only while messages arrive.  When every machine stops at
once, as in a network outage, no watermark passes their deadlines and the other
trackers report nothing.  This one also looks at each group of machines by the
wall clock.  If the watermark has not moved between two looks, nothing arrives
any more, and the machines' runs are ended as the beats received so far imply.
"""

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from pulsewatch.functions.timeutil import MICROS_PER_SECOND, micros
from pulsewatch.streaming.trackers import EVENT_OUTPUT, EVENT_STATE, machine_group, settle_group, to_changes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Later than any deadline.
NEVER = 1 << 62


class SilenceTracker(StatefulProcessor):
    """The event clock's rules for a group of machines, looked at every ``look_ms`` after its last beats."""

    def __init__(self, timeout_us: int, look_ms: int):
        self.timeout_us, self.look_ms = timeout_us, look_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("group", f"{EVENT_STATE}, watermark bigint, next_look bigint")

    def settle(self, batches, timer_values, until_us: int):
        runs = self.state.get()[0] if self.state.exists() else []
        watermark_us = max(timer_values.getCurrentWatermarkInMs(), 0) * 1000
        changes, runs, _ = settle_group(runs, batches, max(watermark_us, until_us), self.timeout_us)
        if runs:
            look = timer_values.getCurrentProcessingTimeInMs() + self.look_ms
            self.state.update((runs, watermark_us, look))
            self.handle.registerTimer(look)
        else:
            self.state.clear()
        if changes:
            yield to_changes(changes).assign(by_clock=[time >= watermark_us for _, time, _ in changes])

    def handleInputRows(self, key, rows, timerValues):
        yield from self.settle(rows, timerValues, 0)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        # Later beats have set a later look.
        if self.state.exists():
            _, watermark_us, look = self.state.get()
            if look == expiredTimerInfo.getExpiryTimeInMs():
                stands_still = watermark_us == max(timerValues.getCurrentWatermarkInMs(), 0) * 1000
                yield from self.settle([], timerValues, NEVER if stands_still else 0)

    def close(self) -> None:
        pass


def track_with_silence(beats: DataFrame, timeout_seconds: float = 90, look_seconds: float = 60) -> DataFrame:
    """Status changes under the event clock, and those that only a silence of the whole fleet reveals (``by_clock``).

    ``beats`` has machine_name and event_time, a watermark and no late rows.
    A silence shows after two looks.  Beats that arrive after it count as new
    ones: a machine that had not really stopped is then announced again.
    Needs Spark's RocksDB state store.
    """
    rows = beats.select("machine_name", micros("event_time").alias("t"), machine_group())
    return rows.groupBy("machine_group").transformWithStateInPandas(
        SilenceTracker(int(round(timeout_seconds * MICROS_PER_SECOND)), int(look_seconds * 1000)),
        f"{EVENT_OUTPUT}, by_clock boolean",
        "append",
        "ProcessingTime",
    )
