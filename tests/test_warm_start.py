"""Starting the tracker from an archive: the same changes as one run over everything, without repeats."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from pulsewatch.operators.heartbeats import valid_beats
from pulsewatch.operators.runs import status_changes
from pulsewatch.sources.archive import read_beat_log
from pulsewatch.streaming.jobs import start_warm_tracker
from tests.test_streaming import EPOCH, write_batches


def test_warm_tracker_goes_on_from_the_archive(spark, tmp_path):
    rng, beats = random.Random(3), []
    for m in range(12):  # some machines stop before, around or after the hand-over at 570 s
        t, end = rng.random() * 100, rng.choice([300, 560, 575, 590, 640, 900, 1200])
        while t < end:
            beats.append((f"m{m}", round(t, 3)))
            t += rng.choice([1, 3, 9, 10, 10.001, 40])
    beats.sort(key=lambda b: b[1])
    old, new = ([b for b in beats if (b[1] < 600) == early] for early in (True, False))
    late = [("late", 100), ("m0", 569.9)]
    root = str(tmp_path)
    write_batches(spark, [old + [("edge", 600)]], f"{root}/archive")
    write_batches(spark, [late + new[: len(new) // 2], new[len(new) // 2 :]], f"{root}/in")
    archive = read_beat_log(spark, f"{root}/archive")
    run = lambda: start_warm_tracker(
        spark, archive, f"{root}/in", f"{root}/out", f"{root}/checkpoint", timeout_seconds=10, state_partitions=3
    ).awaitTermination()
    run()
    out = spark.read.parquet(f"{root}/out")
    once = sorted(map(tuple, out.select("machine_name", "change_time", "status").collect()))
    start, end = (EPOCH + dt.timedelta(seconds=s) for s in (570, max(t for _, t in beats) - 30))
    every = valid_beats(archive).select("machine_name", "event_time").union(
        valid_beats(read_beat_log(spark, f"{root}/in")).where("machine_name <> 'late'").where(F.col("event_time") >= F.lit(start)).select("machine_name", "event_time")
    )
    want = status_changes(every, 10).where((F.col("change_time") >= F.lit(start)) & (F.col("change_time") < F.lit(end)))
    assert once == sorted(map(tuple, want.select("machine_name", "change_time", "status").collect()))
    assert len({name for name, _, _ in once}) > 5
    run()  # a restart without new files publishes nothing again
    assert spark.read.parquet(f"{root}/out").count() == len(once)
    assert sum(name.isdigit() for name in os.listdir(f"{root}/checkpoint/state/0")) == 3
